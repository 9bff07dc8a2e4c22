"""Apply ordered type renames from a table that may be too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, zeroifnull

from typeshift.errors import MappingError
from typeshift.operators.joins import lookup_join
from typeshift.operators.ordered import with_following_min
from typeshift.runtime import materialize, union_all


def apply_renames(
    df: DataFrame,
    renames: DataFrame,
    *,
    row_id: str = "id",
    counted_in: str = "n_renames",
) -> DataFrame:
    """Set ``type`` to its value after all ``renames`` and count the renames applied to each row.

    Works for both entities and task indexes. Each row is looked up once regardless of chain
    length, and skewed types are spread across partitions by ``row_id``.
    """
    final_types = resolve_renames(renames).toDF("type", "_final", "_n_renames")
    joined_df = lookup_join(df, final_types, "type", row_id=row_id, screen=True)
    updates = {"type": coalesce("_final", "type"), counted_in: zeroifnull("_n_renames")}
    return joined_df.withColumns(updates).drop("_final", "_n_renames")


def resolve_renames(renames: DataFrame) -> DataFrame:
    """Return the ``final_type`` and chain length ``n_renames`` for each renamed ``type``.

    ``renames`` (step, old_type, new_type) apply sequentially in ascending step order, so they can
    form chains, merges and swaps. Null values or duplicate steps raise ``MappingError``.

    Uses pointer jumping: each rename links to the next one matching its result, and every pass
    doubles the hop length. A chain of a million renames takes twenty joins, with no collect.
    """
    renames = materialize(renames.select("step", "old_type", "new_type"), "renames")
    _validate_rename_steps(renames)
    hops = materialize(_with_next_step(renames), "hops")
    while not hops.filter("next IS NOT NULL").isEmpty():
        hops = materialize(_double_hops(hops), "hops")
    first_steps = renames.groupBy(expr("old_type AS type")).agg(
        expr("min(step) AS step")
    )
    return materialize(
        first_steps.join(hops, "step").select("type", "final_type", "n_renames"), "ends"
    )


def _validate_rename_steps(renames: DataFrame) -> None:
    has_nulls = "step IS NULL OR bool_or(old_type IS NULL OR new_type IS NULL)"
    steps = renames.groupBy("step").agg(expr(f"count(*) > 1 OR {has_nulls} AS faulty"))
    if invalid_row := steps.filter("faulty").first():
        raise MappingError(
            f"step {invalid_row.step} of the renames is incomplete, or given twice"
        )


def _with_next_step(renames: DataFrame) -> DataFrame:
    """Link each rename to the ``next`` step that renames its new type."""
    outgoing = renames.selectExpr(
        "old_type AS type", "step", "false AS arrives", "step AS leaves"
    )
    incoming = renames.selectExpr("new_type AS type", "step", "true AS arrives")
    transitions = union_all([outgoing, incoming])
    linked_df = with_following_min(
        transitions, "type", ["step", "arrives"], "leaves", "next"
    ).filter("arrives")
    return linked_df.selectExpr("step", "type AS final_type", "1L AS n_renames", "next")


def _double_hops(hops: DataFrame) -> DataFrame:
    next_hops = hops.selectExpr(
        "step AS next", "struct(final_type, n_renames, next) AS onward"
    )
    return lookup_join(
        hops, next_hops, "next", row_id="step", only=expr("next IS NOT NULL")
    ).selectExpr(
        "step",
        "coalesce(onward.final_type, final_type) AS final_type",
        "n_renames + zeroifnull(onward.n_renames) AS n_renames",
        "onward.next",
    )
