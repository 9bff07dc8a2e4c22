"""Low-cost estimates for migration planning, based on sketches and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from typeshift.operators.joins import lookup_join
from typeshift.operators.payloads import payload_size
from typeshift.operators.tasks import extract_tasks
from typeshift.runtime import materialize, repartition_for_parallelism, union_all
from typeshift.schema import RELEASES, Repository, get_payload_tables

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def estimate_property_cardinality(properties: DataFrame) -> DataFrame:
    """Count rows and estimate distinct entities and string values for each property name."""

    def build_approx_distinct_expr(column: str) -> str:
        # Hash the values first because HLL sketches ignore empty strings.
        hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))"

    return properties.groupBy("name").agg(
        expr("count(*) AS n_rows"),
        expr(f"{build_approx_distinct_expr('entity_id')} AS approx_entities"),
        expr(f"{build_approx_distinct_expr('string_value')} AS approx_values"),
    )


def estimate_payload_sizes(repo: Repository) -> DataFrame:
    """Return the exact count, sum and max, and approximate quantiles, of decoded payload sizes."""
    sizes = union_all(
        repo[table.name].select(
            lit(table.name).alias("table_name"),
            payload_size(col("content"), table.codec).alias("size"),
        )
        for table in get_payload_tables(repo)
    )
    return (
        sizes.filter("size IS NOT NULL")
        .groupBy("table_name")
        .agg(
            expr("count(*) AS n_payloads"),
            expr("sum(size) AS total_bytes"),
            expr("max(size) AS max_bytes"),
            percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS p50_bytes",
            "q[1] AS p90_bytes",
            "q[2] AS p99_bytes",
        )
    )


def estimate_match_rate(
    releases: DataFrame, index: DataFrame, prefix: str, sample_size: int = 1000
) -> DataFrame:
    """Estimate the fraction of releases with a matching script, per indexed type with ``prefix``.

    Only a uniform sample of each type's releases is parsed. Taking the smallest hashes makes the
    sample deterministic. Spark applies the per-type limit within each partition before the shuffle,
    provided ``sample_size`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    release_types = (
        index.filter(col("type").startswith(prefix))
        .select("release_id", "type")
        .distinct()
    )
    release_ids = releases.select("release_id")
    candidates = lookup_join(
        release_types, release_ids, "release_id", row_id="type", how="left_semi"
    )
    sample_window = Window.partitionBy("type").orderBy(
        xxhash64("type", "release_id"), "release_id"
    )
    # Materialize the sample so Spark knows its size and can join it without shuffling payloads.
    sample = materialize(
        candidates.withColumn("draw", row_number().over(sample_window))
        .filter(f"draw <= {sample_size}")
        .groupBy("release_id")
        .agg(expr("collect_list(type) AS types")),
        "sample",
    )
    scripts = extract_tasks(RELEASES, "script_type", subtasks=False)
    match_rates = (
        repartition_for_parallelism(releases, "release_id")
        .join(sample, "release_id")
        .select("types", scripts.alias("tasks"))
        .selectExpr("tasks.script_type AS stored", "explode(types) AS type")
        .groupBy("type")
        .agg(
            expr("count(*) AS n_sampled"),
            expr("count_if(array_contains(stored, type)) / count(*) AS match_share"),
        )
    )
    return (
        candidates.groupBy("type")
        .agg(expr("count(*) AS n_releases"))
        .join(match_rates, "type")
    )
