"""Tests for version history and point-in-time migrations, checked against change log replay."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import CopyEntities, Mapping, RenameType, migrate_as_of
from typeshift.errors import RepositoryError
from typeshift.operators import ordered
from typeshift.operators.history import (
    get_entities_as_of,
    join_as_of,
    build_version_history,
)
from typeshift.runtime import create_local_table, materialize

EXPORTED = [(1, "exported"), (2, "exported"), (3, None), (9, "never written")]


def hour(number: int) -> datetime:
    """Return 2025-03-09 plus `number` hours. Hour 2 falls in the session time zone's DST gap."""
    return datetime(2025, 3, 9) + timedelta(hours=number)


@pytest.fixture(scope="module")
def log():
    """Build a shuffled change log skewed to entity 1, with duplicates and non-monotonic times."""
    rng = random.Random(0)
    ops = ["insert", "update", "update", "delete", "merge"]
    rows = [
        (n, rng.choice(ops), hour(n // 20 + rng.randint(-2, 2)), entity_id, f"t{n}")
        for n, entity_id in enumerate(
            rng.choices([1, 2, 3, 4, None], [30, 1, 1, 1, 1], k=600)
        )
    ]
    rows += [*rows[::7], (600, "delete", None, 9)]
    return rng.sample(rows, len(rows))


def replay_log(log, as_of):
    types_by_id = dict(EXPORTED) if as_of >= hour(0) else {}
    for _, op, changed_at, entity_id, *values in sorted(set(log)):
        if entity_id and changed_at and changed_at <= as_of and op != "merge":
            types_by_id[entity_id] = values[0]
            if op == "delete":
                del types_by_id[entity_id]
    return types_by_id


def test_as_of_queries_match_log_replay(
    spark, configure, no_broadcast, monkeypatch, log
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    max_partition_fractions = []

    def materialize_spy(df, label):
        partitioned_df = materialize(df, label)
        sizes = [size for _, size in partitioned_df.groupBy("_range").count().collect()]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return partitioned_df

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    tables = create_table_df(spark, "entities", EXPORTED), create_table_df(
        spark, "entity_changes", log
    )
    history_df = materialize(build_version_history(*tables, hour(0)), "history")
    for as_of in map(hour, (0, 2, 17, 99)):
        result_df = get_entities_as_of(history_df, as_of).select("id", "type")
        assert_rows_equal(result_df, replay_log(log, as_of).items())

    lookups = [
        (entity_id, hour(n))
        for entity_id in (None, 1, 1, 2, 3, 4, 5, 9)
        for n in range(-3, 35)
    ]
    lookups_df = create_local_table(
        spark, [*lookups, (1, None)], "id bigint, at timestamp_ntz"
    )
    result_df = join_as_of(lookups_df, history_df, "id", "at", "then")
    states = [(entity_id, ts, replay_log(log, ts)) for entity_id, ts in lookups] + [
        (1, None, {})
    ]
    expected = [
        (entity_id, ts, entity_id in state, state.get(entity_id))
        for entity_id, ts, state in states
    ]
    assert_rows_equal(
        result_df.selectExpr("id", "at", "then IS NOT NULL", "then.type"), expected
    )
    assert len(max_partition_fractions) == 2 and max(max_partition_fractions) < 0.25


def test_mapping_is_applied_to_entities_as_of_cutover(spark, tmp_path):
    entities_df = create_table_df(spark, "entities", [(1, "A"), (2, "A")])
    repo = {"entities": entities_df.selectExpr("*", "'x' AS site")}
    valid_changes = [
        (1, "insert", hour(5), 7, "A"),
        (2, "delete", hour(5), 1),
        (3, "delete", hour(6), 2),
    ]
    changes_df = create_table_df(
        spark,
        "entity_changes",
        [*valid_changes, (4, "update", None, 2), (5, "?", hour(1), 2)],
    )
    args = (
        repo,
        changes_df,
        Mapping.of(CopyEntities("A", "C", "-2"), RenameType("A", "B")),
        tmp_path,
    )
    with pytest.raises(RepositoryError, match="cannot tell"):
        migrate_as_of(*args, exported_at=hour(0), cutover_at=hour(-1))
    snapshot = migrate_as_of(*args, exported_at=hour(0), cutover_at=hour(5))
    expected = [(2, "B", "x"), (7, "B", None), (8, "C", "x"), (9, "C", None)]
    assert_rows_equal(snapshot["entities"].select("id", "type", "site"), expected)
    assert_rows_equal(
        snapshot["quarantine"].select("reason"), [("no_time",), ("unknown_op",)]
    )
    assert (
        snapshot.version == 1
        and snapshot["entities"].columns == repo["entities"].columns
    )
