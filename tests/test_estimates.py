"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from contextlib import suppress

import pytest

from tests.support import brute_force
from tests.support.documents import release, script
from tests.support.tables import assert_rows_equal, create_table_df, read_export
from typeshift.audit.estimates import estimate_property_cardinality, estimate_match_rate
from typeshift.jobs import discovery


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    rows_by_name = defaultdict(list)
    for row in read_export(data_dir)["entity_properties"]:
        rows_by_name[row["name"]].append(row)
    result = discovery.approx_property_cardinality(spark, data_dir).collect()
    assert {row.name: row.n_rows for row in result} == {
        k: len(v) for k, v in rows_by_name.items()
    }
    for name, _, *estimates in result:
        for column, estimate in zip(("entity_id", "string_value"), estimates):
            exact_count = len({row[column] for row in rows_by_name[name]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_cardinality_of_unique_empty_and_null_values(spark):
    value_expr = "CASE id % 3 WHEN 0 THEN string(id) WHEN 1 THEN '' END AS string_value"
    df = spark.range(900_000).selectExpr(
        "id % 3 AS name", "id AS entity_id", value_expr
    )
    estimates = dict(
        estimate_property_cardinality(df).select("name", "approx_values").collect()
    )
    assert estimates == {0: pytest.approx(300_000, rel=0.05), 1: 1, 2: 0}


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    result = discovery.approx_payload_sizes(spark, data_dir).collect()
    assert len(result) == 4
    for table_name, n_payloads, total_size, max_size, *quantiles in result:
        decompress = bytes if table_name == "archive_releases" else zlib.decompress
        sizes = []
        for row in read_export(data_dir)[table_name]:
            with suppress(zlib.error, TypeError):
                sizes.append(len(decompress(row["content"])))
        sizes.sort()
        assert (n_payloads, total_size, max_size) == (len(sizes), sum(sizes), sizes[-1])
        tolerance = 1 + 0.002 * len(sizes)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(sizes)
                <= max_rank + tolerance
            )


def test_match_rates_are_exact_for_types_with_few_releases(spark, data_dir):
    tables = read_export(data_dir)
    types_by_release = {}
    release_ids_by_type = defaultdict(set)
    for row in tables["releases"]:
        tasks = brute_force.iter_tasks(
            "releases", brute_force.document("releases", row), deep=False
        )
        scripts = (brute_force.get_script(task) for *_, task in tasks)
        types_by_release[row["release_id"]] = {
            brute_force.get_string(task_script, "type") for task_script in scripts
        }
    for row in tables["tasks"]:
        if (row["type"] or "").startswith("ferry.") and row[
            "release_id"
        ] in types_by_release:
            release_ids_by_type[row["type"]].add(row["release_id"])
    expected = [
        (
            name,
            len(keys),
            len(keys),
            sum(name in types_by_release[key] for key in keys) / len(keys),
        )
        for name, keys in release_ids_by_type.items()
    ]
    assert_rows_equal(discovery.sampled_rewrite_estimate(spark, data_dir), expected)


def test_match_rate_is_deterministic_within_tolerance_and_exact_for_full_sample(spark):
    matching_blob, nested_blob = (
        zlib.compress(release(task))
        for task in (script("p.A"), {"tasks": [script("p.A")]})
    )
    release_rows = [
        (key, matching_blob if key < 1500 else nested_blob) for key in range(5000)
    ]
    release_rows += [(5000, zlib.compress(release(script("p.B")))), (5001, None)]
    index_rows = [("t", key, "p.A") for key in range(5000)] * 2
    index_rows += [("t", key, "p.B") for key in (5000, 5001, 9999, None)] + [
        ("t", 1, "q.A")
    ]
    releases_df = create_table_df(spark, "releases", release_rows)
    index_df = create_table_df(spark, "tasks", index_rows)
    sampled_row, exact_row = sorted(
        estimate_match_rate(releases_df, index_df, "p.").collect()
    )
    assert sampled_row == ("p.A", 5000, 1000, pytest.approx(0.3, abs=0.07))
    assert exact_row == ("p.B", 2, 2, 0.5)
    assert_rows_equal(
        estimate_match_rate(releases_df, index_df.repartition(7), "p."),
        [sampled_row, exact_row],
    )
