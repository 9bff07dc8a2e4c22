"""Tests for the query plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import (
    ENTITY_TABLES,
    AddProperty,
    CopyEntities,
    Kind,
    Mapping,
    MigrateTasks,
    apply_migration,
    read_repository,
    run_migration,
    run_resumable,
)
from typeshift.jobs import documents, entities, previews, verification
from typeshift.operators import joins
from typeshift.schema import LIVE_TASK_TABLES


def get_operator_input_columns(formatted_plan: str, operator: str) -> list[set[str]]:
    """Return the input columns of each matching plan operator, such as ``Exchange`` or ``Sort``."""
    inputs = re.findall(
        rf"\(\d+\) {operator}\b.*\nInput \[\d+\]: \[(.*)\]", formatted_plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (keys: 1/3 equal to 7, 1/3 null, 1/3 uniform) and a lookup table."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    return spark.range(600_000).selectExpr("id", key_expr), lookup_df


def test_hot_and_null_keys_are_distributed_across_partitions(
    configure, no_broadcast, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    partition_counts_df = (
        joins.lookup_join(*skewed, "key").groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("screen", [False, True])
def test_salting_and_bloom_filtering_preserve_join_result(
    no_broadcast, skewed, how, screen
):
    skewed_df, lookup_df = skewed
    salted_df = joins.lookup_join(skewed_df, lookup_df, "key", how=how, screen=screen)
    expected_df = skewed_df.join(lookup_df, "key", how).select(salted_df.columns)
    assert_rows_equal(
        *(df.selectExpr("count(*)", "sum(hash(*))") for df in (salted_df, expected_df))
    )


def test_lookup_join_supports_hot_struct_keys_with_null_fields(no_broadcast, skewed):
    skewed_df, lookup_df = (
        df.withColumn("key", expr("struct(nullif(key, 0) AS n)")) for df in skewed
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", how="inner", screen=True)
    assert joined_df.count() == skewed_df.join(lookup_df, "key").count() > 400_000


@pytest.mark.parametrize(
    ("n_words", "most"), [(joins.FILTER_WORDS, 1_010), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    df = spark.range(100_000).selectExpr("int(id)")
    keys_df = spark.range(0, 100_000, 100)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, keys_df, "id")
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() <= most


def test_payloads_are_prefiltered_and_never_sorted(
    spark, sample_dir, no_broadcast, plan
):
    repo = read_repository(spark, sample_dir, LIVE_TASK_TABLES)
    migration = apply_migration(
        repo, Mapping.of(MigrateTasks("ferry.ShipTask", "barge.Ship"))
    )
    for name in ("releases", "task_backups"):
        plan_text = plan(migration.tables[name], "formatted")
        assert (
            not get_operator_input_columns(plan_text, "Sort")
            and "LeftAnti" in plan_text
        )
        # The task index is aggregated once for both tables, so neither plan rescans it.
        assert "/tasks.parquet" not in plan_text


def test_payload_sizes_are_computed_before_shuffle(
    spark, sample_dir, no_broadcast, plan
):
    plan_text = plan(documents.affected_releases(spark, sample_dir), "formatted")
    assert "content" not in set.union(
        *get_operator_input_columns(plan_text, "Exchange")
    )


def test_dry_run_reads_only_payloads_it_decodes(spark, sample_dir, no_broadcast, plan):
    plan_text = plan(previews.migration_blockers(spark, sample_dir), "formatted")
    assert not re.search("LeftOuter|LeftAnti", plan_text)
    assert re.search(r"configurations.parquet\]\nPushedFilters: .*In\(type", plan_text)


def test_delete_shuffles_small_fraction_of_properties(
    spark, sample_dir, no_broadcast, monkeypatch
):
    original_join = joins.salted_join
    shuffled_counts = []

    def count_and_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", count_and_join)
    n_remaining = entities.delete_entities(spark, sample_dir).count()
    assert 0 < sum(shuffled_counts) < 0.05 * n_remaining


def test_broadcasts_only_dataframes_known_to_fit_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2500")
    large_df = spark.range(2_000_000)
    assert joins.can_broadcast(large_df.filter("id < 100"))
    assert not joins.can_broadcast(
        large_df.filter("id < 100").selectExpr("repeat(id, 1000) AS text")
    )
    assert not joins.can_broadcast(large_df)


def test_small_batch_lookup_does_not_shuffle_large_table(spark, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", "2500")
    large_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS value")
    batch_df = spark.range(3).selectExpr("id", "id * 60000 AS key")
    joined_df = joins.lookup_join(
        batch_df, joins.prefilter_lookup(large_df, batch_df.select("key")), "key"
    )
    assert "SortMergeJoin" not in plan(joined_df)
    assert_rows_equal(joined_df.select("value"), [(0,), (120_000,), (None,)])


def test_entity_plan_size_is_independent_of_action_count(spark, sample_dir, plan):
    repo = read_repository(spark, sample_dir, ENTITY_TABLES)

    def count_operators(n_actions):
        actions = [
            AddProperty("kiln.App", f"p{n}", "x", Kind.STRING) for n in range(n_actions)
        ]
        migration = apply_migration(repo, Mapping.of(*actions))
        return plan(migration.tables["entity_properties"]).count("\n")

    assert count_operators(200) == count_operators(1)


@pytest.mark.parametrize(
    "job",
    [
        entities.copy_entities,
        entities.add_property,
        verification.type_census_after_upgrade,
    ],
)
def test_entity_jobs_avoid_python_udfs_and_single_partition(
    spark, sample_dir, plan, job
):
    assert not re.search("Python|SinglePartition|Window", plan(job(spark, sample_dir)))


def test_renames_do_not_shuffle(spark, sample_dir, plan):
    assert "Exchange" not in plan(entities.remap_types(spark, sample_dir))


def test_preview_prunes_payload_columns_and_pushes_down_filters(
    spark, sample_dir, plan
):
    plan_text = plan(
        previews.document_migration_preview(spark, sample_dir), "formatted"
    )
    assert re.findall("ReadSchema: (.*)", plan_text) == ["struct<type:string>"] * 2
    assert len(re.findall(r"PushedFilters: .*In\(type", plan_text)) == 2


@pytest.mark.parametrize(
    ("job", "n_tables"),
    [(documents.rewrite_tasks_any_depth, 1), (previews.migration_blockers, 4)],
)
def test_each_payload_table_has_one_python_udf_pass(
    spark, sample_dir, plan, job, n_tables
):
    assert plan(job(spark, sample_dir)).count("EvalPython") == n_tables


def test_top_n_per_type_applies_partial_limit_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(verification.verification_sample(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan_text)


def test_bucketed_payloads_are_not_shuffled(
    spark, sample_dir, tmp_path, no_broadcast, plan
):
    releases_df, index_df = read_repository(
        spark, sample_dir, ["releases", "tasks"]
    ).values()
    releases_df.write.bucketBy(8, "release_id").saveAsTable(
        "bucketed", path=f"{tmp_path}/table"
    )
    mapping = Mapping.of(MigrateTasks("ferry.ShipTask", "barge.Ship"))
    migration = apply_migration(
        {"releases": spark.table("bucketed"), "tasks": index_df}, mapping
    )
    plan_text = plan(migration.tables["releases"], "formatted")
    assert "Bucketed: true" in plan_text and "content" not in set.union(
        *get_operator_input_columns(plan_text, "Exchange")
    )


def test_resumable_runs_shuffle_releases_only_once(
    spark, sample_dir, tmp_path, no_broadcast, plan
):
    repo = read_repository(spark, sample_dir, ["releases", "tasks"])
    mapping = Mapping.of(MigrateTasks("ferry.ShipTask", "A"), MigrateTasks("A", "B"))
    stores = {str(tmp_path): list(repo)}
    (snapshot,) = run_resumable(repo, mapping, stores, bucket_bytes=50_000).values()
    assert_rows_equal(
        snapshot["releases"], apply_migration(repo, mapping).tables["releases"]
    )

    rerun_df = apply_migration(read_repository(spark, tmp_path, repo), mapping).tables[
        "releases"
    ]
    assert "content" not in set.union(
        *get_operator_input_columns(plan(rerun_df, "formatted"), "Exchange")
    )
    assert len(snapshot["releases"].inputFiles()) == snapshot.buckets["releases"] > 1


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, no_broadcast):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    entities_df = create_table_df(
        spark, "entities", [(n * n, "AB"[n % 2], "x") for n in range(50)]
    ).coalesce(2)
    mapping = Mapping.of(CopyEntities("A", "C", "-2"))
    flaky_repo = {"entities": entities_df.mapInArrow(fail_once, entities_df.schema)}
    expected_df = apply_migration({"entities": entities_df}, mapping).tables["entities"]
    assert_rows_equal(
        run_migration(flaky_repo, mapping, tmp_path)["entities"], expected_df
    )
