"""Assign consecutive, deterministic ids without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from typeshift.runtime import nested_literal, materialize, run_concurrently


def assign_ids(
    new_rows: DataFrame,
    existing: DataFrame,
    order_by: str,
    *,
    key: str = "id",
    into: str = "id"
) -> DataFrame:
    """Assign ids to ``new_rows`` in column ``into``, after the maximum ``key`` in ``existing``.

    Ids are ordered by ``order_by``, which must be unique. They start at 0 if ``existing`` is empty
    and never fill gaps.
    """
    max_id, numbered = run_concurrently(
        existing.sparkSession,
        lambda: existing.agg(F.max(key)).first()[0],
        lambda: number_rows(new_rows, [order_by], into),
    )
    return (
        numbered
        if max_id is None
        else numbered.withColumn(into, col(into) + (max_id + 1))
    )


def number_rows(df: DataFrame, order_by: list[str], into: str) -> DataFrame:
    """Add a zero-based row number as ``into``, ordered by the unique key ``order_by``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only per-partition
    statistics are collected, to compute each partition's offset. The partitions are materialized
    first because recomputing them could produce different range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "numbered",
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 0
    for partition_id, n_rows, min_monotonic_id in partition_stats:
        offsets[partition_id] = next_row_number - min_monotonic_id
        next_row_number += n_rows
    offset = get(nested_literal(offsets, "array<bigint>"), "_range")
    return partitioned.withColumn(into, offset + col("_place")).drop("_range", "_place")
