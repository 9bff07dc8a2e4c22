"""Window aggregation over the following rows of each key, for heavily skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lead,
    least,
    spark_partition_id,
)

from typeshift.runtime import materialize


def with_following_min(
    rows: DataFrame, key: str, order: list[str], value: str, into: str
) -> DataFrame:
    """Add column ``into`` with the minimum ``value`` over the following rows of the same ``key``.

    Nulls are ignored, and the result is null if no rows follow. Ties in ``order`` are broken
    arbitrarily. Rows are range-partitioned by key and order, so a hot key is spread across many
    partitions. Only a partition's first key can continue from an earlier partition, so tasks need
    to share just one summary row per partition.
    """
    partitioned = rows.repartitionByRange(key, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranged")
    first_key_min = expr(
        f"min(struct({key} AS _key, {value} IS NULL, {value} AS _least)) AS first"
    )
    boundary_mins = (
        partitioned.groupBy("_range")
        .agg(first_key_min)
        .select("_range", "first._key", "first._least")
    )
    boundary_window = Window.partitionBy("_key").orderBy(desc("_range"))
    carryover_mins = boundary_mins.select(
        "_key",
        lead("_range", 1, -1).over(boundary_window).alias("_from"),
        col("_range").alias("_until"),
        F.min("_least").over(boundary_window).alias("_least"),
    )
    # Sort descending: a growing window frame takes one pass, while a shrinking one is quadratic.
    local_window = Window.partitionBy("_range", key).orderBy(*map(desc, order))
    local_min = F.min(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    join_condition = expr(f"{key} <=> _key AND _range >= _from AND _range < _until")
    joined = partitioned.withColumn("_own", local_min).join(
        broadcast(carryover_mins), join_condition, "left"
    )
    return joined.withColumn(into, least("_own", "_least")).drop(
        "_range", "_own", *carryover_mins.columns
    )
