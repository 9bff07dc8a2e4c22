"""Many-to-one joins that handle heavily skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode_outer, expr, when

from typeshift.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    is_partitioned_by,
    create_local_table,
    materialize,
    quoted,
    union_all,
)

# Spark applies its broadcast threshold to compressed files, so uncompressed rows may be this many
# times larger.
TYPICAL_COMPRESSION_RATIO = 4
# Some files compress far better, so a size estimate is trusted only with this much headroom.
HIGH_COMPRESSION_RATIO = 20

# Hot keys are salted into buckets of about ROWS_PER_SALT_BUCKET rows, estimated from a sample. No
# key outside the MAX_HOT_KEYS most frequent can account for more than 0.1% of the rows.
SAMPLE_FRACTION = 0.01
ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 1_000
# Maximum stored bytes per task on the build side of a shuffle hash join.
MAX_HASHED_BYTES = 16 * 1024 * 1024

# Maximum Bloom filter size in 64-bit words. The false positive rate stays below 5% for up to
# eight million keys.
FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    keyed: DataFrame,
    key: str,
    *,
    row_id: str = "id",
    how: str = "left",
    only: Column | None = None,
    screen: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``keyed``, which is unique on ``key``, handling skew.

    ``keyed`` is broadcast if it is small enough. Otherwise hot keys are salted by ``row_id``. In a
    left join, the ``only`` predicate limits which rows are looked up; the rest get nulls and
    bypass the shuffle. With ``screen``, a Bloom filter lets most unmatched rows bypass it too,
    which is worthwhile when they are numerous or large.
    """
    if can_broadcast(keyed):
        join_condition = expr(f"{key} = _key")
        broadcast_lookup = broadcast(keyed.withColumnRenamed(key, "_key"))
        return rows.join(
            broadcast_lookup,
            join_condition if only is None else join_condition & only,
            how,
        ).drop("_key")
    bypassed_dfs = []
    if only is not None:
        rows, excluded = rows.filter(only), rows.filter(~only.eqNullSafe(True))
        bypassed_dfs.append(excluded)
    if screen and not is_partitioned_by(rows, key):
        rows, excluded = split_by_bloom_filter(rows, keyed, key)
        bypassed_dfs.append(excluded)
    joined = salted_join(rows, keyed, key, row_id, how)
    return (
        union_all([joined, *bypassed_dfs]) if how in ("left", "left_anti") else joined
    )


def split_by_bloom_filter(
    rows: DataFrame, keyed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``keyed`` and definite non-matches.

    A bounded-size Bloom filter of the keys is broadcast, so ``rows`` is not shuffled. False
    positives increase with the number of keys, but there are no false negatives.
    """
    hash_sql = f"xxhash64(try_cast({key} AS {dict(keyed.dtypes)[key]}))"
    word_index_sql = f"pmod(shiftright({hash_sql}, 24), {FILTER_WORDS})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))" for i in range(4)
    )
    bloom_filter = keyed.groupBy(expr(word_index_sql).alias("_word")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    might_contain = expr(f"{word_index_sql} = _word AND (~_bits & ({bitmask_sql})) = 0")
    return tuple(
        rows.join(broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )


def materialize_lookup(keyed: DataFrame, label: str) -> DataFrame:
    """Materialize ``keyed`` for reuse across lookups, unless it is small enough to recompute."""
    return keyed if _is_tiny(keyed) else materialize(keyed, label)


def prefilter_lookup(keyed: DataFrame, required_keys: DataFrame) -> DataFrame:
    """Filter a large lookup table to the single-column ``required_keys``, if they fit a broadcast.

    A small batch of rows can then be joined to it without shuffling the large table.
    """
    distinct_keys = required_keys.distinct()
    if can_broadcast(keyed) or not can_broadcast(distinct_keys):
        return keyed
    return keyed.join(broadcast(distinct_keys), distinct_keys.columns, "left_semi")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The optimizer's size estimate is free but ignores filters and compression, so ``df`` is
    measured unless the estimate is tiny. Always false if the session has broadcasts disabled.
    """
    max_bytes = get_broadcast_threshold(df.sparkSession) * TYPICAL_COMPRESSION_RATIO
    if max_bytes <= 0:
        return False
    if _is_tiny(df):
        return True
    row_size_sql = " + ".join(
        _value_size_sql(quoted(name), dtype) for name, dtype in df.dtypes
    )
    return (
        df.selectExpr(f"coalesce(sum(8 + {row_size_sql}), 0)").first()[0] <= max_bytes
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Return the salt bucket count for each key, including null, that is too frequent for one task."""
    n_buckets_sql = f"int(least(ceil(count / {SAMPLE_FRACTION * ROWS_PER_SALT_BUCKET}), {MAX_SALT_BUCKETS})) AS slices"
    key_counts = rows.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    top_keys = (
        key_counts.orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(key, n_buckets_sql)
    )
    return dict(top_keys.filter("slices > 1").collect())


def salted_join(
    rows: DataFrame, keyed: DataFrame, key: str, row_id: str = "id", how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key and replicates its ``keyed`` row to every bucket.

    If each partition of ``keyed`` is known to fit in memory, a shuffle hash join avoids sorting
    ``rows``. Otherwise Spark uses a sort-merge join, which can spill to disk.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = estimate_size_bytes(keyed) <= n_partitions * MAX_HASHED_BYTES

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if use_hash_join else df

    keyed = keyed.withColumnRenamed(key, "_key")
    bucket_counts = {} if key == row_id else find_hot_keys(rows, key)
    if not bucket_counts:
        return rows.join(with_join_hint(keyed), expr(f"{key} = _key"), how).drop("_key")
    schema = f"_hot {dict(rows.dtypes)[key]}, _slices int"
    hot_keys = broadcast(
        create_local_table(rows.sparkSession, list(bucket_counts.items()), schema)
    )
    # The salt is deterministic per row, so a retried task sends each row to the same partition.
    salted = rows.join(hot_keys, expr(f"{key} <=> _hot"), "left").withColumn(
        "_salt", expr(f"int(pmod(xxhash64({row_id}), coalesce(_slices, 1)))")
    )
    replicated = keyed.join(hot_keys, expr("_key = _hot"), "left").withColumn(
        "_copy", expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    )
    replicated = with_join_hint(replicated.drop("_hot", "_slices"))
    return (
        salted.drop("_hot", "_slices")
        .join(replicated, expr(f"{key} = _key AND _salt = _copy"), how)
        .drop("_key", "_salt", "_copy")
    )


def salt_hot_keys(
    rows: DataFrame, keyed: DataFrame, key: str, row_id: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of an inner join, replacing ``key`` with a struct of ``value`` and ``slice``.

    Hot keys are salted by ``row_id``; other keys get a null ``slice``. The salted key is not
    skewed, so downstream aggregations can group by it without another shuffle.
    """
    rows, keyed = (df.filter(col(key).isNotNull()) for df in (rows, keyed))
    bucket_counts = find_hot_keys(rows, key)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(key).isin(list(bucket_counts))
    n_buckets = min(max(bucket_counts.values(), default=1), n_partitions)
    row_salt = when(is_hot, expr(f"int(pmod(xxhash64({row_id}), {n_buckets}))"))
    all_salts = explode_outer(when(is_hot, expr(f"sequence(0, {n_buckets - 1})")))
    salted_key = expr(f"struct({key} AS value, _slice AS slice)")
    return tuple(
        df.withColumn("_slice", salt).withColumn(key, salted_key).drop("_slice")
        for df, salt in ((rows, row_salt), (keyed, all_salts))
    )


def _is_tiny(df: DataFrame) -> bool:
    max_bytes = get_broadcast_threshold(df.sparkSession) * TYPICAL_COMPRESSION_RATIO
    return estimate_size_bytes(df) * HIGH_COMPRESSION_RATIO <= max_bytes


def _value_size_sql(column: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"8 + coalesce(octet_length({column}), 0)"
    if dtype.startswith(("array", "map", "struct")):
        return f"32 + coalesce(octet_length(to_json({column})), 0)"
    return "8"
