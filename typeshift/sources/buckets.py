"""Read and write Parquet directories bucketed by a key, so that joins on it avoid a shuffle.

Spark only supports bucketing through its catalog, so each directory is registered as an external
table just long enough to plan the read or run the write. Registering and dropping the table does
not affect the data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from typeshift.runtime import resolve_hadoop_path


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write ``df`` bucketed by ``key``, with one file per non-empty bucket in each partition."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            table_name, format="parquet", path=_to_absolute_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed``."""
    location = _to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"typeshift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
