"""Read repositories from Parquet files and publish them as snapshots."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from typeshift.errors import RepositoryError
from typeshift.runtime import map_concurrently
from typeshift.schema import Repository, get_spark_session
from typeshift.sources.layout import STANDARD_LAYOUT, Layout, unquote_name
from typeshift.sources.snapshots import Snapshot, open_snapshot


def read_repository(
    spark: SparkSession,
    location: str,
    names: Iterable[str],
    layout: Layout = STANDARD_LAYOUT,
) -> Repository:
    """Read the named tables, raising ``RepositoryError`` if a table or required column is missing.

    ``location`` is either an export, with one ``<table>.parquet`` file or directory per table, or a
    snapshot directory published by an earlier job, in which case the latest version is read.
    """
    snapshot = open_snapshot(spark, location)

    def load_table(name: str) -> DataFrame:
        if name in snapshot:
            return STANDARD_LAYOUT.adopt(name, snapshot[name])
        path = f"{location}/{unquote_name(layout.stored_table(name))}.parquet"
        try:
            stored_df = spark.read.parquet(path)
        except AnalysisException as error:
            raise RepositoryError(f"there is no table {name} at {path}") from error
        return layout.adopt(name, stored_df)

    return map_concurrently(spark, load_table, names)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a single table from the repository at ``location``."""
    return read_repository(spark, location, [name])[name]


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the repository at ``location``, in the requested order."""
    return list(read_repository(spark, location, names).values())


def write_repository(repo: Repository, target: str) -> Snapshot:
    """Atomically publish all tables of ``repo`` as the next version under ``target``."""
    spark = get_spark_session(repo)
    return open_snapshot(spark, target).stage(repo).commit()


def write_table(df: DataFrame, name: str, target: str) -> DataFrame:
    """Publish a single table under ``target`` and read it back."""
    return write_repository({name: df}, target)[name]
