"""Helpers for reading, writing and comparing small test tables."""

from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from typeshift.runtime import create_local_table
from typeshift.schema import SCHEMAS


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted trailing columns with nulls."""
    return create_local_table(spark, _pad_rows(table, rows), SCHEMAS[table])


def write_rows(
    path: Path, table: str, rows: Iterable[tuple], **extra_columns: str
) -> None:
    """Write rows to a Parquet file, appending ``extra_columns`` as constant string columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row)) for row in _pad_rows(table, rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, schema)
    for name, value in extra_columns.items():
        arrow_table = arrow_table.append_column(
            name, pa.array([value] * len(records), pa.string())
        )
    pq.write_table(arrow_table, path)


def write_export(folder: Path, tables: dict[str, list[tuple]], n_files: int = 1) -> str:
    for table, rows in tables.items():
        for part in range(n_files):
            path = folder / f"{table}.parquet" / f"part-{part}.parquet"
            write_rows(path, table, rows[part::n_files])
    return str(folder)


@cache
def read_export(folder: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an export and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert actual_counts == expected_counts, (
        f"{len(unexpected)} surplus rows such as {unexpected[:3]}, "
        f"{len(missing)} lacking such as {missing[:3]}"
    )


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(c, 12) if isinstance(c, float) else c for c in row) for row in rows
    )


def _pad_rows(table: str, rows: Iterable[tuple]) -> list[tuple]:
    n_columns = len(StructType.fromDDL(SCHEMAS[table]))
    return [(*row, *[None] * (n_columns - len(row))) for row in rows]
