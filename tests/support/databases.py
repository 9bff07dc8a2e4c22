"""Helpers for small test databases in the embedded Derby engine bundled with Spark."""

import uuid

_COLUMN_TYPES = {"string": "VARCHAR(20)", "bigint": "BIGINT", "binary": "BLOB"}


def execute(spark, database, *statements):
    with database.connect(spark) as connection:
        for statement in statements:
            connection.execute(statement)
        connection.commit()


def count_tables(spark, database) -> int:
    with database.connect(spark) as connection:
        return int(
            connection.value("SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'")
        )
