"""Map canonical table and column names to the names stored in a particular installation."""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from typeshift.errors import RepositoryError
from typeshift.schema import SCHEMAS

QUOTED_NAME = re.compile(r'"(?:[^"]|"")+"')


@dataclass(frozen=True)
class Layout:
    """Overrides for stored table and column names that differ from the canonical ones.

    ``tables`` maps canonical table names to stored names. ``columns`` does the same for each table's
    columns, e.g. ``{"entities": {"type": "item_type"}}``. Column matching is case-insensitive.
    As in SQL, a double-quoted table or column name is matched exactly.
    """

    tables: dict[str, str] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)

    def stored_table(self, table_name: str) -> str:
        return self.tables.get(table_name, table_name)

    def required_schema(self, table_name: str) -> StructType:
        """Return the schema of the table's required columns, using their stored names."""
        schema = StructType()
        overrides = self.columns.get(table_name, {})
        for column in StructType.fromDDL(SCHEMAS[table_name]):
            schema.add(
                unquote_name(overrides.get(column.name, column.name)), column.dataType
            )
        return schema

    def our_names(self, table_name: str, stored_columns: list[str]) -> list[str]:
        """Return the canonical name of each stored column.

        Unknown columns keep their names. Raises ``RepositoryError`` if a required column is missing.
        """
        overrides = self.columns.get(table_name, {})
        required = StructType.fromDDL(SCHEMAS[table_name]).names
        stored_to_canonical = {overrides.get(name, name): name for name in required}
        exact_lookup = {
            unquote_name(stored_name): name
            for stored_name, name in stored_to_canonical.items()
        }
        lowercase_lookup = {
            stored_name.lower(): name
            for stored_name, name in stored_to_canonical.items()
        }
        canonical_names = [
            exact_lookup.get(c) or lowercase_lookup.get(c.lower(), c)
            for c in stored_columns
        ]
        if missing := [
            overrides.get(name, name)
            for name in required
            if name not in canonical_names
        ]:
            raise RepositoryError(
                f"{self.stored_table(table_name)} lacks {', '.join(missing)}"
            )
        return canonical_names

    def adopt(self, table_name: str, stored_df: DataFrame) -> DataFrame:
        """Rename and cast columns to match the canonical schema. Unknown columns pass through."""
        canonical_names = self.our_names(table_name, stored_df.columns)
        df = (
            stored_df
            if canonical_names == stored_df.columns
            else stored_df.toDF(*canonical_names)
        )
        actual_types = dict(df.dtypes)
        casts = {
            column.name: col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(SCHEMAS[table_name])
            if actual_types[column.name] != column.dataType.simpleString()
        }
        return df.withColumns(casts) if casts else df


def unquote_name(name: str) -> str:
    """Remove SQL double quoting from each part of a stored name."""
    return QUOTED_NAME.sub(lambda match: match[0][1:-1].replace('""', '"'), name)


STANDARD_LAYOUT = Layout()
