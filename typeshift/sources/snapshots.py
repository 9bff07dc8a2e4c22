"""Atomic commits across multiple Parquet tables.

Tables are written to new directories, and a versioned manifest that lists them is written last.
Readers use the latest manifest, so they never see partial output from a failed job.
Nothing is overwritten or deleted, and earlier versions remain readable.
"""

import dataclasses
import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from typeshift.errors import RepositoryError
from typeshift.runtime import map_concurrently, create_local_table, quoted
from typeshift.schema import MARKER_COLUMNS, Repository, key_of
from typeshift.sources import files
from typeshift.sources.buckets import read_bucketed, write_bucketed

_MANIFEST_DIR = "_versions"
_MANIFEST_NAME_PATTERN = re.compile(r"([0-9]+)\.json")


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables under ``root``; version 0 is the initial empty snapshot.

    ``tables`` holds the schema and directories of each table. ``state`` is metadata committed with
    them, such as the last completed migration step. ``staged_in`` is the staging directory of an
    uncommitted version. ``buckets`` maps each bucketed table to its bucket count.
    """

    spark: SparkSession = field(repr=False)
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict, repr=False)
    state: dict = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)
    staged_in: str | None = None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_marks(name).drop(*MARKER_COLUMNS)

    def with_marks(self, name: str) -> DataFrame:
        """Read a table, including any marker columns added by a document migration or repair."""
        if name not in self:
            raise RepositoryError(
                f"version {self.version} of {self.root} has no table {name}"
            )
        entry = self.tables[name]
        paths = self.folders(name)
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return create_local_table(self.spark, [], schema)
        if n_buckets := entry.get("buckets"):
            return read_bucketed(self.spark, paths[0], schema, key_of(name), n_buckets)
        df = self.spark.read.schema(schema).parquet(*paths)
        if "partitions" in entry:
            return df.filter(entry["partitions"]).select(*map(quoted, schema.names))
        return df

    def read(self, *names: str) -> Repository:
        """Read the named tables, or all tables if no names are given."""
        return {name: self[name] for name in names or self.tables}

    def folders(self, name: str) -> list[str]:
        """Return a table's plain Parquet directories, which external tools can read."""
        return [f"{self.root}/{part}" for part in self.tables[name]["parts"]]

    def stage(
        self,
        replace: Repository | None = None,
        append: Repository | None = None,
        watch: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    ) -> Self:
        """Write tables for the next version, which is not visible to readers until committed.

        Tables that are neither replaced nor appended to carry over without being copied. ``watch``
        is a hook for observing each table's rows as they are written, after any shuffle.
        """
        append = append or {}
        dataframes = (replace or {}) | append
        staged = self._next_version()

        def write_table(name: str) -> dict:
            part = f"{staged.staged_in}/{name}.parquet"
            entry = {"schema": dataframes[name].schema.jsonValue(), "parts": [part]}
            if name in self.buckets and name not in append:
                df = dataframes[name]
                bucket_key = key_of(name)
                n_buckets = self.buckets[name]
                # Later versions derive from the previous one, so they are already partitioned.
                if "buckets" not in self.tables.get(name, {}):
                    df = df.repartition(n_buckets, bucket_key)
                write_bucketed(
                    watch(name, df), f"{self.root}/{part}", bucket_key, n_buckets
                )
                return entry | {"buckets": n_buckets}
            watch(name, dataframes[name]).write.parquet(f"{self.root}/{part}")
            if name in append and name in self:
                entry["parts"] = [*self.tables[name]["parts"], part]
            return entry

        return staged._with_tables(
            map_concurrently(self.spark, write_table, dataframes)
        )

    def bucketed(self, buckets: dict[str, int]) -> Self:
        """Bucket future writes of these tables by unique key, using the given bucket counts.

        This costs one shuffle. Later migrations can then read and write the table without one.
        """
        return dataclasses.replace(self, buckets=buckets | self.buckets)

    def including(
        self, name: str, schema: StructType, directory: str, partition_filter: str
    ) -> Self:
        """Stage a partitioned ``directory`` under the root as a table. The caller writes its data.

        Readers see only the partitions that match ``partition_filter``.
        """
        entry = {
            "schema": schema.jsonValue(),
            "parts": [directory],
            "partitions": partition_filter,
        }
        return self._next_version()._with_tables({name: entry})

    def emptied(self) -> Self:
        """Stage a version that inherits no tables."""
        return dataclasses.replace(self._next_version(), tables={})

    def declare(self, schemas: dict[str, StructType]) -> Self:
        """Stage an empty table for each new name in ``schemas``, ready for later appends."""
        empty_tables = {
            name: {"schema": s.jsonValue(), "parts": []} for name, s in schemas.items()
        }
        return dataclasses.replace(self.stage(), tables=empty_tables | self.tables)

    def commit(self, **state: object) -> Self:
        """Publish a staged version. Fails if another job has published that version number."""
        manifest = json.dumps(
            {"tables": self.tables, "state": state, "buckets": self.buckets}
        )
        files.write_new_text(
            self.spark, _manifest_path(self.root, self.version), manifest
        )
        return dataclasses.replace(self, state=state, staged_in=None)

    def _next_version(self) -> Self:
        if self.staged_in:
            return self
        staging_dir = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        return dataclasses.replace(
            self, version=self.version + 1, staged_in=staging_dir
        )

    def _with_tables(self, entries: dict[str, dict]) -> Self:
        return dataclasses.replace(self, tables=self.tables | entries)


def open_snapshot(
    spark: SparkSession, root: str, version: int | None = None
) -> Snapshot:
    """Open a committed version under ``root``, defaulting to the latest."""
    root = str(root).rstrip("/")
    filenames = files.list_names(spark, f"{root}/{_MANIFEST_DIR}")
    versions = [
        int(match[1])
        for match in map(_MANIFEST_NAME_PATTERN.fullmatch, filenames)
        if match
    ]
    if version is None:
        version = max(versions, default=0)
    elif version not in versions:
        raise RepositoryError(f"{root} has no version {version}")
    if version == 0:
        return Snapshot(spark, root)
    manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
    return Snapshot(spark, root, version, **manifest)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/{_MANIFEST_DIR}/{version:08d}.json"
