"""Token totals by source, language and tokenizer version, updated incrementally from changes."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from typeshift.errors import CommitError
from typeshift.llm.execution import store
from typeshift.runtime import create_local_table
from typeshift.sources.snapshots import Snapshot, open_snapshot

GROUP_KEYS = ("source", "lang", "tokenizer_version")
_SCHEMAS = {
    "deltas": "source string, lang string, tokenizer_version string, n_docs long, n_tokens long",
    "batches": "batch_id string, digest long",
}


@dataclass(frozen=True)
class TokenLedger:
    """Additive totals stored under ``root`` and maintained without rescanning the corpus.

    Each batch is aggregated to one signed delta per affected group. The deltas and the batch id
    are committed atomically through a single manifest, so a batch is applied once or not at all.
    After ``max_parts`` batches, the deltas are compacted into one table.
    """

    spark: SparkSession = field(repr=False)
    root: str
    max_parts: int = 16

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Idempotently commit a batch of ``changes``. Return False if it was already committed.

        Each change has the ``GROUP_KEYS`` columns, ``op``, ``n_tokens`` and ``previous_tokens``:

        - 'insert' adds a document with ``n_tokens``,
        - 'delete' removes a document with ``previous_tokens``,
        - 'revise' updates a document's count from ``previous_tokens`` to ``n_tokens``.

        To move a document to another group, use a delete and an insert. Changes and batches may
        arrive in any order. Null is a valid group key, null counts are treated as 0, duplicate rows
        are each counted, and an empty batch only records its id. The whole batch is rejected with
        ``CommitError`` if it has an unknown ``op`` or its id was committed with different deltas.

        Can be passed to ``foreachBatch`` to maintain streaming totals with exactly-once semantics.
        """
        deltas = store(compute_signed_deltas(changes), "deltas")
        digest = bit_xor(xxhash64(to_json(struct(*deltas.columns))))
        n_unknown, digest = deltas.agg(
            F.sum("n_unknown"), coalesce(digest, lit(0))
        ).first()
        if n_unknown:
            raise CommitError(
                f"batch {batch_id} has {n_unknown} changes with an unknown op"
            )

        ledger = self._open()
        existing_batch = (
            ledger["batches"].filter(col("batch_id") == str(batch_id)).first()
        )
        if existing_batch and existing_batch.digest != digest:
            raise CommitError(
                f"batch {batch_id} was committed before, with other changes"
            )
        if existing_batch:
            return False
        batch = create_local_table(
            self.spark, [(str(batch_id), digest)], _SCHEMAS["batches"]
        )
        new_rows = {"deltas": deltas.drop("n_unknown"), "batches": batch}
        if len(ledger.folders("deltas")) < self.max_parts:
            ledger.stage(append=new_rows).commit()
        else:
            merged = {
                name: ledger[name].unionByName(df) for name, df in new_rows.items()
            }
            compacted = {
                "deltas": _sum_deltas(merged["deltas"]),
                "batches": merged["batches"].distinct(),
            }
            ledger.stage(replace=compacted).commit()
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group, omitting groups where both are 0."""
        return _sum_deltas(self._open()["deltas"])

    def _open(self) -> Snapshot:
        schemas = {name: StructType.fromDDL(ddl) for name, ddl in _SCHEMAS.items()}
        return open_snapshot(self.spark, self.root).declare(schemas)


def compute_signed_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate ``changes`` into signed deltas per group, and count rows with an unknown ``op``."""
    op = coalesce("op", lit(""))
    adds, removes = (
        op.isin(name, "revise").cast("long") for name in ("insert", "delete")
    )
    new_tokens, old_tokens = (
        coalesce(name, lit(0)) for name in ("n_tokens", "previous_tokens")
    )
    return changes.groupBy(
        *(col(name).cast("string").alias(name) for name in GROUP_KEYS)
    ).agg(
        F.sum(adds - removes).alias("n_docs"),
        F.sum(adds * new_tokens - removes * old_tokens).cast("long").alias("n_tokens"),
        count_if(adds + removes == 0).alias("n_unknown"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return deltas.groupBy(*GROUP_KEYS).agg(*sums).filter("n_docs != 0 OR n_tokens != 0")
