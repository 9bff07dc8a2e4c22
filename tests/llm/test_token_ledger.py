"""Tests that incremental token totals match a full recomputation, even when batches are replayed."""

import random
from collections import Counter

import pytest

from tests.support.tables import assert_rows_equal
from typeshift import open_snapshot
from typeshift.errors import CommitError
from typeshift.llm.token_ledger import TokenLedger
from typeshift.runtime import create_local_table
from typeshift.sources import files

SCHEMA = """
    op string, source string, lang string, tokenizer_version string, n_tokens long,
    previous_tokens long
"""
INSERT = ("insert", "web", "en", "v1", 5, None)


def changes(spark, rows):
    return create_local_table(spark, rows, SCHEMA).selectExpr(
        "*", "'extra' AS n_docs", "1 AS batch_id"
    )


def test_totals_reflect_inserts_deletes_and_revisions(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path, max_parts=2)
    rng = random.Random(0)
    active_docs = {}
    assert ledger.totals().isEmpty()
    batches = []
    for batch_id in range(4):
        rows = []
        for doc_id in rng.sample(range(60), 30):
            group = (
                ("web", "web", None)[doc_id % 3],
                ("en", None)[doc_id % 2],
                f"v{doc_id % 5}",
            )
            op = (
                rng.choice(["delete", "revise"])
                if (group, doc_id) in active_docs
                else "insert"
            )
            n_tokens = rng.choice([None, 0, 7, 2**40])
            rows.append((op, *group, n_tokens, active_docs.pop((group, doc_id), None)))
            if op != "delete":
                active_docs[group, doc_id] = n_tokens
        batches.append(rows)
        assert ledger.commit(changes(spark, rows), batch_id)
    assert not ledger.commit(changes(spark, batches[0][::-1]), 0)
    assert not ledger.commit(changes(spark, batches[3]), 3)

    n_docs, n_tokens = Counter(group for group, _ in active_docs), Counter()
    for (group, _), count in active_docs.items():
        n_tokens[group] += count or 0
    assert_rows_equal(
        ledger.totals(), [(*group, n_docs[group], n_tokens[group]) for group in n_docs]
    )
    assert len(open_snapshot(spark, tmp_path).folders("deltas")) <= 2


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError

    ledger = TokenLedger(spark, tmp_path)
    batch_df = changes(spark, [INSERT, INSERT])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_new_text", fail_write)
        ledger.commit(batch_df, "monday")
    assert ledger.totals().isEmpty()
    assert ledger.commit(batch_df, "monday")
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 2, 10)])


def test_rejects_unknown_operations_and_conflicting_batch_ids(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path)
    assert ledger.commit(changes(spark, []), 1)
    with pytest.raises(CommitError, match="other changes"):
        ledger.commit(changes(spark, [INSERT]), 1)
    with pytest.raises(CommitError, match="2 changes with an unknown op"):
        ledger.commit(
            changes(spark, [INSERT, (None, *INSERT[1:]), ("merge", *INSERT[1:])]), 2
        )
    assert ledger.totals().isEmpty()


def test_streaming_foreach_batch_updates_totals(spark, tmp_path):
    create_local_table(spark, [INSERT], SCHEMA).write.parquet(f"{tmp_path}/changes")
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    writer = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/changes").writeStream
    writer = writer.foreachBatch(ledger.commit).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 5)])
