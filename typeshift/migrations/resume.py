"""Resumable migrations that can be interrupted at any point.

Copies, property additions and field edits are not idempotent. Each store therefore commits its
last step number in the same manifest as its tables, and a restart resumes from that checkpoint.
"""

from collections.abc import Callable, Collection, Sequence

from typeshift.errors import ResumeError
from typeshift.migrations.run import apply_migration
from typeshift.plans.actions import Mapping
from typeshift.runtime import MAX_TASK_BYTES, estimate_size_bytes
from typeshift.schema import ARCHIVE_RELEASES, RELEASES, Repository, get_spark_session
from typeshift.sources.snapshots import Snapshot, open_snapshot

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def run_resumable(
    repo: Repository,
    mapping: Mapping,
    stores: dict[str, Sequence[str]],
    *,
    commit_after: Collection[int] | None = None,
    before_commit: Callable[[str, int], None] | None = None,
    bucket_bytes: int = MAX_TASK_BYTES,
) -> dict[str, Snapshot]:
    """Run or resume ``mapping`` and return the final snapshot of each store.

    ``stores`` maps each target folder to its tables. Stores commit separately, in the given order.
    If a run is interrupted between stores, the lagging store catches up first. Rerunning a
    completed migration is a no-op, and resuming with a different mapping raises ``ResumeError``.

    By default every step is committed. ``commit_after`` selects fewer checkpoints, which reduces
    passes over the data but loses more work on interruption. ``before_commit(target, step)`` is
    called after a step's output is written but before it is committed; raising aborts the run.

    Release tables larger than ``bucket_bytes`` are stored in buckets of about that size, so that
    only the first commit shuffles them.
    """
    spark = get_spark_session(repo)
    snapshots = {target: open_snapshot(spark, target) for target in stores}
    for snapshot in snapshots.values():
        if snapshot.version and snapshot.state.get("mapping") != mapping.fingerprint:
            raise ResumeError(f"{snapshot.root} was not written by this mapping")

    step_numbers = [step.number for step in mapping.steps]
    checkpoints = [
        n for n in step_numbers[:-1] if commit_after is None or n in commit_after
    ]
    for last_step in [*checkpoints, max(step_numbers, default=0)]:
        for target, names in stores.items():
            if snapshots[target].state.get("step", -1) >= last_step:
                continue
            source = {name: repo[name] for name in names}
            snapshot = snapshots[target]
            if checkpoints and not snapshot.version:
                snapshot = snapshot.bucketed(_bucket_counts(source, bucket_bytes))
            staged = _stage_steps(snapshot, source, mapping, last_step)
            if before_commit:
                before_commit(target, last_step)
            snapshots[target] = staged.commit(
                mapping=mapping.fingerprint, step=last_step
            )
    return snapshots


def _bucket_counts(source: Repository, bucket_bytes: int) -> dict[str, int]:
    """Compute bucket counts for large release tables. Only file-backed tables have a known size."""
    names = [t.name for t in (RELEASES, ARCHIVE_RELEASES) if t.name in source]
    sizes = {
        name: estimate_size_bytes(source[name])
        for name in names
        if source[name].inputFiles()
    }
    counts = {name: -(-size // bucket_bytes) for name, size in sizes.items()}
    return {
        name: min(count, MAX_BUCKETS) for name, count in counts.items() if count > 1
    }


def _stage_steps(
    snapshot: Snapshot, source: Repository, mapping: Mapping, last_step: int
) -> Snapshot:
    """Stage the output of uncommitted steps through ``last_step``, reusing unchanged tables."""
    pending = mapping.between(snapshot.state.get("step", 0) + 1, last_step)
    incremental = snapshot.version > 0
    current_repo = snapshot.read(*source) if incremental else source
    return apply_migration(current_repo, pending).stage(snapshot, incremental)
