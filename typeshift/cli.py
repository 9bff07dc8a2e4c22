"""The command line, for ``python -m typeshift`` or ``spark-submit``."""

import argparse
import getpass
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from typeshift.audit.conflicts import publish_conflicts
from typeshift.audit.preflight import run_preflight
from typeshift.errors import TypeshiftError
from typeshift.migrations.collation import under_collation
from typeshift.migrations.database_preview import preview_in_database
from typeshift.migrations.in_database import migrate_in_database
from typeshift.migrations.point_in_time import migrate_as_of
from typeshift.migrations.preview import PREVIEW_TABLES, preview_migration
from typeshift.migrations.resume import run_resumable
from typeshift.migrations.run import run_migration
from typeshift.migrations.strict import run_strict
from typeshift.migrations.tolerance import run_within_tolerance
from typeshift.migrations.undo import recorded_system, undo_in_database
from typeshift.plans.actions import SYSTEM_TABLES, Mapping
from typeshift.repair.payloads import DEFAULT_CHARSET, salvage_repository
from typeshift.repair.spellings import REPLACEMENTS, repair_spellings
from typeshift.runtime import drop_scratch_tables, materialize
from typeshift.schema import DOCUMENT_TABLES, ENTITIES, TASK_TABLES, Repository
from typeshift.sources import files
from typeshift.sources.backup import back_up, restore, verify_backup
from typeshift.sources.database import Database, read_databases
from typeshift.sources.installation import Installation
from typeshift.sources.mappings import load_mapping
from typeshift.sources.repository import read_repository
from typeshift.sources.snapshots import open_snapshot


class Commands:
    """What each command does, given its parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark, self._args = spark, args
        described = args.installation and files.read_text(spark, args.installation)
        self._installation = Installation.from_json(described or "{}")

    def validate(self) -> None:
        """Check a mapping file without reading any table."""
        mapping = load_mapping(
            self._spark, self._args.mapping, self._installation.aliases
        )
        print(f"valid {mapping.system} mapping with {len(mapping.steps)} steps")

    def preview(self) -> None:
        """Count the rows that each action matches, and change nothing."""
        mapping = self._mapping()
        if self._args.source is None:
            databases = self._databases(mapping.system)
            push_down = not self._args.count_in_spark
            counts = preview_in_database(self._spark, databases, mapping, push_down)
        else:
            repo = self._repository(mapping.system, PREVIEW_TABLES[mapping.system])
            counts = preview_migration(repo, mapping, chained=True)
        _show_steps(counts, mapping)

    def check(self) -> None:
        """Find what the mapping would fail on, miss or break, and write the findings as tables."""
        mapping = self._mapping()
        repo = self._repository(mapping.system, SYSTEM_TABLES[mapping.system])
        run_preflight(repo, mapping, self._args.target).show(truncate=False)

    def run(self) -> None:
        """Migrate files into a new snapshot or, without --source, the databases in place."""
        args, mapping = self._args, self._mapping()
        tables = SYSTEM_TABLES[mapping.system]
        if args.source is None:
            databases = self._databases(mapping.system)
            result = migrate_in_database(
                self._spark, databases, mapping, args.target, args.strict
            )
        elif args.strict:
            run = run_strict(
                self._repository(mapping.system, tables), mapping, args.target
            )
            run.raise_if_stopped()
            result = run.snapshot
        elif args.resumable is not None:
            repo = self._repository(mapping.system, tables)
            stores = {args.target: tables}
            commits = args.resumable or None
            result = run_resumable(repo, mapping, stores, commit_after=commits)[
                args.target
            ]
        elif args.max_failed_share is not None:
            repo = self._repository(mapping.system, tables)
            result = run_within_tolerance(
                repo, mapping, args.target, args.max_failed_share
            )
        elif args.as_of:
            repo = self._repository(mapping.system, [*tables, "entity_changes"])
            log = repo.pop("entity_changes")
            times = zip(("exported_at", "cutover_at"), args.as_of)
            result = migrate_as_of(repo, log, mapping, args.target, **dict(times))
        else:
            result = run_migration(
                self._repository(mapping.system, tables), mapping, args.target
            )
        _show_steps(result["migration_report"], mapping)

    def undo(self) -> None:
        """Take back a migration in the databases, but keep later writes."""
        system = recorded_system(open_snapshot(self._spark, self._args.record))
        undone = undo_in_database(
            self._spark, self._databases(system), self._args.record
        )
        print(
            f"undone, but for the {undone['undo_conflicts'].count()} units in undo_conflicts"
        )

    def conflicts(self) -> None:
        """Find the entities written since an export, and which writes its migration destroys."""
        args = self._args
        layout = self._installation.layout
        exported = read_repository(self._spark, args.export, [ENTITIES], layout)[
            ENTITIES
        ]
        live = self._repository("entity", [ENTITIES])[ENTITIES]
        if args.source is None:
            # The database may still be written to, so all passes must read the same copy.
            live = materialize(live, ENTITIES)
        found = publish_conflicts(
            exported, live, self._mapping({ENTITIES: exported}), args.target
        )
        found.groupBy("live_op", "migration_op", "conflict").count().show(30)

    def salvage(self) -> None:
        """Publish the document tables with their unreadable payloads repaired where possible."""
        repo = self._repository("document", DOCUMENT_TABLES)
        published = salvage_repository(repo, self._args.target, self._args.charset)
        published["salvaged_payloads"].groupBy("table_name", "status").count().show()

    def respell(self) -> None:
        """Publish a repository with every type in its commonest alike spelling."""
        args = self._args
        repo = self._repository(args.system, SYSTEM_TABLES[args.system])
        declared = self._spark.read.parquet(args.plugin_types)
        published = repair_spellings(repo, declared, args.target, args.collation)
        published[REPLACEMENTS].orderBy("n_uses", ascending=False).show(truncate=False)

    def backup(self) -> None:
        """Copy a repository, from files or its databases, to a folder, and verify the copy."""
        system = self._args.system
        back_up(self._repository(system, SYSTEM_TABLES[system]), self._args.target)
        backup = verify_backup(self._spark, self._args.target)
        print(f"backed up as version {backup.version} of {backup.root}")

    def restore(self) -> None:
        """Verify a backup and publish its tables in another folder."""
        restored = restore(self._spark, self._args.backup, self._args.target)
        print(f"restored as version {restored.version} of {restored.root}")

    def _mapping(self, repo: Repository | None = None) -> Mapping:
        mapping = load_mapping(
            self._spark, self._args.mapping, self._installation.aliases
        )
        if self._args.collation is None:
            return mapping
        repo = repo or self._repository(mapping.system, SYSTEM_TABLES[mapping.system])
        return under_collation(mapping, repo, self._args.collation)

    def _databases(self, system: str) -> dict[Database, tuple[str, ...]]:
        ask = getpass.getpass if self._args.ask_password else None
        return self._installation.databases(system, ask)

    def _repository(self, system: str, tables: Sequence[str]) -> Repository:
        if self._args.source is None:
            return read_databases(self._spark, self._databases(system))
        return read_repository(
            self._spark, self._args.source, tables, self._installation.layout
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="typeshift", description="Migrate typed records."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        method: Callable, reads_repository: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(command=method)
        sub.add_argument(
            "--installation", help="JSON file with databases and stored names"
        )
        if reads_repository:
            sub.add_argument(
                "--source", help="an export or snapshot; default: the databases"
            )
            sub.add_argument(
                "--ask-password", action="store_true", help="prompt for passwords"
            )
        return sub

    def mapping_command(method: Callable) -> argparse.ArgumentParser:
        sub = command(method)
        sub.add_argument("mapping")
        sub.add_argument(
            "--collation", help="match names under it, such as UTF8_LCASE_RTRIM"
        )
        return sub

    command(Commands.validate, reads_repository=False).add_argument("mapping")
    mapping_command(Commands.preview).add_argument(
        "--count-in-spark",
        action="store_true",
        help="spare the database all joins and grouping",
    )

    check = mapping_command(Commands.check)
    check.add_argument("--target", required=True, help="folder for the findings")

    run = mapping_command(Commands.run)
    run.add_argument(
        "--target", required=True, help="folder for the snapshot and audit tables"
    )
    mode = run.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="stop at the first failing action"
    )
    mode.add_argument(
        "--resumable",
        nargs="*",
        type=int,
        metavar="STEP",
        help="commit after each step, or after the given ones; repeat the command to continue",
    )
    mode.add_argument(
        "--max-failed-share",
        type=float,
        help="publish nothing if more of the opened payloads fail",
    )
    mode.add_argument(
        "--as-of",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("EXPORTED", "CUTOVER"),
        help="migrate the entities of the second time, from an export of the first and its log",
    )

    undo = command(Commands.undo, reads_repository=False)
    undo.add_argument("record", help="the --target of the run to take back")
    undo.add_argument(
        "--ask-password", action="store_true", help="prompt for passwords"
    )

    conflicts = mapping_command(Commands.conflicts)
    conflicts.add_argument(
        "--export", required=True, help="the earlier copy that is migrated"
    )
    conflicts.add_argument("--target", required=True, help="folder for the findings")

    salvage = command(Commands.salvage)
    salvage.add_argument(
        "--charset", default=DEFAULT_CHARSET, help="for bytes that are not UTF-8"
    )
    salvage.add_argument("--target", required=True)

    respell = command(Commands.respell)
    respell.add_argument("system", choices=SYSTEM_TABLES)
    respell.add_argument(
        "--plugin-types", required=True, help="Parquet table of declared types"
    )
    respell.add_argument("--collation", help="default: ignore case and trailing spaces")
    respell.add_argument("--target", required=True)

    backup = command(Commands.backup)
    backup.add_argument("system", choices=SYSTEM_TABLES)
    backup.add_argument("--target", required=True)

    restoring = command(Commands.restore, reads_repository=False)
    restoring.add_argument("backup")
    restoring.add_argument("--target", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it was refused or stopped."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is Commands.run and args.source is None:
        for mode in ("--resumable", "--max-failed-share", "--as-of"):
            if vars(args)[mode[2:].replace("-", "_")] is not None:
                parser.error(
                    f"{mode} needs --source: a database is migrated in one transaction"
                )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName("typeshift").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        args.command(Commands(spark, args))
    except TypeshiftError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        drop_scratch_tables(spark)
    return 0


def _show_steps(lines: DataFrame, mapping: Mapping) -> None:
    lines.orderBy(*lines.columns[:2]).show(
        len(mapping.steps) * len(TASK_TABLES), truncate=False
    )
