"""Exceptions raised by the library."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row

# JVM failures surface in Python as one of these two exception types.
JVM_ERRORS = (PySparkException, Py4JJavaError)


class TypeshiftError(Exception):
    """Base class that lets callers distinguish expected errors from crashes."""


class MappingError(TypeshiftError, ValueError):
    """A mapping, action or edit is missing or invalid."""


class RepositoryError(TypeshiftError):
    """A required table, column or directory is missing or invalid."""


class CommitError(TypeshiftError):
    """A result could not be committed; the target is unchanged."""


class UnfinishedCommitError(TypeshiftError):
    """A database did not confirm its commit. Rerun the migration to check and complete it."""


class ResumeError(TypeshiftError):
    """The progress recorded in the target prevents this migration from starting."""


class BackupError(TypeshiftError):
    """A backup or a restored copy does not match its manifest."""


class FailureThresholdError(TypeshiftError):
    """A migration exceeded the payload failure threshold and was not published."""


class StrictRunError(TypeshiftError):
    """A strict migration stopped because an action failed on a row."""

    def __init__(self, failure: Row, consequence: str):
        row_id = f"{failure.table_name}:{failure.row_key}"
        super().__init__(
            f"step {failure.step} fails on {row_id} ({failure.reason}); {consequence}"
        )
        self.failure = failure
