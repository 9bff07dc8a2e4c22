"""Jobs that infer suggestions for the next mapping from the stored data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from typeshift.runtime import new_scratch_path
from typeshift.schema import ENTITY_TABLES
from typeshift.sources import files
from typeshift.sources.mappings import read_valid_mappings
from typeshift.sources.repository import read_tables, write_table
from typeshift.suggest.field_edits import suggest_edits
from typeshift.suggest.missing_types import compute_holdout_accuracy, predict_types
from typeshift.suggest.successors import suggest_successors

log = logging.getLogger(__name__)


def suggest_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three declared successors for each entity type that no plugin declares."""
    return suggest_successors(
        *read_tables(spark, data_dir, *ENTITY_TABLES, "plugin_types")
    )


def infer_missing_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every entity's type and write the accuracy on a 20% holdout set."""
    entities, properties = read_tables(spark, data_dir, *ENTITY_TABLES)
    predictions = predict_types(entities, properties, held_out=expr("id % 5 = 0"))
    output_path = output_dir or new_scratch_path(spark, "type-model")
    accuracy = write_table(
        compute_holdout_accuracy(predictions), "accuracy", output_path
    )
    log.info("accuracy on %d held-out entities: %s", *accuracy.first())
    return predictions


def suggest_field_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest field renames, conversions, defaults and deletes for each retired task type.

    Also learns from the pilot teams' tasks if the export has a ``migrated_tasks`` table.
    """
    tables = read_tables(
        spark, data_dir, "releases", "archive_releases", "plugin_types"
    )
    path = f"{data_dir}/migrated_tasks.parquet"
    pilot_tasks = spark.read.parquet(path) if files.exists(spark, path) else None
    return suggest_edits(
        *tables, earlier=read_valid_mappings(spark, data_dir), pilots=pilot_tasks
    )
