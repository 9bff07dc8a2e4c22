"""Load mappings from files or from the ``mappings`` table, which stores one file per row."""

from contextlib import suppress
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from typeshift.errors import MappingError
from typeshift.plans.actions import Mapping
from typeshift.plans.mapping_file import parse_mapping
from typeshift.runtime import map_concurrently
from typeshift.schema import SCHEMAS
from typeshift.sources import files


def load_mapping(
    spark: SparkSession, path: str, aliases: dict[str, str] | None = None
) -> Mapping:
    """Read and validate the mapping file at ``path``."""
    if not files.exists(spark, path):
        raise MappingError(f"there is no mapping file at {path}")
    try:
        return parse_mapping(files.read_text(spark, path), aliases)
    except UnicodeDecodeError:
        raise MappingError(f"{path} is not UTF-8 text") from None


def read_stored_mapping(spark: SparkSession, location: str, name: str) -> Mapping:
    """Read and validate the mapping called ``name`` in the export at ``location``."""
    return read_stored_mappings(spark, location, name)[0]


def read_stored_mappings(
    spark: SparkSession, location: str, *names: str
) -> list[Mapping]:
    """Read and validate multiple stored mappings, in the requested order."""
    texts = dict(
        _read_mappings_table(spark, location).filter(col("name").isin(*names)).collect()
    )
    if missing := [name for name in names if name not in texts]:
        raise MappingError(f"there is no mapping named {', '.join(missing)}")
    return [parse_mapping(texts[name]) for name in names]


def read_stored_mapping_texts(spark: SparkSession, location: str) -> dict[str, str]:
    """Return the text of every mapping, keyed by name.

    Mappings are handwritten, so they are few and small enough to collect to the driver.
    """
    return dict(sorted(_read_mappings_table(spark, location).collect()))


def read_valid_mappings(spark: SparkSession, location: str) -> list[Mapping]:
    """Return the stored mappings that pass validation, sorted by name."""
    mappings = []
    for text in read_stored_mapping_texts(spark, location).values():
        with suppress(MappingError):
            mappings.append(parse_mapping(text))
    return mappings


def export_mappings(
    spark: SparkSession, location: str, output_dir: str
) -> dict[str, str]:
    """Write each stored mapping to a file in ``output_dir``, and return the paths by name."""
    texts = read_stored_mapping_texts(spark, location)
    paths = {
        name: f"{output_dir}/mapping-{quote(name, safe='')}.json" for name in texts
    }
    map_concurrently(
        spark, lambda name: files.write_new_text(spark, paths[name], texts[name]), texts
    )
    return paths


def _read_mappings_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["mappings"]).parquet(
        f"{location}/mappings.parquet"
    )
