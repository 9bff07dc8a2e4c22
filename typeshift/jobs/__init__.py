"""Prebuilt jobs for one plugin upgrade, which also serve as usage examples for the library.

Each job takes a SparkSession and an export directory, and returns a DataFrame. Jobs that publish
tables also take an ``output_dir``, which defaults to a new subdirectory of the shared directory.
Where a job can be expressed in SQL, ``sql/<job>.sql`` contains the equivalent DuckDB query.
"""

from importlib.resources import files


def equivalent_sql(job_name: str) -> str:
    """Return the job's equivalent DuckDB query, which reads views named after the tables."""
    return (
        files(__name__).joinpath("sql", f"{job_name}.sql").read_text(encoding="utf-8")
    )
