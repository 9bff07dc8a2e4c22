"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from typeshift.llm.jobs import equivalent_sql
from typeshift.runtime import create_local_table

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
    row key id piece node size weight spans data score kept rejected leads length offset count root
    component_id n_words ids words license group tree hash leaf rank proof item n normaliser query
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÀÉ no\xa0break space \x1f \x85 İ ΣΑΣ é \U0001f600 \x00 nul\x00",
    "it's  they'll\n\n 12345 <|endoftext|> ~ tail  ",
    "line\nline\n \n \nline\r\n#*$%&|<>",
    "x" * 3_000,
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.choice((1, 1, 2, 3, 4))))
        + rng.choices(("", ".", ".\n"), (18, 2, 1))[0]
        for _ in range(n_words)
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids from 0 and add edge-case texts, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (-1, generate_text(-1_001, 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-2, generate_text(1_002, 70)),
        (-2, "other"),
        (None, generate_text(1_003, 70)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding the conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_local_table(spark, padded_rows, "doc_id long, text string, lang string")
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr("*", *extra_columns).coalesce(n_partitions)


def brute_force_components(
    ids: list, has_edge: Callable[[int, int], bool]
) -> tuple[list, list[int]]:
    """Compare all pairs to get each row's connected component (by minimum id) and degree."""
    components = [{n} for n in range(len(ids))]
    degrees = [0] * len(ids)
    for pair in combinations(range(len(ids)), 2):
        if has_edge(*pair):
            merged = components[pair[0]] | components[pair[1]]
            for member in merged:
                components[member] = merged
                degrees[member] += member in pair
    return [
        min({ids[n] for n in component} - {None}, default=None)
        for component in components
    ], degrees


def run_sql(data_dir: str, job_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(equivalent_sql(job_name)).fetchall()
