"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimspan.llm.tables import DOCUMENTS, EMBEDDINGS
from claimspan.runtime import create_small_dataframe

# Syllables for synthetic languages that mimic real ones. Related languages share half of them.
SYLLABLES = {
    "en": "th er an in st en wh ing ly sh ea ed".split(),
    "de": "th er an in st en sch ung ü ei tz ge".split(),
    "fr": "la de que re on ma eau ou é ç oi eux".split(),
    "es": "la de que re on ma ción os ñ ll ado ía".split(),
    "xx": "ка ро ми ту зе ло па ны жу фе бо ди".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "version digest bucket anchor block found lines hashes position first last draw size total mix "
    "guess score rank shard vector query_id host page templates spans language piece removed_runs "
    "copies id label key cluster distance part _salt _slice"
).split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate sentences of random words built from the language's syllables."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def make_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples. Missing trailing values become null."""
    column_names = [column.split()[0].strip("`") for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples with optional language and source."""
    return make_partitioned_df(spark, rows, DOCUMENTS.schema)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an embeddings DataFrame from (id, vector) tuples."""
    return make_partitioned_df(spark, rows, EMBEDDINGS.schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("mine")))


def run_duckdb_sql(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the documents and embeddings tables registered as views."""
    with duckdb.connect() as connection:
        for table in [DOCUMENTS, EMBEDDINGS]:
            connection.read_parquet(str(Path(source) / table.file_name)).create_view(
                table.name
            )
        return pa.table(connection.sql(sql))
