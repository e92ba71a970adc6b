"""Helpers for building small test corpora. All texts, insults and license lines are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.llm.words import WORD_PATTERN
from rotunda.specs import load_spec_sql
from tests.compare import assert_same_rows

# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "doc_key key count label weight position node class bucket line tokens template hash words "
    "place spans score size part start serial n cluster rank norm band dropped_lines n_words"
).split()


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a (``doc_id``, ``text``) DataFrame with dummy columns that expose name collisions."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in INTERNAL_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("clash")))


def prose(seed, n_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(WORD_PATTERN, lowercased)


def assert_matches_spec(actual: DataFrame, data_dir: str, spec_name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_spec_sql(spec_name))
        assert_same_rows(actual.select(*expected.columns), expected.fetchall())
