"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every
stage except the last preserves the columns of its input.

Texts are never truncated. The first stage drops null and empty texts; nulls in other columns do not
cause a row to be dropped. The third stage breaks ties between duplicate rows or equally ranked
copies by lowest id. Extra columns pass through under any name, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.llm.decontamination import drop_contaminated
from rotunda.llm.frames import doc_key, materialize_and_clean_up, temp_column_name
from rotunda.llm.jobs import default_tokenizer_path, read_corpus_table
from rotunda.llm.languages import drop_unidentified, fit_language_model
from rotunda.llm.line_templates import drop_recurring_lines
from rotunda.llm.near_duplicates import drop_near_duplicates
from rotunda.llm.packing import pack_documents
from rotunda.llm.tokenizing import count_tokens


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left blank as a result."""
    dropped_lines_col = temp_column_name()
    cleaned = drop_recurring_lines(docs, report_as=dropped_lines_col)
    is_changed = F.size(dropped_lines_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.filter(~is_changed | F.col("text").rlike(r"\S")).drop(
        dropped_lines_col
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, with no source or text repeated within a sequence."""
    return pack_documents(
        count_tokens(docs, default_tokenizer_path()), cluster=doc_key()["text_hash"]
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is materialized as Parquet and deleted once the next stage finishes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
