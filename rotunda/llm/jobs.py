"""Jobs that apply the operators to whole tables, given a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.llm.decontamination import (
    build_index,
    build_contamination_report,
    find_matches,
)
from rotunda.llm.extraction import extract_main_text
from rotunda.llm.frames import doc_key
from rotunda.llm.languages import fit_language_model, identify_languages
from rotunda.llm.licenses import scan_licenses
from rotunda.llm.line_templates import drop_recurring_lines
from rotunda.llm.near_duplicates import assign_cluster_keys, cluster_near_duplicates
from rotunda.llm.packing import pack_documents
from rotunda.llm.token_files import read_documents, write_token_files
from rotunda.llm.tokenizing import count_tokens
from rotunda.llm.toxicity import fit_toxicity_model, score_toxicity
from rotunda.llm.vector_search import quantize, top_k_inner_products
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import new_scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the jobs' tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a fifth of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "spans")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into token sequences with no repeated source or near-duplicates in a sequence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, default_tokenizer_path())
    token_counts = token_counts.select(
        "doc_id", "source", "n_tokens", doc_key().alias("doc_key")
    )
    # Use the key of the cluster's first document, not its id, so null ids do not merge clusters.
    cluster_id = F.xxhash64("class_key").alias("cluster")
    clusters = assign_cluster_keys(docs).select("doc_key", cluster_id)
    return pack_documents(skew_join(token_counts, clusters, ["doc_key"]))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    cleaned = drop_recurring_lines(read_corpus_table(spark, data_dir, "documents"))
    n_dropped = F.size("dropped_lines").cast("bigint").alias("n_dropped")
    return cleaned.select("doc_id", "text", n_dropped, "dropped_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", F.col("is_first").alias("keep"))


def stored_token_digests(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and checksum each one."""
    path = path or new_scratch_folder(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, default_tokenizer_path()
    )
    stored = read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of its first and last base phrase matches."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_spans["label"]).alias("base_labels"),
        _join_sorted_distinct(spans["label"]).alias("labels"),
        F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    matches = find_matches(index, read_corpus_table(spark, data_dir, "benchmark"))
    return build_contamination_report(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds.

    The result is null for a null id, so that row is neither trained on nor reported as held out.
    """
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
