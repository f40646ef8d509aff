"""Corpus jobs: each reads its tables from a folder and applies one operator to all their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.class_model import score_texts, train_class_model
from linkloom.llm.decontamination import find_benchmark_passages
from linkloom.llm.languages import identify_languages, train_profiles
from linkloom.llm.licenses import find_licenses
from linkloom.llm.mixing import mix_sources
from linkloom.llm.near_duplicates import near_duplicates
from linkloom.llm.nearest import top_matches
from linkloom.llm.quality import score_quality, train_quality
from linkloom.llm.quality_rules import apply_quality_rules
from linkloom.llm.ranked_search import search_documents
from linkloom.llm.secrets import example_findings, scan_secrets, train_secret_forest
from linkloom.llm.token_counts import count_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, id_column: str = "doc_id") -> Column:
    """One part in ``parts`` of the documents, by a checksum of the id, kept out of training.  A null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == 1, F.lit(False))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    return identify_languages(_table(spark, folder, "pages"), train_profiles(_table(spark, folder, "documents")))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a class-based model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    scored = score_texts(docs, train_class_model(docs.filter(~held_out(5)).select("text")))
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    matches = top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return matches.select("query_id", "rank", "vec_id", "score")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    found = near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document declares."""
    return find_licenses(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document."""
    return count_tokens(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix weighted by source takes each document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    network = train_quality(docs, _table(spark, folder, "labels"), ~held_out(3))
    return score_quality(docs, network).select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that could be a credential, judged."""
    forest = train_secret_forest(example_findings(spark))
    return scan_secrets(_table(spark, folder, "documents"), forest).drop("text_key")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return apply_quality_rules(_table(spark, folder, "documents"))
