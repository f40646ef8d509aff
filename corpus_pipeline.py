"""Turn raw documents into a training mix.

The stages run in order.  Each reads what the one before it wrote, and returns
the columns of ``documents``; the last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import find_benchmark_passages
from linkloom.llm.jobs import held_out
from linkloom.llm.mixing import mix_sources
from linkloom.llm.near_duplicates import near_duplicates
from linkloom.llm.quality import score_quality, train_quality
from linkloom.llm.secrets import example_findings, scan_secrets, train_secret_forest
from linkloom.session import new_work_dir


def _without(docs: DataFrame, refused: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not refused.  A row is known by its id and ``text_key``, a hash of its text."""
    refused = refused.select(F.col("doc_id").alias("refused_id"), F.col("text_key").alias("refused_key")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("refused_id")) & F.xxhash64(docs["text"]).eqNullSafe(F.col("refused_key"))
    return docs.join(refused, same, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    everything, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    network = train_quality(everything, labels, ~held_out(3))
    return _without(docs, score_quality(docs, network).filter("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of exact and near copies; rows equal in id and text count as copies."""
    remaining = _without(docs, near_duplicates(docs).filter(~F.col("kept")))
    return remaining.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"]).drop("text_key")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.filter("contaminated"))


def drop_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a credential."""
    found = scan_secrets(docs, train_secret_forest(example_findings(spark)))
    return _without(docs, found.filter("is_secret"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix takes, with ``copies``: how often it takes them."""
    taken = mix_sources(docs).filter("copies > 0").select("doc_id", "text_key", "copies").distinct()
    taken = taken.withColumnsRenamed({"doc_id": "taken_id", "text_key": "taken_key", "copies": "taken_copies"})
    same = docs["doc_id"].eqNullSafe(F.col("taken_id")) & F.xxhash64(docs["text"]).eqNullSafe(F.col("taken_key"))
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns], F.col("taken_copies").alias("copies"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", drop_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.  Each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
