"""The corpus pipeline on tables with nulls, repeated rows and repeated keys."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.run(spark, odd)
    assert kept.columns == [*documents.columns, "copies"]
    assert kept.drop("copies").subtract(documents).count() == 0
    assert kept.groupBy("text").count().filter("count > 1").count() == 0
    assert kept.filter(~F.col("copies").between(1, 3)).count() == 0


CLEAN = "Every spring the river rises over the lower meadows and leaves fine mud behind, which the farmers value greatly. "


def remaining(spark, stage, texts, folder):
    """The positions of the texts that a stage keeps."""
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.columns[:5] == docs.columns
    return sorted(r["doc_id"] for r in kept.collect())


def test_quality_stage_tells_good_from_bad(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")  # enough labelled documents to learn from
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder).select("doc_id").withColumn("kept", F.lit(1))
    judged = labels.join(docs.select("doc_id"), "doc_id").join(kept, "doc_id", "left").groupBy("quality")
    share = {r["quality"]: r["share"] for r in judged.agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] > 0.9 and share[0] < 0.1


def test_one_copy_stays(spark, sf_small):
    words = [f"word{i}" for i in range(100)]
    near = [*words[:50], "other", *words[51:]]
    texts = [" ".join(words), " ".join(near), CLEAN, CLEAN, " ".join(reversed(words))]
    assert remaining(spark, "near-duplicate removal", texts, sf_small) == [0, 2, 4]


def test_documents_with_a_benchmark_item_go(spark, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").filter("size(split(text, ' ')) > 12").first()["text"]
    assert remaining(spark, "benchmark decontamination", [CLEAN, f"{CLEAN}{item.upper()} {CLEAN}", ""], sf_small) == [0, 2]


def test_documents_with_a_credential_go(spark, sf_small):
    # The credential is made up for the test.
    texts = [CLEAN, f"{CLEAN} password = 'Tr1cky-horse-77' {CLEAN}", f"{CLEAN} password = '<password>'"]
    assert remaining(spark, "secret scan", texts, sf_small) == [0, 2]


def test_the_mix_leaves_out_what_exceeds_a_target(spark, sf_small):
    rows = [(i, f"{i} {CLEAN}", "en", "a" if i < 300 else "b", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = {r["source"]: r["copies"] for r in corpus_pipeline.mix(spark, docs, sf_small).groupBy("source").agg(F.sum("copies").alias("copies")).collect()}
    # Weights of 1 and 2 share 400 documents of equal length.
    assert abs(taken["a"] - 400 / 3) <= 1 and abs(taken["b"] - 800 / 3) <= 1
