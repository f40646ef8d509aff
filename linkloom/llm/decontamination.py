"""Find benchmark passages in training documents by winnowing.

A text is seen as runs of ``GRAM`` words.  In every window of ``window`` words the
run with the smallest hash is its fingerprint.  Equal windows have equal
fingerprints, so any passage of ``window`` words that a document shares with a
benchmark item is found by joining fingerprints, although only about two in seven
runs are kept.  Around each hit the document's windows are then compared word
for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.columns import lower_ascii
from linkloom.session import persist

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""A word: a run of ASCII letters, ASCII digits and any characters beyond ASCII."""
GRAM = 5


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _run_hashes(words: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words, in order; none for a shorter text."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))), F.array().cast("array<bigint>"))


def _fingerprints(runs: Column, window: int) -> Column:
    """The smallest run hash of each window, without repeats."""
    width = window - GRAM + 1
    starts = F.when(F.size(runs) >= width, F.sequence(F.lit(1), F.size(runs) - width + 1))
    least = F.transform(starts, lambda i: F.array_min(F.slice(runs, i, width)))
    return F.coalesce(F.array_distinct(least), F.array().cast("array<bigint>"))


def _hit_starts(size: int) -> Column:
    """Where runs of ``size`` words begin whose own hash is a hit."""
    starts = F.when(F.col("n") >= size, F.sequence(F.lit(1), F.col("n") - size + 1))
    return F.filter(starts, lambda i: F.array_contains("hits", F.xxhash64(F.slice("words", i, size))))


def _spans(starts: Column, size: int) -> Column:
    """``start, end, passage`` of the runs of ``size`` words that begin at ``starts``."""

    def span(start: Column) -> Column:
        passage = F.array_join(F.slice("words", start, size), " ")
        return F.struct(start.alias("start"), (start + size).alias("end"), passage.alias("passage"))

    return F.coalesce(F.transform(starts, span), F.array().cast("array<struct<start:int,end:int,passage:string>>"))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """How much of each document occurs in benchmark items, in passages of ``window`` words or more.

    Returns one row per input row: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated, items, text_key``.  A document word counts as hit
    if it lies in any occurrence of ``window`` consecutive item words.  ``items``
    lists the ids of the items found, sorted as text.

    An item of fewer words than ``window`` is one passage as it stands; such
    items have no winnowing guarantee and are looked up by all runs of their
    length.  Texts without words match nothing.  Items with a null id count
    towards ``n_hit`` but are not listed.  Equal texts are searched once.
    """
    items = persist(
        benchmark.select(F.col(item_column).cast("string").alias("item"), _words(F.col(text_column)).alias("words")).filter(
            F.size("words") > 0
        )
    )
    length = F.least(F.size("words"), F.lit(window))
    passages = items.withColumn("length", length).select(
        "item",
        "length",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                lambda i: F.array_join(F.slice("words", i, F.col("length")), " "),
            )
        ).alias("passage"),
    )
    passages = persist(passages.distinct())
    # At most ``window - 1`` different lengths.
    short = sorted(r[0] for r in passages.filter(F.col("length") < window).select("length").distinct().collect())

    def marks(words: Column, runs: Column) -> Column:
        return F.concat(_fingerprints(runs, window), *[_run_hashes(words, size) for size in short])

    item_marks = items.withColumn("runs", _run_hashes(F.col("words"), GRAM))
    item_marks = item_marks.withColumn("whole", F.array(F.xxhash64("words")))
    item_marks = persist(
        item_marks.select(
            F.explode(F.when(F.size("words") >= window, _fingerprints(F.col("runs"), window)).otherwise(F.col("whole"))).alias("mark")
        ).distinct()
    )

    source = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key")
    )
    split = source.select("doc_id", "text_key", _words(F.col("text")).alias("words"))
    split = split.withColumn("runs", _run_hashes(F.col("words"), GRAM))
    marked = persist(
        split.select(
            "doc_id", "text_key", F.size("words").cast("long").alias("n_words"), marks(F.col("words"), F.col("runs")).alias("marks")
        )
    )
    hits = marked.select("text_key", F.explode("marks").alias("mark")).join(item_marks, "mark", "left_semi")
    hits = persist(hits.groupBy("text_key").agg(F.collect_set("mark").alias("hits")))

    # Extend: compare every window that contains a hit with the item passages.
    texts = source.select("text_key", "text").join(hits, "text_key").dropDuplicates(["text_key"])
    texts = texts.select("text_key", "hits", _words(F.col("text")).alias("words"))
    texts = texts.withColumn("runs", _run_hashes(F.col("words"), GRAM)).withColumn("n", F.size("words"))
    before = window - GRAM
    around = F.flatten(
        F.transform(
            F.filter(F.sequence(F.lit(1), F.col("n") - GRAM + 1), lambda i: F.array_contains("hits", F.element_at("runs", i))),
            lambda i: F.sequence(F.greatest(F.lit(1), i - before), F.greatest(F.lit(1), F.least(i, F.col("n") - window + 1))),
        )
    )
    near_hits = F.when(F.col("n") >= window, F.array_distinct(around))
    spans = [_spans(near_hits, window), *[_spans(_hit_starts(size), size) for size in short]]
    windows = texts.select("text_key", F.inline(F.concat(*spans)))
    found = persist(windows.join(passages.select("passage").distinct(), "passage", "left_semi"))

    # Words covered by overlapping windows count once.
    earlier = Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    n_hit = found.select("text_key", F.greatest(covered, F.lit(0)).alias("new")).groupBy("text_key").agg(F.sum("new").alias("n_hit"))
    listed = found.select("text_key", "passage").distinct().join(passages.select("passage", "item"), "passage")
    listed = listed.groupBy("text_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    result = persist(n_hit.join(listed, "text_key"))
    found_items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        marked.select("doc_id", "text_key", "n_words")
        .join(result, "text_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(found_items).cast("long").alias("n_items"),
            F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            found_items.alias("items"),
            "text_key",
        )
    )
