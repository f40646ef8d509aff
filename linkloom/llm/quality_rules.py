"""Filter texts by rules whose thresholds adapt to each language and source.

A few measures describe every text: the length of its words, its symbols, its
repeated lines and its repeated phrases.  What is normal differs between languages
and sources, so no cutoff is fixed.  Each language and source gets a quantile sketch
of every measure: counts in buckets of growing width, which add up when sketches are
merged.  A text is refused where a measure lies far outside the quantiles of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.words import AS_WRITTEN, mix, text_bytes, text_slices, word_hashes
from linkloom.session import persist

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
"""Texts with fewer words, or a larger share of them in repeated phrases, are refused in every group."""
GROWTH = 1.02
"""Each bucket of a sketch ends this many times as far from zero as the one before, which bounds the relative error."""
OUTER = 0.25
"""The outer quantiles of a measure lie this share of the texts away from either end."""
FENCE = 4.0
"""A measure may lie this many times as far from the middle as the outer quantile does."""
MIN_TEXTS = 200
"""Groups with fewer texts take the quantiles of their language, and small languages those of all texts."""

MEASURES = {
    "word_length": ("word_chars", 1.5, True),
    "symbols": ("n_symbols", 0.1, False),
    "dup_lines": ("n_dup_lines", 0.1, False),
    "repeats": ("n_repeat_words", 0.35, False),
}
"""Each measure is a count for each word of the text: which count, how far from the middle is always
allowed, and whether too small a value counts as well."""

_SOURCE, _LANGUAGE, _ALL = 0, 4, 12
"""Values of Spark's ``grouping_id`` for the three levels of groups."""

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_NEW_LINE = _BYTES == ord("\n")
_WORD_CHARS = ~_SPACE & ((_BYTES < 0x80) | (_BYTES >= 0xC0))  # one byte of each character
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_FILLED = np.where(_SPACE, 0, AS_WRITTEN).astype(np.uint64)


def _per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many marks each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])


def _same_within_text(keys: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys of a text together, earlier ones first, and which of them equal the one before."""
    keys = mix(keys + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, again


def _repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the words of every run of three that occurs more than once in its text."""
    marks = np.zeros(len(words), bool)
    runs = np.maximum(np.diff(offsets) - 2, 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], runs)
    if not len(first):
        return marks
    order, again = _same_within_text(mix(mix(words[first]) + words[first + 1]) * np.uint64(3) + words[first + 2], bounds)
    repeated = again.copy()
    repeated[:-1] |= again[1:]
    found = first[order[repeated]]
    for k in range(3):
        marks[found + k] = True
    return marks


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind all measures, for a slice of texts."""
    data, ends = text_bytes(texts)
    words, offsets = word_hashes(texts, letters=AS_WRITTEN)
    lines, line_offsets = word_hashes(texts, breaks=_NEW_LINE, letters=AS_WRITTEN)
    filled = word_hashes(texts, breaks=_NEW_LINE, letters=_FILLED)[0] != 0
    order, again = _same_within_text(lines, line_offsets)
    duplicate = np.zeros(len(lines), bool)
    duplicate[order] = again
    return {
        "n_words": np.diff(offsets),
        "word_chars": _per_text(_WORD_CHARS[data], ends),
        "n_symbols": _per_text(_SYMBOLS[data], ends),
        "n_dup_lines": _per_text(duplicate & filled, line_offsets),
        "n_repeat_words": _per_text(_repeated_words(words, offsets), offsets),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang, source`` and the counts of every text.  A null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                counts = _counts(part)
                kept = [batch.column(name).slice(first, len(part)) for name in ("doc_id", "lang", "source")]
                yield pa.record_batch(
                    [*kept, *[pa.array(counts[name].astype(np.int64)) for name in COUNTS]],
                    names=["doc_id", "lang", "source", *COUNTS],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col(text_column).alias("text")
    )
    schema = f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{name} bigint" for name in COUNTS)
    return rows.mapInArrow(measure, schema)


def quantile_sketches(measured: DataFrame) -> DataFrame:
    """``level, lang, source, measure, bucket, n``: how many texts of a group have a measure in each bucket.

    The groups are each language and source (level 0), each language (``source`` is
    null) and all texts (both are null).  A null bucket holds the zeros.
    """
    values = F.array(*[F.struct(F.lit(name).alias("measure"), _value(name).alias("value")) for name in MEASURES])
    rows = measured.filter("n_words > 0").select("lang", "source", F.explode(values).alias("one"))
    bucket = F.when(F.col("one.value") > 0, F.ceil(F.log("one.value") / float(np.log(GROWTH))).cast("int"))
    finest = rows.groupBy("lang", "source", F.col("one.measure").alias("measure"), bucket.alias("bucket")).agg(F.count("one").alias("n"))
    # Sketches of larger groups are sums of the finest ones.
    levels = [["lang", "source", "measure", "bucket"], ["lang", "measure", "bucket"], ["measure", "bucket"]]
    merged = finest.groupingSets(levels, "lang", "source", "measure", "bucket")
    return merged.agg(F.grouping_id().alias("level"), F.sum("n").alias("n"))


def _value(measure: str) -> Column:
    return F.col(MEASURES[measure][0]) / F.col("n_words")


def adaptive_thresholds(sketches: DataFrame) -> DataFrame:
    """``level, lang, source, n_texts`` and the lowest and highest allowed value of every measure."""
    group = ["level", "lang", "source", "measure"]
    in_order = Window.partitionBy(*group).orderBy(F.col("bucket").asc_nulls_first())
    seen, total = F.sum("n").over(in_order), F.sum("n").over(Window.partitionBy(*group))
    value = F.coalesce(F.pow(F.lit(GROWTH), F.col("bucket")), F.lit(0.0))
    rows = sketches.select(*group, "n", seen.alias("seen"), total.alias("total"), value.alias("value"))
    quantile = lambda q: F.min(F.when(F.col("seen") >= q * F.col("total"), F.col("value")))
    found = rows.groupBy(*group).agg(
        F.sum("n").alias("n"), quantile(0.5).alias("middle"), quantile(OUTER).alias("low"), quantile(1 - OUTER).alias("high")
    )
    limits = []
    for name, (_, allowed, two_sided) in MEASURES.items():
        own = F.col("measure") == name
        low = F.col("middle") - F.greatest(F.lit(allowed), FENCE * (F.col("middle") - F.col("low")))
        high = F.col("middle") + F.greatest(F.lit(allowed), FENCE * (F.col("high") - F.col("middle")))
        limits.append(F.max(F.when(own, low if two_sided else F.lit(0.0))).alias(f"{name}_min"))
        limits.append(F.max(F.when(own, high)).alias(f"{name}_max"))
    return found.groupBy("level", "lang", "source").agg(F.max("n").alias("n_texts"), *limits)


def apply_quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which texts pass the fixed rules and the rules of their language and source.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``, one row for each row of
    ``docs``, which also needs the columns ``lang`` and ``source``.  Texts without a
    language or source form groups of their own.  A null text counts as empty; texts
    with few words fail the fixed rules.
    """
    measured = persist(measure_texts(docs, id_column, text_column))
    thresholds = persist(adaptive_thresholds(quantile_sketches(measured)))
    limits = [f"{name}_{end}" for name in MEASURES for end in ("min", "max")]

    def level(number: int, *keys: str) -> DataFrame:
        large = F.lit(True) if number == _ALL else F.col("n_texts") >= MIN_TEXTS
        own = thresholds.filter((F.col("level") == number) & large)
        return own.select(*[F.col(k).alias(f"{k}_{number}") for k in keys], F.struct(*limits).alias(f"limits_{number}"))

    rows = measured
    for number, keys in ((_SOURCE, ("lang", "source")), (_LANGUAGE, ("lang",)), (_ALL, ())):
        same = F.lit(True)
        for key in keys:
            same &= F.col(key).eqNullSafe(F.col(f"{key}_{number}"))
        other = level(number, *keys)
        rows = rows.join(F.broadcast(other) if number == _ALL else other, same, "left")  # one row for all texts
    limit = F.coalesce(*[F.col(f"limits_{number}") for number in (_SOURCE, _LANGUAGE, _ALL)])
    usual = F.lit(True)
    for name in MEASURES:
        usual &= _value(name).between(limit[f"{name}_min"], limit[f"{name}_max"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select("doc_id", *COUNTS, failed.alias("base_failed"), F.when(failed, False).otherwise(usual).alias("kept"))
