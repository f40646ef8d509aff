"""Identify the language of web pages from several kinds of evidence.

The text alone gives each language a likelihood, from byte trigram frequencies.
The language declared in the markup and the suffix of the address are further
evidence, as reliable as their agreement with the texts shows them to be.  The prior
comes from the page's host, which falls back on its domain and that on all pages the
fewer pages it has.  All these counts are grouped aggregations over the pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.words import text_bytes, text_slices
from linkloom.session import persist

GRAMS = 1 << 16
"""Trigrams are counted by hash."""
PRIOR_PAGES = 10.0
"""Pages that a host or domain needs before its own shares outweigh those it falls back on."""

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # white space, digits and punctuation are alike


@dataclass
class LanguageProfiles:
    """``logs[i, g]``: natural logarithm of the share of trigram ``g`` in texts of ``languages[i]``."""

    languages: list[str]
    logs: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram that begins at each byte, and the bounds of each text.  A text's last two run into the next text."""
    data, ends = text_bytes(texts)
    folded = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), ends


def train_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageProfiles:
    """Profiles from all texts with a language."""
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            for language in sorted(set(languages)):
                total = totals.setdefault(language, np.zeros(GRAMS, np.int64))
                for _, part in text_slices(batch.column("text").filter(pa.array(languages == language))):
                    total += np.bincount(_trigrams(part)[0], minlength=GRAMS)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=["lang", "gram", "n"]
            )

    summed = rows.mapInArrow(counts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = summed.toArrow()  # GRAMS rows for each language at most
    names = table["lang"].to_pylist()
    languages = sorted(set(names))
    logs = np.full((len(languages), GRAMS), 0.5)
    place = {language: i for i, language in enumerate(languages)}
    logs[[place[name] for name in names], table["gram"].to_numpy()] += table["n"].to_numpy()
    return LanguageProfiles(languages, np.log(logs / logs.sum(axis=1, keepdims=True)).astype(np.float32))


def page_text(html: Column) -> Column:
    """The visible text of a page: no comments, scripts, styles or tags.  One that is never closed runs to the end."""
    hidden = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
    return F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " "), r"<[a-zA-Z/!?][^>]*+(?:>|\z)|&[a-zA-Z0-9#]{1,8};", " ")


def _shares(pages: DataFrame, by: str) -> DataFrame:
    """``by, <by>_counts, <by>_total``: pages of each language by their text, for every value of a column."""
    counts = pages.filter(F.col(by).isNotNull() & F.col("guess").isNotNull()).groupBy(by, "guess").agg(F.count(F.lit(1)).alias("n"))
    # A map holds one entry for each language at most.
    entries = F.map_from_entries(F.collect_list(F.struct("guess", "n")))
    return persist(counts.groupBy(by).agg(entries.alias(f"{by}_counts"), F.sum("n").alias(f"{by}_total")))


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The most probable language of every page.

    Returns ``page_id, lang, probability, text_lang, declared, host``.  ``text_lang`` is
    the language by text alone, null for a page without visible text.  Such a page is
    judged by its other evidence.  A missing address or declaration is no evidence.
    Of equally probable languages the first by name is taken; ``lang`` is null only if
    ``profiles`` has no language.
    """
    if not profiles.languages:
        return pages.select(
            F.col(id_column).alias("page_id"),
            *[F.lit(None).cast(kind).alias(name) for name, kind in (("lang", "string"), ("probability", "double"))],
            *[F.lit(None).cast("string").alias(name) for name in ("text_lang", "declared", "host")],
        )
    id_type = pages.schema[id_column].dataType.simpleString()

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, len(profiles.languages)))]
            for _, part in text_slices(batch.column("text")):
                grams, ends = _trigrams(part)
                if len(part) == 1:  # counted first, as the text may be very long
                    parts.append((profiles.logs @ np.bincount(grams, minlength=GRAMS) / 3)[None])
                    continue
                # Each byte lies in three trigrams, so their logarithms count a third.
                sums = np.cumsum(np.pad(profiles.logs[:, grams].astype(np.float64), ((0, 0), (1, 0))), axis=1) / 3
                parts.append((sums[:, ends[1:]] - sums[:, ends[:-1]]).T)
            logs = np.concatenate(parts)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(logs) + 1, dtype=np.int32) * logs.shape[1]), pa.array(logs.ravel()))
            names = ["page_id", "declared", "host"]
            yield pa.record_batch([*[batch.column(n) for n in names], flat], names=[*names, "text_logs"])

    html, url = F.col(html_column), F.col(url_column)
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = pages.select(
        F.col(id_column).alias("page_id"),
        F.when(declared != "", declared).alias("declared"),
        F.when(host != "", host).alias("host"),
        F.trim(page_text(html)).alias("text"),
    )
    read = read.mapInArrow(likelihoods, f"page_id {id_type}, declared string, host string, text_logs array<double>")
    languages = F.array(*[F.lit(name) for name in profiles.languages])
    best = F.array_max("text_logs")
    read = persist(
        read.withColumns(
            {
                "guess": F.when(best < 0, F.element_at(languages, F.array_position("text_logs", best).cast("int"))),
                "domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
                "suffix": F.regexp_extract("host", r"([^.]+)$", 1),
                "everywhere": F.lit(True),
            }
        )
    )
    judged = read
    for column in ("host", "domain", "declared", "suffix", "everywhere"):
        judged = judged.join(_shares(read, column), column, "left")

    def count(column: str, language: Column) -> Column:
        return F.coalesce(F.element_at(f"{column}_counts", language), F.lit(0))

    def total(column: str) -> Column:
        return F.coalesce(f"{column}_total", F.lit(0))

    def log_probability(language: Column, place: Column) -> Column:
        overall = (count("everywhere", language) + 1) / (total("everywhere") + len(profiles.languages))
        prior = overall
        for column in ("domain", "host"):
            prior = (count(column, language) + PRIOR_PAGES * prior) / (total(column) + PRIOR_PAGES)
        log = F.log(prior) + F.element_at("text_logs", place + 1)
        for column in ("declared", "suffix"):
            # How much more often this value goes with the language than with all pages.
            lift = (count(column, language) + PRIOR_PAGES * overall) / (total(column) + PRIOR_PAGES) / overall
            log = log + F.when(F.col(column).isNotNull(), F.log(lift)).otherwise(0.0)
        return log

    judged = judged.withColumn("logs", F.transform(languages, log_probability))
    top = F.array_max("logs")
    return judged.select(
        "page_id",
        F.element_at(languages, F.array_position("logs", top).cast("int")).alias("lang"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda total, log: total + F.exp(log - top))).alias("probability"),
        F.col("guess").alias("text_lang"),
        "declared",
        "host",
    )
