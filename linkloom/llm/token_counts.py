"""Exact token counts of texts and of all their prefixes.

In the vocabularies supported, no token continues past the end of a word into a
following space.  So the count of a prefix is the count up to the last word
begun, plus the count of that word's own beginning.  The counter fills this table
from left to right.  Words recur, so each is encoded once per task and looked up
after that, and later questions about truncation or budgets read the table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
"""SentencePiece writes a space like this, and takes the character itself for one."""
_UNIT = re.compile(r" +[^ ]*")


class PrefixCounter:
    """Counts tokens of a SentencePiece model without begin, end or other added tokens."""

    cached_words = 500_000
    longest_cached = 64

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or self._model.encode("a ") == self._model.encode("a"):
            raise ValueError(f"{model_file}: its tokens can span words, so prefixes cannot be counted word by word")
        self._totals: dict[str, int] = {}
        self._inner: dict[str, list[int]] = {}

    def _count(self, unit: str) -> int:
        """Tokens of spaces and the word after them.  The model itself puts one space before a text."""
        return len(self._model.encode(unit[1:])) if len(unit) > 1 else 1

    def _units(self, text: str) -> list[str]:
        return _UNIT.findall(" " + text.replace(SPACE, " ")) if text else []

    def word_ends(self, text: str) -> np.ndarray:
        """The count at the end of each word, in order."""
        if len(self._totals) > self.cached_words:
            self._totals.clear()
        counts = []
        for unit in self._units(text):
            n = self._totals.get(unit)
            if n is None:
                n = self._count(unit)
                if len(unit) <= self.longest_cached:
                    self._totals[unit] = n
            counts.append(n)
        return np.cumsum(counts, dtype=np.int64)

    def total(self, text: str) -> int:
        ends = self.word_ends(text)
        return int(ends[-1]) if len(ends) else 0

    def prefixes(self, text: str) -> list[int]:
        """Element ``k`` is the token count of the first ``k`` characters."""
        if len(self._inner) > self.cached_words // 10:
            self._inner.clear()
        table, before = [], 0
        for unit in self._units(text):
            inner = self._inner.get(unit)
            if inner is None:
                inner = [self._count(unit[: k + 1]) for k in range(len(unit))]
                if len(unit) <= self.longest_cached:
                    self._inner[unit] = inner
            table.extend(before + n for n in inner)
            before += inner[-1]
        return [0, *table[1:]]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(
    docs: DataFrame,
    model_file: str | None = None,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row; a null text counts as empty.

    ``model_file`` must exist on every executor.  Empty texts have no tokens.
    """
    path = model_file or default_model()

    @F.pandas_udf("bigint")
    def total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PrefixCounter(path)
        for texts in batches:
            yield pd.Series([counter.total(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.select(
        F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), total(text).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_prefixes(
    docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, counts``: element ``k`` (from 0) of ``counts`` is the token count of the first ``k`` characters.

    Store this table and ask it with :func:`tokens_in_prefix` and :func:`prefix_within`.
    """
    path = model_file or default_model()

    @F.pandas_udf("array<int>")
    def table(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PrefixCounter(path)
        for texts in batches:
            yield pd.Series([counter.prefixes(text) for text in texts])

    return docs.select(F.col(id_column).alias("doc_id"), table(F.coalesce(F.col(text_column), F.lit(""))).alias("counts"))


def tokens_in_prefix(counts: Column, characters: int) -> Column:
    """Tokens of a text cut to ``characters``; of the whole text if it is shorter."""
    return F.element_at(counts, F.least(F.lit(characters + 1), F.size(counts)))


def prefix_within(counts: Column, budget: int) -> Column:
    """The length in characters of the longest prefix of at most ``budget`` tokens."""
    return F.array_max(F.transform(counts, lambda n, k: F.when(n <= budget, k)))
