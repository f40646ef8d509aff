"""Rank documents by how well their words match many queries at once.

Documents are indexed in blocks that hold only the queries' terms.  Within a block, one
bitmap for each term of a query marks the documents that have it.  Read across, the bitmaps
give every document a mask of the terms it matches, and documents of equal mask form a group.
A group's highest possible score follows from its mask, so groups are scored from the most
promising one down until no later group can reach the results found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.words import text_slices, word_hashes
from linkloom.session import persist

BLOCK_DOCS = 8192
BLOCK_POSTINGS = 1 << 20
"""A block of the index ends at so many documents or term occurrences."""
QUERY_BYTES = 1 << 24
"""Queries are answered in sets of about this much text, which bounds what is sent to every task."""

_BYTES = np.arange(256)
_IS_LETTER = (_BYTES >= 0x80) | np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])

_INDEX = "ids array<bigint>, lengths binary, terms binary, places binary, counts binary"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (runs of letters and digits, ``A``-``Z`` in lower case) and the offsets of each text's terms."""
    return word_hashes(texts, breaks=~_IS_LETTER)


@dataclass
class Queries:
    """Queries over a sorted vocabulary; ``terms[i]`` holds the places of query ``i``'s terms, ``repeats[i]`` their counts."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _parsed(ids: list, texts: pa.Array) -> Queries:
    found = []
    for _, part in text_slices(texts):
        words, offsets = _terms(part)
        found += [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    vocabulary, places = np.unique(np.concatenate(found), return_inverse=True)
    bounds = np.cumsum([len(words) for words in found])[:-1]
    counted = [np.unique(own, return_counts=True) for own in np.split(places, bounds)]
    return Queries(ids, vocabulary, [t for t, _ in counted], [n for _, n in counted])


def _indexed(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of documents: ids, number of terms, and each occurring term's place in the vocabulary, document and count."""

    def block(parts: list[tuple]) -> pa.RecordBatch:
        ids = np.concatenate([part[0] for part in parts])
        first = np.cumsum([0, *[len(part[0]) for part in parts[:-1]]])
        places = np.concatenate([part[3] + start for part, start in zip(parts, first)])
        lengths, terms, counts = (np.concatenate([part[k] for part in parts]) for k in (1, 2, 4))
        order = np.argsort(terms, kind="stable")
        packed = [lengths, terms[order].astype(np.int32), places[order].astype(np.int32), counts[order]]
        return pa.record_batch(
            [pa.array([ids], pa.list_(pa.int64())), *[pa.array([array.tobytes()], pa.binary()) for array in packed]],
            names=["ids", "lengths", "terms", "places", "counts"],
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_postings = [], 0, 0
        for batch in batches:
            for first, part in text_slices(batch.column("text")):
                words, offsets = _terms(part)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words)
                owner = np.repeat(np.arange(len(part)), np.diff(offsets))[known]
                keys, counts = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
                ids = batch.column("doc_id").slice(first, len(part)).to_numpy()
                parts.append((ids, np.diff(offsets), keys % len(vocabulary), keys // len(vocabulary), counts))
                n_docs, n_postings = n_docs + len(part), n_postings + len(keys)
                if n_docs >= BLOCK_DOCS or n_postings >= BLOCK_POSTINGS:
                    yield block(parts)
                    parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield block(parts)

    return docs.mapInArrow(index, _INDEX)


def _unpacked(row: dict) -> tuple[np.ndarray, ...]:
    """Lengths of the documents; terms, places and counts of the postings."""
    types = {"lengths": np.int64, "terms": np.int32, "places": np.int32, "counts": np.int64}
    return tuple(np.frombuffer(row[name], kind) for name, kind in types.items())


def _statistics(index: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Number of documents with a term, number of all their terms, and how many documents have each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                lengths, terms, _, _ = _unpacked(row)
                totals += np.append(np.bincount(terms, minlength=size), [np.count_nonzero(lengths), lengths.sum()])
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen), pa.array(totals[seen])], names=["place", "n"])

    found = index.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # a row for each term of the vocabulary and two more at most
    totals = np.zeros(size + 2, np.int64)
    totals[table["place"].to_numpy()] = table["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class _Block:
    """The postings of one block with what each adds to a score."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = np.array(row["ids"])
        lengths, self.terms, self.places, counts = _unpacked(row)
        norms = 100 - 25 + (25 * lengths * n_docs) // max(n_terms, 1)
        self.scores = weights[self.terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * norms[self.places]))
        self.bounds = np.searchsorted(self.terms, np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        used = np.flatnonzero(np.diff(self.bounds))
        if len(used):
            self.highest[used] = np.maximum.reduceat(self.scores, self.bounds[used])

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query, among those of at least ``floor``."""
        highest = repeats * self.highest[terms]
        order = np.argsort(highest, kind="stable")
        terms, repeats, highest = terms[order], repeats[order], highest[order]
        # Documents that match only the first few, weakest terms cannot reach the floor.
        weak = int(np.searchsorted(np.cumsum(highest), floor))
        masks = np.zeros((len(self.ids), len(terms) // 64 + 1), np.uint64)
        strong = np.zeros(len(self.ids), bool)
        for i, term in enumerate(terms):
            places = self.places[self.bounds[term] : self.bounds[term + 1]]
            masks[places, i // 64] |= np.uint64(1 << i % 64)
            if i >= weak:
                strong[places] = True
        able = np.flatnonzero(strong)
        able = able[np.lexsort(masks[able].T)]
        masks = masks[able]
        begins = np.flatnonzero(np.append(np.full(min(len(able), 1), True), (masks[1:] != masks[:-1]).any(axis=1)))
        reach = np.zeros(len(begins))
        for i in range(0, len(terms), 64):  # sums stay far below 2 ** 53, so they are exact
            bits = np.unpackbits(masks[begins, i // 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            reach += bits[:, : len(terms) - i].astype(float) @ highest[i : i + 64].astype(float)
        groups, ends = np.argsort(-reach, kind="stable"), np.append(begins[1:], len(able))
        ids, found, done = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while done < len(groups) and reach[groups[done]] >= floor:
            chosen = groups[done : 2 * done + k]
            rows = np.concatenate([able[begins[g] : ends[g]] for g in chosen])
            ids, found = _best(np.append(ids, self.ids[rows]), np.append(found, self._scores(terms, repeats, rows)), k, floor)
            floor = int(found[-1]) if len(found) == k else floor
            done += len(chosen)
        return ids, found

    def _scores(self, terms: np.ndarray, repeats: np.ndarray, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows), np.int64)
        for term, n in zip(terms, repeats):
            places = self.places[self.bounds[term] : self.bounds[term + 1]]
            if len(places):
                at = np.minimum(np.searchsorted(places, rows), len(places) - 1)
                total += np.where(places[at] == rows, n * self.scores[self.bounds[term] + at], 0)
        return total


def _best(ids: np.ndarray, scores: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of at least ``floor``, ties to the smaller id."""
    able = np.flatnonzero(scores >= floor)
    able = able[np.lexsort((ids[able], -scores[able]))[:k]]
    return ids[able], scores[able]


def _ranked(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query, doc_id, score``: the best documents for each query within each task."""
    n_docs, n_terms, holders = _statistics(index, len(queries.vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, weights, n_docs, n_terms)
                for i, (ids, scores) in enumerate(best):
                    floor = int(scores[-1]) if len(scores) == k else 1
                    more, found = block.best(queries.terms[i], queries.repeats[i], k, floor)
                    if len(more):
                        best[i] = _best(np.append(ids, more), np.append(scores, found), k, floor)
        owner = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [np.concatenate([one[k] for one in best]) for k in (0, 1)]
        yield pa.record_batch([pa.array(owner), *[pa.array(c) for c in columns]], names=["query", "doc_id", "score"])

    return index.mapInArrow(rank, "query bigint, doc_id bigint, score bigint")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item's text best: ``item_id, rank, doc_id, score``.

    Scores are integers in the manner of BM25: rare terms weigh more, repeats in a document
    count ever less, and long documents need more of them.  An item's own repeats count
    in full.  Ties go to the smaller document id.  Documents that share no term with an
    item are not listed.  Null texts have no terms; documents without an id take no part.
    Every row is a document or an item of its own, repeated ids included.
    """
    docs = docs.filter(F.col(id_column).isNotNull())
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    items = persist(items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")))
    id_type = items.schema["item_id"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = size // QUERY_BYTES + 1
    found = None
    for number in range(sets):
        table = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == number).toArrow()  # about QUERY_BYTES
        if not table.num_rows:
            continue
        queries = _parsed(table["item_id"].to_pylist(), table["text"].combine_chunks())
        if not len(queries.vocabulary):
            continue
        ranked = _ranked(persist(_indexed(docs, queries.vocabulary)), queries, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = pa.table({"query": pa.array(range(len(queries.ids)), pa.int64()), "item_id": table["item_id"]})
        named = ranked.join(F.broadcast(docs.sparkSession.createDataFrame(names)), "query")
        named = named.select(F.col("item_id").cast(id_type), "rank", "doc_id", "score")
        found = named if found is None else found.unionByName(named)
    if found is None:
        found = items.select("item_id", F.lit(0).alias("rank"), *[F.lit(0).cast("bigint").alias(c) for c in ("doc_id", "score")]).limit(0)
    return found
