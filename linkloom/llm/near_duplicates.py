"""Near-duplicate documents by circulant MinHash.

Every text becomes its set of word shingles.  One fixed permutation scatters the
shingles over ``UNIVERSE`` places and a second one gives each place a value;
signature coordinate ``k`` is the smallest value met when the second permutation
is shifted round by ``k``.  So two permutations give every coordinate, and the
shifted values of one shingle lie side by side in memory.

Texts whose signatures agree on a band share a bucket.  In each round every text is
compared with one hub of its buckets.  What is then not yet connected within a bucket is
compared in blocks of bounded size, without making a row for each pair.  So a group of
thousands of near copies costs a few comparisons per copy, and no link in a bucket
is missed.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.words import mix, shingle_hashes, text_slices, word_hashes
from linkloom.plans.algorithms import components
from linkloom.session import persist

UNIVERSE = 1 << 20
BANDS = 32
BAND_WIDTH = 6
"""A pair at similarity 0.8 shares none of 32 bands of 6 with probability 6e-5."""
BLOCK = 512
"""Texts of a crowded bucket are compared in blocks of about this many."""


def _shifted_values(coordinates: int) -> np.ndarray:
    """Row ``p`` holds the values of place ``p`` under each circular shift (a view, not a copy)."""
    values = np.random.default_rng(4).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates]]), coordinates)


def _signature(shingles: np.ndarray, shifted: np.ndarray) -> np.ndarray:
    places = (mix(shingles) % np.uint64(UNIVERSE)).astype(np.int64)
    return np.minimum.reduce([shifted[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)])


def _sketch(docs: DataFrame, words: int, coordinates: int) -> DataFrame:
    """``id, text_key, n_shingles, node, signature``: node is a 128-bit hash of the shingle set, null for no words."""
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text_key bigint, n_shingles bigint, node binary, signature array<int>"

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifted = _shifted_values(coordinates)
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for _, part in text_slices(batch.column("text")):
                shingles, ends = shingle_hashes(*word_hashes(part), words)
                for i in range(len(part)):
                    own = np.unique(shingles[ends[i] : ends[i + 1]])
                    sizes.append(len(own))
                    nodes.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    signatures.append(_signature(own, shifted).astype(np.int32) if len(own) else None)
            yield pa.record_batch(
                [
                    batch.column("id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int32())),
                ],
                names=["id", "text_key", "n_shingles", "node", "signature"],
            )

    return docs.withColumn("text_key", F.xxhash64("text")).select("id", "text_key", "text").mapInArrow(sketches, schema)


def _linked(pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of texts whose shingle sets reach the similarity, as ``src, dst``."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, part in text_slices(texts):
                shingles, ends = shingle_hashes(*word_hashes(part), words)
                yield from (np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:]))

        for batch in batches:
            keep = []
            for one, other in zip(sets(batch.column("one")), sets(batch.column("other"))):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(confirmed, "src binary, dst binary")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Groups of texts connected by links of at least ``percent`` % Jaccard similarity.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept,
    text_key``.  ``component_id`` is the smallest id in the row's group and
    ``kept`` marks the row that has it; of several, the one with the smallest ``text_key``.  ``text_key`` is ``xxhash64`` of the text.

    A text of fewer than ``words`` words is one shingle.  A null or empty text
    has no shingles and forms a group alone.  Rows with equal texts are linked
    whatever their ids; rows with a null id join their group but give it no id.
    """
    coordinates = bands * band_width
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = persist(_sketch(docs, words, coordinates))
    nodes = persist(
        rows.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    )
    band_keys = F.array(
        *[F.xxhash64(F.lit(b), F.slice("signature", b * band_width + 1, band_width)) for b in range(bands)]
    )
    members = nodes.select("node", "n", F.explode(band_keys).alias("bucket"))
    # Similar texts share many buckets.  Of buckets with the same members, one is enough.
    same_members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), *same_members).filter("size > 1")
    crowded = crowded.groupBy("size", "members_1", "members_2").agg(F.min("bucket").alias("bucket")).select("bucket")
    open_members = persist(members.join(crowded, "bucket", "left_semi").withColumn("component", F.col("node")))
    texts = docs.withColumn("text_key", F.xxhash64("text")).join(
        nodes.join(open_members, "node", "left_semi").select("text_key"), "text_key", "left_semi"
    )
    texts = persist(texts.select("text_key", "text").dropDuplicates(["text_key"]).join(nodes, "text_key"))

    def links_among(pairs: DataFrame) -> DataFrame:
        """The candidate pairs ``src, dst`` whose full sets reach the similarity."""
        one = texts.select(F.col("node").alias("src"), F.col("text").alias("one"))
        other = texts.select(F.col("node").alias("dst"), F.col("text").alias("other"))
        both = pairs.join(one, "src").join(other, "dst").select("src", "dst", "one", "other")
        return persist(_linked(both, words, percent))

    links, labels, total = None, None, 0
    for attempt in count():
        found = links_among(_hub_pairs(open_members, attempt, percent))
        added = found.count()
        links = found if links is None else links.unionByName(found)
        labels = persist(components(links.select(F.col("src").alias("id")), links))
        open_members = _still_open(open_members, labels)
        total += added
        if 4 * added <= total:  # too few new links to pay for another round
            break
    links = links.unionByName(links_among(_remaining_links(open_members, texts, words, percent)))
    labels = persist(components(links.select(F.col("src").alias("id")), links))
    rows = rows.join(labels.withColumnRenamed("id", "node"), "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("component"), "text_key"
    )
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", F.col("text_key").alias("key"))
    lowest = persist(rows.filter("component is not null").groupBy("component").agg(F.min(place).alias("first")))
    return rows.join(lowest, "component", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("component").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.key")))).alias("kept"),
        "text_key",
    )


def _may_link(percent: int, n: str = "n", m: str = "m"):
    """Whether sets of ``n`` and ``m`` shingles can reach the similarity."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _hub_pairs(members: DataFrame, attempt: int, percent: int) -> DataFrame:
    """Each text with one other text, ``src, dst``, from a bucket they share and not yet connected to it.

    A bucket's hub is the text that comes first in an order that changes with the
    attempt, and a text takes the first of its buckets' hubs.  So the members of a
    large group nearly all meet the same hub.
    """
    first = F.struct(F.xxhash64("node", F.lit(attempt)).alias("r"), F.col("node").alias("dst"), F.col("n").alias("m"), "component")
    hubs = persist(members.groupBy("bucket").agg(F.min(first).alias("hub")))
    met = members.join(hubs, "bucket").filter((F.col("component") != F.col("hub.component")) & _may_link(percent, "n", "hub.m"))
    return met.groupBy(F.col("node").alias("src")).agg(F.min("hub").alias("hub")).select("src", "hub.dst")


def _remaining_links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``src, dst`` that connect what is still apart in each bucket.

    The members of a bucket are dealt into blocks, and every two blocks meet in one
    group.
    """

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, part in text_slices(batch.column("text")):
                shingles, ends = shingle_hashes(*word_hashes(part), words)
                sets += [np.unique(shingles[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    def connect(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_pylist()
        _, own = np.unique(np.array([c.hex() for c in group["component"].to_pylist()]), return_inverse=True)
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        links = []
        # Members of the largest component need not look for partners: all others do.
        for i in np.flatnonzero(own != np.bincount(own).argmax()):
            mine = np.zeros(len(distinct), np.int64)
            mine[places[starts[i] : starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(mine[places], starts)
            near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (own != own[i])
            reached, partners = np.unique(own[near], return_index=True)
            links += [(nodes[i], nodes[k]) for k in np.flatnonzero(near)[partners]]
            own[np.isin(own, reached)] = own[i]
        return pa.table(
            {"src": pa.array([a for a, _ in links], pa.binary()), "dst": pa.array([b for _, b in links], pa.binary())}
        )

    sets = texts.join(members.select("node").distinct(), "node", "left_semi")
    sets = persist(sets.select("node", "text").mapInArrow(shingle_sets, "node binary, shingles binary"))
    blocks = persist(members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")))
    dealt = members.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "node", "component")
    return dealt.join(sets, "node").groupBy("bucket", "i", "j").applyInArrow(connect, "src binary, dst binary").distinct()


def _still_open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their new components, of the buckets that still hold more than one."""
    own = members.drop("component").join(labels.withColumnRenamed("id", "node"), "node", "left")
    own = persist(own.withColumn("component", F.coalesce("component", "node")))
    spread = own.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    return persist(own.join(spread.filter("a != b").select("bucket"), "bucket", "left_semi"))
