"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Vectors are compared through one-bit codes.  A random rotation spreads each vector evenly over
its components, whose signs are the first code.  What a code leaves over is rotated and
coded again.  With each code the vector keeps its alignment, the inner product with the
code's direction.  Counting common bits then estimates an inner product, and the
Cauchy-Schwarz inequality bounds what the last leftover can add or take away.  Only vectors
whose interval reaches the wanted scores are scored in full, with integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.session import persist

CODES = 4
"""Codes for each vector.  Each leaves about 0.6 of the length that the one before left."""
PLANES = 6
"""A query's components are rounded to so many bits before they meet the codes."""
BLOCK_ROWS = 8192
"""About so many vectors are packed together and meet a query at once."""
QUERY_ROWS = 256
_MARGIN = 1e-9
"""Relative allowance for rounding in the bounds."""


def _table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class Coder:
    """The rotation shared by all vectors, and what codes tell about inner products."""

    def __init__(self, length: int):
        self.size = -(-length // 64) * 64
        self.rotation = np.linalg.qr(np.random.default_rng(8).normal(size=(self.size, self.size)))[0][:length]
        self.again = np.linalg.qr(np.random.default_rng(9).normal(size=(self.size, self.size)))[0]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes (code, vector, 64-bit words), alignments (code, vector) and the length that is left of each vector."""
        left, codes, alignments = vectors @ self.rotation, [], []
        for _ in range(CODES):
            signs = left >= 0
            codes.append(np.packbits(signs, axis=1).view(np.uint64))
            direction = np.where(signs, 1.0, -1.0) / np.sqrt(self.size)
            alignments.append((left * direction).sum(axis=1))
            left = (left - alignments[-1][:, None] * direction) @ self.again
        return np.stack(codes), np.stack(alignments), np.linalg.norm(left, axis=1)

    def bounds(self, query: np.ndarray, codes: np.ndarray, alignments: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each coded vector can have with the query."""
        turned = query @ self.rotation
        estimate, doubt = np.zeros(len(left)), left * np.linalg.norm(query)
        for code, alignment in zip(codes, alignments):
            lowest = turned.min()
            step = (turned.max() - lowest) / ((1 << PLANES) - 1) or 1.0
            rounded = np.rint((turned - lowest) / step).astype(np.uint8)
            common = np.zeros(len(left))
            for plane in range(PLANES):
                bits = np.packbits((rounded >> plane) & 1).view(np.uint64)
                common += np.bitwise_count(code & bits).sum(axis=1, dtype=np.float64) * (1 << plane)
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.float64)
            nearly = lowest + step * rounded
            # Components under a 1 count in full, all others against the vector.
            product = (2 * (lowest * ones + step * common) - nearly.sum()) / np.sqrt(self.size)
            estimate += alignment * product
            doubt = doubt + np.abs(alignment) * np.linalg.norm(turned - nearly)
            turned = turned @ self.again
        doubt = doubt + _MARGIN * (np.abs(estimate) + doubt) + _MARGIN
        return estimate - doubt, estimate + doubt


def _blocks(rows: DataFrame, coder: Coder, count: int) -> DataFrame:
    """``block, vectors``: the coded rows in ``count`` packed blocks."""

    def encode(table: pa.Table) -> pa.Table:
        codes, alignments, left = coder.encode(_matrix(table["vector"]).astype(float))
        flat = lambda x: pa.array(list(np.moveaxis(x, 0, 1).reshape(len(left), -1)))
        coded = pa.table([*table.select(["id", "label", "vector"]), flat(codes), flat(alignments), pa.array(left)],
                         names=["id", "label", "vector", "codes", "alignments", "left"])
        return pa.table({"block": table["block"][:1], "vectors": pa.array([_packed(coded)], pa.binary())})

    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    return rows.withColumn("block", block).groupBy("block").applyInArrow(encode, "block int, vectors binary")


def _search(queries: DataFrame, blocks: DataFrame, coder: Coder, count: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores of each query between its ``low`` and ``high``, among rows of the same or of other labels.

    A query is an anchor and a positive; ``positive_id`` and ``positive_score`` are passed on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_ROWS):
                part = pa.Table.from_batches([batch.slice(first, QUERY_ROWS)])
                yield pa.record_batch([pa.array([_packed(part)], pa.binary())], names=["queries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_queries, packed_vectors in zip(batch.column("queries"), batch.column("vectors")):
                yield _meeting(_table(packed_queries.as_py()), _table(packed_vectors.as_py()), coder, k, same_label)

    # Every block of queries meets every block of vectors.  The copied queries grow faster than the rows
    # and take far more memory than their files suggest, so neither side is ever broadcast.
    sent = queries.mapInArrow(pack, "queries binary").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    found = sent.join(blocks.hint("merge"), "block").select("queries", "vectors").mapInArrow(
        meet, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _meeting(queries: pa.Table, vectors: pa.Table, coder: Coder, k: int, same_label: bool) -> pa.RecordBatch:
    """What one block of queries finds in one block of vectors."""
    n = vectors.num_rows
    ids, labels, x = vectors["id"].to_numpy(), vectors["label"].to_numpy(), _matrix(vectors["vector"])
    codes = np.moveaxis(_matrix(vectors["codes"]).reshape(n, CODES, -1), 1, 0)
    alignments, left = _matrix(vectors["alignments"]).T, vectors["left"].to_numpy()
    wanted = {name: queries[name].to_numpy() for name in ("anchor_id", "label", "low", "high")}
    anchors, rows, found, scores, last = _matrix(queries["vector"]), [], [], [], None
    for i in np.argsort(wanted["anchor_id"], kind="stable"):
        anchor, low, high = wanted["anchor_id"][i], wanted["low"][i], wanted["high"][i]
        if anchor != last:  # the positives of an anchor share its estimates
            least, most = coder.bounds(anchors[i].astype(float), codes, alignments, left)
            able = ((labels == wanted["label"][i]) == same_label) & (ids != anchor)
            last = anchor
        sure = least[able & (least >= low) & (most <= high)]
        floor = max(low, np.partition(sure, -k)[-k]) if len(sure) >= k else low
        left_over = np.flatnonzero(able & (most >= floor) & (least <= high))
        exact = (x[left_over] * anchors[i]).sum(axis=1)
        fits = np.flatnonzero((exact >= low) & (exact <= high))
        best = fits[np.lexsort((ids[left_over[fits]], -exact[fits]))[:k]]
        rows.append(np.full(len(best), i))
        found.append(ids[left_over[best]])
        scores.append(exact[best])
    kept = queries.select(["anchor_id", "positive_id", "positive_score"]).take(np.concatenate(rows).astype(np.int64)).combine_chunks()
    columns = [*[column.combine_chunks() for column in kept], *[pa.array(np.concatenate(part), pa.int64()) for part in (found, scores)]]
    return pa.record_batch(columns, names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring vectors of other labels.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    ``is_anchor`` is a condition on the input rows.  Positives are the ``positives`` other
    rows of the anchor's label with the highest inner product.  A negative scores between
    the two shares in ``percent`` of the positive's score, so likely mislabelled rows stay
    out.  Components are scaled to whole numbers, ``floor(scale * x)``; ties go to
    the smaller id.

    Rows take no part if their id, label or vector is null, if a component is null or not
    finite, or if the vector is empty or of another length than most.  Of several rows with
    one id, the one with the greatest label and vector counts.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull()
    rows = vectors.filter(usable & finite & (F.size(vector_column) > 0)).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.struct(
            F.col(label_column).cast("bigint").alias("label"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            is_anchor.alias("is_anchor"),
        ).alias("row"),
    )
    rows = persist(rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, n = (lengths[0]["length"], lengths[0]["count"]) if lengths else (1, 0)
    rows, coder, count = rows.filter(F.size("vector") == length), Coder(length), n // BLOCK_ROWS + 1
    blocks = persist(_blocks(rows, coder, count))

    limit = F.lit((1 << 63) - 1)
    anchors = rows.filter("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    none = F.lit(None).cast("bigint")
    first = anchors.select("*", none.alias("positive_id"), none.alias("positive_score"), (-limit).alias("low"), limit.alias("high"))
    best = _search(first, blocks, coder, count, positives, True)
    best = best.filter("score >= 0").select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.expr(f"(positive_score * {percent[0]} + 99) div 100").alias("low")
    high = F.expr(f"(positive_score * {percent[1]}) div 100").alias("high")
    second = persist(anchors.hint("merge").join(best, "anchor_id").select("anchor_id", "label", "vector", "positive_id", "positive_score", low, high))
    found = _search(second, blocks, coder, count, negatives, False)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
