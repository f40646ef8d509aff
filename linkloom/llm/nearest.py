"""Exact top-k search by inner product over Voronoi cells.

Pivots divide the space into cells.  Vectors and queries go to the cell of their
nearest pivot, of which there are more the more vectors there are, and travel as packed
matrices.  A query first meets a few vectors of its own cell, which gives a score its k-th
best match must reach.  A cell consists of rings around its pivot.  The radius of a ring
bounds the best score any of its vectors can have, so queries are copied only to the
rings that can still improve their result, and solved there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.session import persist

FEWEST_PIVOTS = 8
BLOCK_ROWS = 2048
"""At most so many vectors are packed into one matrix."""
COMPARED = 1 << 22
"""So many distances or bounds are worked out at once."""

_BLOCK = "cell int, ring int, ids array<bigint>, vectors binary, radius double"


def pivot_count(rows: int) -> int:
    """Grows with the root of the rows, so that cells gain in number and in size."""
    return FEWEST_PIVOTS + math.isqrt(rows) // 4


def _parts(rows: int, width: int) -> Iterator[slice]:
    """Rows of a matrix ``width`` wide, in parts of about ``COMPARED`` values."""
    step = max(COMPARED // max(width, 1), 1)
    return (slice(i, i + step) for i in range(0, rows, step))


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed, np.float64).reshape(rows, -1)


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors with the cell of their nearest pivot and the distance from it."""
    squares = (pivots * pivots).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("vector").flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
            cells = np.concatenate([(squares - 2 * (x[part] @ pivots.T)).argmin(axis=1) for part in _parts(len(x), len(pivots))])
            distance = np.linalg.norm(x - pivots[cells], axis=1)
            columns = [*batch.columns, pa.array(cells.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, names=[*batch.schema.names, "cell", "distance"])

    rows = vectors.select("id", "vector", "is_query")
    return rows.mapInArrow(assign, "id bigint, vector array<bigint>, is_query boolean, cell int, distance double")


def _packed(placed: DataFrame) -> DataFrame:
    """Blocks of vectors of one cell at similar distances: cell, ring, ids, the matrix and its largest distance from the pivot."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, cells, distance = (batch.column(name).to_numpy() for name in ("id", "cell", "distance"))
            x = batch.column("vector").flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            rings = np.ceil(2 * np.log2(distance + 1)).astype(np.int32)
            changes = np.flatnonzero(np.diff(cells) | np.diff(rings)) + 1
            for own in np.split(np.arange(len(ids)), changes):
                for i in range(0, len(own), BLOCK_ROWS):
                    rows = own[i : i + BLOCK_ROWS]
                    yield pa.record_batch(
                        [
                            pa.array(cells[rows[:1]]),
                            pa.array(rings[rows[:1]]),
                            pa.array([ids[rows]], pa.list_(pa.int64())),
                            pa.array([x[rows].tobytes()], pa.binary()),
                            pa.array([float(distance[rows].max())]),
                        ],
                        names=["cell", "ring", "ids", "vectors", "radius"],
                    )

    # Dealt by ranges, so a crowded cell is shared by several tasks.
    order = ["cell", "distance", "id"]
    dealt = placed.select("id", "vector", "cell", "distance").repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(pack, _BLOCK)


def _solved(pairs: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """The k best vectors of each query within one pair of blocks: ``query_id, vec_id, score``.

    ``floors`` holds the score each query's k-th match is known to reach.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.array(row["query_ids"]), np.array(row["ids"])
                queries, x = _matrix(row["queries"], len(query_ids)), _matrix(row["vectors"], len(ids))
                floors = np.array(row["floors"], dtype=np.float64)
                pivot = pivots[row["cell"]]
                # A relative margin covers the rounding of the radius.
                bound = queries @ pivot + np.linalg.norm(queries, axis=1) * row["radius"] * (1 + 1e-9) + 1e-6
                able = np.flatnonzero(bound >= floors)
                scores = np.rint(queries[able] @ x.T)
                scores[query_ids[able][:, None] == ids] = -np.inf
                # The floor of a row includes all ties with its k-th best.
                if len(ids) > k:
                    floor = np.maximum(-np.partition(-scores, k - 1, axis=1)[:, k - 1], floors[able])
                else:
                    floor = floors[able]
                q, v = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
                best = np.lexsort((ids[v], -scores[q, v], q))
                q, v = q[best], v[best]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                q, v = q[rank < k], v[rank < k]
                yield pa.record_batch(
                    [pa.array(query_ids[able][q]), pa.array(ids[v]), pa.array(scores[q, v].astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    return pairs.mapInArrow(solve, "query_id bigint, vec_id bigint, score bigint")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_matches(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query, ties to the smaller id.

    Returns ``query_id, rank, vec_id, score``.  Components are scaled to whole numbers,
    ``floor(scale * x)``, so scores are exact.  ``is_query`` is a condition on the input
    rows.  A query does not match rows of its own id.  Rows equal in id and scaled
    vector count as one.  Rows with a null id, a null
    or empty vector, or a null or non-finite component take no part, nor do
    vectors whose length differs from the most common one.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite & (F.size(vector_column) > 0)
    rows = vectors.filter(usable).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        is_query.alias("is_query"),
    )
    rows = persist(rows.groupBy("id", "vector").agg(F.max("is_query").alias("is_query")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rows = rows.filter(F.size("vector") == lengths[0]["length"])
    chosen = rows.orderBy(F.xxhash64("id"), "vector").limit(pivot_count(rows.count())).collect()
    pivots = np.unique(np.array([r["vector"] for r in chosen], np.float64), axis=0)

    placed = persist(_in_cells(rows, pivots))
    blocks = persist(_packed(placed))
    queries = persist(_packed(placed.filter("is_query")))
    queries = queries.select(
        F.col("cell").alias("home"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.xxhash64("ids").alias("block")
    )
    # First meeting: the innermost block of the query's own cell.
    seeds = blocks.groupBy("cell").agg(F.min_by(F.struct("ids", "vectors", "radius"), F.struct("radius", "ids")).alias("seed"))
    nothing = F.transform("query_ids", lambda _: F.lit(float("-inf")))
    first = queries.join(seeds, F.col("home") == F.col("cell")).select("*", "seed.*").withColumn("floors", nothing)
    floors = _top(_solved(first, pivots, k), k).groupBy("query_id").agg(F.min("score").alias("floor"), F.count("score").alias("n"))
    floors = floors.filter(F.col("n") == k).select("query_id", "floor")
    known = queries.select("block", F.posexplode("query_ids").alias("place", "query_id")).join(floors, "query_id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("place", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))))
    known = known.groupBy("block").agg(F.transform(in_order, lambda s: s["floor"]).alias("floors"))
    queries = persist(queries.join(known, "block"))

    # A few rings for each pivot.
    rings = blocks.groupBy("cell", "ring").agg(F.max("radius").alias("reach")).orderBy("cell", "ring").collect()
    centres = np.array([r["cell"] for r in rings], np.int64)
    reach = np.array([r["reach"] for r in rings]) * (1 + 1e-9)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rings that can still improve some query of a block."""
        for batch in batches:
            useful = []
            for row in batch.to_pylist():
                q, floor = _matrix(row["queries"], len(row["query_ids"])), np.array(row["floors"])
                norms, able = np.linalg.norm(q, axis=1), np.zeros(len(rings), bool)
                for part in _parts(len(q), len(rings)):
                    best = (q[part] @ pivots.T)[:, centres] + norms[part, None] * reach + 1e-6
                    able |= (best >= floor[part, None]).any(axis=0)
                useful.append([{"cell": rings[i]["cell"], "ring": rings[i]["ring"]} for i in np.flatnonzero(able)])
            names = ["query_ids", "queries", "floors"]
            places = pa.array(useful, pa.list_(pa.struct([("cell", pa.int32()), ("ring", pa.int32())])))
            yield pa.record_batch([*[batch.column(n) for n in names], places], names=[*names, "places"])

    kept = "query_ids array<bigint>, queries binary, floors array<double>, places array<struct<cell: int, ring: int>>"
    sent = queries.mapInArrow(needed, kept).select("query_ids", "queries", "floors", F.inline("places"))
    # Packed vectors take far more memory than their files suggest, so they are never broadcast.
    found = _solved(sent.join(blocks.hint("merge"), ["cell", "ring"]), pivots, k)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
