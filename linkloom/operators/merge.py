"""Merging many records of one key into one: the last non-null value wins.

For each property the value comes from the greatest row, among the key's
rows where that property is non-null, in the order ``(*order, *properties)``
(the caller's ordering columns, then the property values themselves in
declared order; nulls lowest, text by code points).  A null never erases a
value.  Because the order ends with every property, the result does not
depend on input order or partitioning.

This is one ``groupBy`` with ``max_by`` aggregates, which Spark evaluates
with a map-side partial aggregation: a hot key costs one row per partition
in the shuffle, not one row per record.  Where most keys have a single record,
pass rows already partitioned by key: they then move once, without the copies of
their properties that the partial aggregation carries.

:func:`merge_repeated` goes further for rows that can be read several times: it first finds
the keys that come more than once, and moves only their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for the hashes of repeated keys (32 MB), and how many 64-bit words of them lie in one row.
PLACES, WORDS = 1 << 28, 32


def latest_non_null(prop: str, ordering: Column) -> Column:
    """``max_by(prop, ordering)`` over the rows where ``prop`` is non-null."""
    return F.max_by(F.col(prop), F.when(F.col(prop).isNotNull(), ordering)).alias(prop)


def merge_latest(
    df: DataFrame,
    keys: Sequence[str],
    properties: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """One row per ``keys`` with each property merged as described above."""
    if not properties:
        return df.select(*keys).distinct()
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Properties after p cannot change which value of p is the greatest, so p's order leaves them out.
    orderings = [F.struct(*order_cols, *[F.col(q) for q in properties[: k + 1]]) for k in range(len(properties))]
    return df.groupBy(*keys).agg(*[latest_non_null(p, ordering) for p, ordering in zip(properties, orderings)])


def _place(key_hash: str) -> Column:
    return F.col(key_hash).cast("long").bitwiseAND(PLACES - 1)


def _repeated_places(hashes: DataFrame) -> DataFrame:
    """The values of ``_hash`` that come more than once, as a bitmap: rows ``_chunk, _words``, at most ``PLACES`` bits."""
    repeated = hashes.repartition("_hash").groupBy("_hash").count().filter("count > 1")
    bits = repeated.select(_place("_hash").alias("p")).select(
        F.floor(F.col("p") / (64 * WORDS)).alias("_chunk"),
        F.floor(F.col("p") / 64 % WORDS).cast("int").alias("word"),
        F.expr("shiftleft(1L, cast(p % 64 as int))").alias("bit"),
    )
    words = bits.groupBy("_chunk", "word").agg(F.bit_or("bit").alias("bits"))
    found = words.groupBy("_chunk").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"))
    every = F.sequence(F.lit(0), F.lit(WORDS - 1))
    filled = F.transform(every, lambda word: F.coalesce(F.try_element_at("found", word), F.lit(0).cast("long")))
    return found.select("_chunk", filled.alias("_words"))


def merge_repeated(
    df: DataFrame,
    keys: Sequence[str],
    properties: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """The rows of :func:`merge_latest`, for ``df`` that reads the same each time and whose keys mostly come once.

    A row whose key comes once is its own result and stays in its task. To find the others,
    only hashes of keys are moved. Keys that share a hash are merged like repeated
    ones, so a collision costs a move and changes no result.
    """
    hashed = df.withColumn("_hash", F.hash(*keys))
    chunked = hashed.withColumn("_chunk", F.floor(_place("_hash") / (64 * WORDS)))
    marked = chunked.join(F.broadcast(_repeated_places(hashed.select("_hash"))), "_chunk", "left")
    word = F.get("_words", F.floor(_place("_hash") / 64 % WORDS).cast("int"))
    repeated = F.coalesce(F.getbit(word, (_place("_hash") % 64).cast("int")) == 1, F.lit(False))
    single = marked.filter(~repeated).select(*keys, *properties)
    several = marked.filter(repeated).select(*df.columns).repartition(*keys)
    return single.unionByName(merge_latest(several, keys, properties, order))
