"""Mix sources to target weights with hash thresholds.

Each document has a fixed hash.  A source that is to give a part of its words
gives the documents whose hash lies below a threshold.  The threshold comes from
histograms: words are summed by source and hash bucket, the bucket in which the
budget runs out is found, and only that bucket is divided further.  Nothing is
sorted, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.columns import WORD
from linkloom.session import persist

LEVEL_BITS = 12
"""Each pass divides the boundary bucket into 4,096."""
HASH_BITS = 60


def _targets(sizes: DataFrame, weight: Column, most_repeats: int) -> DataFrame:
    """``source, source_size, target``: all words shared by weight, no source above ``most_repeats`` times its size.

    Sources ordered by size per weight reach their limit one after another.  The
    first that stays below it fixes the words per weight for the rest.
    """
    named = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy((F.col("limit") / F.col("weight")), "rank")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    rated = named.withColumn("place", F.row_number().over(order)).withColumn("rate", rate)
    fits = F.col("rate") * F.col("weight") <= F.col("limit")
    rated = rated.withColumn("rate", F.min(F.when(fits, F.struct("place", "rate"))).over(everything)["rate"])
    target = F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit")))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often a mix of all sources takes each document.

    Returns one row per input row: ``doc_id, size, source_size, target, taken,
    copies, text_key``.  ``size`` counts words, ``target`` is the source's share in
    words, and ``taken`` is ``size * copies``.  Sources in code point order, null
    last, have the given weights in turn.

    A source below its target gives every document more than once.  The last,
    partial round takes the documents below the hash threshold that comes
    closest to the target.  Rows equal in id and text share one hash and are taken
    alike.  Empty and null texts have size 0 and take nothing.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.xxhash64(F.col(text_column))
    rows = persist(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            key.alias("text_key"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_column), key), 64 - HASH_BITS).alias("hash"),
        )
    )
    # One row per source from here on, and at most 4,096 per source in a histogram.
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    targets = _targets(sizes, weight, most_repeats)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    bounds = persist(
        targets.withColumn("rounds", rounds.cast("long"))
        .withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("low", F.lit(0).cast("long"))
    )
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # ``low`` is the first hash of the boundary bucket; hashes below it are within the budget.
        width = F.lit(1 << (shift + LEVEL_BITS))
        inside = rows.join(bounds.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
        inside = inside.filter((F.col("hash") >= F.col("low")) & (F.col("hash") - F.col("low") < width))
        bucket = F.shiftright("hash", shift)
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("budget").alias("budget"), F.min("hash").alias("a"), F.max("hash").alias("b")
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        histogram = histogram.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        reached = histogram.filter("before <= budget").groupBy("source")
        last = F.max(F.struct("bucket", "before", "words", "a", "b")).alias("last")
        found = reached.agg(last).select(F.col("source").alias("own"), "last.*")
        bounds = persist(
            bounds.join(found, F.col("source").eqNullSafe(F.col("own")), "left").select(
                "source",
                "source_size",
                "target",
                "rounds",
                (F.col("budget") - F.coalesce("before", F.lit(0))).alias("budget"),
                F.coalesce(F.shiftleft("bucket", shift), F.col("low")).alias("low"),
                F.coalesce("words", F.lit(0)).alias("words"),
                F.coalesce(F.col("a") < F.col("b"), F.lit(False)).alias("divisible"),
                F.coalesce("b", F.lit(-1)).alias("only"),
            )
        )
        if shift == 0 or bounds.filter("divisible").isEmpty():
            break
        bounds = bounds.select("source", "source_size", "target", "rounds", "budget", "low")
    # The boundary bucket now holds one hash: it is taken if that comes closer to the target.
    threshold = F.when(2 * F.col("budget") > F.col("words"), F.col("only")).otherwise(F.col("low") - 1)
    bounds = bounds.withColumn("threshold", threshold).withColumnRenamed("source", "own")
    copies = F.col("rounds") + (F.col("hash") <= F.col("threshold")).cast("long")
    return rows.join(bounds, F.col("source").eqNullSafe(F.col("own"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.least(copies, F.lit(most_repeats))).alias("taken"),
        F.when(F.col("size") > 0, F.least(copies, F.lit(most_repeats))).otherwise(F.lit(0)).alias("copies"),
        "text_key",
    )
