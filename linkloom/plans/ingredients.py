"""Jobs about the ingredients of recipes: one name for each, how much is used, and what goes with what."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.catalog import CONTAINS, INGREDIENT
from linkloom.functions.folding import folded
from linkloom.functions.ids import vertex_id
from linkloom.network import Network
from linkloom.operators.conform import conform_edges
from linkloom.plans.load import LoadPlan
from linkloom.plans.ranking import running_sum
from linkloom.session import persist

_PREFIX = f"{INGREDIENT}:"


def _name(end: str) -> Column:
    """The ingredient name in the id of an edge's end."""
    return F.substring(end, len(_PREFIX) + 1, 1 << 30)


# ------------------------------------------------------------ consolidation


def consolidate_ingredients(plan: LoadPlan, network: Network) -> DataFrame:
    """Store ingredients under folded names in ``network``, with all recipe links leading to them.

    Names that differ only in case, in outer or repeated white space or in how accents
    are composed become one vertex.  Edges that then share both ends become one, whose
    properties are the latest non-null values of all source rows behind it.
    Returns these edges with ``n_merged``, the number of edges that became one, and
    ``has_vertex``, whether an ingredient vertex has the name.  ``plan`` is only read.
    """
    props = list(plan.schema.edge(CONTAINS).properties)
    accepted = conform_edges(plan.checked_edges(CONTAINS), plan.schema, CONTAINS).accepted
    # For each property the latest value with its order, so that edges can be merged once more.
    latest = [F.max(F.when(F.col(p).isNotNull(), F.struct("_order", p))).alias(p) for p in props]
    edges = persist(accepted.repartition("src", "dst").groupBy("src", "dst").agg(*latest))

    vertices = plan.vertices(INGREDIENT).select(F.col("incredient_name").alias("name"), F.lit(True).alias("has_vertex"))
    names = edges.select(_name("dst").alias("name"), F.lit(False).alias("has_vertex")).unionByName(vertices)
    names = names.groupBy("name").agg(F.max("has_vertex").alias("has_vertex"))
    names = persist(names.withColumn("folded", folded(F.col("name"))))
    known = names.groupBy("folded").agg(F.max("has_vertex").alias("has_vertex"))

    renamed = edges.join(names.select(F.concat(F.lit(_PREFIX), "name").alias("dst"), "folded"), "dst")
    merged = renamed.repartition("src", "folded").groupBy("src", "folded").agg(*[F.max(p)[p].alias(p) for p in props], F.count(F.lit(1)).alias("n_merged"))
    merged = persist(merged.join(known, "folded").withColumn("dst", vertex_id(INGREDIENT, F.col("folded"))))

    stored = known.filter("has_vertex").select(F.col("folded").alias("incredient_name"))
    stored = stored.select(vertex_id(INGREDIENT, F.col("incredient_name")).alias("id"), F.lit(INGREDIENT).alias("label"), "incredient_name")
    network.replace("vertices", INGREDIENT, stored)
    network.replace("edges", CONTAINS, merged.select("src", "dst", F.lit(CONTAINS).alias("label"), *props))
    return network.edges(CONTAINS).drop("label").join(merged.select("src", "dst", "n_merged", "has_vertex"), ["src", "dst"])


# ------------------------------------------------------------------ amounts

UNITS = {
    "ml": {"ml": 1.0, "tsp": 5.0, "teaspoon": 5.0, "tbsp": 15.0, "tablespoon": 15.0, "cup": 240.0},
    "g": {"g": 1.0, "kg": 1000.0, "oz": 28.35, "lb": 453.6},
}
"""For each measure, its units and how much of the measure they hold."""

_NUMBER = r"^(?:(\d+(?:\.\d+)?)|(?:(\d+) )?(?:(\d+)/(\d+)|([½¼¾])))$"


def _number(text: Column) -> Column:
    """``12``, ``1.5``, ``3/4``, ``½`` or ``1 1/2`` as a number; null for anything else."""
    part = lambda group: F.regexp_extract(text, _NUMBER, group).try_cast("double")
    sign = F.regexp_extract(text, _NUMBER, 5)
    fraction = F.when(sign == "½", 0.5).when(sign == "¼", 0.25).when(sign == "¾", 0.75).otherwise(F.try_divide(part(3), part(4)))
    return F.coalesce(part(1), F.coalesce(part(2), F.lit(0.0)) + fraction)


def amount(qty: Column) -> Column:
    """The number a quantity text stands for, the mean for a range (``2-3``, ``2 to 3``); null if unreadable."""
    parts = F.split(F.lower(F.regexp_replace(qty, r"^\s+|\s+$", "")), "-| to ")
    first, second = _number(parts[0]), _number(F.get(parts, F.lit(1)))
    return F.when(F.size(parts) == 1, first).when(F.size(parts) == 2, (first + second) / 2)


def ingredient_amounts(g) -> DataFrame:
    """How much of each ingredient recipes use: ``incredient_name, measure, n_recipes, avg_amount, median_amount``.

    ``measure`` is ``ml``, ``g`` or, for edges without a readable quantity and known unit,
    ``other``, which has no amounts.  Equal texts are counted before they are read, and
    medians come from running counts over all distinct amounts, so a common ingredient
    takes no task of its own.
    """
    texts = g.edges(CONTAINS).groupBy("dst", "qty", "unit").agg(F.count(F.lit(1)).alias("n"))
    unit = F.regexp_replace(F.lower(F.regexp_replace("unit", r"^\s+|\s+$", "")), "s$", "")
    known = F.create_map(*[
        F.lit(x) for measure, units in UNITS.items() for name, factor in units.items() for x in (name, f"{measure} {factor}")
    ])
    found = F.split(F.try_element_at(known, unit), " ")
    read = texts.select(_name("dst").alias("incredient_name"), "n", found[0].alias("measure"), (amount(F.col("qty")) * found[1].cast("double")).alias("amount"))
    readable = F.col("measure").isNotNull() & F.col("amount").isNotNull()
    read = read.withColumns({"measure": F.when(readable, F.col("measure")).otherwise("other"), "amount": F.when(readable, F.col("amount"))})

    group = ["incredient_name", "measure"]
    counts = persist(read.groupBy(*group, "amount").agg(F.sum("n").alias("n")))
    totals = counts.groupBy(*group).agg(F.sum("n").alias("n_recipes"), (F.sum(F.col("amount") * F.col("n")) / F.sum("n")).alias("avg_amount"))
    ordered = persist(running_sum(counts.filter("amount is not null"), [*group, "amount"], "n", "seen"))
    before = ordered.groupBy(*group).agg(F.min(F.col("seen") - F.col("n")).alias("before"), F.sum("n").alias("total"))
    place = ordered.join(before, group).withColumn("seen", F.col("seen") - F.col("before"))
    value_at = lambda k: F.min(F.when(F.col("seen") >= k, F.col("amount")))
    median = (value_at(F.expr("(total + 1) div 2")) + value_at(F.expr("total div 2 + 1"))) / 2
    return totals.join(place.groupBy(*group).agg(median.alias("median_amount")), group, "left")


# -------------------------------------------------------------------- rules

SETS_AT_ONCE = 4096
"""So many sets of ingredients are counted together, which bounds the memory it takes."""


def _bitmaps(baskets: DataFrame, items: int) -> DataFrame:
    """``bits``: for some thousand baskets at a time, one bit per basket for each of ``items`` ingredients."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("codes")
            held = np.zeros((items, -(-len(column) // 64) * 64), bool)
            held[column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())] = True
            yield pa.record_batch([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], names=["bits"])

    return persist(baskets.mapInArrow(pack, "bits binary"))


def _count_sets(bitmaps: DataFrame, items: int, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """In how many baskets each of some equally large sets of ingredients is."""
    wanted = np.array(sets, np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for bits in batch.column("bits"):
                held = np.frombuffer(bits.as_buffer(), np.uint64).reshape(items, -1)
                for start in range(0, len(wanted), SETS_AT_ONCE):
                    some = wanted[start : start + SETS_AT_ONCE]
                    both = held[some[:, 0]]
                    for codes in some.T[1:]:
                        both &= held[codes]
                    total[start : start + SETS_AT_ONCE] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["place", "n"])

    counts = bitmaps.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    return {sets[r["place"]]: r["n"] for r in counts.collect()}


def _larger_sets(sets: Collection[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one ingredient more, of which all sets of one less are among ``sets``."""
    last: dict[tuple[int, ...], list[int]] = {}
    for items in sorted(sets):
        last.setdefault(items[:-1], []).append(items[-1])
    larger = ((*start, a, b) for start, ends in last.items() for a, b in combinations(ends, 2))
    return [items for items in larger if all(items[:k] + items[k + 1 :] in sets for k in range(len(items) - 2))]


def ingredient_rules(g, support_percent: int = 1, confidence_percent: int = 30) -> DataFrame:
    """Rules "recipes with all of these also have that": ``antecedent, consequent, n_recipes, confidence, lift``.

    A rule holds in at least ``support_percent`` of the recipes and in at least
    ``confidence_percent`` of those with its antecedent, both limits included.  Rare
    ingredients can be in no rule, so only frequent ones are gathered for each recipe.
    Sets are counted by size: a set can only be frequent if all smaller ones in it are.
    Recipes are kept as one bit for each frequent ingredient, so counting a set reads few bytes,
    and only the frequent sets, which are about as many as the rules, leave the tasks.
    """
    edges = persist(g.edges(CONTAINS).select("src", _name("dst").alias("name")))
    spark, n = edges.sparkSession, edges.agg(F.count_distinct("src")).first()[0]
    is_frequent = F.col("n_single") * 100 >= support_percent * n
    frequent = edges.groupBy("name").agg(F.count(F.lit(1)).alias("n_single")).filter(is_frequent).orderBy("name").collect()
    if not frequent:
        return spark.createDataFrame([], "antecedent array<string>, consequent string, n_recipes bigint, confidence double, lift double")
    names = [r["name"] for r in frequent]
    codes = spark.createDataFrame(list(enumerate(names)), "code int, name string")
    baskets = edges.join(F.broadcast(codes), "name").groupBy("src").agg(F.collect_list("code").alias("codes"))
    bitmaps = _bitmaps(baskets.select("codes"), len(names))
    level = {(code,): r["n_single"] for code, r in enumerate(frequent)}
    found = dict(level)
    while larger := _larger_sets(level):
        level = {items: k for items, k in _count_sets(bitmaps, len(names), larger).items() if k * 100 >= support_percent * n}
        found |= level

    rows = [([names[code] for code in items], k) for items, k in found.items()]
    sets = persist(spark.createDataFrame(rows, "items array<string>, n_recipes bigint"))
    rules = sets.filter(F.size("items") > 1).select("items", "n_recipes", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    rules = rules.join(sets.select(F.col("items").alias("antecedent"), F.col("n_recipes").alias("n_antecedent")), "antecedent")
    rules = rules.filter(F.col("n_recipes") * 100 >= F.col("n_antecedent") * confidence_percent)
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n_recipes").alias("n_single"))
    confidence = F.col("n_recipes") / F.col("n_antecedent")
    return rules.join(single, "consequent").select(
        "antecedent", "consequent", "n_recipes", confidence.alias("confidence"), (confidence * n / F.col("n_single")).alias("lift")
    )


# -------------------------------------------------------------- substitutes


def ingredient_substitutes(g, min_ingredients: int = 4) -> DataFrame:
    """Ingredients that replace each other: ``ingredient_a, ingredient_b, n_contexts, n_recipes``.

    Two ingredients do so where two recipes are the same but for them; what the recipes share is
    a context.  ``n_recipes`` counts the recipes that show it.  Recipes of fewer than
    ``min_ingredients`` are too small to tell.  A set of ingredients is known by two
    combined hashes, from which that of every smaller set follows without building it.
    Recipes with equal sets are counted first, so copies of a recipe form no pairs.
    """
    hashes = {"h1": F.xxhash64("name"), "h2": F.xxhash64(F.lit("second"), "name")}
    edges = persist(g.edges(CONTAINS).select("src", _name("dst").alias("name")).withColumns(hashes))
    sets = edges.groupBy("src").agg(F.bit_xor("h1").alias("all1"), F.bit_xor("h2").alias("all2"), F.count(F.lit(1)).alias("size"))
    sets = sets.filter(F.col("size") >= min_ingredients)
    sets = sets.groupBy("all1", "all2", "size").agg(F.min("src").alias("src"), F.count(F.lit(1)).alias("n"))
    context = [F.col("all1").bitwiseXOR(F.col("h1")).alias("rest1"), F.col("all2").bitwiseXOR(F.col("h2")).alias("rest2")]
    held = persist(edges.join(sets, "src").select(*context, "size", "name", "n"))
    other = held.withColumnsRenamed({"name": "ingredient_b", "n": "n_b"})
    pairs = held.join(other, ["rest1", "rest2", "size"]).filter(F.col("name") < F.col("ingredient_b"))
    return pairs.groupBy(F.col("name").alias("ingredient_a"), "ingredient_b").agg(
        F.count(F.lit(1)).alias("n_contexts"), F.sum(F.col("n") + F.col("n_b")).alias("n_recipes")
    )
