"""Questions answered from the recipe catalogue network.

Every function takes a *network view*: anything with ``vertices(label)`` and
``edges(label)`` returning the stored shapes, i.e. a stored
:class:`~linkloom.network.Network` or a lazy :class:`~linkloom.plans.load.LoadPlan`.

Design notes for large inputs:

* counts are aggregated *before* joining with vertex tables, so joins see one
  row per key instead of one per edge;
* edges are unique per ``(src, dst)``, so ``count`` equals a distinct count
  and no ``countDistinct`` (a second shuffle) is needed;
* pair queries (co-occurring ingredients, similar recipes) prune candidates
  with exact bounds before any pair is formed, and pairs are aggregated in
  the same stage that forms them (partial aggregation), so only
  ``(a, b, count)`` partials are shuffled;
* hot keys (an ingredient on a tenth of all edges, recipes linked from
  everywhere) are absorbed by map-side aggregation and AQE's skew-join
  splitting.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.catalog import (
    AVAILABLE_BY,
    CATEGORIES,
    CONTAINS,
    INGREDIENT,
    RECIPE,
    RECIPE_NETWORK,
)
from linkloom.functions.folding import folded
from linkloom.functions.ids import integer_key_from_text
from linkloom.functions.text import text_form
from linkloom.plans.ranking import dense_order_ids
from linkloom.session import persist, shuffle_parts


def key_of(id_col: Column, label: str) -> Column:
    """The key text of a vertex id of ``label`` (the id without ``<label>:``)."""
    return F.substring(id_col, len(label) + 2, 1 << 30)


def int_key_of(id_col: Column, label: str) -> Column:
    return key_of(id_col, label).cast("bigint")


# ------------------------------------------------------------ simple counts


def ingredient_recipe_counts(g) -> DataFrame:
    """Ingredient vertices with the number of recipes whose contains edges reach them."""
    counts = g.edges(CONTAINS).groupBy("dst").agg(F.count(F.lit(1)).alias("n_recipes"))
    v = g.vertices(INGREDIENT).select("id", "incredient_name")
    return v.join(counts, v["id"] == counts["dst"]).select("incredient_name", "n_recipes")


def category_recipe_counts(g) -> DataFrame:
    """Every category vertex with its number of distinct linked recipes (0 included)."""
    counts = g.edges(AVAILABLE_BY).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    c = g.vertices(CATEGORIES).select("id", "category_id", "category")
    out = c.join(counts, c["id"] == counts["dst"], "left")
    return out.select("category_id", "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_recipes"))


def recipe_degree(g) -> DataFrame:
    """Every recipe vertex with its numbers of contains and avaialbleBy edges."""
    ing = g.edges(CONTAINS).groupBy("src").agg(F.count(F.lit(1)).alias("n_ingredients"))
    cat = g.edges(AVAILABLE_BY).groupBy("src").agg(F.count(F.lit(1)).alias("n_categories"))
    r = g.vertices(RECIPE).select("id", "recipe_id")
    out = r.join(ing, r["id"] == ing["src"], "left").drop("src")
    out = out.join(cat, out["id"] == cat["src"], "left")
    return out.select(
        "recipe_id",
        F.coalesce("n_ingredients", F.lit(0)).cast("bigint").alias("n_ingredients"),
        F.coalesce("n_categories", F.lit(0)).cast("bigint").alias("n_categories"),
    )


def _all_vertex_ids(g) -> DataFrame:
    frames = [g.vertices(v.name).select("id") for v in RECIPE_NETWORK.vertices]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _all_edges(g) -> DataFrame:
    frames = [g.edges(e.name).select("label", "src", "dst") for e in RECIPE_NETWORK.edges]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dangling_edges(g) -> DataFrame:
    """Stored edges whose src or dst is not the id of any vertex."""
    ids = _all_vertex_ids(g)
    edges = _all_edges(g)
    out = edges.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "left")
    out = out.join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left")
    out = out.filter(F.col("src_ok").isNull() | F.col("dst_ok").isNull())
    missing = (
        F.when(F.col("src_ok").isNull() & F.col("dst_ok").isNull(), "both")
        .when(F.col("src_ok").isNull(), "src")
        .otherwise("dst")
    )
    return out.select("label", "src", "dst", missing.alias("missing"))


def orphan_vertices(g) -> DataFrame:
    """Vertices of any label that are neither the src nor the dst of any edge."""
    edges = _all_edges(g)
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    frames = [g.vertices(v.name).select("id", "label") for v in RECIPE_NETWORK.vertices]
    verts = frames[0]
    for f in frames[1:]:
        verts = verts.unionByName(f)
    return verts.join(ends, "id", "left_anti")


# ------------------------------------------------------------- categories


def _members(g) -> DataFrame:
    """``src, category_id`` for avaialbleBy edges that end at a category vertex."""
    c = g.vertices(CATEGORIES).select("id", "category_id")
    e = g.edges(AVAILABLE_BY).select("src", "dst")
    return e.join(c, e["dst"] == c["id"]).select("src", "category_id")


def category_top_ingredients(g, top: int = 10, buckets: int = 16) -> DataFrame:
    """Per category, the ``top`` ingredients used by most of its member recipes.

    A two-phase top-k: first the best ``top`` per category and hash bucket of
    ingredient names, then the best ``top`` per category among those few, so
    a category with a huge number of distinct ingredients is ranked by many
    tasks.  Ties go to the smaller name, a total order, so the two phases
    agree with one global ranking.

    Links are joined by recipe in every part the session shuffles to.  A recipe has
    one link at most to each ingredient, so parts stay even.
    """
    contains = g.edges(CONTAINS).select("src", "dst")
    parts = shuffle_parts(contains.sparkSession)
    joined = _members(g).repartition(parts, "src").join(contains.repartition(parts, "src"), "src")
    per = joined.groupBy("category_id", "dst").agg(F.count(F.lit(1)).alias("n_recipes"))
    per = per.withColumn("incredient_name", key_of(F.col("dst"), INGREDIENT))
    order = [F.col("n_recipes").desc(), F.col("incredient_name")]
    per = per.withColumn("bucket", F.pmod(F.xxhash64("incredient_name"), F.lit(buckets)))
    local = per.withColumn("r", F.row_number().over(Window.partitionBy("category_id", "bucket").orderBy(*order)))
    local = local.filter(F.col("r") <= top)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("category_id").orderBy(*order)))
    ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("category_id", F.col("rank").cast("int"), "incredient_name", "n_recipes")


def _category_member_recipes(g, columns: list[str]) -> DataFrame:
    r = g.vertices(RECIPE).select("id", *[F.col(c).try_cast("double").alias(c) for c in columns])
    e = g.edges(AVAILABLE_BY).select("src", "dst")
    return e.join(r, e["src"] == r["id"]).drop("id", "src")


def category_rating_stats(g) -> DataFrame:
    """Per category vertex: member recipe vertices and their rating summary."""
    m = _category_member_recipes(g, ["rating"])
    stats = m.groupBy("dst").agg(
        F.count(F.lit(1)).alias("n_recipes"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    c = g.vertices(CATEGORIES).select("id", "category_id")
    out = c.join(stats, c["id"] == stats["dst"], "left")
    return out.select(
        "category_id",
        F.coalesce("n_recipes", F.lit(0)).cast("bigint").alias("n_recipes"),
        F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated"),
        "avg_rating",
        "min_rating",
        "max_rating",
    )


def category_nutrition_stats(g) -> DataFrame:
    """Per category vertex: mean calories and sodium of member recipe vertices."""
    m = _category_member_recipes(g, ["calories", "sodium"])
    stats = m.groupBy("dst").agg(
        F.count("calories").alias("n_calories"),
        F.avg("calories").alias("avg_calories"),
        F.count("sodium").alias("n_sodium"),
        F.avg("sodium").alias("avg_sodium"),
    )
    c = g.vertices(CATEGORIES).select("id", "category_id")
    out = c.join(stats, c["id"] == stats["dst"], "left")
    return out.select(
        "category_id",
        F.coalesce("n_calories", F.lit(0)).cast("bigint").alias("n_calories"),
        "avg_calories",
        F.coalesce("n_sodium", F.lit(0)).cast("bigint").alias("n_sodium"),
        "avg_sodium",
    )


def category_overlap(g) -> DataFrame:
    """Pairs of category ids (dangling ones included) sharing recipes, with how many.

    Pairs are formed per recipe and counted in the same stage (partial
    aggregation), so a recipe linked to every category costs CPU, not shuffle.
    """
    e = g.edges(AVAILABLE_BY).select("src", int_key_of(F.col("dst"), CATEGORIES).alias("cat"))
    a, b = e.alias("a"), e.alias("b")
    pairs = a.join(b, (F.col("a.src") == F.col("b.src")) & (F.col("a.cat") < F.col("b.cat")))
    return pairs.groupBy(F.col("a.cat").alias("category_a"), F.col("b.cat").alias("category_b")).agg(
        F.count(F.lit(1)).alias("n_recipes")
    )


# ---------------------------------------------------------------- recipes


def recipes_per_month(g) -> DataFrame:
    """Recipe vertices per UTC calendar month of their date, with mean rating."""
    r = g.vertices(RECIPE).select(
        F.substring("date", 1, 7).alias("month"), F.col("rating").try_cast("double").alias("rating")
    )
    return r.groupBy("month").agg(F.count(F.lit(1)).alias("n_recipes"), F.avg("rating").alias("avg_rating"))


def recipe_neighbors(g, recipe_key: int = 1) -> DataFrame:
    """Recipes sharing ingredients with one recipe, with how many they share."""
    target = f"{RECIPE}:{recipe_key}"
    e = g.edges(CONTAINS).select("src", "dst")
    mine = e.filter(F.col("src") == target).select("dst")
    others = e.filter(F.col("src") != target).join(mine, "dst", "left_semi")
    counts = others.groupBy("src").agg(F.count(F.lit(1)).alias("n_shared"))
    return counts.select(int_key_of(F.col("src"), RECIPE).alias("recipe_id"), "n_shared")


def recipe_card(g) -> DataFrame:
    """Each recipe vertex with its title and full ingredient list, sorted by name."""
    item = F.struct(
        key_of(F.col("dst"), INGREDIENT).alias("name"),
        F.col("qty"),
        F.col("unit"),
        F.col("comment"),
    )
    lists = g.edges(CONTAINS).groupBy("src").agg(F.array_sort(F.collect_list(item)).alias("ingredients"))
    r = g.vertices(RECIPE).select("id", "recipe_id", "title")
    out = r.join(lists, r["id"] == lists["src"], "left")
    empty = F.array().cast(
        T.ArrayType(
            T.StructType(
                [T.StructField(n, T.StringType()) for n in ("name", "qty", "unit", "comment")]
            )
        )
    )
    return out.select("recipe_id", "title", F.coalesce("ingredients", empty).alias("ingredients"))


# ------------------------------------------------------------ ingredients


def ingredient_key_variants(g) -> DataFrame:
    """Groups of stored ingredient names that fold to the same text."""
    names = g.vertices(INGREDIENT).select("incredient_name")
    f = names.withColumn("folded", folded(F.col("incredient_name")))
    groups = f.groupBy("folded").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("incredient_name")).alias("names")
    )
    return groups.filter(F.col("n_names") >= 2)


def ingredient_pair_cooccurrence(g, top: int = 100, probe_items: int = 200) -> DataFrame:
    """The ``top`` ingredient pairs appearing together in the most recipes.

    Exact, without forming every pair.  Counting pairs among the
    ``probe_items`` most frequent ingredients gives a lower bound ``L`` on the
    ``top``-th best pair count.  A pair reaching ``L`` needs both ingredients
    in at least ``L`` recipes, so only those ingredients' edges form pairs,
    and only pairs counting at least ``L`` survive.  When every such
    ingredient is already among the probed ones, the probe's counts are the
    answer and no second pass runs.  ``probe_items`` bounds the pairs one
    recipe contributes to the probe.
    """
    e = g.edges(CONTAINS).select("src", "dst")
    freq = persist(e.groupBy("dst").agg(F.count(F.lit(1)).alias("f")))
    ranked = freq.orderBy(F.col("f").desc(), F.col("dst")).limit(probe_items + 1).collect()
    probe_names = [r["dst"] for r in ranked[:probe_items]]
    next_freq = ranked[probe_items]["f"] if len(ranked) > probe_items else 0
    probe = e.sparkSession.createDataFrame([(n,) for n in probe_names], "dst string")
    probe_pairs = persist(_pair_counts(e.join(F.broadcast(probe), "dst", "left_semi")))
    kth = probe_pairs.orderBy(F.col("n_recipes").desc()).limit(top).agg(
        F.min("n_recipes").alias("kth"), F.count(F.lit(1)).alias("k")
    ).first()
    bound = int(kth["kth"]) if kth["k"] == top else 1
    if next_freq < bound:
        pairs = probe_pairs.filter(F.col("n_recipes") >= bound)
    else:
        heavy = freq.filter(F.col("f") >= bound).select("dst")
        pairs = _pair_counts(e.join(heavy, "dst", "left_semi")).filter(F.col("n_recipes") >= bound)
    named = pairs.select(
        key_of(F.col("a"), INGREDIENT).alias("ingredient_a"),
        key_of(F.col("b"), INGREDIENT).alias("ingredient_b"),
        "n_recipes",
    )
    w = Window.orderBy(F.col("n_recipes").desc(), "ingredient_a", "ingredient_b")
    best = named.orderBy(F.col("n_recipes").desc(), "ingredient_a", "ingredient_b").limit(top)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "ingredient_a", "ingredient_b", "n_recipes")


def _pair_counts(e: DataFrame) -> DataFrame:
    """``a < b, n_recipes`` over pairs of dst ids sharing a src."""
    left, right = e.alias("l"), e.alias("r")
    pairs = left.join(right, (F.col("l.src") == F.col("r.src")) & (F.col("l.dst") < F.col("r.dst")))
    return pairs.groupBy(F.col("l.dst").alias("a"), F.col("r.dst").alias("b")).agg(
        F.count(F.lit(1)).alias("n_recipes")
    )


def recipe_similarity(g, threshold: float = 0.75, min_size: int = 4) -> DataFrame:
    """Pairs of recipes whose ingredient sets have Jaccard similarity >= ``threshold``.

    An exact prefix-filtering similarity join (PPJoin, Xiao et al. 2008).
    Ingredients are ordered from rarest to most common; two sets reaching the
    threshold share one of the first ``|x| - ceil(t |x|) + 1`` ingredients of
    each.  Candidates are formed only on shared prefix ingredients and must
    pass, inside the join, a size filter and a positional filter: at their
    first shared ingredient (positions ``i``, ``j``) the overlap can be at
    most ``1 + min(|x| - i, |y| - j)``, which must reach the overlap that
    Jaccard >= t requires, ``ceil(t / (1 + t) * (|x| + |y|))``.  A third filter
    compares bitmaps: each ingredient flips one bit of its recipe's, so two of them
    differ in at most as many bits as the sets do in ingredients.  Few pairs pass that are
    not similar, so the pairs that are written grow with the result.  Survivors
    are verified by counting shared edges with joins, in integer arithmetic.

    Recipes with the same set, known by its size and two combined hashes, are compared
    as one and told apart in the result.
    """
    num, den = Fraction(str(threshold)).as_integer_ratio()
    e = g.edges(CONTAINS).select("src", "dst")
    # Written before they are joined, the counts are plain tables, and Spark can split a join on a frequent key.
    h1, h2 = F.xxhash64("dst"), F.xxhash64(F.lit("second"), "dst")
    flipped = F.expr("shiftleft(1L, cast(h1 & 63 as int))")
    words = [F.bit_xor(F.when(F.expr("shiftright(h1, 6) & 3") == k, flipped).otherwise(F.lit(0).cast("bigint"))).alias(f"m{k}") for k in range(4)]
    masks = [f"m{k}" for k in range(4)]
    sets = e.withColumns({"h1": h1, "h2": h2}).groupBy("src").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("all1"), F.bit_xor("h2").alias("all2"), *words
    )
    sets = persist(sets.filter(F.col("n") >= min_size))
    same = ["n", "all1", "all2"]
    size = persist(sets.groupBy(*same, *masks).agg(F.min("src").alias("src")))
    members = persist(sets.select("src", *same).join(size.select(*same, F.col("src").alias("first")), same).select("src", "first", "n"))
    freq = persist(e.groupBy("dst").agg(F.count(F.lit(1)).alias("f")))
    e = persist(e.join(size.select("src", "n", *masks), "src").join(freq, "dst"))
    # Position of each ingredient in its recipe's rarest-first order, from one global sort:
    # a huge list spreads over several tasks.
    ranked = persist(dense_order_ids(e, ["src", "f", "dst"], "g"))
    first = persist(ranked.groupBy("src").agg(F.min("g").alias("g0")))
    positioned = ranked.join(first, "src").withColumn("pos", F.col("g") - F.col("g0") + 1)
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(num) / F.lit(den)) + 1
    prefix = positioned.filter(F.col("pos") <= prefix_len).select("src", "dst", "n", "pos", *masks)
    # Size bands [r^k, r^(k+1)) with r = 1/t: sets that can reach the threshold
    # lie in the same or adjacent bands, so the join key is (ingredient, band)
    # and an ingredient common to many prefixes is split by set size.
    prefix = prefix.withColumn("band", _size_band(F.col("n"), den, num))
    a = prefix.withColumn("jb", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))).alias("a")
    b = prefix.withColumn("jb", F.col("band")).alias("b")
    na, nb = F.col("a.n"), F.col("b.n")
    differing = sum((F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in masks), F.lit(0))
    bound = F.least(na - F.col("a.pos"), nb - F.col("b.pos")) + 1
    cand = a.join(
        b,
        (F.col("a.dst") == F.col("b.dst"))
        & (F.col("a.jb") == F.col("b.jb"))
        & (F.col("a.src") < F.col("b.src"))
        & (nb * den >= na * num)
        & (na * den >= nb * num)
        & (bound * (num + den) >= (na + nb) * num)
        & (differing * (num + den) <= (na + nb) * (den - num)),
    ).select(F.col("a.src").alias("x"), F.col("b.src").alias("y"), na.alias("nx"), nb.alias("ny"))
    cand = cand.distinct()
    ex = e.select(F.col("src").alias("x"), F.col("dst"))
    ey = e.select(F.col("src").alias("y"), F.col("dst"))
    shared = cand.join(ex, "x").join(ey, ["y", "dst"]).groupBy("x", "y", "nx", "ny").agg(
        F.count(F.lit(1)).alias("n_shared")
    )
    union = F.col("nx") + F.col("ny") - F.col("n_shared")
    similar = shared.filter(F.col("n_shared") * den >= union * num)
    # From sets back to recipes: those of two similar sets, and those that share one.
    mx, my = members.select(F.col("first").alias("x"), F.col("src").alias("rx")), members.select(F.col("first").alias("y"), F.col("src").alias("ry"))
    similar = similar.join(mx, "x").join(my, "y").select(F.col("rx").alias("x"), F.col("ry").alias("y"), "nx", "ny", "n_shared")
    equal = members.alias("l").join(members.alias("r"), (F.col("l.first") == F.col("r.first")) & (F.col("l.src") < F.col("r.src")))
    n = F.col("l.n")
    equal = equal.select(F.col("l.src").alias("x"), F.col("r.src").alias("y"), n.alias("nx"), n.alias("ny"), n.alias("n_shared"))
    similar = similar.unionByName(equal)
    kx, ky = int_key_of(F.col("x"), RECIPE), int_key_of(F.col("y"), RECIPE)
    return similar.select(
        F.least(kx, ky).alias("recipe_a"),
        F.greatest(kx, ky).alias("recipe_b"),
        "n_shared",
        (F.col("n_shared") / union).cast("double").alias("jaccard"),
    )


def _size_band(n: Column, ratio_num: int, ratio_den: int, limit: int = 10**15) -> Column:
    """``k`` with ``r^k <= n < r^(k+1)`` for ``r = ratio_num / ratio_den``, in exact integers.

    ``ceil(r^k) <= n`` exactly when ``r^k <= n`` for an integer ``n``, so the
    band boundaries are the integers ``ceil(r^k)``, computed with fractions.
    With ``r = 1`` only equal sizes can match, and every size is a band.
    """
    if ratio_num == ratio_den:
        return n
    r = Fraction(ratio_num, ratio_den)
    bounds, x = [], Fraction(1)
    while x <= limit:
        bounds.append(math.ceil(x))
        x *= r
    return F.size(F.filter(F.array(*[F.lit(v) for v in bounds]), lambda v: v <= n)) - 1


# --------------------------------------------------------------- sketches


def approx_distinct_ingredients_per_category(g, rsd: float | None = None) -> DataFrame:
    """Distinct ingredients over each category's member recipes.

    By default the count is exact: ``(category, ingredient)`` pairs are
    de-duplicated map-side and counted after one shuffle, which is small here
    and meets any error bound, small categories included.  With ``rsd`` it is
    a HyperLogLog++ sketch of that relative standard deviation instead.
    """
    contains = g.edges(CONTAINS).select("src", "dst")
    joined = _members(g).join(contains, "src")
    if rsd is not None:
        return joined.groupBy("category_id").agg(
            F.approx_count_distinct("dst", rsd).cast("double").alias("est_ingredients")
        )
    pairs = joined.select("category_id", "dst").distinct()
    return pairs.groupBy("category_id").agg(F.count(F.lit(1)).cast("double").alias("est_ingredients"))


def approx_degree_quantiles(g, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy) of ingredients per recipe vertex."""
    deg = recipe_degree(g)
    qs = F.array(*[F.lit(q) for q in quantiles])
    approx = deg.agg(F.percentile_approx("n_ingredients", qs, accuracy).alias("v"))
    return approx.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"), F.col("value").cast("double").alias("value")
    )


def approx_top_ingredients(g, support: float = 0.01) -> DataFrame:
    """Ingredients on at least ``support`` of all contains edges, with their counts.

    Counts come from one aggregation with map-side combining; the total is a
    scalar subquery over the same aggregate.
    """
    counts = g.edges(CONTAINS).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    heavy = counts.filter(F.col("n") >= F.lit(support) * total)
    return heavy.select(key_of(F.col("dst"), INGREDIENT).alias("incredient_name"), F.col("n").cast("double").alias("est_count"))


# ---------------------------------------------------------- network profile


def vertex_properties_long(g) -> DataFrame:
    """Every non-null stored vertex property (key included) as ``id, label, property, value``."""
    frames = []
    for v in RECIPE_NETWORK.vertices:
        df = g.vertices(v.name)
        cols = [v.key, *v.properties]
        types = {f.name: f.dataType for f in df.schema.fields}
        entries = F.array(
            *[F.struct(F.lit(c).alias("property"), text_form(F.col(c), types[c]).alias("value")) for c in cols]
        )
        long = df.select("id", "label", F.inline(entries))
        frames.append(long.filter(F.col("value").isNotNull()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def property_null_profile(g) -> DataFrame:
    """Per label and stored property: rows, nulls, empty texts and filled values."""
    frames = []
    labelled = [(v.name, g.vertices(v.name), v.properties) for v in RECIPE_NETWORK.vertices]
    labelled += [(e.name, g.edges(e.name), e.properties) for e in RECIPE_NETWORK.edges]
    for name, df, props in labelled:
        if not props:
            continue
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for p in props:
            aggs += [F.count_if(F.col(p).isNull()).alias(f"{p}__null"), F.count_if(F.col(p) == "").alias(f"{p}__empty")]
        stats = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(F.lit(p).alias("property"), F.col(f"{p}__null").alias("n_null"), F.col(f"{p}__empty").alias("n_empty"))
                for p in props
            ]
        )
        long = stats.select(F.lit(name).alias("label"), "n_rows", F.inline(entries))
        frames.append(
            long.select(
                "label",
                "property",
                "n_rows",
                "n_null",
                "n_empty",
                (F.col("n_rows") - F.col("n_null") - F.col("n_empty")).alias("n_filled"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ source keys


def recipe_key_collisions(links: DataFrame) -> DataFrame:
    """Recipe keys written in more than one way among valid link key texts."""
    texts = links.select(F.col("recipe_id").alias("text")).filter(F.col("text").isNotNull()).distinct()
    keyed = texts.select(integer_key_from_text(F.col("text")).alias("recipe_id"), "text").filter(
        F.col("recipe_id").isNotNull()
    )
    groups = keyed.groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("n_texts"), F.array_sort(F.collect_list("text")).alias("texts")
    )
    return groups.filter(F.col("n_texts") >= 2)

