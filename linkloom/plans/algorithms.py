"""Iterative network algorithms as Spark jobs.

Each iteration is a few joins and aggregations over edge tables; the state
carried between iterations is written with ``checkpoint()`` to the
session's shared checkpoint folder, which cuts the lineage (plans stay
small) and survives the loss of executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.catalog import AVAILABLE_BY, CATEGORIES, CONTAINS, INGREDIENT, RECIPE, RECIPE_NETWORK
from linkloom.plans.analytics import int_key_of, key_of
from linkloom.session import persist as _persist, shuffle_parts


# ------------------------------------------------------ connected components


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge of a canonical edge set (``a < b``) as ``u, v``."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(pairs: DataFrame) -> DataFrame:
    """``a < b`` pairs without self-loops or repeats."""
    out = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = _persist(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.filter(F.col("v") < F.col("u"))
    m = _persist(low.groupBy("u").agg(F.min("v").alias("m")))
    spokes = low.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre)


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether canonical edges ``a < b`` form stars: each leaf has one centre, no centre is a leaf.

    Then every centre is the smallest node of its component, which is where
    the large-star/small-star rounds stop.
    """
    if not edges.groupBy("b").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1).isEmpty():
        return False
    centres = edges.select(F.col("a").alias("n"))
    leaves = edges.select(F.col("b").alias("n"))
    return centres.join(leaves, "n", "left_semi").isEmpty()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id of each node's connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node in O(log^2 n)
    rounds; the loop ends as soon as the edges are such stars.  Each round's
    edge set is written as a table, and so is the smallest neighbour of each
    node before it is joined: Spark splits a hub's rows only when both sides
    of the join are plain tables.  The rounds know nodes by a hash of their id, which is quicker to
    compare and move; the smallest text id, by code points, is found for each component at the end.
    """
    current = _persist(_canonical(edges.select(F.xxhash64("src").alias("a"), F.xxhash64("dst").alias("b"))))
    while not _is_star_forest(current):
        current = _persist(_canonical(_small_star(_canonical(_large_star(current)))))
    labels = _undirected(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("centre"))
    all_nodes = nodes.select("id").unionByName(edges.select(F.col("src").alias("id"))).unionByName(
        edges.select(F.col("dst").alias("id"))
    ).distinct()
    placed = all_nodes.withColumn("u", F.xxhash64("id")).join(labels, "u", "left")
    placed = _persist(placed.select("id", F.coalesce("centre", "u").alias("centre")))
    smallest = _persist(placed.groupBy("centre").agg(F.min("id").alias("component")))
    return placed.join(smallest, "centre").select("id", "component")


def connected_components(g) -> DataFrame:
    """Connected components of the catalogue network, edge direction ignored."""
    nodes = None
    for v in RECIPE_NETWORK.vertices:
        ids = g.vertices(v.name).select("id")
        nodes = ids if nodes is None else nodes.unionByName(ids)
    edges = None
    for e in RECIPE_NETWORK.edges:
        part = g.edges(e.name).select("src", "dst")
        edges = part if edges is None else edges.unionByName(part)
    return components(nodes, edges)


# ------------------------------------------------------------------ pagerank


SPREAD = 8


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-7,
    check_every: int = 5,
    relaxation: float = 0.825,
) -> DataFrame:
    """PageRank over an undirected edge list ``src, dst``: ``id, score``.

    ``P(v) = (1 - d)/N + d * sum over neighbours u of P(u)/deg(u)``, deg the
    number of distinct neighbours; every node has a neighbour, so scores sum
    to one.  Iteration starts from the degree-proportional vector (the fixed
    point without teleport) and is relaxed: ``P <- (1 - w) P + w T(P)`` has
    the same fixed point, and with ``w`` below one it damps the oscillation
    that bipartite networks (recipes and ingredients) give plain power
    iteration, which needs about four times as many iterations for the same
    accuracy.  Every ``check_every`` iterations the scores
    are checkpointed and the loop stops once no score moved by more than
    ``tol`` times itself in the last iteration.  The adjacency, with
    ``1/deg`` attached, is partitioned by source node once and kept, so an
    iteration shuffles only per-partition partial sums.
    """
    spark = edges.sparkSession
    # Nodes are known by a hash of their id, which is quicker to compare, sort and move than text.
    ends = _persist(edges.filter(F.col("src") != F.col("dst")).select("src", "dst", F.xxhash64("src").alias("a"), F.xxhash64("dst").alias("b")))
    names = ends.select(F.col("src").alias("id"), F.col("a").alias("u")).unionByName(ends.select(F.col("dst").alias("id"), F.col("b").alias("u")))
    both = ends.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(ends.select(F.col("b").alias("u"), F.col("a").alias("v")))
    adj = _persist(both.repartition("u", "v").distinct())
    deg = _persist(adj.groupBy("u").agg(F.count(F.lit(1)).alias("deg")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once (lineage cut), then kept partitioned in memory: every iteration
    # joins against it without moving it.  The edges of a node are dealt over
    # SPREAD parts, so no partition holds a whole hub, and each score is copied to
    # all parts.  They are kept in order, so no join has to sort them again.  Lost
    # blocks are re-read from the written table.
    adj = _persist(adj.join(deg, "u").select("u", "v", (1.0 / F.col("deg")).alias("w")))
    adj = adj.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(SPREAD))).repartition(parts, "u", "part").sortWithinPartitions("u", "part").cache()
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint")))
    stats = deg.agg(F.count(F.lit(1)).alias("n"), F.sum("deg").alias("two_e")).first()
    n, two_e = int(stats["n"]), float(stats["two_e"])
    teleport = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        # Neighbours' shares and each node's own relaxed share, summed in one aggregation.
        shares = adj.join(ranks.withColumn("part", every_part), ["u", "part"]).select(
            F.col("v").alias("u"), (F.lit(relaxation * damping) * F.col("p") * F.col("w")).alias("c")
        )
        own = ranks.select("u", (F.lit(1.0 - relaxation) * F.col("p") + F.lit(relaxation * teleport)).alias("c"))
        return shares.unionByName(own).groupBy("u").agg(F.sum("c").alias("p"))

    ranks = _persist(deg.select("u", (F.col("deg") / F.lit(two_e)).alias("p")).repartition(parts, "u"))
    while True:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        previous = _persist(ranks)
        ranks = _persist(step(previous))
        delta = ranks.join(previous.withColumnRenamed("p", "old"), "u").agg(
            F.max(F.abs(F.col("p") - F.col("old")) / F.col("p")).alias("d")
        ).first()["d"]
        if delta is None or delta <= tol:
            break
    adj.unpersist()
    return names.distinct().join(ranks, "u").select("id", F.col("p").alias("score"))


def ingredient_pagerank(g) -> DataFrame:
    """PageRank of ingredient nodes over the recipe-ingredient network."""
    ranks = pagerank(g.edges(CONTAINS).select("src", "dst"))
    prefix = f"{INGREDIENT}:"
    ingredients = ranks.filter(F.col("id").startswith(prefix))
    return ingredients.select(key_of(F.col("id"), INGREDIENT).alias("incredient_name"), "score")


# -------------------------------------------------------- ingredient distance


def ingredient_distance(g, source: str = "kosher salt") -> DataFrame:
    """Recipe hops from one ingredient to every ingredient reachable from it.

    A breadth-first search over the bipartite recipe-ingredient network: each
    level joins the ingredient frontier to the recipes using it (each recipe
    expanded once) and those recipes to their ingredients not seen yet.
    """
    e = _persist(g.edges(CONTAINS).select("src", "dst"))
    start = f"{INGREDIENT}:{source}"
    spark = e.sparkSession
    seen = _persist(e.filter(F.col("dst") == start).select("dst").distinct().withColumn("hops", F.lit(0)))
    frontier = seen.select("dst")
    used = _persist(spark.createDataFrame([], "src string"))
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        recipes = e.join(frontier, "dst", "left_semi").select("src").distinct().join(used, "src", "left_anti")
        recipes = _persist(recipes)
        used = _persist(used.unionByName(recipes))
        reached = e.join(recipes, "src", "left_semi").select("dst").distinct().join(seen, "dst", "left_anti")
        reached = _persist(reached)
        seen = _persist(seen.unionByName(reached.withColumn("hops", F.lit(hops))))
        frontier = reached
    return seen.select(key_of(F.col("dst"), INGREDIENT).alias("incredient_name"), F.col("hops").cast("int"))


# ------------------------------------------------ category affinity propagation


def category_affinity_propagation(g) -> DataFrame:
    """Suggest a category for recipes that have none, spreading until stable.

    Per round, each ingredient carries a vote count per category (recipes
    using it in that category); an uncategorised recipe with ingredients
    takes the category with the most votes over its ingredients (ties: the
    smallest category id).  Recipes assigned in one round vote in the next.
    Votes are aggregated per ingredient first, so no recipe pair is formed.
    Output: ``recipe_id, category_id, round, votes`` for assigned recipes.
    """
    contains = _persist(g.edges(CONTAINS).select("src", "dst"))
    parts = shuffle_parts(contains.sparkSession)
    links = g.edges(AVAILABLE_BY).select("src", int_key_of(F.col("dst"), CATEGORIES).alias("category_id"))
    spark = contains.sparkSession
    known = _persist(links.select("src", "category_id").distinct())
    pending = _persist(contains.select("src").distinct().join(known.select("src"), "src", "left_anti"))
    assigned = _persist(spark.createDataFrame([], "src string, category_id bigint, round int, votes bigint"))
    newly = known
    for rnd in count(1):
        voting = contains.repartition(parts, "src").join(newly.repartition(parts, "src"), "src")
        votes_per_ing = voting.groupBy("dst", "category_id").agg(F.count(F.lit(1)).alias("w"))
        if rnd > 1:
            votes_per_ing = votes_per_ing.unionByName(previous_votes).groupBy("dst", "category_id").agg(
                F.sum("w").alias("w")
            )
        votes_per_ing = _persist(votes_per_ing)
        previous_votes = votes_per_ing
        scores = (
            contains.join(pending, "src", "left_semi")
            .join(votes_per_ing, "dst")
            .groupBy("src", "category_id")
            .agg(F.sum("w").alias("votes"))
        )
        # Most votes first, then the smallest category id.
        best = scores.groupBy("src").agg(
            F.max(F.struct("votes", (-F.col("category_id")).alias("neg"))).alias("b")
        )
        chosen = _persist(
            best.select("src", (-F.col("b.neg")).alias("category_id"), F.lit(rnd).alias("round"), F.col("b.votes").alias("votes"))
        )
        if chosen.isEmpty():
            break
        assigned = _persist(assigned.unionByName(chosen))
        pending = _persist(pending.join(chosen.select("src"), "src", "left_anti"))
        newly = chosen.select("src", "category_id")
    return assigned.select(int_key_of(F.col("src"), RECIPE).alias("recipe_id"), "category_id", "round", "votes")
