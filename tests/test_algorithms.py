"""Network algorithms and sketches against brute-force versions on built networks."""

import math
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.plans import algorithms, analytics
from tests.compare import plan_text


class NetworkView:
    """A tiny network view over in-memory edge and vertex tables."""

    def __init__(self, spark, contains, available=(), recipes=(), categories=(), ingredients=()):
        self.spark = spark
        self._contains = contains
        self._available = available
        self._recipes = recipes
        self._categories = categories
        self._ingredients = ingredients

    def edges(self, label):
        rows = self._contains if label == "contains" else self._available
        if label == "contains":
            data = [(s, d, label, None, None, None) for s, d in rows]
            return self.spark.createDataFrame(data, "src string, dst string, label string, comment string, qty string, unit string")
        return self.spark.createDataFrame([(s, d, label) for s, d in rows], "src string, dst string, label string")

    def vertices(self, label):
        if label == "recipe":
            cols = "id string, label string, recipe_id bigint, title string, sodium string, date string, calories string, descr string, protein string, fat string, rating string"
            return self.spark.createDataFrame([(f"recipe:{k}", label, k) + (None,) * 8 for k in self._recipes], cols)
        if label == "categories":
            return self.spark.createDataFrame(
                [(f"categories:{k}", label, k, f"c{k}") for k in self._categories],
                "id string, label string, category_id bigint, category string",
            )
        return self.spark.createDataFrame(
            [(f"incredient:{n}", label, n) for n in self._ingredients], "id string, label string, incredient_name string"
        )


def _random_contains(seed, n_recipes=60, n_ings=25, hub="salt"):
    rng = np.random.default_rng(seed)
    edges = set()
    for r in range(1, n_recipes + 1):
        k = int(rng.integers(1, 7))
        for i in rng.choice(n_ings, size=k, replace=False):
            edges.add((f"recipe:{r}", f"incredient:i{i:02d}"))
        if rng.random() < 0.3:
            edges.add((f"recipe:{r}", f"incredient:{hub}"))
    # A separate island, a self-contained pair and a recipe with many ingredients.
    edges.add(("recipe:900", "incredient:island"))
    edges.update((f"recipe:901", f"incredient:i{i:02d}") for i in range(n_ings))
    return sorted(edges)


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    contains = _random_contains(seed)
    available = [("recipe:1", "categories:5"), ("recipe:77", "categories:6"), ("recipe:78", "categories:6")]
    g = NetworkView(spark, contains, available, recipes=[1, 2, 3, 500], categories=[5, 6, 7], ingredients=["salt", "lonely"])
    got = {r.id: r.component for r in algorithms.connected_components(g).collect()}
    nodes = {a for a, _ in contains + available} | {b for _, b in contains + available}
    nodes |= {"recipe:1", "recipe:2", "recipe:3", "recipe:500", "categories:5", "categories:6", "categories:7"}
    nodes |= {"incredient:salt", "incredient:lonely"}
    assert got == _union_find_components(sorted(nodes), contains + available)


def test_connected_components_long_chain(spark):
    chain = [(f"recipe:{i:03d}", f"incredient:{i:03d}") for i in range(40)]
    chain += [(f"recipe:{i + 1:03d}", f"incredient:{i:03d}") for i in range(39)]
    g = NetworkView(spark, chain)
    got = {r.id: r.component for r in algorithms.connected_components(g).collect()}
    assert set(got.values()) == {"incredient:000"}


def _pagerank_dense(edges, d=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1
    deg = adj.sum(axis=1)
    m = adj / deg[:, None]
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        p = (1 - d) / n + d * (m.T @ p)
    return {nodes[i]: p[i] for i in range(n)}


def test_pagerank_matches_dense_power_iteration(spark):
    contains = _random_contains(3)
    expected = _pagerank_dense(contains)
    got = {r.incredient_name: r.score for r in algorithms.ingredient_pagerank(NetworkView(spark, contains)).collect()}
    ingredients = {k[len("incredient:"):]: v for k, v in expected.items() if k.startswith("incredient:")}
    assert set(got) == set(ingredients)
    for name, score in ingredients.items():
        assert math.isclose(got[name], score, rel_tol=1e-4)


def _bfs_hops(edges, source):
    by_ing = defaultdict(set)
    by_rec = defaultdict(set)
    for r, i in edges:
        by_ing[i].add(r)
        by_rec[r].add(i)
    start = f"incredient:{source}"
    if start not in by_ing:
        return {}
    hops = {start: 0}
    queue = deque([start])
    while queue:
        i = queue.popleft()
        for r in by_ing[i]:
            for j in by_rec[r]:
                if j not in hops:
                    hops[j] = hops[i] + 1
                    queue.append(j)
    return {k[len("incredient:"):]: v for k, v in hops.items()}


@pytest.mark.parametrize("source", ["i03", "island", "absent"])
def test_ingredient_distance_matches_bfs(spark, source):
    contains = _random_contains(4)
    got = {r.incredient_name: r.hops for r in algorithms.ingredient_distance(NetworkView(spark, contains), source).collect()}
    assert got == _bfs_hops(contains, source)


def test_pair_cooccurrence_matches_brute_force_when_pruning(spark):
    contains = _random_contains(5, n_recipes=200, n_ings=30)
    got = [tuple(r) for r in analytics.ingredient_pair_cooccurrence(NetworkView(spark, contains), top=10, probe_items=6).collect()]
    by_rec = defaultdict(set)
    for r, i in contains:
        by_rec[r].add(i[len("incredient:"):])
    counts = defaultdict(int)
    for items in by_rec.values():
        s = sorted(items)
        for x in range(len(s)):
            for y in range(x + 1, len(s)):
                counts[(s[x], s[y])] += 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
    assert sorted(got) == sorted((k + 1, a, b, n) for k, ((a, b), n) in enumerate(best))


@pytest.mark.parametrize("threshold", [0.75, 0.8, 1.0])
def test_recipe_similarity_matches_brute_force(spark, threshold):
    contains = _random_contains(6, n_recipes=120, n_ings=10)
    # Near copies: recipes 1000-1003 share most of one list.
    base = [f"incredient:i{i:02d}" for i in range(8)]
    contains += [("recipe:1000", x) for x in base] + [("recipe:1001", x) for x in base[:7]]
    contains += [("recipe:1002", x) for x in base[1:] + ["incredient:zz"]] + [("recipe:1003", x) for x in base[:4]]
    # Two very long lists, one ingredient apart, and an exact copy.
    long = [f"incredient:long{i}" for i in range(1500)]
    contains += [("recipe:1004", x) for x in long] + [("recipe:1005", x) for x in long[1:]] + [("recipe:1006", x) for x in long]
    similar = analytics.recipe_similarity(NetworkView(spark, contains), threshold)
    got = {(r.recipe_a, r.recipe_b): (r.n_shared, r.jaccard) for r in similar.collect()}
    sets = defaultdict(set)
    for r, i in contains:
        sets[int(r.split(":")[1])].add(i)
    big = {k: v for k, v in sets.items() if len(v) >= 4}
    expected = {}
    keys = sorted(big)
    for x in range(len(keys)):
        for y in range(x + 1, len(keys)):
            a, b = big[keys[x]], big[keys[y]]
            inter = len(a & b)
            if 100 * inter >= round(100 * threshold) * len(a | b):
                expected[(keys[x], keys[y])] = (inter, inter / len(a | b))
    assert got == expected
    assert (1004, 1006) in got


def test_key_variants_groups(spark):
    names = ["Salt", "salt", " salt\t", "Pepper", "pepper ", "cumin"]
    g = NetworkView(spark, [], ingredients=names)
    got = {r.folded: (r.n_names, list(r.names)) for r in analytics.ingredient_key_variants(g).collect()}
    assert got == {"salt": (3, sorted(["Salt", "salt", " salt\t"])), "pepper": (2, sorted(["Pepper", "pepper "]))}


def test_sketches_within_bounds(spark, sf_small):
    from linkloom.catalog import recipe_plan

    g = recipe_plan(spark, sf_small)
    contains = g.edges("contains").select("src", "dst")
    exact = contains.groupBy("dst").count().collect()
    total = sum(r["count"] for r in exact)
    heavy = {r.incredient_name: r.est_count for r in analytics.approx_top_ingredients(g).collect()}
    for r in exact:
        name = r.dst[len("incredient:"):]
        if r["count"] >= 0.01 * total:
            assert name in heavy and math.isclose(heavy[name], r["count"], rel_tol=0.01)
        if r["count"] < 0.005 * total:
            assert name not in heavy
    members = g.edges("avaialbleBy").select("src", F.substring("dst", 12, 100).cast("bigint").alias("category_id"))
    exact_distinct = {
        r.category_id: r.n
        for r in members.join(contains, "src").groupBy("category_id").agg(F.countDistinct("dst").alias("n")).collect()
    }
    cats = {r.category_id for r in g.vertices("categories").collect()}
    est = {r.category_id: r.est_ingredients for r in analytics.approx_distinct_ingredients_per_category(g).collect()}
    assert set(est) == {c for c in exact_distinct if c in cats}
    for c, v in est.items():
        assert abs(v - exact_distinct[c]) <= 0.05 * exact_distinct[c]
    degrees = sorted(r.n_ingredients for r in analytics.recipe_degree(g).collect())
    n = len(degrees)
    for r in analytics.approx_degree_quantiles(g).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(degrees) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_category_affinity_propagation_spreads_by_votes(spark):
    # recipe:1 and recipe:2 are categorised; recipe:3 shares their ingredients, recipe:4 only recipe:3's.
    contains = [
        ("recipe:1", "incredient:a"),
        ("recipe:2", "incredient:a"),
        ("recipe:2", "incredient:b"),
        ("recipe:3", "incredient:a"),
        ("recipe:3", "incredient:c"),
        ("recipe:4", "incredient:c"),
        ("recipe:5", "incredient:z"),
    ]
    available = [("recipe:1", "categories:7"), ("recipe:2", "categories:7"), ("recipe:2", "categories:9")]
    g = NetworkView(spark, contains, available)
    got = {r.recipe_id: (r.category_id, r.round) for r in algorithms.category_affinity_propagation(g).collect()}
    assert got == {3: (7, 1), 4: (7, 2)}


def test_connected_components_on_odd_tables(spark, odd):
    from linkloom.catalog import recipe_plan

    g = recipe_plan(spark, odd)
    got = {r.id: r.component for r in algorithms.connected_components(g).collect()}
    edges = [(r.src, r.dst) for label in ("contains", "avaialbleBy") for r in g.edges(label).select("src", "dst").collect()]
    nodes = {r.id for label in ("recipe", "categories", "incredient") for r in g.vertices(label).select("id").collect()}
    nodes |= {a for a, _ in edges} | {b for _, b in edges}
    assert got == _union_find_components(sorted(nodes), edges)


def test_equal_recipes_are_similar_to_each_other_and_to_the_same_ones(spark):
    sets = {1: "abcdefgh", 2: "abcdefgh", 3: "abcdefgx", 4: "abcdefgx", 5: "klmnopqr", 6: "abc", 7: "abc"}
    contains = [(f"recipe:{r}", f"incredient:{i}") for r, items in sets.items() for i in items]
    found = analytics.recipe_similarity(NetworkView(spark, contains))
    assert "bit_count" in plan_text(found) or "bit_count" in plan_text(found.select("n_shared"))
    pairs = {(r["recipe_a"], r["recipe_b"]): (r["n_shared"], r["jaccard"]) for r in found.collect()}
    equal, alike = (8, 1.0), (7, 7 / 9)
    assert pairs == {(1, 2): equal, (3, 4): equal, (1, 3): alike, (1, 4): alike, (2, 3): alike, (2, 4): alike}
