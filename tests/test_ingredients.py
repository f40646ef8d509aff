"""Ingredient jobs and the refresh of a store, against direct calculations in Python."""

import re
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from linkloom.catalog import RECIPE_LOAD, RECIPE_NETWORK, recipe_plan, source_tables
from linkloom.network import Network
from linkloom.plans import catalogue_queries as q
from linkloom.plans import ingredients
from linkloom.plans.ingredients import UNITS, amount, consolidate_ingredients, ingredient_amounts, ingredient_rules
from linkloom.plans.load import LoadPlan
from linkloom.plans.refresh import _changes, refresh_network
from linkloom.session import new_work_dir
from tests.compare import plan_text


@pytest.fixture(scope="module")
def edges(spark, odd):
    return [r.asDict() for r in recipe_plan(spark, odd).edges("contains").collect()]


def name(edge):
    return edge["dst"].removeprefix("incredient:")


def read_amount(text):
    def number(part):
        part = part.replace("½", "1/2").replace("¼", "1/4").replace("¾", "3/4")
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", part):
            return Fraction(part)
        if re.fullmatch("([0-9]+ )?[0-9]+/0*[1-9][0-9]*", part):
            return sum(map(Fraction, part.split(" ")))
        return None

    parts = [number(part) for part in re.split("-| to ", (text or "").strip().lower())]
    return None if None in parts or len(parts) > 2 else sum(parts) / len(parts)


def test_amounts_are_read(spark):
    texts = ["1", " 1.5 ", "3/4", "½", "1 1/2", "2 ¼", "2-3", "1/2 TO 1", "1 - 2", "1-2-3", "a pinch", "", "1/0", "1.", ".5", "-1", "1½", "٣", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(amount(F.col("t"))).collect()]
    assert got == [1, 1.5, 0.75, 0.5, 1.5, 2.25, 2.5, 0.75] + [None] * 11


def test_ingredient_amounts(spark, odd, edges):
    groups = defaultdict(list)
    for edge in edges:
        unit, value = re.sub("s$", "", (edge["unit"] or "").strip().lower()), read_amount(edge["qty"])
        measure = next((m for m, units in UNITS.items() if unit in units and value is not None), "other")
        groups[name(edge), measure].append(float(value) * UNITS[measure][unit] if measure != "other" else None)
    found = {(r[0], r[1]): r[2:] for r in ingredient_amounts(recipe_plan(spark, odd)).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        expected = (None, None) if key[1] == "other" else (pytest.approx(statistics.mean(values)), pytest.approx(statistics.median(values)))
        assert found[key] == (len(values), *expected)


def test_ingredient_rules(spark, odd, edges):
    holders = defaultdict(set)
    for edge in edges:
        holders[name(edge)].add(edge["src"])
    n = len({edge["src"] for edge in edges})
    single = {frozenset([item]): have for item, have in holders.items() if 100 * len(have) >= n}
    level, found = dict(single), dict(single)
    while level:  # each larger set adds one frequent ingredient
        level = {a | b: have & also for a, have in level.items() for b, also in single.items() if not b <= a and 100 * len(have & also) >= n}
        found |= level
    expected = set()
    for items, have in found.items():
        for b in items if len(items) > 1 else ():
            rest = found[items - {b}]
            if 100 * len(have) >= 30 * len(rest):
                expected.add((tuple(sorted(items - {b})), b, len(have), round(len(have) / len(rest), 9), round(len(have) / len(rest) * n / len(holders[b]), 9)))
    rules = ingredient_rules(recipe_plan(spark, odd)).collect()
    assert len(rules) == len(expected) > 100
    assert {(tuple(r[0]), r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in rules} == expected


class _Edges:
    def __init__(self, df):
        self.df = df

    def edges(self, label):
        return self.df


def test_rules_include_both_limits(spark):
    # 700 recipes: 7 hold a and b, which is 1 %; 3 of the 10 with c hold d too, below 1 %.
    links = [(f"recipe:{i}", "incredient:a") for i in range(7)] + [(f"recipe:{i}", "incredient:b") for i in range(7)]
    links += [(f"recipe:{i}", "incredient:x") for i in range(700)] + [(f"recipe:{i}", "incredient:c") for i in range(10)]
    links += [(f"recipe:{i}", "incredient:d") for i in range(7, 10)]
    df = spark.createDataFrame(links, "src string, dst string")
    found = {(tuple(r[0]), r[1]): (r[2], r[3], r[4]) for r in ingredient_rules(_Edges(df)).collect()}
    assert found[("a",), "b"] == (7, 1.0, 100.0) and found[("a", "c", "x"), "b"] == (7, 1.0, 100.0)
    assert ("x",) not in {a for a, _ in found} and not any("d" in [*a, b] for a, b in found)
    assert ingredient_rules(_Edges(df.limit(0))).count() == 0


def test_sets_are_counted_over_all_bitmaps(spark):
    """Recipes are counted as bits, a bounded number of them at a time, and the counts are added up."""
    baskets = spark.range(0, 25000, 1, 2).selectExpr("filter(array(0, 1, 2), k -> id % (k + 2) = 0) codes")
    bitmaps = ingredients._bitmaps(baskets, 3)
    assert bitmaps.count() > 2 and bitmaps.selectExpr("max(length(bits))").first()[0] <= 3 * 1256
    counts = ingredients._count_sets(bitmaps, 3, [(0, 1), (0, 2), (1, 2)])
    assert counts == {(0, 1): len(range(0, 25000, 6)), (0, 2): len(range(0, 25000, 4)), (1, 2): len(range(0, 25000, 12))}


def test_refresh_removes_and_empties(spark, odd):
    tables = source_tables(spark, odd)
    first = LoadPlan(RECIPE_LOAD, {k: tables[k] for k in ("recipes", "recipe_categories")})
    second = LoadPlan(RECIPE_LOAD, {
        "recipes": tables["recipes"].filter("recipe_id % 3 != 0").withColumn("rating", F.expr("if(recipe_id % 2 = 0, null, rating)")),
        "recipe_categories": tables["recipe_categories"].filter("category_id != 7"),
    })
    network = Network(spark, new_work_dir(spark, "refresh"), "n", RECIPE_NETWORK)
    state = lambda plan: {r["id"]: tuple(r) for r in plan.vertices("recipe").collect()} | {(r["src"], r["dst"]): tuple(r) for r in plan.edges("avaialbleBy").collect()}
    assert {r["change"] for r in refresh_network(network, first).collect()} == {"added"}
    old, new = state(first), state(second)
    changes = {r["id"] or (r["src"], r["dst"]): r["change"] for r in refresh_network(network, second).collect()}
    expected = {k: "removed" for k in old.keys() - new.keys()} | {k: "added" for k in new.keys() - old.keys()}
    assert changes == expected | {k: "changed" for k in old.keys() & new.keys() if old[k] != new[k]}
    assert state(network) == new
    assert refresh_network(network, second).count() == 0


def test_refresh_compares_rows_by_hash(spark):
    rows = [[(1, None, "a")], [(1, "a", None)]]  # a value moves to the property beside it
    before, after = (spark.createDataFrame(r, "id long, title string, descr string") for r in rows)
    changes = _changes(before, after, ["id"], "recipe")
    assert "struct(" not in plan_text(changes)
    assert [r["change"] for r in changes.collect()] == ["changed"]
    assert _changes(before, before, ["id"], "recipe").isEmpty()
