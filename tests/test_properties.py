"""Property tests: key parsing, ids, merge order-independence, plan shape, failures."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.catalog import RECIPE_NETWORK, RECIPE_LOAD, source_tables
from linkloom.functions.ids import integer_key_from_text, vertex_id
from linkloom.network import Network
from linkloom.operators import merge
from linkloom.operators.merge import merge_latest, merge_repeated
from linkloom.plans.load import LoadPlan, load_network
from linkloom.session import new_work_dir

KEY = re.compile(r"^[ \t\n\x0b\f\r]*([0-9]{1,18})[ \t\n\x0b\f\r]*$")
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

key_texts = st.one_of(
    st.text(alphabet=" \t0123456789x.-+ \n", max_size=22),
    st.integers(min_value=0, max_value=10**20).map(str),
    st.integers(min_value=0, max_value=10**6).map(lambda n: f"{n:012d}"),
)


@SETTINGS
@given(st.lists(key_texts, min_size=1, max_size=40))
def test_integer_key_matches_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(integer_key_from_text(F.col("t")).alias("k")).collect()]
    expected = [int(m.group(1)) if (m := KEY.match(t)) else None for t in texts]
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["recipe", "categories", "incredient"]), st.text(max_size=6)), min_size=1, max_size=30))
def test_distinct_label_key_pairs_get_distinct_ids(spark, pairs):
    df = spark.createDataFrame(pairs, "l string, k string").distinct()
    ids = df.select(vertex_id(F.col("l"), F.col("k")).alias("i"))
    assert ids.distinct().count() == df.count()


rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        st.integers(min_value=0, max_value=30),
        st.one_of(st.none(), st.sampled_from(["a", "b", "", "B", "é"])),
        st.one_of(st.none(), st.sampled_from(["1", "2", "x"])),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows, st.randoms())
def test_merge_ignores_input_order_and_partitioning(spark, data, rnd):
    schema = "k int, o int, p string, q string"
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = merge_latest(spark.createDataFrame(data, schema), ["k"], ["p", "q"], ["o"])
    b = merge_latest(spark.createDataFrame(shuffled, schema).repartition(3), ["k"], ["p", "q"], ["o"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    # Brute force: per key and property, the value of the greatest (o, p, q) row where it is set.
    expected = {}
    for k in {r[0] for r in data}:
        mine = [r for r in data if r[0] == k]

        def best(i):
            cands = [r for r in mine if r[i] is not None]
            if not cands:
                return None
            top = max(cands, key=lambda r: (r[1], (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or "")))
            return top[i]

        expected[k] = (best(2), best(3))
    assert {r.k: (r.p, r.q) for r in a.collect()} == expected


@pytest.mark.parametrize("places", [merge.PLACES, 64])
def test_merging_repeated_keys_gives_the_rows_of_a_full_merge(spark, monkeypatch, places):
    monkeypatch.setattr(merge, "PLACES", places)  # with few places most keys share one
    data = [(k, o, None if (k + o) % 3 else f"p{o}", f"q{k}") for k in range(300) for o in range(1 + (k % 10 == 0) * 2)]
    df = spark.createDataFrame([*data, data[0]], "k int, o int, p string, q string").repartition(3)
    expected = merge_latest(df, ["k"], ["p", "q"], ["o"])
    found = merge_repeated(df, ["k"], ["p", "q"], ["o"])
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_edge_load_plan_shape(spark, sf_small):
    plan = LoadPlan(RECIPE_LOAD, source_tables(spark, sf_small))
    for label in ("contains", "avaialbleBy"):
        text = _plan(plan.edges(label))
        assert "Join" not in text
        assert "EvalPython" not in text
        assert text.count("Exchange") == 1


def test_failed_label_fails_the_load(spark, sf_small):
    tables = source_tables(spark, sf_small)
    # A source whose key column makes a task fail at run time (made up for the test).
    tables["categories"] = tables["categories"].withColumn(
        "category_id", F.when(F.col("category_id") == 3, F.raise_error("lost source file")).otherwise(F.col("category_id"))
    )
    network = Network(spark, new_work_dir(spark, "test-fail"), "g", RECIPE_NETWORK)
    with pytest.raises(Exception):
        load_network(network, LoadPlan(RECIPE_LOAD, tables), parallelism=5)
    assert network.committed_batches("vertices", "categories") == []
