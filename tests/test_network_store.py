"""The batch store, the load and its report, on small tables built here."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from linkloom.catalog import RECIPE_NETWORK, RECIPE_LOAD, source_tables
from linkloom.network import Network
from linkloom.plans.network_jobs import load_catalogue, source_schema_check
from linkloom.plans.load import LoadPlan, SourceSchemaError, load_network
from linkloom.schema import NetworkSchema, VertexLabel
from linkloom.session import new_work_dir


def _categories(spark, rows):
    return spark.createDataFrame(rows, "category_id bigint, category string")


def _network(spark):
    return Network(spark, new_work_dir(spark, "test-network"), "g", RECIPE_NETWORK)


def _upsert_categories(network, df):
    return network.upsert_vertices("categories", LoadPlan(RECIPE_LOAD, {"categories": df}).vertices("categories"))


def test_later_batch_wins_and_null_never_erases(spark):
    g = _network(spark)
    _upsert_categories(g, _categories(spark, [(1, "Soup, Stew"), (2, "#BAKEDAY"), (3, None)]))
    _upsert_categories(g, _categories(spark, [(1, None), (2, "Bake day"), (4, "new")]))
    got = {r.category_id: r.category for r in g.vertices("categories").collect()}
    assert got == {1: "Soup, Stew", 2: "Bake day", 3: None, 4: "new"}
    before = sorted(map(tuple, g.vertices("categories").collect()))
    _upsert_categories(g, _categories(spark, [(1, None), (2, "Bake day"), (4, "new")]))
    assert sorted(map(tuple, g.vertices("categories").collect())) == before


def test_unfinished_batch_is_invisible(spark):
    g = _network(spark)
    _upsert_categories(g, _categories(spark, [(1, "a")]))
    # A batch directory without its commit marker, as a failed write leaves it.
    path = f"{g.label_path('vertices', 'categories')}/batch=1"
    g.spark.createDataFrame([("categories:1", "categories", 1, "partial")], g.schema.vertex_struct("categories")).write.parquet(path)
    os.remove(os.path.join(path.removeprefix("file:"), "_SUCCESS"))
    assert [r.category for r in g.vertices("categories").collect()] == ["a"]
    assert _upsert_categories(g, _categories(spark, [(1, "b")])) == 2
    assert [r.category for r in g.vertices("categories").collect()] == ["b"]


def test_compaction_keeps_state(spark):
    g = _network(spark)
    _upsert_categories(g, _categories(spark, [(1, "a"), (2, "b")]))
    _upsert_categories(g, _categories(spark, [(2, None), (3, "c")]))
    before = sorted(map(tuple, g.vertices("categories").collect()))
    g.compact("vertices", "categories")
    assert g.committed_batches("vertices", "categories") == [2]
    assert sorted(map(tuple, g.vertices("categories").collect())) == before


def test_reopen_same_schema_and_refuse_other(spark):
    root = new_work_dir(spark, "test-reopen")
    Network(spark, root, "g", RECIPE_NETWORK)
    Network(spark, root, "g", RECIPE_NETWORK)
    from pyspark.sql import types as T

    other = NetworkSchema({"k": T.LongType()}, (VertexLabel("thing", "k"),))
    with pytest.raises(ValueError):
        Network(spark, root, "g", other)


def test_empty_label_reads_typed(spark):
    g = _network(spark)
    df = g.edges("contains")
    assert df.count() == 0 and df.columns == ["src", "dst", "label", "comment", "qty", "unit"]


def test_load_report_counts_and_concurrency(spark, odd):
    network, report = load_catalogue(spark, odd, parallelism=1)
    seq = {(r.kind, r.label): (r.rows_read, r.rows_rejected, r.rows_written) for r in report.collect()}
    network2, report2 = load_catalogue(spark, odd, parallelism=5)
    conc = {(r.kind, r.label): (r.rows_read, r.rows_rejected, r.rows_written) for r in report2.collect()}
    assert seq == conc
    tables = source_tables(spark, odd)
    plan = LoadPlan(RECIPE_LOAD, tables)
    for (kind, label), (read, rejected, written) in seq.items():
        table = (RECIPE_LOAD.vertex_source(label) if kind == "vertex" else RECIPE_LOAD.edge_source(label)).table
        assert read == tables[table].count()
        assert rejected == plan.rejected(label=label).count()
        stored = network.vertices(label) if kind == "vertex" else network.edges(label)
        assert written == stored.count()
    for v in RECIPE_NETWORK.vertices:
        assert sorted(map(tuple, network.vertices(v.name).collect())) == sorted(map(tuple, plan.vertices(v.name).collect()))
    for e in RECIPE_NETWORK.edges:
        assert sorted(map(tuple, network2.edges(e.name).collect())) == sorted(map(tuple, plan.edges(e.name).collect()))


def test_load_twice_equals_once(spark, sf_small):
    plan = LoadPlan(RECIPE_LOAD, source_tables(spark, sf_small))
    network = Network(spark, new_work_dir(spark, "test-twice"), "g", RECIPE_NETWORK)
    load_network(network, plan)
    once = sorted(map(tuple, network.edges("contains").collect()))
    load_network(network, plan)
    assert sorted(map(tuple, network.edges("contains").collect())) == once


def _halves_stored_together(stored, key):
    """How many stored files hold keys both below and from 100 on."""
    sides = stored.groupBy(F.input_file_name()).agg(F.count_distinct(key >= 100).alias("sides"))
    return sides.filter("sides > 1").count()


def test_load_moves_only_vertices_with_repeated_keys(spark, sf_small):
    """Two source parts with recipes of their own: each is stored from where it was read."""
    tables = source_tables(spark, sf_small)
    row = [F.col("id").alias("recipe_id"), *[F.lit(None).cast(t).alias(c) for c, t in tables["recipes"].dtypes[1:]]]
    tables["recipes"] = spark.range(0, 200, numPartitions=2).select(*row)
    network = Network(spark, new_work_dir(spark, "test-moves"), "g", RECIPE_NETWORK)
    load_network(network, LoadPlan(RECIPE_LOAD, tables))
    stored = network.vertices("recipe")
    assert stored.count() == 200
    assert _halves_stored_together(stored, F.col("recipe_id")) == 0


def test_load_moves_only_edges_with_repeated_ends(spark, sf_small):
    tables = source_tables(spark, sf_small)
    number = F.col("id").cast("string")
    row = {"line_no": F.col("id"), "recipe_id": number, "incredient_name": F.lit("salt"), "comment": number}
    links = spark.range(0, 200, numPartitions=2)
    tables["recipe_ingredients"] = links.select(*[row.get(c, F.lit(None).cast("string")).alias(c) for c in tables["recipe_ingredients"].columns])
    network = Network(spark, new_work_dir(spark, "test-moves"), "g", RECIPE_NETWORK)
    load_network(network, LoadPlan(RECIPE_LOAD, tables))
    stored = network.edges("contains")
    assert stored.count() == 200
    assert _halves_stored_together(stored, F.col("comment").cast("int")) == 0


def test_schema_check_stops_load_before_reading(spark, sf_small):
    assert {r.status for r in source_schema_check(spark, sf_small).collect()} == {"ok"}
    tables = source_tables(spark, sf_small)
    tables["categories"] = tables["categories"].withColumn("extra", F.lit(1))
    tables["recipes"] = tables["recipes"].drop("fat")
    network = Network(spark, new_work_dir(spark, "test-check"), "g", RECIPE_NETWORK)
    with pytest.raises(SourceSchemaError):
        load_network(network, LoadPlan(RECIPE_LOAD, tables))
    assert network.committed_batches("vertices", "recipe") == []


def test_input_order_does_not_matter(spark, odd):
    tables = source_tables(spark, odd)
    shuffled = {k: v.repartition(7, F.rand(seed=3)) for k, v in tables.items()}
    a = LoadPlan(RECIPE_LOAD, tables)
    b = LoadPlan(RECIPE_LOAD, shuffled)
    for label in ("recipe", "categories", "incredient"):
        assert sorted(map(tuple, a.vertices(label).collect()), key=str) == sorted(map(tuple, b.vertices(label).collect()), key=str)
    for label in ("avaialbleBy", "contains"):
        assert sorted(map(tuple, a.edges(label).collect()), key=str) == sorted(map(tuple, b.edges(label).collect()), key=str)


def test_ids_differ_across_labels_and_keys(spark):
    from linkloom.functions.ids import vertex_id

    df = spark.createDataFrame([("recipe", "1"), ("recipe", "2"), ("categories", "1"), ("a", "b:c"), ("a:b", "c")], "l string, k string")
    ids = [r.i for r in df.select(vertex_id(F.col("l"), F.col("k")).alias("i")).collect()]
    assert len(set(ids[:3])) == 3
    assert spark.range(1).select(vertex_id("x", F.lit(None).cast("string")).alias("i")).first().i is None


def test_history_versions(spark):
    g = _network(spark)
    _upsert_categories(g, _categories(spark, [(1, "a"), (2, "b")]))
    _upsert_categories(g, _categories(spark, [(1, None), (3, "c")]))
    _upsert_categories(g, _categories(spark, [(1, "z")]))
    got = sorted((r.category_id, r.batch, r.category) for r in g.history("vertices", "categories").collect())
    assert got == [(1, 0, "a"), (1, 1, "a"), (1, 2, "z"), (2, 0, "b"), (3, 1, "c")]


def test_recipe_history_ends_at_backfill(spark, odd):
    from linkloom.plans.updates import batch_recipe_updates, recipe_history

    history = recipe_history(spark, odd)
    latest = history.groupBy("id").agg(F.max("batch").alias("batch")).join(history, ["id", "batch"]).drop("batch")
    backfill = batch_recipe_updates(spark, odd)
    assert sorted(map(tuple, latest.select(*backfill.columns).collect()), key=str) == sorted(
        map(tuple, backfill.collect()), key=str
    )


def _category_rows(spark, *rows):
    return spark.createDataFrame([(f"categories:{k}", "categories", k, name) for k, name in rows], "id string, label string, category_id bigint, category string")


def _names(store):
    return {r.category_id: r.category for r in store.vertices("categories").collect()}


def test_three_compactions_keep_what_came_before_and_between(spark):
    store = Network(spark, new_work_dir(spark, "store"), "n", RECIPE_NETWORK)
    for turn in range(3):
        store.upsert_vertices("categories", _category_rows(spark, (turn, f"first {turn}"), (9, f"turn {turn}")))
        store.upsert_vertices("categories", _category_rows(spark, (turn, f"then {turn}"), (8, None)))
        before = _names(store)
        base = store.compact("vertices", "categories")
        assert store.committed_batches("vertices", "categories") == [base]
        assert _names(store) == before
    assert before == {0: "then 0", 1: "then 1", 2: "then 2", 8: None, 9: "turn 2"}


def test_a_compaction_waits_for_the_writer_before_it(spark):
    root = new_work_dir(spark, "store")
    slow, other = (Network(spark, root, "n", RECIPE_NETWORK) for _ in range(2))
    other.upsert_vertices("categories", _category_rows(spark, (1, "old")))
    turn = slow.take_turn("vertices", "categories")
    with ThreadPoolExecutor() as pool:
        compaction = pool.submit(other.compact, "vertices", "categories")
        time.sleep(1)
        assert not compaction.done()
        slow.upsert_vertices("categories", _category_rows(spark, (1, "new")), batch=turn)
        assert compaction.result(60) > turn
    assert _names(other) == {1: "new"}


def test_turns_end_after_a_failure_or_a_crash(spark):
    root = new_work_dir(spark, "store")
    store = Network(spark, root, "n", RECIPE_NETWORK)
    store.upsert_vertices("categories", _category_rows(spark, (1, "a")))
    with pytest.raises(Exception):  # these rows lack the columns of the label
        store.upsert_vertices("categories", spark.range(1))
    assert store.upsert_vertices("categories", _category_rows(spark, (2, "b"))) == 2
    crashed = store.take_turn("vertices", "categories", owner="stream")
    again = store.take_turn("vertices", "categories", owner="stream")  # the owner starts again
    impatient = Network(spark, root, "n", RECIPE_NETWORK, turn_seconds=0)
    impatient.upsert_vertices("categories", _category_rows(spark, (3, "c")))
    for late in (crashed, again):
        with pytest.raises(RuntimeError, match="longer than its turn"):
            store.upsert_vertices("categories", _category_rows(spark, (1, "late")), batch=late)
    assert _names(store) == {1: "a", 2: "b", 3: "c"}


def test_replace_leaves_nothing_of_the_old_state(spark):
    store = Network(spark, new_work_dir(spark, "store"), "n", RECIPE_NETWORK)
    store.upsert_vertices("categories", _category_rows(spark, (1, "a"), (2, "b")))
    old = store.vertices("categories")
    store.replace("vertices", "categories", _category_rows(spark, (2, None), (3, "c")))
    assert _names(store) == {2: None, 3: "c"}
    assert {r.category_id for r in old.collect()} == {1, 2}  # a reader that began before sees the old state


def test_batches_are_stored_with_zstd(spark):
    g = _network(spark)
    _upsert_categories(g, _categories(spark, [(1, "a")]))
    folder = f"{g.label_path('vertices', 'categories')}/batch=0".removeprefix("file:")
    files = [name for name in os.listdir(folder) if name.endswith(".parquet")]
    assert files and all(".zstd." in name for name in files)
