"""Network jobs against their reference SQL, on the small and the odd tables."""

import pytest

from linkloom.catalog import CONTAINS, recipe_plan
from linkloom.plans import analytics
from linkloom.plans import network_jobs as jobs
from linkloom.plans import network_sql as sql
from linkloom.session import shuffle_parts
from tests.compare import assert_same_rows, duckdb_rows, plan_text, spark_rows

CASES = [
    (jobs.recipe_vertices, sql.RECIPE_VERTICES_SQL),
    (jobs.category_vertices, sql.CATEGORY_VERTICES_SQL),
    (jobs.ingredient_vertices, sql.INGREDIENT_VERTICES_SQL),
    (jobs.available_by_edges, sql.AVAILABLE_BY_EDGES_SQL),
    (jobs.contains_edges, sql.CONTAINS_EDGES_SQL),
    (jobs.edge_single, sql.EDGE_SINGLE_SQL),
    (jobs.vertex_conform, sql.VERTEX_CONFORM_SQL),
    (jobs.edge_conform, sql.EDGE_CONFORM_SQL),
    (jobs.rejected_rows, sql.REJECTED_ROWS_SQL),
    (jobs.property_cast, sql.PROPERTY_CAST_SQL),
    (jobs.vertex_label_job, sql.VERTEX_LABEL_SQL),
    (jobs.edge_label_job, sql.EDGE_LABEL_SQL),
    (jobs.edge_project_job, sql.EDGE_PROJECT_SQL),
    (jobs.edge_project_props, sql.EDGE_PROJECT_PROPS_SQL),
    (jobs.vertex_id_job, sql.VERTEX_ID_SQL),
    (jobs.vertex_upsert, sql.VERTEX_UPSERT_SQL),
    (jobs.edge_upsert, sql.EDGE_UPSERT_SQL),
    (jobs.source_schema_check, sql.SOURCE_SCHEMA_CHECK_SQL),
    (jobs.row_to_map_job, sql.ROW_TO_MAP_SQL),
    (jobs.network_load, sql.NETWORK_ELEMENTS_SQL),
    (jobs.network_load_concurrent, sql.NETWORK_ELEMENTS_SQL),
    (jobs.network_tables, sql.NETWORK_ELEMENTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, request, folder_name, job, reference):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, reference))


@pytest.mark.parametrize("job", [jobs.contains_edges, jobs.recipe_vertices, jobs.edge_single])
def test_sources_are_moved_before_they_are_merged(spark, odd, job):
    before_the_move = plan_text(job(spark, odd)).split("Exchange", 1)[1]
    assert "Aggregate" not in before_the_move


def test_stored_batches_are_moved_before_they_are_merged(spark, odd):
    before_the_move = plan_text(jobs.edge_upsert(spark, odd)).split("Exchange", 1)[1]
    assert "Aggregate" not in before_the_move


def test_edges_of_a_view_are_merged_in_all_parts(spark, odd):
    assert recipe_plan(spark, odd).edges(CONTAINS).rdd.getNumPartitions() == shuffle_parts(spark)


@pytest.mark.parametrize("question", [analytics.category_top_ingredients, analytics.recipe_neighbors])
def test_questions_on_links_keep_all_parts(spark, odd, question):
    parts = shuffle_parts(spark)
    assert f", {parts}), REPARTITION_BY_NUM" in plan_text(question(recipe_plan(spark, odd)))
