"""Catalogue questions against their reference SQL, on the small and the odd tables."""

import pytest

from linkloom.plans import analytics_sql as sql
from linkloom.plans import catalogue_queries as q
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (q.ingredient_recipe_counts, sql.INGREDIENT_RECIPE_COUNTS_SQL),
    (q.category_recipe_counts, sql.CATEGORY_RECIPE_COUNTS_SQL),
    (q.recipe_degree, sql.RECIPE_DEGREE_SQL),
    (q.dangling_edges, sql.DANGLING_EDGES_SQL),
    (q.orphan_vertices, sql.ORPHAN_VERTICES_SQL),
    (q.category_top_ingredients, sql.CATEGORY_TOP_INGREDIENTS_SQL),
    (q.category_rating_stats, sql.CATEGORY_RATING_STATS_SQL),
    (q.category_nutrition_stats, sql.CATEGORY_NUTRITION_STATS_SQL),
    (q.category_overlap, sql.CATEGORY_OVERLAP_SQL),
    (q.recipes_per_month, sql.RECIPES_PER_MONTH_SQL),
    (q.recipe_neighbors, sql.RECIPE_NEIGHBORS_SQL),
    (q.ingredient_pair_cooccurrence, sql.INGREDIENT_PAIR_COOCCURRENCE_SQL),
    (q.recipe_similarity, sql.RECIPE_SIMILARITY_SQL),
    (q.recipe_key_collisions, sql.RECIPE_KEY_COLLISIONS_SQL),
    (q.recipe_card, sql.RECIPE_CARD_SQL),
    (q.vertex_properties_long, sql.VERTEX_PROPERTIES_LONG_SQL),
    (q.property_null_profile, sql.PROPERTY_NULL_PROFILE_SQL),
    (q.ingredient_substitutes, sql.INGREDIENT_SUBSTITUTES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_question_matches_reference(spark, request, folder_name, job, reference):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, reference))
