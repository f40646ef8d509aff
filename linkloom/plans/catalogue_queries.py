"""Catalogue questions as jobs of ``(spark, folder)``.

Each job builds the lazy catalogue network over the source tables in
``folder`` and asks one question of it (see :mod:`linkloom.plans.analytics`
and :mod:`linkloom.plans.algorithms` for what each computes and how).
Pass a stored :class:`~linkloom.network.Network` to those functions instead to
ask the same questions of a loaded network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.catalog import RECIPE_NETWORK, recipe_plan
from linkloom.network import Network
from linkloom.plans import algorithms, analytics, ingredients, learning, related
from linkloom.session import new_work_dir
from linkloom.sources.tables import read_table


def ingredient_recipe_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ingredient_recipe_counts(recipe_plan(spark, folder))


def category_recipe_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_recipe_counts(recipe_plan(spark, folder))


def recipe_degree(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recipe_degree(recipe_plan(spark, folder))


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dangling_edges(recipe_plan(spark, folder))


def orphan_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.orphan_vertices(recipe_plan(spark, folder))


def ingredient_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ingredient_key_variants(recipe_plan(spark, folder))


def ingredient_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ingredient_pair_cooccurrence(recipe_plan(spark, folder))


def recipe_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recipe_similarity(recipe_plan(spark, folder))


def category_top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_top_ingredients(recipe_plan(spark, folder))


def category_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_rating_stats(recipe_plan(spark, folder))


def category_nutrition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_nutrition_stats(recipe_plan(spark, folder))


def recipes_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recipes_per_month(recipe_plan(spark, folder))


def recipe_neighbors(spark: SparkSession, folder: str, recipe_key: int = 1) -> DataFrame:
    return analytics.recipe_neighbors(recipe_plan(spark, folder), recipe_key)


def category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_overlap(recipe_plan(spark, folder))


def recipe_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recipe_key_collisions(read_table(spark, folder, "recipe_ingredients"))


def recipe_card(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recipe_card(recipe_plan(spark, folder))


def approx_distinct_ingredients_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_ingredients_per_category(recipe_plan(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_degree_quantiles(recipe_plan(spark, folder))


def approx_top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_ingredients(recipe_plan(spark, folder))


def vertex_properties_long(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vertex_properties_long(recipe_plan(spark, folder))


def property_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.property_null_profile(recipe_plan(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return algorithms.connected_components(recipe_plan(spark, folder))


def ingredient_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return algorithms.ingredient_pagerank(recipe_plan(spark, folder))


def ingredient_distance(spark: SparkSession, folder: str, source: str = "kosher salt") -> DataFrame:
    return algorithms.ingredient_distance(recipe_plan(spark, folder), source)


def category_affinity_propagation(spark: SparkSession, folder: str) -> DataFrame:
    return algorithms.category_affinity_propagation(recipe_plan(spark, folder))


def ingredient_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients.ingredient_amounts(recipe_plan(spark, folder))


def ingredient_rules(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients.ingredient_rules(recipe_plan(spark, folder))


def ingredient_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe links of a new store in which spelling variants of an ingredient are one vertex."""
    network = Network(spark, new_work_dir(spark, "consolidated"), "catalogue", RECIPE_NETWORK)
    return ingredients.consolidate_ingredients(recipe_plan(spark, folder), network)


def related_recipes(spark: SparkSession, folder: str) -> DataFrame:
    return related.related_recipes(recipe_plan(spark, folder))


def ingredient_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients.ingredient_substitutes(recipe_plan(spark, folder))


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted ratings of every fifth recipe, learnt from the others."""
    return learning.predict_ratings(recipe_plan(spark, folder), F.col("recipe_id") % 5 == 0)


def ingredient_embedding(spark: SparkSession, folder: str) -> DataFrame:
    return learning.ingredient_vectors(recipe_plan(spark, folder))


def recipe_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.cluster_recipes(recipe_plan(spark, folder))
