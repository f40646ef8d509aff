"""Learnt models: ratings against the mean on held-out recipes, vectors and clusters against chance."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.catalog import recipe_plan
from linkloom.plans.catalogue_queries import ingredient_embedding, rating_prediction


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_ratings_beat_the_mean(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    rated = recipe_plan(spark, folder).vertices("recipe").filter("rating is not null").select("recipe_id", F.col("rating").cast("double")).collect()
    mean = np.mean([r["rating"] for r in rated if r["recipe_id"] % 5])
    true = {r["recipe_id"]: r["rating"] for r in rated if r["recipe_id"] % 5 == 0}
    found = rating_prediction(spark, folder).collect()
    assert sorted(r["recipe_id"] for r in found) == sorted(true)
    assert all(0 <= r["predicted"] <= 5 for r in found)
    error = sum((true[r["recipe_id"]] - r["predicted"]) ** 2 for r in found)
    assert error <= 0.9**2 * sum((rating - mean) ** 2 for rating in true.values())


def _network(spark, baskets):
    """A network of recipes made up for the test, all with the same nutrition."""
    edges = [(f"recipe:{i}", f"ingredient:{name}") for i, basket in enumerate(baskets) for name in basket]
    columns = "id string, recipe_id bigint, sodium double, calories double, protein string, fat string"
    vertices = [(f"recipe:{i}", i, 1.0, None, "n/a", "2") for i in range(len(baskets))]
    tables = {"recipe": spark.createDataFrame(vertices, columns), "contains": spark.createDataFrame(edges, "src string, dst string")}
    return SimpleNamespace(vertices=tables.get, edges=tables.get)


def _two_kitchens():
    draw = np.random.default_rng(3)
    return [["salt", *{f"{'ab'[i % 2]}{k}" for k in draw.integers(0, 12, 5)}] for i in range(400)] + [["alone"]]


def test_every_ingredient_has_a_vector_of_length_one(spark, odd):
    rows = ingredient_embedding(spark, odd).collect()
    assert rows and np.allclose([np.linalg.norm(r["vector"]) for r in rows], 1)
