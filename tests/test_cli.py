"""The command line, run in-process against the test session."""

from linkloom.__main__ import QUESTIONS, main
from linkloom.session import new_work_dir


def test_load_backfill_and_ask(spark, sf_small):
    root = new_work_dir(spark, "cli")
    main(["load", sf_small, root, "--parallelism", "2"])
    main(["backfill", sf_small, root])
    out = f"{root}/answer"
    main(["ask", "category_recipe_counts", root, out])
    answer = spark.read.parquet(out)
    assert answer.columns == ["category_id", "category", "n_recipes"]
    assert answer.count() == spark.read.parquet(f"{sf_small}/categories.parquet").count()
    assert "ingredient_pagerank" in QUESTIONS and "recipe_similarity" in QUESTIONS
