"""A whole load from small hand-written delimited files with awkward rows.

The files are made up for the test: a missing key, a vertex with no edges,
trailing delimiters, a quoted comma, duplicate and dangling links, a
zero-padded, a malformed and a missing key.
"""

import os

import pytest

from linkloom.__main__ import main
from linkloom.catalog import RECIPE_NETWORK, SOURCE_TABLES
from linkloom.network import Network
from linkloom.plans.load import EdgeSource, LoadSpec, VertexSource
from linkloom.session import new_work_dir

FILES = {
    "recipes.csv": (
        "recipe_id|title|sodium|date|calories|descr|protein|fat|rating\n"
        "1|Bean soup, smoky|610|2012-03-04T05:00:00.000Z|380.5|Weeknight pot|22|9|2.5\n"
        "2|Pear tart||2015-06-07T08:00:00.000Z|410||6|21|4.25\n"
        "3|Ice water|0|2010-01-05T00:00:00.000Z|0|No edges|0|0|5\n"
        "|No key|1|2010-01-05T00:00:00.000Z|1|Rejected|1|1|1\n"
    ),
    "category.csv": "category_id|category|\n1|Soup, Stew|\n2|#BAKEDAY|\n3|category|\n",
    "incredients.csv": 'incredient_name\nbean\npear\n"salt, coarse"\nbean\nPear\n',
    "receipecategories.csv": "recipe_id|category_id\n1|1\n1|1\n2|2\n2|99\n",
    "incredient_receipe.csv": (
        "recipe_id,incredient_name,comment,qty,unit\n"
        "1,bean,rinsed,1,cup\n"
        "1,bean,soaked,2,\n"
        '1,"salt, coarse",,1/2,tsp\n'
        "002,pear,sliced,3,\n"
        "x,pear,,1,\n"
        "2,,,1,cup\n"
    ),
}

SPEC = LoadSpec(
    RECIPE_NETWORK,
    (
        VertexSource("recipes", "recipe"),
        VertexSource("categories", "categories"),
        VertexSource("ingredients", "incredient"),
    ),
    (
        EdgeSource("recipe_categories", "avaialbleBy", "recipe_id", "category_id"),
        EdgeSource("recipe_ingredients", "contains", "recipe_id", "incredient_name"),
    ),
)


def test_command_line_loads_and_follows_files(spark):
    work = new_work_dir(spark, "golden-cli")
    folder = work.removeprefix("file:")
    os.makedirs(f"{folder}/landing")
    # Made up for the test: doubled quotes, a line break and outer spaces within quoted values.
    texts = FILES | {"incredient_receipe.csv": FILES["incredient_receipe.csv"] + '3,ice,"a ""big"", cold\ncube ",1,\n'}
    texts["landing/001.json"] = '{"recipe_id": 3, "rating": 1.5}\nnot json\n'
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    options = dict(zip(SOURCE_TABLES, FILES))
    main(["load-files", work, *[x for table, name in options.items() for x in (f"--{table.replace('_', '-')}", f"{work}/{name}")]])
    network = Network(spark, work, "catalogue", RECIPE_NETWORK)
    edges = {(r.src, r.dst): r.comment for r in network.edges("contains").collect()}
    assert len(edges) == 4 and edges["recipe:3", "incredient:ice"] == 'a "big", cold\ncube '
    assert {r.category_id: r.category for r in network.vertices("categories").collect()} == {1: "Soup, Stew", 2: "#BAKEDAY", 3: "category"}
    for _ in range(2):  # the second run finds nothing new
        main(["stream", f"{work}/landing", work, f"{work}/checkpoint", "--json"])
    recipes = {r.recipe_id: (r.title, r.rating, r.date) for r in network.vertices("recipe").collect()}
    assert recipes[3] == ("Ice water", "1.5", "2010-01-05 00:00:00") and len(recipes) == 3
