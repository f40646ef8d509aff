"""The recipe catalogue: the worked example network and its source tables.

Three vertex sources (recipes, categories, ingredients) and two link sources
(recipe to category, recipe to ingredient).  Label and property names keep
the source files' spellings (``incredient``, ``avaialbleBy``), since they
are the names stored in the network.  Keys are integers (recipe_id,
category_id) or text (incredient_name); every other property is stored as
text.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkloom.plans.load import EdgeSource, LoadPlan, LoadSpec, VertexSource
from linkloom.schema import EdgeLabel, NetworkSchema, VertexLabel
from linkloom.sources.delimited import read_delimited
from linkloom.sources.tables import read_tables

RECIPE = "recipe"
CATEGORIES = "categories"
INGREDIENT = "incredient"
AVAILABLE_BY = "avaialbleBy"
CONTAINS = "contains"

# Recipe properties in declared order.
RECIPE_PROPERTIES = ("title", "sodium", "date", "calories", "descr", "protein", "fat", "rating")
CONTAINS_PROPERTIES = ("comment", "qty", "unit")

_text = T.StringType()
RECIPE_NETWORK = NetworkSchema(
    property_types={
        "recipe_id": T.LongType(),
        **{p: _text for p in RECIPE_PROPERTIES},
        "category_id": T.LongType(),
        "category": _text,
        "incredient_name": _text,
        **{p: _text for p in CONTAINS_PROPERTIES},
    },
    vertices=(
        VertexLabel(RECIPE, "recipe_id", RECIPE_PROPERTIES),
        VertexLabel(CATEGORIES, "category_id", ("category",)),
        VertexLabel(INGREDIENT, "incredient_name"),
    ),
    edges=(
        EdgeLabel(AVAILABLE_BY, RECIPE, CATEGORIES),
        EdgeLabel(CONTAINS, RECIPE, INGREDIENT, CONTAINS_PROPERTIES),
    ),
)

RECIPE_LOAD = LoadSpec(
    schema=RECIPE_NETWORK,
    vertex_sources=(
        VertexSource("recipes", RECIPE),
        VertexSource("categories", CATEGORIES),
        VertexSource("ingredients", INGREDIENT),
    ),
    edge_sources=(
        EdgeSource("recipe_categories", AVAILABLE_BY, "recipe_id", "category_id"),
        EdgeSource(
            "recipe_ingredients", CONTAINS, "recipe_id", "incredient_name", order_by="line_no", row_ref="line_no"
        ),
    ),
)

# The same for ingredient links that carry no line numbers: repeated links merge by a fixed order of their values.
UNNUMBERED_LOAD = replace(
    RECIPE_LOAD,
    edge_sources=(RECIPE_LOAD.edge_sources[0], replace(RECIPE_LOAD.edge_sources[1], order_by=None, row_ref=None)),
)

SOURCE_TABLES = ("recipes", "categories", "ingredients", "recipe_categories", "recipe_ingredients")
UPDATE_TABLE = "update_lines"

# The typed record an update line carries: the recipe source schema.
RECIPE_RECORD = T.StructType(
    [
        T.StructField("recipe_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("sodium", T.DoubleType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("calories", T.DoubleType()),
        T.StructField("descr", T.StringType()),
        T.StructField("protein", T.StringType()),
        T.StructField("fat", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five catalogue source tables of ``folder`` as DataFrames."""
    return read_tables(spark, folder, list(SOURCE_TABLES))


# Delimiter and columns of each source as a text file, in file order.
SOURCE_FILES = {
    "recipes": ("|", RECIPE_RECORD),
    "categories": ("|", "category_id bigint, category string"),
    "ingredients": (",", "incredient_name string"),
    "recipe_categories": ("|", "recipe_id bigint, category_id bigint"),
    "recipe_ingredients": (",", "recipe_id string, incredient_name string, comment string, qty string, unit string"),
}


def source_files(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The five sources read from delimited text files with a header; ``paths`` is keyed like ``SOURCE_TABLES``.

    Quoted values may hold delimiters, doubled quotes and line breaks.  Because of the
    line breaks one file is read by one task, so deliver large sources as folders of files.
    """
    return {
        table: read_delimited(spark, paths[table], sep, schema, multiLine="true")
        for table, (sep, schema) in SOURCE_FILES.items()
    }


def load_plan(tables: dict[str, DataFrame]) -> LoadPlan:
    """The lazy catalogue network over source tables, whether or not ingredient links have line numbers."""
    numbered = "line_no" in tables["recipe_ingredients"].columns
    return LoadPlan(RECIPE_LOAD if numbered else UNNUMBERED_LOAD, tables)


def recipe_plan(spark: SparkSession, folder: str) -> LoadPlan:
    """The lazy catalogue network over the source tables of ``folder``."""
    return LoadPlan(RECIPE_LOAD, source_tables(spark, folder))
