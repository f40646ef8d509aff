"""Jobs that build, check and store the recipe catalogue network.

Each job takes a Spark session and the folder holding the source tables and
returns a DataFrame.  Jobs that only describe the network use the lazy
:class:`~linkloom.plans.load.LoadPlan`, so Spark reads just the tables and
columns they need; jobs that store data write under the session's
checkpoint folder (see :mod:`linkloom.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.catalog import (
    AVAILABLE_BY,
    CATEGORIES,
    CONTAINS,
    CONTAINS_PROPERTIES,
    INGREDIENT,
    RECIPE,
    RECIPE_NETWORK,
    RECIPE_LOAD,
    SOURCE_TABLES,
    recipe_plan,
    source_tables,
)
from linkloom.functions.ids import integer_key_from_text, vertex_id
from linkloom.functions.maps import row_to_map
from linkloom.network import Network
from linkloom.operators.conform import cast_properties, check_edges, conform_edges
from linkloom.operators.mapping import edge_label, edge_project, vertex_label
from linkloom.operators.merge import merge_latest
from linkloom.plans.load import SCHEMA_CHECK_SCHEMA, LoadPlan, check_source_columns, load_network
from linkloom.session import new_work_dir
from linkloom.sources.tables import read_table

# ------------------------------------------------------------ label tables


def recipe_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One merged recipe vertex per recipe key, properties as text."""
    return recipe_plan(spark, folder).vertices(RECIPE)


def category_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One category vertex per category id, names exactly as given."""
    return recipe_plan(spark, folder).vertices(CATEGORIES)


def ingredient_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One ingredient vertex per exact ingredient name (no folding)."""
    return recipe_plan(spark, folder).vertices(INGREDIENT)


def available_by_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One recipe-to-category edge per distinct pair; dangling ends kept."""
    return recipe_plan(spark, folder).edges(AVAILABLE_BY)


def contains_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One recipe-to-ingredient edge per pair, latest non-null properties by line number."""
    return recipe_plan(spark, folder).edges(CONTAINS)


# ------------------------------------------------------------- conformance


def vertex_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex source row with its id or rejection reason."""
    plan = recipe_plan(spark, folder)
    frames = [plan.checked_vertices(v.label).select("label", "key_text", "id", "reason") for v in RECIPE_LOAD.vertex_sources]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def edge_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Every link row with its src and dst ids or rejection reason."""
    plan = recipe_plan(spark, folder)
    cols = ["label", "line_no", "src", "dst", "reason"]
    return plan.checked_edges(AVAILABLE_BY).select(*cols).unionByName(plan.checked_edges(CONTAINS).select(*cols))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of a load: every refused source row with label and reason."""
    return recipe_plan(spark, folder).rejected()


def property_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe source rows with each column in its declared type (text properties)."""
    return cast_properties(read_table(spark, folder, "recipes"), RECIPE_NETWORK)


def row_to_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each recipe source row as a map from field name to text value."""
    recipes = read_table(spark, folder, "recipes")
    return recipes.select("recipe_id", row_to_map(recipes).alias("fields"))


# -------------------------------------------------------------- projection


def vertex_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe source rows as recipe vertices, every column kept."""
    return vertex_label(read_table(spark, folder, "recipes"), RECIPE)


def edge_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe-category links tagged with source, target and edge labels."""
    return edge_label(read_table(spark, folder, "recipe_categories"), RECIPE, CATEGORIES, AVAILABLE_BY)


def edge_project_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe-category links as directed edges, before any check or merge."""
    links = read_table(spark, folder, "recipe_categories")
    return edge_project(links, RECIPE_NETWORK, AVAILABLE_BY, "recipe_id", "category_id")


def edge_project_props(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe-ingredient links as contains edges with their properties, before any merge."""
    links = read_table(spark, folder, "recipe_ingredients")
    return edge_project(links, RECIPE_NETWORK, CONTAINS, "recipe_id", "incredient_name", keep=("line_no",))


def vertex_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe vertex id of every distinct recipe key text in the ingredient links."""
    raw = read_table(spark, folder, "recipe_ingredients").select(F.col("recipe_id").alias("raw"))
    raw = raw.filter(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", vertex_id(RECIPE, integer_key_from_text(F.col("raw"))).alias("id"))


# ------------------------------------------------------------------ merges


def edge_single(spark: SparkSession, folder: str) -> DataFrame:
    """Contains edges merged with no ordering column: by a fixed value order."""
    links = read_table(spark, folder, "recipe_ingredients")
    checked = check_edges(links, RECIPE_NETWORK, CONTAINS, "recipe_id", "incredient_name")
    accepted = conform_edges(checked, RECIPE_NETWORK, CONTAINS).accepted
    merged = merge_latest(accepted.repartition("src", "dst"), ["src", "dst"], list(CONTAINS_PROPERTIES))
    return merged.select("src", "dst", F.lit(CONTAINS).alias("label"), *CONTAINS_PROPERTIES)


# ----------------------------------------------------------------- upserts


def vertex_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert categories, then an update batch of them; read the label back.

    The update batch carries every category with its name upper-cased where
    the id is even and null where it is odd: later non-null values win and
    nulls never erase.
    """
    categories = read_table(spark, folder, "categories")
    network = Network(spark, new_work_dir(spark, "vertex-upsert"), "catalogue", RECIPE_NETWORK)
    first = LoadPlan(RECIPE_LOAD, {"categories": categories})
    network.upsert_vertices(CATEGORIES, first.vertices(CATEGORIES))
    update = categories.withColumn(
        "category", F.when(F.col("category_id") % 2 == 0, F.upper(F.col("category")))
    )
    second = LoadPlan(RECIPE_LOAD, {"categories": update})
    network.upsert_vertices(CATEGORIES, second.vertices(CATEGORIES))
    return network.vertices(CATEGORIES)


def edge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert contains edges, then an update batch with null qty and upper-case unit."""
    links = read_table(spark, folder, "recipe_ingredients")
    network = Network(spark, new_work_dir(spark, "edge-upsert"), "catalogue", RECIPE_NETWORK)
    network.upsert_edges(CONTAINS, LoadPlan(RECIPE_LOAD, {"recipe_ingredients": links}).edges(CONTAINS))
    update = links.withColumns({"qty": F.lit(None).cast("string"), "unit": F.upper(F.col("unit"))})
    network.upsert_edges(CONTAINS, LoadPlan(RECIPE_LOAD, {"recipe_ingredients": update}).edges(CONTAINS))
    return network.edges(CONTAINS)


# -------------------------------------------------------------------- load


def load_catalogue(spark: SparkSession, folder: str, parallelism: int = 1) -> tuple[Network, DataFrame]:
    """Load all five source tables into a new network; return it and the report."""
    network = Network(spark, new_work_dir(spark, "network-load"), "catalogue", RECIPE_NETWORK)
    report = load_network(network, LoadPlan(RECIPE_LOAD, source_tables(spark, folder)), parallelism)
    return network, report


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label rows read, rejected and written by one load, with seconds."""
    return load_catalogue(spark, folder, parallelism=len(SOURCE_TABLES))[1]


def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each source table's columns against the declared load: ok, missing or undeclared.

    Only table schemas are consulted, so this runs before any data is read;
    :func:`~linkloom.plans.load.load_network` refuses to start unless every row is ok.
    """
    rows = check_source_columns(RECIPE_LOAD, source_tables(spark, folder))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def network_elements(network) -> DataFrame:
    """Every vertex and edge of every label of a network view, one table padded with nulls."""
    return network.vertices().unionByName(network.edges(), allowMissingColumns=True)


def network_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five sources one label at a time, vertices first; read every vertex and edge back."""
    network, _ = load_catalogue(spark, folder, parallelism=1)
    return network_elements(network)


def network_load_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five sources as concurrent Spark jobs; read every vertex and edge back."""
    network, _ = load_catalogue(spark, folder, parallelism=len(SOURCE_TABLES))
    return network_elements(network)


def network_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Open networks by name: fill two networks under one root, reopen one, read all its labels."""
    root = new_work_dir(spark, "network-tables")
    tables = source_tables(spark, folder)
    load_network(Network(spark, root, "catalogue", RECIPE_NETWORK), LoadPlan(RECIPE_LOAD, tables), parallelism=2)
    other = Network(spark, root, "categories_only", RECIPE_NETWORK)
    other.upsert_vertices(CATEGORIES, LoadPlan(RECIPE_LOAD, tables).vertices(CATEGORIES))
    return network_elements(Network(spark, root, "catalogue", RECIPE_NETWORK))
