"""Recipe updates carried by JSON update lines, in batch.

An update line is a record ``file_name, line_no, arrival_ts, body``.  A body
that is a JSON object whose ``recipe_id`` is a JSON integer is *applicable*:
it updates vertex ``recipe:<recipe_id>`` (creating it if absent) with the
recipe fields it gives (parsed under the recipe schema; unknown fields are
ignored).  Anything else is rejected: ``malformed`` when the body is not a
JSON object, else ``null_key``.  Lines apply in ``(arrival_ts, file_name,
line_no)`` order; for each property the last non-null value wins and a null
never erases.  Repeated and re-delivered lines apply at their own position.

The same rules drive the streaming jobs in :mod:`linkloom.streaming`; here
they run over a whole table of update lines at once (a backfill), and feed
reports about the update feed itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.catalog import RECIPE, RECIPE_NETWORK, RECIPE_LOAD, RECIPE_PROPERTIES, RECIPE_RECORD, UPDATE_TABLE
from linkloom.functions.ids import vertex_id
from linkloom.functions.json import is_json_object, parse_json_record
from linkloom.functions.text import text_form, utc_text
from linkloom.network import Network
from linkloom.operators.merge import merge_latest
from linkloom.plans.load import LoadPlan
from linkloom.plans.ranking import dense_order_ids, previous_value, running_sum
from linkloom.session import new_work_dir, persist
from linkloom.sources.tables import read_table

LINE_COLUMNS = ("file_name", "line_no", "arrival_ts")
APPLY_ORDER = ("arrival_ts", "file_name", "line_no")
_RECORD_TYPES = {f.name: f.dataType for f in RECIPE_RECORD.fields}


def classify_updates(lines: DataFrame) -> DataFrame:
    """Update lines with ``reason`` (null when applicable) and the parsed recipe fields.

    Lines that have been classified before are returned as they are.
    """
    if "reason" in lines.columns:
        return lines
    record = parse_json_record(F.col("body"), RECIPE_RECORD)
    reason = F.when(~is_json_object(F.col("body")), F.lit("malformed")).when(
        record["recipe_id"].isNull(), F.lit("null_key")
    )
    return lines.select(
        *LINE_COLUMNS, "body", reason.alias("reason"), *[record[f.name].alias(f.name) for f in RECIPE_RECORD.fields]
    )


def applicable_updates(lines: DataFrame) -> DataFrame:
    """Applicable lines: ``file_name, line_no, arrival_ts, recipe_id`` and text properties."""
    classified = classify_updates(lines).filter(F.col("reason").isNull())
    return classified.select(
        *LINE_COLUMNS,
        "recipe_id",
        *[text_form(F.col(p), _RECORD_TYPES[p]).alias(p) for p in RECIPE_PROPERTIES],
    )


def rejected_updates(lines: DataFrame) -> DataFrame:
    """Lines that cannot be applied: ``file_name, line_no, arrival_ts, reason, body``."""
    return classify_updates(lines).filter(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason", "body")


def as_recipe_vertices(merged: DataFrame) -> DataFrame:
    """Merged ``recipe_id`` + properties shaped as stored recipe vertices."""
    return merged.select(
        vertex_id(RECIPE, F.col("recipe_id")).alias("id"), F.lit(RECIPE).alias("label"), "recipe_id", *RECIPE_PROPERTIES
    )


def merge_updates(applicable: DataFrame) -> DataFrame:
    """One vertex per recipe: the last non-null value of each property in apply order."""
    merged = merge_latest(applicable, ["recipe_id"], list(RECIPE_PROPERTIES), list(APPLY_ORDER))
    return as_recipe_vertices(merged)


def update_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPDATE_TABLE)


# -------------------------------------------------------------------- jobs


def vertex_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All applicable update records merged into one recipe vertex per key."""
    return merge_updates(applicable_updates(update_lines(spark, folder)))


def apply_update_batch(network: Network, lines: DataFrame, batch: int | None = None) -> int:
    """Upsert the merged updates of ``lines`` as one new batch of the recipe label."""
    return network.upsert_vertices(RECIPE, merge_updates(applicable_updates(lines)), batch=batch)


def batch_recipe_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: load the recipes, apply every update line as one batch, read back."""
    network = Network(spark, new_work_dir(spark, "recipe-backfill"), "catalogue", RECIPE_NETWORK)
    recipes = read_table(spark, folder, "recipes")
    network.upsert_vertices(RECIPE, LoadPlan(RECIPE_LOAD, {"recipes": recipes}).vertices(RECIPE))
    apply_update_batch(network, update_lines(spark, folder))
    return network.vertices(RECIPE)


def _monthly_upserts(spark: SparkSession, folder: str, compact: bool = False) -> Network:
    """Recipes loaded as batch 0, then the update lines upserted by month of arrival (UTC), oldest first.

    With ``compact``, the label is compacted half-way and at the end.
    """
    network = Network(spark, new_work_dir(spark, "monthly-updates"), "catalogue", RECIPE_NETWORK)
    recipes = read_table(spark, folder, "recipes")
    network.upsert_vertices(RECIPE, LoadPlan(RECIPE_LOAD, {"recipes": recipes}).vertices(RECIPE))
    # Parsed once for all months. Lines lie in order of arrival, so they are dealt out for a month to keep every task busy.
    lines = classify_updates(update_lines(spark, folder)).drop("body")
    lines = persist(lines.withColumn("month", utc_text(F.col("arrival_ts")).substr(1, 7)).repartition("file_name", "line_no"))
    months = [r["month"] for r in lines.select("month").distinct().orderBy("month").collect()]
    for done, month in enumerate(months, 1):
        apply_update_batch(network, lines.filter(F.col("month") == month).drop("month"))
        if compact and done in (len(months) // 2, len(months)):
            network.compact("vertices", RECIPE)
    return network


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe vertices after monthly updates and two compactions: the same as without any."""
    return _monthly_upserts(spark, folder, compact=True).vertices(RECIPE)


def recipe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Time travel over the recipe label: its state after each monthly update batch.

    Loads the recipes as batch 0, then upserts the update lines one calendar
    month of arrival (UTC) at a time, oldest first, the way a monthly backfill
    would run, and returns every version of every recipe touched: ``id,
    label, recipe_id, batch`` and the properties after that batch.  The last
    version of each recipe equals the backfill in one batch.
    """
    network = _monthly_upserts(spark, folder)
    return network.history("vertices", RECIPE)


def top_updated_recipes(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` recipes named by the most applicable update rows (copies count)."""
    counts = applicable_updates(update_lines(spark, folder)).groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("n_updates")
    )
    best = counts.orderBy(F.col("n_updates").desc(), "recipe_id").limit(top)
    w = Window.orderBy(F.col("n_updates").desc(), "recipe_id")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "recipe_id", "n_updates")


def stream_new_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Recipes named by applicable updates but absent from the loaded recipe vertices."""
    counts = applicable_updates(update_lines(spark, folder)).groupBy("recipe_id").agg(
        F.min("arrival_ts").alias("first_arrival"), F.count(F.lit(1)).alias("n_updates")
    )
    loaded = LoadPlan(RECIPE_LOAD, {"recipes": read_table(spark, folder, "recipes")}).vertices(RECIPE)
    return counts.join(loaded.select("recipe_id"), "recipe_id", "left_anti")


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Update files delivered more than once (a line seen at several arrival times)."""
    lines = update_lines(spark, folder).select("file_name", "line_no", "arrival_ts")
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count_distinct("arrival_ts").alias("copies"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("copies").alias("n_copies"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return per_file.filter(F.col("n_copies") >= 2)


def update_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level field name of JSON-object bodies: rows having it, and with a value."""
    schema_fields = [f.name for f in RECIPE_RECORD.fields]
    objects = update_lines(spark, folder).filter(is_json_object(F.col("body")))
    fields = objects.select(F.from_json("body", "map<string,string>").alias("m"))
    present = fields.select(F.explode(F.array_distinct(F.map_keys("m"))).alias("field"), F.lit(0).alias("filled"))
    valued = fields.select(
        F.explode(F.array_distinct(F.map_keys(F.map_filter("m", lambda k, v: v.isNotNull())))).alias("field"),
        F.lit(1).alias("filled"),
    )
    counts = present.unionByName(valued).groupBy("field").agg(
        F.count_if(F.col("filled") == 0).alias("n_present"), F.count_if(F.col("filled") == 1).alias("n_non_null")
    )
    return counts.select(
        "field", F.col("field").isin(schema_fields).alias("in_schema"), "n_present", "n_non_null"
    )


def _long_properties(df: DataFrame, extra: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).alias("value")) for p in RECIPE_PROPERTIES])
    return df.select(*extra, F.inline(entries)).filter(F.col("value").isNotNull())


def recipe_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every property value the updates set, and whether it changed the value in force.

    The value in force before a line is the previous line's value for the
    same recipe and property in apply order, or the loaded value for the
    first one.  The previous value comes from one global sort on
    ``(recipe_id, property, arrival_ts, file_name, line_no)``, so a recipe
    receiving a large share of all updates spreads over several tasks.
    """
    lines = update_lines(spark, folder)
    applied = _long_properties(applicable_updates(lines), ["recipe_id", *LINE_COLUMNS])
    applied = previous_value(applied, ["recipe_id", "property"], list(APPLY_ORDER), "value", "prev_value")
    loaded = LoadPlan(RECIPE_LOAD, {"recipes": read_table(spark, folder, "recipes")}).vertices(RECIPE)
    base = _long_properties(loaded, ["recipe_id"]).withColumnRenamed("value", "loaded_value")
    out = applied.join(base, ["recipe_id", "property"], "left")
    before = F.coalesce("prev_value", "loaded_value")
    changed = before.isNull() | (before != F.col("value"))
    return out.select("recipe_id", *LINE_COLUMNS, "property", "value", changed.alias("changed"))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Update files that arrived after files with greater names (created later).

    A file's first arrival is its smallest ``arrival_ts``; ``overtaken_by``
    counts files with a greater name and a smaller first arrival.

    Files are numbered in name order and the numbers are halved again and again:
    any two files lie in the two halves of exactly one range.  So a file is
    overtaken, at each level, by the earlier arrivals in the right half next to its own
    left half.  One running sum in order of arrival counts them for all ranges,
    and the work is a sort of ``n log n`` rows however late the files are.
    """
    files = update_lines(spark, folder).groupBy("file_name").agg(F.min("arrival_ts").alias("first_arrival"))
    files = persist(dense_order_ids(files, "file_name", "number"))
    n, levels, earlier = files.count(), [], 0
    for half in [1 << level for level in range(max(n.bit_length(), 1))]:
        # ``earlier`` is how many files lie in the right halves of all finer levels.
        levels.append(F.struct(F.lit(half).cast("long").alias("half"), F.lit(earlier).cast("long").alias("earlier")))
        earlier += n // (2 * half) * half + max(0, n % (2 * half) - half)
    place = F.floor(F.col("number") / F.col("half"))
    halves = files.select("*", F.inline(F.array(*levels))).withColumns({"pair": F.floor(place / 2), "is_right": place % 2})
    counted = running_sum(halves, ["half", "pair", "first_arrival", "is_right", "number"], "is_right", "upto")
    # All pairs to the left of this one are complete and hold ``half`` files on their right.
    overtaken = F.col("upto") - F.col("earlier") - F.col("pair") * F.col("half")
    late = counted.filter("is_right = 0").groupBy("file_name", "first_arrival").agg(F.sum(overtaken).alias("overtaken_by"))
    return late.filter("overtaken_by > 0")
