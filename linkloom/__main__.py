"""Command line: load a catalogue network, apply updates, run questions.

    python -m linkloom load SOURCES ROOT [--name catalogue] [--parallelism 5]
    python -m linkloom load-files ROOT --recipes FILE --categories FILE --ingredients FILE
                                  --recipe-categories FILE --recipe-ingredients FILE
    python -m linkloom backfill SOURCES ROOT [--name catalogue]
    python -m linkloom stream LANDING ROOT CHECKPOINT [--name catalogue] [--json] [--once] [--every "1 minute"]
    python -m linkloom ask QUESTION ROOT OUTPUT [--name catalogue]

SOURCES is a folder of Parquet source tables (``recipes.parquet`` ...),
ROOT the folder holding networks, LANDING a folder where update-record files
arrive, or with ``--json`` raw files of JSON lines.  ``load-files`` reads delimited
text files with a header; each FILE may be a folder of files.  ``ask`` runs a question of :mod:`linkloom.plans.analytics` or
:mod:`linkloom.plans.algorithms` over the stored network and writes the
answer as Parquet to OUTPUT.  Spark settings (master, memory,
``spark.checkpoint.dir``) come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkloom.catalog import RECIPE_NETWORK, SOURCE_TABLES, load_plan, source_files, source_tables
from linkloom.network import Network
from linkloom.plans import algorithms, analytics
from linkloom.plans.load import load_network
from linkloom.plans.updates import apply_update_batch, update_lines
from linkloom.sources.updates import read_update_files_stream, read_update_records_stream
from linkloom.streaming.recipe_updates import RecipeUpdateSink, start_recipe_updates

QUESTIONS = {
    name: getattr(module, name)
    for module, names in (
        (
            analytics,
            (
                "ingredient_recipe_counts",
                "category_recipe_counts",
                "recipe_degree",
                "dangling_edges",
                "orphan_vertices",
                "ingredient_key_variants",
                "ingredient_pair_cooccurrence",
                "recipe_similarity",
                "category_top_ingredients",
                "category_rating_stats",
                "category_nutrition_stats",
                "recipes_per_month",
                "recipe_neighbors",
                "category_overlap",
                "recipe_card",
                "approx_distinct_ingredients_per_category",
                "approx_degree_quantiles",
                "approx_top_ingredients",
                "vertex_properties_long",
                "property_null_profile",
            ),
        ),
        (algorithms, ("connected_components", "ingredient_pagerank", "ingredient_distance", "category_affinity_propagation")),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkloom")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load", help="load the five source tables into a network")
    p.add_argument("sources")
    p.add_argument("root")
    p.add_argument("--name", default="catalogue")
    p.add_argument("--parallelism", type=int, default=5)
    p = sub.add_parser("load-files", help="load the five sources from delimited text files")
    p.add_argument("root")
    for table in SOURCE_TABLES:
        p.add_argument(f"--{table.replace('_', '-')}", required=True, metavar="FILE")
    p.add_argument("--name", default="catalogue")
    p.add_argument("--parallelism", type=int, default=5)
    p = sub.add_parser("backfill", help="apply all update lines as one batch")
    p.add_argument("sources")
    p.add_argument("root")
    p.add_argument("--name", default="catalogue")
    p = sub.add_parser("stream", help="apply arriving update records as they come")
    p.add_argument("landing")
    p.add_argument("root")
    p.add_argument("checkpoint")
    p.add_argument("--name", default="catalogue")
    p.add_argument("--json", action="store_true", help="the folder receives raw files of JSON lines")
    p.add_argument("--once", action="store_true", help="apply each source line only at its first arrival")
    p.add_argument("--every", default=None, help="processing-time trigger; default: process what is there and stop")
    p.add_argument("--compact-every", type=int, default=100)
    p = sub.add_parser("ask", help="answer one question over a stored network")
    p.add_argument("question", choices=sorted(QUESTIONS))
    p.add_argument("root")
    p.add_argument("output")
    p.add_argument("--name", default="catalogue")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"linkloom-{args.command}").getOrCreate()
    network = Network(spark, args.root, args.name, RECIPE_NETWORK)
    if args.command == "load":
        load_network(network, load_plan(source_tables(spark, args.sources)), args.parallelism).show(truncate=False)
    elif args.command == "load-files":
        tables = source_files(spark, {table: getattr(args, table) for table in SOURCE_TABLES})
        load_network(network, load_plan(tables), args.parallelism).show(truncate=False)
    elif args.command == "backfill":
        print(f"wrote recipe batch {apply_update_batch(network, update_lines(spark, args.sources))}")
    elif args.command == "stream":
        read = read_update_files_stream if args.json else read_update_records_stream
        stream = read(spark, args.landing)
        sink = RecipeUpdateSink(
            network, "updates", f"{network.path}/quarantine/updates", once=args.once, compact_every=args.compact_every
        )
        start_recipe_updates(stream, sink, args.checkpoint, processing_time=args.every).awaitTermination()
    else:
        QUESTIONS[args.question](network).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
