"""Labelling and projecting source rows, before any check or merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ids import convert_key, vertex_id
from linkloom.schema import NetworkSchema


def vertex_label(df: DataFrame, label: str) -> DataFrame:
    """Every row of ``df`` as a vertex of ``label``: all columns kept, plus ``label``."""
    return df.withColumn("label", F.lit(label))


def edge_label(df: DataFrame, src_label: str, dst_label: str, label: str) -> DataFrame:
    """Tag a link table with its source, target and edge labels."""
    return df.withColumns({"srcLabel": F.lit(src_label), "dstLabel": F.lit(dst_label), "edgeLabel": F.lit(label)})


def endpoint_id(df: DataFrame, schema: NetworkSchema, vertex_label_name: str, column: str):
    """The vertex id a link column points at, null when its key is null or malformed."""
    source_type = df.schema[column].dataType
    key = convert_key(F.col(column), source_type, schema.key_type(vertex_label_name))
    return vertex_id(vertex_label_name, key)


def edge_project(
    df: DataFrame,
    schema: NetworkSchema,
    label: str,
    src_key: str,
    dst_key: str,
    properties: dict[str, str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Turn two foreign-key columns into a directed edge ``src, dst, label``.

    ``properties`` maps edge property names to source columns; ``keep`` names
    source columns carried in front unchanged (for example a line number).
    All other columns are dropped.  No row is filtered.
    """
    e = schema.edge(label)
    props = properties if properties is not None else {p: p for p in e.properties}
    return df.select(
        *[F.col(c) for c in keep],
        endpoint_id(df, schema, e.src, src_key).alias("src"),
        endpoint_id(df, schema, e.dst, dst_key).alias("dst"),
        F.lit(label).alias("label"),
        *[F.col(c).alias(p) for p, c in props.items()],
    )
