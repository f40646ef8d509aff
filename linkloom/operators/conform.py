"""Holding source rows to the declared schema.

Each ``check_*`` function keeps every input row and adds the vertex or edge
ids, a rejection ``reason`` (null for accepted rows) and ``_accepted``, the
same decision as a conjunction of null checks that Spark can push into the
scan of the accepted rows.  The reason is worked
out from the raw columns: a null key and a key that does not convert look
alike after conversion.  Reasons, first applicable wins:

* ``null_key``: the vertex key, or either edge endpoint key, is null;
* ``bad_key``: a key does not convert to its declared type (for an integer
  key given as text: not 1 to 18 ASCII digits after trimming white space);
* ``bad_property``: a non-null property does not convert to its declared
  type (never for text properties).

``conform_*`` split a check into accepted rows, shaped like the stored label,
and rejected rows ``label, reason, raw_key, line_no``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.functions.ids import convert_key, key_reason, vertex_id
from linkloom.functions.text import text_form
from linkloom.schema import NetworkSchema

REJECTED_COLUMNS = ("label", "reason", "raw_key", "line_no")


@dataclass(frozen=True)
class Conformed:
    """Accepted rows (shaped like the stored label) and rejected rows."""

    accepted: DataFrame
    rejected: DataFrame


def cast_property(col: Column, source_type: T.DataType, declared: T.DataType) -> Column:
    """A property in its declared type: text forms for text, ``try_cast`` otherwise."""
    if isinstance(declared, T.StringType):
        return text_form(col, source_type)
    if source_type == declared:
        return col
    return col.try_cast(declared)


def cast_properties(df: DataFrame, schema: NetworkSchema, columns: list[str] | None = None) -> DataFrame:
    """Every declared property column of ``df`` brought to its declared type."""
    names = columns if columns is not None else [c for c in df.columns if c in schema.property_types]
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: cast_property(F.col(c), types[c], schema.property_types[c]) for c in names})


def _bad_property(df: DataFrame, schema: NetworkSchema, mapping: dict[str, str]) -> Column | None:
    """True when a non-null property fails to convert to a non-text declared type."""
    checks = []
    for prop, column in mapping.items():
        declared = schema.property_types[prop]
        source_type = df.schema[column].dataType
        if isinstance(declared, T.StringType) or source_type == declared:
            continue
        checks.append(F.col(column).isNotNull() & F.col(column).try_cast(declared).isNull())
    if not checks:
        return None
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _require(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing source columns: {missing}")


def check_vertices(
    df: DataFrame,
    schema: NetworkSchema,
    label: str,
    key_column: str | None = None,
    properties: dict[str, str] | None = None,
    row_ref: str | None = None,
) -> DataFrame:
    """Every source row with ``label, key_text, id, reason``, the typed key and properties."""
    v = schema.vertex(label)
    key_column = key_column or v.key
    props = properties if properties is not None else {p: p for p in v.properties if p in df.columns}
    _require(df, [key_column, *props.values()] + ([row_ref] if row_ref else []))
    raw = F.col(key_column)
    raw_type = df.schema[key_column].dataType
    key = convert_key(raw, raw_type, schema.key_type(label))
    reason = key_reason(raw, key)
    bad = _bad_property(df, schema, props)
    # Acceptance as a plain conjunction, so that its null checks reach the scan.
    accepted = raw.isNotNull() & key.isNotNull()
    if bad is not None:
        reason = F.coalesce(reason, F.when(bad, F.lit("bad_property")))
        accepted = accepted & ~bad
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        accepted.alias("_accepted"),
        F.lit(label).alias("label"),
        text_form(raw, raw_type).alias("key_text"),
        F.when(accepted, vertex_id(label, key)).alias("id"),
        reason.alias("reason"),
        key.alias(v.key),
        *[
            cast_property(F.col(c), types[c], schema.property_types[p]).alias(p)
            for p, c in props.items()
        ],
        *([F.col(row_ref).cast("bigint").alias("line_no")] if row_ref else [F.lit(None).cast("bigint").alias("line_no")]),
    )


def check_edges(
    df: DataFrame,
    schema: NetworkSchema,
    label: str,
    src_key: str,
    dst_key: str,
    properties: dict[str, str] | None = None,
    order_by: str | None = None,
    row_ref: str | None = None,
) -> DataFrame:
    """Every link row with ``label, line_no, src, dst, reason``, raw key and properties.

    ``order_by`` (kept as ``_order``) is the caller's merge order, exempt from
    the declared-column rules; ``row_ref`` is reported as ``line_no``.
    """
    e = schema.edge(label)
    props = properties if properties is not None else {p: p for p in e.properties if p in df.columns}
    _require(df, [src_key, dst_key, *props.values()] + [c for c in (order_by, row_ref) if c])
    raw_src, raw_dst = F.col(src_key), F.col(dst_key)
    src_type, dst_type = df.schema[src_key].dataType, df.schema[dst_key].dataType
    src_k = convert_key(raw_src, src_type, schema.key_type(e.src))
    dst_k = convert_key(raw_dst, dst_type, schema.key_type(e.dst))
    reason = (
        F.when(raw_src.isNull() | raw_dst.isNull(), F.lit("null_key"))
        .when(src_k.isNull() | dst_k.isNull(), F.lit("bad_key"))
    )
    raw_key = (
        F.when(raw_src.isNull() | raw_dst.isNull(), F.lit(None).cast("string"))
        .when(src_k.isNull(), text_form(raw_src, src_type))
        .when(dst_k.isNull(), text_form(raw_dst, dst_type))
    )
    bad = _bad_property(df, schema, props)
    accepted = raw_src.isNotNull() & raw_dst.isNotNull() & src_k.isNotNull() & dst_k.isNotNull()
    if bad is not None:
        reason = F.coalesce(reason, F.when(bad, F.lit("bad_property")))
        accepted = accepted & ~bad
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        accepted.alias("_accepted"),
        F.lit(label).alias("label"),
        (F.col(row_ref).cast("bigint") if row_ref else F.lit(None).cast("bigint")).alias("line_no"),
        F.when(accepted, vertex_id(e.src, src_k)).alias("src"),
        F.when(accepted, vertex_id(e.dst, dst_k)).alias("dst"),
        reason.alias("reason"),
        raw_key.alias("raw_key"),
        *[
            cast_property(F.col(c), types[c], schema.property_types[p]).alias(p)
            for p, c in props.items()
        ],
        *([F.col(order_by).alias("_order")] if order_by else []),
    )


def conform_vertices(checked: DataFrame, schema: NetworkSchema, label: str) -> Conformed:
    """Split a vertex check into stored-shape accepted rows and rejected rows."""
    v = schema.vertex(label)
    accepted = checked.filter(F.col("_accepted")).select(v.key, *v.properties)
    rejected = checked.filter(~F.col("_accepted")).select(
        "label", "reason", F.when(F.col("reason") != "null_key", F.col("key_text")).alias("raw_key"), "line_no"
    )
    return Conformed(accepted, rejected)


def conform_edges(checked: DataFrame, schema: NetworkSchema, label: str) -> Conformed:
    """Split an edge check into accepted ``src, dst, <properties>[, _order]`` and rejected rows."""
    e = schema.edge(label)
    extra = ["_order"] if "_order" in checked.columns else []
    accepted = checked.filter(F.col("_accepted")).select("src", "dst", *e.properties, *extra)
    rejected = checked.filter(~F.col("_accepted")).select(*REJECTED_COLUMNS)
    return Conformed(accepted, rejected)
