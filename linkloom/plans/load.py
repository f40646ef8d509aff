"""Loading a set of entity and link tables as one network.

A :class:`LoadSpec` says which source table feeds which label and through
which columns.  :class:`LoadPlan` turns source DataFrames into the lazy plans
of every label (check, split, merge): it can be queried directly, like a
stored network, and Catalyst prunes it down to the columns and labels a query
uses.  :func:`load_network` writes those plans into a :class:`~linkloom.network.Network`,
one label at a time or several at once, and reports per-label counts.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.functions.ids import vertex_id
from linkloom.network import Network
from linkloom.operators.conform import check_edges, check_vertices, conform_edges, conform_vertices
from linkloom.operators.merge import merge_latest, merge_repeated
from linkloom.schema import NetworkSchema
from linkloom.session import shuffle_parts

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


@dataclass(frozen=True)
class VertexSource:
    """A table whose rows become vertices of ``label``.

    ``key`` is the source column holding the label's key (default: the key's
    name); ``properties`` maps property names to source columns (default:
    every declared property, by name).
    """

    table: str
    label: str
    key: str | None = None
    properties: dict[str, str] | None = None


@dataclass(frozen=True)
class EdgeSource:
    """A link table whose rows become edges of ``label``.

    ``order_by`` is a column that orders the rows of one edge for the merge
    (later wins); ``row_ref`` identifies a source row in the quarantine.
    """

    table: str
    label: str
    src_key: str
    dst_key: str
    properties: dict[str, str] | None = None
    order_by: str | None = None
    row_ref: str | None = None


@dataclass(frozen=True)
class LoadSpec:
    schema: NetworkSchema
    vertex_sources: tuple[VertexSource, ...]
    edge_sources: tuple[EdgeSource, ...] = field(default=())

    def vertex_source(self, label: str) -> VertexSource:
        return next(s for s in self.vertex_sources if s.label == label)

    def edge_source(self, label: str) -> EdgeSource:
        return next(s for s in self.edge_sources if s.label == label)


class LoadPlan:
    """Lazy per-label plans over source DataFrames; a network view that was never written."""

    def __init__(self, spec: LoadSpec, tables: dict[str, DataFrame]):
        self.spec = spec
        self.schema = spec.schema
        self.tables = tables

    # ------------------------------------------------------------- checking
    def checked_vertices(self, label: str) -> DataFrame:
        s = self.spec.vertex_source(label)
        return check_vertices(self.tables[s.table], self.schema, label, s.key, s.properties)

    def checked_edges(self, label: str) -> DataFrame:
        s = self.spec.edge_source(label)
        return check_edges(
            self.tables[s.table], self.schema, label, s.src_key, s.dst_key, s.properties, s.order_by, s.row_ref
        )

    def checked(self, kind: str, label: str) -> DataFrame:
        return self.checked_vertices(label) if kind == "vertices" else self.checked_edges(label)

    # -------------------------------------------------------------- merging
    def merge_vertices(self, checked: DataFrame, label: str, whole: bool = False) -> DataFrame:
        """One vertex per key; ``whole`` as in :meth:`merged`."""
        v = self.schema.vertex(label)
        accepted = conform_vertices(checked, self.schema, label).accepted
        if whole and v.properties:
            merged = merge_repeated(accepted, [v.key], list(v.properties))
        else:
            # Most keys come once, so adding rows up before they are moved would only fill memory.
            merged = merge_latest(accepted.repartition(v.key), [v.key], list(v.properties))
        return merged.select(
            vertex_id(label, F.col(v.key)).alias("id"), F.lit(label).alias("label"), v.key, *v.properties
        )

    def merge_edges(self, checked: DataFrame, label: str, parts: int | None = None, whole: bool = False) -> DataFrame:
        """One edge per pair of ends, merged in ``parts`` tasks or, by default, in as few as Spark sees fit.

        ``whole`` is as in :meth:`merged`.
        """
        e = self.schema.edge(label)
        accepted = conform_edges(checked, self.schema, label).accepted
        order = ["_order"] if "_order" in accepted.columns else []
        ends = ["src", "dst"]
        if whole and e.properties:
            merged = merge_repeated(accepted, ends, list(e.properties), order)
        else:
            moved = accepted.repartition(parts, *ends) if parts else accepted.repartition(*ends)
            merged = merge_latest(moved, ends, list(e.properties), order)
        return merged.select("src", "dst", F.lit(label).alias("label"), *e.properties)

    def merged(self, kind: str, label: str, checked: DataFrame | None = None, whole: bool = False) -> DataFrame:
        """The rows of a label. Where all their properties are wanted, ``whole`` reads the source more often to move less."""
        checked = checked if checked is not None else self.checked(kind, label)
        if kind == "vertices":
            return self.merge_vertices(checked, label, whole)
        return self.merge_edges(checked, label, whole=whole)

    # ------------------------------------------------------- the network view
    def vertices(self, label: str) -> DataFrame:
        return self.merged("vertices", label)

    def edges(self, label: str) -> DataFrame:
        checked = self.checked_edges(label)
        return self.merge_edges(checked, label, shuffle_parts(checked.sparkSession))

    def rejected(self, kind: str | None = None, label: str | None = None) -> DataFrame:
        """Every refused source row: ``label, reason, raw_key, line_no``."""
        frames = []
        for k, labels in self.labels():
            for name in labels:
                if (kind is None or kind == k) and (label is None or label == name):
                    checked = self.checked(k, name)
                    if k == "vertices":
                        frames.append(conform_vertices(checked, self.schema, name).rejected)
                    else:
                        frames.append(conform_edges(checked, self.schema, name).rejected)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    def labels(self) -> list[tuple[str, list[str]]]:
        return [
            ("vertices", [s.label for s in self.spec.vertex_sources]),
            ("edges", [s.label for s in self.spec.edge_sources]),
        ]


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or has an undeclared one."""


def declared_columns(spec: LoadSpec) -> dict[str, list[str]]:
    """Per source table, the columns the load spec uses, in declaration order."""
    out: dict[str, list[str]] = {}
    for s in spec.vertex_sources:
        v = spec.schema.vertex(s.label)
        props = s.properties if s.properties is not None else {p: p for p in v.properties}
        out.setdefault(s.table, []).extend([s.key or v.key, *props.values()])
    for s in spec.edge_sources:
        e = spec.schema.edge(s.label)
        props = s.properties if s.properties is not None else {p: p for p in e.properties}
        cols = [s.src_key, s.dst_key, *props.values(), *[c for c in (s.order_by, s.row_ref) if c]]
        out.setdefault(s.table, []).extend(cols)
    return {t: list(dict.fromkeys(cols)) for t, cols in out.items()}


def check_source_columns(spec: LoadSpec, tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """``(source, column, status)`` over declared and present columns; reads no rows.

    ``ok``: present and declared; ``missing``: declared but absent;
    ``undeclared``: present but not declared.
    """
    rows = []
    for table, declared in declared_columns(spec).items():
        present = tables[table].columns
        for c in declared:
            rows.append((table, c, "ok" if c in present else "missing"))
        rows += [(table, c, "undeclared") for c in present if c not in declared]
    return rows


def require_source_columns(spec: LoadSpec, tables: dict[str, DataFrame]) -> None:
    """Raise :class:`SourceSchemaError` unless every source column is declared and present."""
    bad = [r for r in check_source_columns(spec, tables) if r[2] != "ok"]
    if bad:
        raise SourceSchemaError(f"source columns do not match the declared schema: {bad}")


def _load_label(network: Network, plan: LoadPlan, kind: str, label: str) -> tuple:
    spark = network.spark
    spark.sparkContext.setJobDescription(f"load {kind} {label}")
    start = time.perf_counter()
    counted = Observation(f"read_{kind}_{label}")
    checked = plan.checked(kind, label).observe(
        counted,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    written = Observation(f"written_{kind}_{label}")
    merged = plan.merged(kind, label, checked, whole=True).observe(written, F.count(F.lit(1)).alias("rows_written"))
    if kind == "vertices":
        batch = network.upsert_vertices(label, merged)
    else:
        batch = network.upsert_edges(label, merged)
    rejected = plan.rejected(kind, label)
    rejected.write.mode("overwrite").parquet(f"{network.path}/rejected/{kind}/{label}/batch={batch}")
    seconds = time.perf_counter() - start
    read = counted.get
    return (
        "vertex" if kind == "vertices" else "edge",
        label,
        int(read["rows_read"]),
        int(read["rows_rejected"]),
        int(written.get["rows_written"]),
        float(seconds),
    )


def load_network(network: Network, plan: LoadPlan, parallelism: int = 1) -> DataFrame:
    """Write every label of ``plan`` into ``network``; return the per-label report.

    With ``parallelism`` above 1, labels are written as concurrent Spark jobs
    (vertex and edge labels alike: edges never read vertices, so write order
    does not matter).  The load waits for every label, then raises the first
    failure if any label failed; a load is not atomic across labels, and
    running it again is safe.
    """
    require_source_columns(plan.spec, plan.tables)
    work = [(kind, name) for kind, labels in plan.labels() for name in labels]
    if parallelism <= 1:
        rows = [_load_label(network, plan, kind, name) for kind, name in work]
    else:
        task = inheritable_thread_target(network.spark)(lambda item: _load_label(network, plan, *item))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = [pool.submit(task, item) for item in work]
            errors = [f.exception() for f in futures]
            failed = [e for e in errors if e is not None]
            if failed:
                raise failed[0]
            rows = [f.result() for f in futures]
    return network.spark.createDataFrame(rows, REPORT_SCHEMA)


def read_rejected(spark: SparkSession, network: Network) -> DataFrame:
    """The quarantine of the latest load of every label of ``network``."""
    from linkloom import fs

    paths = []
    for kind in ("vertices", "edges"):
        for label in fs.list_dirs(spark, f"{network.path}/rejected/{kind}"):
            base = f"{network.path}/rejected/{kind}/{label}"
            batches = sorted(int(n.split("=", 1)[1]) for n in fs.list_dirs(spark, base) if n.startswith("batch="))
            done = [b for b in batches if fs.exists(spark, f"{base}/batch={b}/_SUCCESS")]
            if done:
                paths.append(f"{base}/batch={done[-1]}")
    if not paths:
        return spark.createDataFrame([], REJECTED_SCHEMA)
    return spark.read.schema(REJECTED_SCHEMA).parquet(*paths)
