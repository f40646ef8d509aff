"""A named network stored as one Parquet table per label.

Layout under ``<root>/<name>``::

    _schema.json                         the declared schema, saved once
    vertices/<label>/batch=<n>/...        one directory per upsert
    edges/<label>/batch=<n>/...

Every upsert writes its (already merged) rows to a new ``batch=<n>``
directory, so a write never touches a path that a plan reads.  Readers take
only batches whose ``_SUCCESS`` marker exists: an unfinished batch is invisible.
Across batches the merge rule is the same as within one: per key and property, the
non-null value of the latest batch wins, and a null never erases a value.

A *base* is a batch that holds the whole label and replaces all batches before it.
:meth:`Network.compact` writes the merged state as a base, so later reads merge less;
:meth:`Network.replace` writes a new state.  Readers see the old state or the new one.

One writer at a time holds a label, whatever process it runs in.  It takes the next
number by making the file ``_turns/<n>``, and its turn ends when its batch is committed.
A writer that fails gives its turn up.  After a crash the turn is given up by the same
owner when it starts again (a stream does), or by the next writer once
``turn_seconds`` have passed.  A batch whose turn was given up is never read, and a writer
that finds its turn gone raises.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom import fs
from linkloom.functions.ids import vertex_id
from linkloom.operators.merge import latest_non_null
from linkloom.schema import NetworkSchema

TURNS, GIVEN_UP, BASES = "_turns", "_given_up", "_bases"


class Network:
    """Open (or create) the network ``name`` under ``root`` with ``schema``.

    Re-opening with the same schema is a no-op; a different schema raises.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: NetworkSchema, turn_seconds: float = 24 * 3600):
        self.turn_seconds = turn_seconds
        self.spark = spark
        self.name = name
        self.schema = schema
        self.path = f"{root.rstrip('/')}/{name}"
        schema_path = f"{self.path}/_schema.json"
        if fs.exists(spark, schema_path):
            stored = NetworkSchema.from_json(fs.read_text(spark, schema_path))
            if stored.to_json() != schema.to_json():
                raise ValueError(f"network {name!r} exists with a different schema")
        else:
            fs.mkdirs(spark, self.path)
            fs.write_text(spark, schema_path, schema.to_json(), overwrite=True)

    # ----------------------------------------------------------------- paths
    def label_path(self, kind: str, label: str) -> str:
        return f"{self.path}/{kind}/{label}"

    def _batch_numbers(self, kind: str, label: str) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self.label_path(kind, label)):
            if name.startswith("batch="):
                try:
                    out.append(int(name.split("=", 1)[1]))
                except ValueError:
                    continue
        return sorted(out)

    def _marked(self, kind: str, label: str, mark: str) -> set[int]:
        names = fs.list_files(self.spark, f"{self.label_path(kind, label)}/{mark}")
        return {int(name) for name in names if name.isdigit()}

    def committed_batches(self, kind: str, label: str) -> list[int]:
        """Batches readers see: the newest committed base and all committed ones after it."""
        bases, given_up = self._marked(kind, label, BASES), self._marked(kind, label, GIVEN_UP)
        seen = []
        for n in reversed(self._batch_numbers(kind, label)):
            if n in given_up or not self.batch_committed(kind, label, n):
                continue
            seen.append(n)
            if n in bases:
                break
        return sorted(seen)

    # ----------------------------------------------------------------- reads
    def _read(self, kind: str, label: str, batches: list[int] | None = None) -> DataFrame:
        struct = self.schema.vertex_struct(label) if kind == "vertices" else self.schema.edge_struct(label)
        batches = self.committed_batches(kind, label) if batches is None else batches
        base = self.label_path(kind, label)
        if not batches:
            return self.spark.createDataFrame([], struct)
        if len(batches) == 1:
            return self.spark.read.schema(struct).parquet(f"{base}/batch={batches[0]}")
        paths = [f"{base}/batch={n}" for n in batches]
        rows = self.spark.read.option("basePath", base).parquet(*paths)
        if kind == "vertices":
            v = self.schema.vertex(label)
            keys, props = [v.key], list(v.properties)
        else:
            keys, props = ["src", "dst"], list(self.schema.edge(label).properties)
        if props:
            # A batch holds a key once, so rows are moved as they are, then merged.
            merged = rows.repartition(*keys).groupBy(*keys).agg(*[latest_non_null(p, F.col("batch")) for p in props])
        else:
            merged = rows.select(*keys).repartition(*keys).distinct()
        if kind == "vertices":
            merged = merged.withColumns({"id": vertex_id(label, F.col(keys[0])), "label": F.lit(label)})
        else:
            merged = merged.withColumn("label", F.lit(label))
        return merged.select(*[f.name for f in struct.fields])

    def history(self, kind: str, label: str) -> DataFrame:
        """Every version of a label: per key and batch that touched it, the merged state after it.

        Rows are the keys (``id`` for vertices, ``src, dst`` for edges), ``batch``
        and the properties as readers saw them once that batch was committed.
        One window per key over the batches holding it (bounded by the number
        of batches, however many rows the label has).
        """
        batches = self.committed_batches(kind, label)
        base = self.label_path(kind, label)
        if kind == "vertices":
            v = self.schema.vertex(label)
            keys, props = [v.key], list(v.properties)
        else:
            keys, props = ["src", "dst"], list(self.schema.edge(label).properties)
        if not batches:
            struct = self.schema.vertex_struct(label) if kind == "vertices" else self.schema.edge_struct(label)
            empty = self.spark.createDataFrame([], struct)
            return empty.withColumn("batch", F.lit(None).cast("int"))
        rows = self.spark.read.option("basePath", base).parquet(*[f"{base}/batch={n}" for n in batches])
        upto = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
        versions = rows.select(*keys, "batch", *[F.last(p, ignorenulls=True).over(upto).alias(p) for p in props])
        if kind == "vertices":
            versions = versions.withColumns({"id": vertex_id(label, F.col(keys[0])), "label": F.lit(label)})
            return versions.select("id", "label", *keys, "batch", *props)
        return versions.withColumn("label", F.lit(label)).select("src", "dst", "label", "batch", *props)

    def vertices(self, label: str | None = None) -> DataFrame:
        """One label's vertices, or all labels padded with nulls."""
        if label is not None:
            return self._read("vertices", label)
        return _union([self._read("vertices", v.name) for v in self.schema.vertices])

    def edges(self, label: str | None = None) -> DataFrame:
        """One label's edges, or all labels padded with nulls."""
        if label is not None:
            return self._read("edges", label)
        return _union([self._read("edges", e.name) for e in self.schema.edges])

    # ---------------------------------------------------------------- writes
    def take_turn(self, kind: str, label: str, owner: str = "") -> int:
        """Wait until no other writer holds the label, then hold it; returns the number of the batch to write.

        An ``owner`` who comes back after a crash gives up the turn it held.
        """
        path = self.label_path(kind, label)
        while True:
            taken = self._marked(kind, label, TURNS)
            last = max([*taken, *self._batch_numbers(kind, label)], default=-1)
            if last in taken and not self._over(kind, label, last):
                turn = f"{path}/{TURNS}/{last}"
                if not (owner and fs.read_text(self.spark, turn) == owner) and fs.age_seconds(self.spark, turn) < self.turn_seconds:
                    time.sleep(0.2)
                    continue
                self.give_up(kind, label, last)
            if fs.create(self.spark, f"{path}/{TURNS}/{last + 1}", owner):
                return last + 1

    def _over(self, kind: str, label: str, batch: int) -> bool:
        return self.batch_committed(kind, label, batch) or batch in self._marked(kind, label, GIVEN_UP)

    def give_up(self, kind: str, label: str, batch: int) -> None:
        """End a turn without its batch, which no reader will see."""
        fs.create(self.spark, f"{self.label_path(kind, label)}/{GIVEN_UP}/{batch}")

    def _write(self, kind: str, label: str, rows: DataFrame, batch: int, base: bool = False) -> int:
        struct = self.schema.vertex_struct(label) if kind == "vertices" else self.schema.edge_struct(label)
        path = self.label_path(kind, label)
        try:
            if base:  # marked first, so a committed base is never taken for an ordinary batch
                fs.create(self.spark, f"{path}/{BASES}/{batch}")
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in struct.fields])
            rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/batch={batch}")
        except BaseException:
            self.give_up(kind, label, batch)
            raise
        if batch in self._marked(kind, label, GIVEN_UP):
            raise RuntimeError(f"batch {batch} of {label} took longer than its turn and was not stored")
        return batch

    def upsert_vertices(self, label: str, rows: DataFrame, batch: int | None = None) -> int:
        """Store merged vertex rows (``id, label, key, properties``) as a new batch."""
        return self._write("vertices", label, rows, self.take_turn("vertices", label) if batch is None else batch)

    def upsert_edges(self, label: str, rows: DataFrame, batch: int | None = None) -> int:
        """Store merged edge rows (``src, dst, label, properties``) as a new batch."""
        return self._write("edges", label, rows, self.take_turn("edges", label) if batch is None else batch)

    def batch_committed(self, kind: str, label: str, batch: int) -> bool:
        return fs.exists(self.spark, f"{self.label_path(kind, label)}/batch={batch}/_SUCCESS")

    def compact(self, kind: str, label: str) -> int:
        """Write the merged state of a label as a new base."""
        batch = self.take_turn(kind, label)
        return self._write(kind, label, self._read(kind, label), batch, base=True)

    def replace(self, kind: str, label: str, rows: DataFrame) -> int:
        """Make ``rows`` the whole state of a label; what they lack is gone."""
        return self._write(kind, label, rows, self.take_turn(kind, label), base=True)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
