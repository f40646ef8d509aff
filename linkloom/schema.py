"""Declared network schemas: vertex labels, edge labels and property types.

A :class:`NetworkSchema` is the single source of truth for what may be stored:
each vertex label has one natural key and a list of properties, each edge
label connects a source label to a destination label and may carry
properties.  Property types are network-wide, as in a property-network store:
one name has one type everywhere.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

RESERVED_COLUMNS = ("id", "src", "dst", "label", "batch")


@dataclass(frozen=True)
class VertexLabel:
    """A vertex label: its name, natural key column and property columns."""

    name: str
    key: str
    properties: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if ":" in self.name:
            raise ValueError(f"label {self.name!r} may not contain ':'")
        for column in (self.key, *self.properties):
            if column in RESERVED_COLUMNS:
                raise ValueError(f"{column!r} is a reserved column name")


@dataclass(frozen=True)
class EdgeLabel:
    """An edge label: allowed endpoint labels and property columns.

    Edges are ``single()``: at most one edge per label and ordered pair of
    vertices, so ``(src, dst)`` is the edge key within a label.
    """

    name: str
    src: str
    dst: str
    properties: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if ":" in self.name:
            raise ValueError(f"label {self.name!r} may not contain ':'")
        for column in self.properties:
            if column in RESERVED_COLUMNS:
                raise ValueError(f"{column!r} is a reserved column name")


@dataclass(frozen=True)
class NetworkSchema:
    """Property types plus the vertex and edge labels of one network."""

    property_types: dict[str, T.DataType]
    vertices: tuple[VertexLabel, ...]
    edges: tuple[EdgeLabel, ...] = field(default=())

    def __post_init__(self) -> None:
        names = [v.name for v in self.vertices] + [e.name for e in self.edges]
        if len(set(names)) != len(names):
            raise ValueError("label names must be unique")
        vertex_names = {v.name for v in self.vertices}
        for e in self.edges:
            if e.src not in vertex_names or e.dst not in vertex_names:
                raise ValueError(f"edge {e.name!r} connects undeclared labels")
        for v in self.vertices:
            for column in (v.key, *v.properties):
                if column not in self.property_types:
                    raise ValueError(f"property {column!r} has no declared type")
        for e in self.edges:
            for column in e.properties:
                if column not in self.property_types:
                    raise ValueError(f"property {column!r} has no declared type")

    def vertex(self, name: str) -> VertexLabel:
        for v in self.vertices:
            if v.name == name:
                return v
        raise KeyError(f"unknown vertex label {name!r}")

    def edge(self, name: str) -> EdgeLabel:
        for e in self.edges:
            if e.name == name:
                return e
        raise KeyError(f"unknown edge label {name!r}")

    def key_type(self, vertex_label: str) -> T.DataType:
        return self.property_types[self.vertex(vertex_label).key]

    def vertex_struct(self, name: str) -> T.StructType:
        """Stored columns of a vertex label: id, label, key, properties."""
        v = self.vertex(name)
        fields = [
            T.StructField("id", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField(v.key, self.property_types[v.key]),
        ]
        fields += [T.StructField(p, self.property_types[p]) for p in v.properties]
        return T.StructType(fields)

    def edge_struct(self, name: str) -> T.StructType:
        """Stored columns of an edge label: src, dst, label, properties."""
        e = self.edge(name)
        fields = [
            T.StructField("src", T.StringType()),
            T.StructField("dst", T.StringType()),
            T.StructField("label", T.StringType()),
        ]
        fields += [T.StructField(p, self.property_types[p]) for p in e.properties]
        return T.StructType(fields)

    def to_json(self) -> str:
        return json.dumps(
            {
                "property_types": {k: v.simpleString() for k, v in sorted(self.property_types.items())},
                "vertices": [[v.name, v.key, list(v.properties)] for v in self.vertices],
                "edges": [[e.name, e.src, e.dst, list(e.properties)] for e in self.edges],
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> NetworkSchema:
        raw = json.loads(text)
        return NetworkSchema(
            property_types={k: T._parse_datatype_string(v) for k, v in raw["property_types"].items()},
            vertices=tuple(VertexLabel(n, k, tuple(p)) for n, k, p in raw["vertices"]),
            edges=tuple(EdgeLabel(n, s, d, tuple(p)) for n, s, d, p in raw["edges"]),
        )
