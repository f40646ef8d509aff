"""DataFrame-to-DataFrame operators: labelling, projection, conformance, merging."""

from linkloom.operators.conform import check_edges, check_vertices, conform_edges, conform_vertices
from linkloom.operators.mapping import edge_label, edge_project, vertex_label
from linkloom.operators.merge import merge_latest

__all__ = [
    "check_edges",
    "check_vertices",
    "conform_edges",
    "conform_vertices",
    "edge_label",
    "edge_project",
    "merge_latest",
    "vertex_label",
]
