"""linkloom: turn tables and streams into labelled property networks on Spark.

You declare vertex and edge labels (:mod:`linkloom.schema`), point the
loader at DataFrames, delimited files or JSON update streams, and get one
Parquet table per label with stable ids derived from natural keys, rows
checked against the declared schema, duplicates merged and updates upserted
as new batches.  Everything runs on Spark's DataFrame and Structured
Streaming operators.
"""

from linkloom.schema import EdgeLabel, NetworkSchema, VertexLabel

__all__ = ["EdgeLabel", "NetworkSchema", "VertexLabel"]
