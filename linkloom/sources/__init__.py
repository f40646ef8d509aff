"""Sources: delimited text, Parquet tables and JSON-lines update streams."""
from linkloom.sources.tables import read_table

__all__ = ["read_table"]
