"""Rows as maps from field name to text value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import text_form


def row_to_map(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A ``map<string,string>`` column of every field's text form.

    Null fields map to a null value instead of being left out, so every map
    has exactly the same keys, in column order.
    """
    names = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for name in names:
        pairs += [F.lit(name), text_form(F.col(name), types[name])]
    return F.create_map(*pairs)
