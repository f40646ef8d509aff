"""Vertex ids and natural-key parsing.

A vertex id is ``<label>:<key>`` with the key in its declared type's text
form, so ids can be computed for edges without reading any vertex table, and
ids of different labels or keys never collide (labels may not contain ``:``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer key given as text: optional white space, then 1 to 18 ASCII
# digits (always within the range of a 64-bit integer), then white space;
# the pattern ^\s*([0-9]{1,18})\s*$ with Java's \s.
WHITE_SPACE = " \t\n\u000b\f\r"
DIGITS = "0123456789"
MAX_DIGITS = 18


def integer_key_from_text(text: Column) -> Column:
    """The integer value of a key written as text, or null when malformed.

    Leading zeros are dropped, so ``'0012'``, ``' 12'`` and ``'12'`` all give 12;
    ``'x12'``, ``'12.0'``, ``'+1'`` and ``'-1'`` give null.  Written with
    ``btrim``/``translate`` instead of a regular expression: the check runs
    on every link row.
    """
    core = F.btrim(text, F.lit(WHITE_SPACE))
    n = F.length(core)
    valid = (n >= 1) & (n <= MAX_DIGITS) & (F.translate(core, DIGITS, "") == "")
    return F.when(valid, core.cast("bigint"))


def convert_key(raw: Column, source_type: T.DataType, key_type: T.DataType) -> Column:
    """Bring a raw key column to its declared key type; null when it cannot."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(key_type, integral):
        if isinstance(source_type, T.StringType):
            converted = integer_key_from_text(raw)
        elif isinstance(source_type, integral):
            converted = raw.cast("bigint")
        elif isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
            whole = raw == F.floor(raw)
            converted = F.when(whole, raw.try_cast("bigint"))
        else:
            converted = raw.try_cast("bigint")
        return converted.cast(key_type)
    if isinstance(key_type, T.StringType):
        return raw if isinstance(source_type, T.StringType) else raw.cast("string")
    return raw.try_cast(key_type)


def key_reason(raw: Column, converted: Column) -> Column:
    """'null_key' for a missing key, 'bad_key' for one that does not convert."""
    return F.when(raw.isNull(), F.lit("null_key")).when(converted.isNull(), F.lit("bad_key"))


def vertex_id(label: str | Column, key: Column) -> Column:
    """``<label>:<key>``; null when the key is null (``concat`` keeps nulls)."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return F.concat(label_col, F.lit(":"), key.cast("string"))


def key_text(vertex_id_col: Column) -> Column:
    """Key text of a vertex id, i.e. the id without its ``<label>:`` prefix."""
    return F.regexp_extract(vertex_id_col, r"^[^:]*:(.*)$", 1)
