"""Text forms of typed values, used wherever a property is stored as text.

* doubles and floats: Spark's cast, i.e. shortest round-trip digits with at
  least one fractional digit and exponent form from 10^7 up (``610.0``,
  ``4.125``, ``3.0E7``);
* timestamps: ``yyyy-MM-dd HH:mm:ss`` in UTC, plus the fraction of a second
  without trailing zeros when it is not zero, whatever the session time zone;
* integers: decimal; text: unchanged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_text(ts: Column) -> Column:
    """A TIMESTAMP as UTC wall-clock text, independent of the session zone."""
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    # Counted from a zoneless start, so hours that a session's zone repeats or skips do not matter.
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)).cast("string")


def text_form(col: Column, dtype: T.DataType) -> Column:
    """The stored text form of a column of the given Spark type."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.TimestampType):
        return utc_text(col)
    return col.cast("string")
