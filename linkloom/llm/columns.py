"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"\S+"
"""A word: a run of characters other than ASCII white space, which is all that ``\\s`` means to Spark."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``A``-``Z`` in lower case, all other letters as they are.

    ``lower`` does that for texts of ASCII alone, and faster than ``translate``.
    """
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
