"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "recipes",
    "categories",
    "ingredients",
    "recipe_categories",
    "recipe_ingredients",
    "update_lines",
)


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return norm(float(value), digits)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return norm(value.asDict(), digits)
    if isinstance(value, dict):
        # Maps and structs compare as key-sorted pairs (engines differ in map order).
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9) -> None:
    a = Counter(tuple(norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(norm(v, digits) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def plan_text(df) -> str:
    """The physical plan of a query, its result first and its sources last."""
    return df._jdf.queryExecution().executedPlan().toString()
