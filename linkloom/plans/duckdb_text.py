"""DuckDB spellings of the stored text forms, for reference SQL in tests.

Reference SQL states what a job returns in another engine, so the text forms
that Spark produces with casts are spelled out here once:

* a double as shortest round-trip digits with at least one fractional
  digit, in exponent form (``3.0E7``) from 10^7 up and below 10^-3;
* a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC plus the fraction without
  trailing zeros (the DuckDB session must run in UTC);
* an integer key given as text: 1 to 18 ASCII digits after trimming.
"""

from __future__ import annotations


def double_text(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL"
        f" WHEN isnan({c}) THEN 'NaN'"
        f" WHEN isinf({c}) THEN (CASE WHEN {c} > 0 THEN 'Infinity' ELSE '-Infinity' END)"
        f" WHEN {c} <> 0 AND (abs({c}) >= 1e7 OR abs({c}) < 1e-3) THEN"
        f" CAST({c} / pow(10, floor(log10(abs({c})))) AS VARCHAR) || 'E'"
        f" || CAST(CAST(floor(log10(abs({c}))) AS BIGINT) AS VARCHAR)"
        f" ELSE CAST({c} AS VARCHAR) END)"
    )


def timestamp_text(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL ELSE strftime({c}, '%Y-%m-%d %H:%M:%S')"
        f" || (CASE WHEN microsecond({c}) % 1000000 = 0 THEN ''"
        f" ELSE '.' || rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0') END) END)"
    )


KEY_PATTERN = r"'^\s*([0-9]{1,18})\s*$'"


def text_key(c: str) -> str:
    """The integer value of a key given as text, null when malformed."""
    return f"(CASE WHEN regexp_matches({c}, {KEY_PATTERN}) THEN CAST(regexp_extract({c}, {KEY_PATTERN}, 1) AS BIGINT) END)"


RECIPE_TEXT_COLUMNS = (
    "title",
    f"{double_text('sodium')} AS sodium",
    f"{timestamp_text('date')} AS date",
    f"{double_text('calories')} AS calories",
    "descr",
    "protein",
    "fat",
    f"{double_text('rating')} AS rating",
)


def latest(prop: str, order: str) -> str:
    """Per group: ``prop`` from the greatest row (by ``order``) where it is non-null."""
    return f"first({prop} ORDER BY {order}) FILTER (WHERE {prop} IS NOT NULL) AS {prop}"
