"""Reference SQL (DuckDB) for the update-line jobs of :mod:`linkloom.plans.updates`.

``parsed`` restates the parsing rules with DuckDB's JSON functions: a body
is applicable when it is a JSON object whose ``recipe_id`` is a JSON
integer; a text field keeps strings and the JSON text of numbers; a double
field keeps numbers; ``date`` is ISO-8601 text read as UTC.
"""

from linkloom.plans.duckdb_text import double_text, latest, timestamp_text
from linkloom.plans.network_sql import RECIPE_VERTICES_SQL

_PROPS = ("title", "sodium", "date", "calories", "descr", "protein", "fat", "rating")
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _text(field: str) -> str:
    t = f"json_type(body, '$.{field}')"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(body, '$.{field}')"
        f" WHEN {t} IN {_NUMBER} THEN CAST(json_extract(body, '$.{field}') AS VARCHAR) END"
    )


def _double(field: str) -> str:
    return f"CASE WHEN json_type(body, '$.{field}') IN {_NUMBER} THEN CAST(json_extract(body, '$.{field}') AS DOUBLE) END"


_DATE = "CASE WHEN json_type(body, '$.date') = 'VARCHAR' THEN TRY_CAST(json_extract_string(body, '$.date') AS TIMESTAMPTZ) END"

CLASSIFIED = f"""
classified AS (
  SELECT file_name, line_no, arrival_ts, body,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(body, '$.recipe_id') NOT IN ('BIGINT', 'UBIGINT') OR json_type(body, '$.recipe_id') IS NULL
              THEN 'null_key' END AS reason
  FROM update_lines),
typed AS (
  SELECT file_name, line_no, arrival_ts, CAST(json_extract(body, '$.recipe_id') AS BIGINT) AS recipe_id,
         {_text('title')} AS title, {_double('sodium')} AS sodium, {_DATE} AS date, {_double('calories')} AS calories,
         {_text('descr')} AS descr, {_text('protein')} AS protein, {_text('fat')} AS fat, {_double('rating')} AS rating
  FROM classified WHERE reason IS NULL),
applied AS (
  SELECT file_name, line_no, arrival_ts, recipe_id, title, {double_text('sodium')} AS sodium,
         {timestamp_text('date')} AS date, {double_text('calories')} AS calories, descr, protein, fat,
         {double_text('rating')} AS rating
  FROM typed)
"""

_ORDER = "arrival_ts DESC, file_name DESC, line_no DESC"

VERTEX_DEDUP_SQL = f"""
WITH {CLASSIFIED}
SELECT 'recipe:' || CAST(recipe_id AS VARCHAR) AS id, 'recipe' AS label, recipe_id,
       {", ".join(latest(p, _ORDER) for p in _PROPS)}
FROM applied GROUP BY recipe_id
"""

BATCH_RECIPE_UPDATES_SQL = f"""
WITH base AS ({RECIPE_VERTICES_SQL}), upd AS ({VERTEX_DEDUP_SQL})
SELECT coalesce(u.id, b.id) AS id, 'recipe' AS label, coalesce(u.recipe_id, b.recipe_id) AS recipe_id,
       {", ".join(f"coalesce(u.{p}, b.{p}) AS {p}" for p in _PROPS)}
FROM base b FULL OUTER JOIN upd u ON u.recipe_id = b.recipe_id
"""

TOP_UPDATED_RECIPES_SQL = f"""
WITH {CLASSIFIED},
counts AS (SELECT recipe_id, count(*) AS n_updates FROM applied GROUP BY recipe_id)
SELECT CAST(row_number() OVER (ORDER BY n_updates DESC, recipe_id) AS INTEGER) AS rank, recipe_id, n_updates
FROM counts ORDER BY n_updates DESC, recipe_id LIMIT 20
"""

STREAM_NEW_RECIPES_SQL = f"""
WITH {CLASSIFIED}
SELECT recipe_id, min(arrival_ts) AS first_arrival, count(*) AS n_updates
FROM applied WHERE recipe_id NOT IN (SELECT recipe_id FROM recipes WHERE recipe_id IS NOT NULL)
GROUP BY recipe_id
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_line AS (
  SELECT file_name, line_no, count(DISTINCT arrival_ts) AS copies FROM update_lines GROUP BY file_name, line_no)
SELECT p.file_name, count(*) AS n_lines, max(copies) AS n_copies,
       (SELECT min(arrival_ts) FROM update_lines u WHERE u.file_name = p.file_name) AS first_arrival,
       (SELECT max(arrival_ts) FROM update_lines u WHERE u.file_name = p.file_name) AS last_arrival
FROM per_line p GROUP BY p.file_name HAVING max(copies) >= 2
"""

UPDATE_FIELD_COVERAGE_SQL = """
WITH objects AS (
  SELECT row_number() OVER () AS rid, body FROM update_lines WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
fields AS (SELECT DISTINCT rid, unnest(json_keys(body)) AS field, body FROM objects)
SELECT field,
       field IN ('recipe_id', 'title', 'sodium', 'date', 'calories', 'descr', 'protein', 'fat', 'rating') AS in_schema,
       count(*) AS n_present,
       count(*) FILTER (WHERE json_type(json_extract(body, '$."' || field || '"')) <> 'NULL') AS n_non_null
FROM fields GROUP BY field
"""

RECIPE_CHANGE_HISTORY_SQL = f"""
WITH {CLASSIFIED},
base AS (
  UNPIVOT ({RECIPE_VERTICES_SQL}) ON {", ".join(_PROPS)} INTO NAME property VALUE loaded_value),
long AS (
  UNPIVOT (SELECT recipe_id, file_name, line_no, arrival_ts, {", ".join(_PROPS)} FROM applied)
  ON {", ".join(_PROPS)} INTO NAME property VALUE value),
seq AS (
  SELECT *, lag(value) OVER (PARTITION BY recipe_id, property ORDER BY arrival_ts, file_name, line_no) AS prev
  FROM long)
SELECT s.recipe_id, s.file_name, s.line_no, s.arrival_ts, s.property, s.value,
       coalesce(s.prev, b.loaded_value) IS NULL OR coalesce(s.prev, b.loaded_value) <> s.value AS changed
FROM seq s LEFT JOIN base b ON b.recipe_id = s.recipe_id AND b.property = s.property
"""

LATE_FILE_REPORT_SQL = """
WITH files AS (SELECT file_name, min(arrival_ts) AS first_arrival FROM update_lines GROUP BY file_name)
SELECT f.file_name, f.first_arrival, count(*) AS overtaken_by
FROM files f JOIN files g ON g.file_name > f.file_name AND g.first_arrival < f.first_arrival
GROUP BY f.file_name, f.first_arrival
"""

REJECTED_LINES_SQL = f"""
WITH {CLASSIFIED}
SELECT file_name, line_no, arrival_ts, reason, body FROM classified WHERE reason IS NOT NULL
"""

HOURLY_COUNTS_SQL = f"""
WITH {CLASSIFIED}
SELECT date_trunc('hour', arrival_ts) AS window_start, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_applied, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM classified GROUP BY date_trunc('hour', arrival_ts)
"""

RATING_STATS_SQL = f"""
WITH {CLASSIFIED}
SELECT recipe_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM typed WHERE rating IS NOT NULL GROUP BY recipe_id
"""

JSON_SCAN_SQL = f"""
WITH lines AS (
  SELECT file_name, json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT' AS ok,
         body AS raw
  FROM update_lines WHERE trim(body) <> ''),
objects AS (SELECT file_name, ok, CASE WHEN ok THEN raw ELSE '{{}}' END AS body FROM lines)
SELECT file_name,
       CASE WHEN json_type(body, '$.recipe_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.recipe_id') AS BIGINT) END AS recipe_id,
       {_text('title')} AS title, {_double('sodium')} AS sodium, {_DATE} AS date,
       {_double('calories')} AS calories, {_text('descr')} AS descr, {_text('protein')} AS protein,
       {_text('fat')} AS fat, {_double('rating')} AS rating
FROM objects
"""

_HISTORY_PROPS = ", ".join(
    f"coalesce((SELECT a.{p} FROM dated a WHERE a.recipe_id = t.recipe_id AND a.batch <= t.batch AND a.{p} IS NOT NULL"
    f" ORDER BY a.arrival_ts DESC, a.file_name DESC, a.line_no DESC LIMIT 1), b.{p}) AS {p}"
    for p in _PROPS
)

RECIPE_HISTORY_SQL = f"""
WITH {CLASSIFIED},
base AS ({RECIPE_VERTICES_SQL}),
months AS (
  SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS batch
  FROM (SELECT DISTINCT strftime(arrival_ts, '%Y-%m') AS month FROM update_lines)),
dated AS (
  SELECT a.*, m.batch FROM applied a JOIN months m ON m.month = strftime(a.arrival_ts, '%Y-%m')),
touched AS (
  SELECT recipe_id, 0 AS batch FROM base UNION SELECT DISTINCT recipe_id, batch FROM dated)
SELECT 'recipe:' || CAST(t.recipe_id AS VARCHAR) AS id, 'recipe' AS label, t.recipe_id, t.batch, {_HISTORY_PROPS}
FROM touched t LEFT JOIN base b ON b.recipe_id = t.recipe_id
"""
