"""Reference SQL (DuckDB) for the network jobs of :mod:`linkloom.plans.network_jobs`.

Each constant states, over the source tables registered as views under their
own names, the rows the job of the same name returns.  Tests run both and
compare.
"""

from linkloom.catalog import RECIPE_LOAD
from linkloom.plans.duckdb_text import RECIPE_TEXT_COLUMNS, double_text, latest, text_key, timestamp_text
from linkloom.plans.load import declared_columns

_RECIPE_PROPS = ("title", "sodium", "date", "calories", "descr", "protein", "fat", "rating")
_RECIPE_ORDER = ", ".join(f"{p} DESC NULLS LAST" for p in _RECIPE_PROPS)

RECIPE_TEXT = f"""
SELECT recipe_id, {", ".join(RECIPE_TEXT_COLUMNS)} FROM recipes
"""

RECIPE_VERTICES_SQL = f"""
WITH t AS ({RECIPE_TEXT})
SELECT 'recipe:' || CAST(recipe_id AS VARCHAR) AS id, 'recipe' AS label, recipe_id,
       {", ".join(latest(p, _RECIPE_ORDER) for p in _RECIPE_PROPS)}
FROM t WHERE recipe_id IS NOT NULL GROUP BY recipe_id
"""

CATEGORY_VERTICES_SQL = """
SELECT 'categories:' || CAST(category_id AS VARCHAR) AS id, 'categories' AS label, category_id,
       first(category ORDER BY category DESC NULLS LAST) FILTER (WHERE category IS NOT NULL) AS category
FROM categories WHERE category_id IS NOT NULL GROUP BY category_id
"""

INGREDIENT_VERTICES_SQL = """
SELECT DISTINCT 'incredient:' || incredient_name AS id, 'incredient' AS label, incredient_name
FROM ingredients WHERE incredient_name IS NOT NULL
"""

AVAILABLE_BY_EDGES_SQL = """
SELECT DISTINCT 'recipe:' || CAST(recipe_id AS VARCHAR) AS src, 'categories:' || CAST(category_id AS VARCHAR) AS dst,
       'avaialbleBy' AS label
FROM recipe_categories WHERE recipe_id IS NOT NULL AND category_id IS NOT NULL
"""

_CONTAINS_ACCEPTED = f"""
SELECT line_no, 'recipe:' || CAST({text_key('recipe_id')} AS VARCHAR) AS src, 'incredient:' || incredient_name AS dst,
       comment, qty, unit
FROM recipe_ingredients
WHERE recipe_id IS NOT NULL AND incredient_name IS NOT NULL AND {text_key('recipe_id')} IS NOT NULL
"""

CONTAINS_EDGES_SQL = f"""
WITH a AS ({_CONTAINS_ACCEPTED})
SELECT src, dst, 'contains' AS label,
       {", ".join(latest(p, "line_no DESC") for p in ("comment", "qty", "unit"))}
FROM a GROUP BY src, dst
"""

EDGE_SINGLE_SQL = f"""
WITH a AS ({_CONTAINS_ACCEPTED})
SELECT src, dst, 'contains' AS label,
       {", ".join(latest(p, "comment DESC NULLS LAST, qty DESC NULLS LAST, unit DESC NULLS LAST") for p in ("comment", "qty", "unit"))}
FROM a GROUP BY src, dst
"""

VERTEX_CONFORM_SQL = """
SELECT 'recipe' AS label, CAST(recipe_id AS VARCHAR) AS key_text,
       'recipe:' || CAST(recipe_id AS VARCHAR) AS id,
       CASE WHEN recipe_id IS NULL THEN 'null_key' END AS reason
FROM recipes
UNION ALL
SELECT 'categories', CAST(category_id AS VARCHAR), 'categories:' || CAST(category_id AS VARCHAR),
       CASE WHEN category_id IS NULL THEN 'null_key' END
FROM categories
UNION ALL
SELECT 'incredient', incredient_name, 'incredient:' || incredient_name,
       CASE WHEN incredient_name IS NULL THEN 'null_key' END
FROM ingredients
"""

EDGE_CONFORM_SQL = f"""
SELECT 'avaialbleBy' AS label, CAST(NULL AS BIGINT) AS line_no,
       CASE WHEN category_id IS NOT NULL THEN 'recipe:' || CAST(recipe_id AS VARCHAR) END AS src,
       CASE WHEN recipe_id IS NOT NULL THEN 'categories:' || CAST(category_id AS VARCHAR) END AS dst,
       CASE WHEN recipe_id IS NULL OR category_id IS NULL THEN 'null_key' END AS reason
FROM recipe_categories
UNION ALL
SELECT 'contains', line_no,
       CASE WHEN incredient_name IS NOT NULL THEN 'recipe:' || CAST({text_key('recipe_id')} AS VARCHAR) END,
       CASE WHEN {text_key('recipe_id')} IS NOT NULL THEN 'incredient:' || incredient_name END,
       CASE WHEN recipe_id IS NULL OR incredient_name IS NULL THEN 'null_key'
            WHEN {text_key('recipe_id')} IS NULL THEN 'bad_key' END
FROM recipe_ingredients
"""

REJECTED_ROWS_SQL = f"""
SELECT 'recipe' AS label, 'null_key' AS reason, CAST(NULL AS VARCHAR) AS raw_key, CAST(NULL AS BIGINT) AS line_no
FROM recipes WHERE recipe_id IS NULL
UNION ALL
SELECT 'categories', 'null_key', NULL, NULL FROM categories WHERE category_id IS NULL
UNION ALL
SELECT 'incredient', 'null_key', NULL, NULL FROM ingredients WHERE incredient_name IS NULL
UNION ALL
SELECT 'avaialbleBy', 'null_key', NULL, NULL FROM recipe_categories WHERE recipe_id IS NULL OR category_id IS NULL
UNION ALL
SELECT 'contains', CASE WHEN recipe_id IS NULL OR incredient_name IS NULL THEN 'null_key' ELSE 'bad_key' END,
       CASE WHEN recipe_id IS NULL OR incredient_name IS NULL THEN NULL ELSE recipe_id END, line_no
FROM recipe_ingredients
WHERE recipe_id IS NULL OR incredient_name IS NULL OR {text_key('recipe_id')} IS NULL
"""

PROPERTY_CAST_SQL = RECIPE_TEXT

VERTEX_LABEL_SQL = "SELECT *, 'recipe' AS label FROM recipes"

EDGE_LABEL_SQL = """
SELECT recipe_id, category_id, 'recipe' AS srcLabel, 'categories' AS dstLabel, 'avaialbleBy' AS edgeLabel
FROM recipe_categories
"""

EDGE_PROJECT_SQL = """
SELECT 'recipe:' || CAST(recipe_id AS VARCHAR) AS src, 'categories:' || CAST(category_id AS VARCHAR) AS dst,
       'avaialbleBy' AS label
FROM recipe_categories
"""

EDGE_PROJECT_PROPS_SQL = f"""
SELECT line_no, 'recipe:' || CAST({text_key('recipe_id')} AS VARCHAR) AS src, 'incredient:' || incredient_name AS dst,
       'contains' AS label, comment, qty, unit
FROM recipe_ingredients
"""

VERTEX_ID_SQL = f"""
SELECT DISTINCT recipe_id AS raw, 'recipe:' || CAST({text_key('recipe_id')} AS VARCHAR) AS id
FROM recipe_ingredients WHERE recipe_id IS NOT NULL
"""

VERTEX_UPSERT_SQL = """
SELECT 'categories:' || CAST(category_id AS VARCHAR) AS id, 'categories' AS label, category_id,
       CASE WHEN category_id % 2 = 0 AND category IS NOT NULL THEN upper(category) ELSE category END AS category
FROM categories
"""

EDGE_UPSERT_SQL = f"""
WITH a AS ({_CONTAINS_ACCEPTED})
SELECT src, dst, 'contains' AS label,
       {latest("comment", "line_no DESC")}, {latest("qty", "line_no DESC")},
       upper(first(unit ORDER BY line_no DESC) FILTER (WHERE unit IS NOT NULL)) AS unit
FROM a GROUP BY src, dst
"""

_RECIPE_COLS = ("title", "sodium", "date", "calories", "descr", "protein", "fat", "rating")
_NULLS = {
    "recipe_id": "CAST(NULL AS BIGINT)",
    **{c: "CAST(NULL AS VARCHAR)" for c in _RECIPE_COLS},
    "category_id": "CAST(NULL AS BIGINT)",
    "category": "CAST(NULL AS VARCHAR)",
    "incredient_name": "CAST(NULL AS VARCHAR)",
    "src": "CAST(NULL AS VARCHAR)",
    "dst": "CAST(NULL AS VARCHAR)",
    "comment": "CAST(NULL AS VARCHAR)",
    "qty": "CAST(NULL AS VARCHAR)",
    "unit": "CAST(NULL AS VARCHAR)",
}
_ORDERED = ("id", "label", "recipe_id", *_RECIPE_COLS, "category_id", "category", "incredient_name", "src", "dst",
            "comment", "qty", "unit")


def _padded(view: str, present: tuple[str, ...]) -> str:
    cols = []
    for c in _ORDERED:
        if c in present:
            cols.append(c)
        elif c == "id":
            cols.append("CAST(NULL AS VARCHAR) AS id")
        else:
            cols.append(f"{_NULLS[c]} AS {c}")
    return f"SELECT {', '.join(cols)} FROM {view}"


NETWORK_ELEMENTS_SQL = f"""
WITH recipe_v AS ({RECIPE_VERTICES_SQL}),
category_v AS ({CATEGORY_VERTICES_SQL}),
ingredient_v AS ({INGREDIENT_VERTICES_SQL}),
available_e AS ({AVAILABLE_BY_EDGES_SQL}),
contains_e AS ({CONTAINS_EDGES_SQL})
{_padded("recipe_v", ("id", "label", "recipe_id", *_RECIPE_COLS))}
UNION ALL {_padded("category_v", ("id", "label", "category_id", "category"))}
UNION ALL {_padded("ingredient_v", ("id", "label", "incredient_name"))}
UNION ALL {_padded("available_e", ("label", "src", "dst"))}
UNION ALL {_padded("contains_e", ("label", "src", "dst", "comment", "qty", "unit"))}
"""

_DECLARED = ", ".join(f"('{t}', '{c}')" for t, cols in declared_columns(RECIPE_LOAD).items() for c in cols)

SOURCE_SCHEMA_CHECK_SQL = f"""
WITH declared(source, "column") AS (VALUES {_DECLARED}),
present AS (
  SELECT table_name AS source, column_name AS "column" FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT source FROM declared))
SELECT coalesce(d.source, p.source) AS source, coalesce(d."column", p."column") AS "column",
       CASE WHEN d."column" IS NULL THEN 'undeclared' WHEN p."column" IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM declared d FULL OUTER JOIN present p ON d.source = p.source AND d."column" = p."column"
"""

ROW_TO_MAP_SQL = f"""
SELECT recipe_id,
       MAP(['recipe_id', 'title', 'sodium', 'date', 'calories', 'descr', 'protein', 'fat', 'rating'],
           [CAST(recipe_id AS VARCHAR), title, {double_text('sodium')}, {timestamp_text('date')},
            {double_text('calories')}, descr, protein, fat, {double_text('rating')}]) AS fields
FROM recipes
"""
