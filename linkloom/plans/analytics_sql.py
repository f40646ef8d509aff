"""Reference SQL (DuckDB) for the catalogue questions of :mod:`linkloom.plans.analytics`.

The network is restated from the source tables as common table expressions
(``recipe_v``, ``category_v``, ``ingredient_v``, ``available_e``,
``contains_e``) following the load rules, then each question is asked of it.
"""

from linkloom.plans.network_sql import (
    AVAILABLE_BY_EDGES_SQL,
    CATEGORY_VERTICES_SQL,
    CONTAINS_EDGES_SQL,
    INGREDIENT_VERTICES_SQL,
    RECIPE_VERTICES_SQL,
)

NETWORK = f"""
WITH recipe_v AS ({RECIPE_VERTICES_SQL}),
category_v AS ({CATEGORY_VERTICES_SQL}),
ingredient_v AS ({INGREDIENT_VERTICES_SQL}),
available_e AS ({AVAILABLE_BY_EDGES_SQL}),
contains_e AS ({CONTAINS_EDGES_SQL})
"""

INGREDIENT_RECIPE_COUNTS_SQL = NETWORK + """
SELECT v.incredient_name, count(*) AS n_recipes
FROM ingredient_v v JOIN contains_e e ON e.dst = v.id GROUP BY v.incredient_name
"""

CATEGORY_RECIPE_COUNTS_SQL = NETWORK + """
SELECT c.category_id, c.category, count(e.src) AS n_recipes
FROM category_v c LEFT JOIN available_e e ON e.dst = c.id GROUP BY c.category_id, c.category
"""

RECIPE_DEGREE_SQL = NETWORK + """
SELECT r.recipe_id,
       (SELECT count(*) FROM contains_e e WHERE e.src = r.id) AS n_ingredients,
       (SELECT count(*) FROM available_e e WHERE e.src = r.id) AS n_categories
FROM recipe_v r
"""

_ALL = """,
ids AS (SELECT id FROM recipe_v UNION ALL SELECT id FROM category_v UNION ALL SELECT id FROM ingredient_v),
edges AS (SELECT label, src, dst FROM available_e UNION ALL SELECT label, src, dst FROM contains_e)
"""

DANGLING_EDGES_SQL = NETWORK + _ALL + """
SELECT label, src, dst,
       CASE WHEN s.id IS NULL AND d.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM edges LEFT JOIN ids s ON s.id = edges.src LEFT JOIN ids d ON d.id = edges.dst
WHERE s.id IS NULL OR d.id IS NULL
"""

ORPHAN_VERTICES_SQL = NETWORK + _ALL + """,
verts AS (SELECT id, label FROM recipe_v UNION ALL SELECT id, label FROM category_v UNION ALL SELECT id, label FROM ingredient_v)
SELECT id, label FROM verts
WHERE id NOT IN (SELECT src FROM edges) AND id NOT IN (SELECT dst FROM edges)
"""

CATEGORY_TOP_INGREDIENTS_SQL = NETWORK + """,
members AS (SELECT e.src, c.category_id FROM available_e e JOIN category_v c ON e.dst = c.id),
counts AS (
  SELECT m.category_id, substr(x.dst, 12) AS incredient_name, count(*) AS n_recipes
  FROM members m JOIN contains_e x ON x.src = m.src GROUP BY m.category_id, x.dst),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY n_recipes DESC, incredient_name) AS rank FROM counts)
SELECT category_id, CAST(rank AS INTEGER) AS rank, incredient_name, n_recipes FROM ranked WHERE rank <= 10
"""

_MEMBER_RECIPES = """,
m AS (SELECT e.dst, TRY_CAST(r.rating AS DOUBLE) AS rating, TRY_CAST(r.calories AS DOUBLE) AS calories,
             TRY_CAST(r.sodium AS DOUBLE) AS sodium
      FROM available_e e JOIN recipe_v r ON r.id = e.src)
"""

CATEGORY_RATING_STATS_SQL = NETWORK + _MEMBER_RECIPES + """
SELECT c.category_id, count(m.dst) AS n_recipes, count(m.rating) AS n_rated,
       avg(m.rating) AS avg_rating, min(m.rating) AS min_rating, max(m.rating) AS max_rating
FROM category_v c LEFT JOIN m ON m.dst = c.id GROUP BY c.category_id
"""

CATEGORY_NUTRITION_STATS_SQL = NETWORK + _MEMBER_RECIPES + """
SELECT c.category_id, count(m.calories) AS n_calories, avg(m.calories) AS avg_calories,
       count(m.sodium) AS n_sodium, avg(m.sodium) AS avg_sodium
FROM category_v c LEFT JOIN m ON m.dst = c.id GROUP BY c.category_id
"""

CATEGORY_OVERLAP_SQL = NETWORK + """,
e AS (SELECT src, CAST(substr(dst, 12) AS BIGINT) AS cat FROM available_e)
SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS n_recipes
FROM e a JOIN e b ON a.src = b.src AND a.cat < b.cat GROUP BY a.cat, b.cat
"""

RECIPES_PER_MONTH_SQL = NETWORK + """
SELECT substr(date, 1, 7) AS month, count(*) AS n_recipes, avg(TRY_CAST(rating AS DOUBLE)) AS avg_rating
FROM recipe_v GROUP BY substr(date, 1, 7)
"""

RECIPE_NEIGHBORS_SQL = NETWORK + """,
mine AS (SELECT dst FROM contains_e WHERE src = 'recipe:1')
SELECT CAST(substr(e.src, 8) AS BIGINT) AS recipe_id, count(*) AS n_shared
FROM contains_e e JOIN mine ON e.dst = mine.dst WHERE e.src <> 'recipe:1' GROUP BY e.src
"""

INGREDIENT_PAIR_COOCCURRENCE_SQL = NETWORK + """,
pairs AS (
  SELECT substr(a.dst, 12) AS ingredient_a, substr(b.dst, 12) AS ingredient_b, count(*) AS n_recipes
  FROM contains_e a JOIN contains_e b ON a.src = b.src AND a.dst < b.dst GROUP BY a.dst, b.dst)
SELECT CAST(row_number() OVER (ORDER BY n_recipes DESC, ingredient_a, ingredient_b) AS INTEGER) AS rank,
       ingredient_a, ingredient_b, n_recipes
FROM pairs ORDER BY n_recipes DESC, ingredient_a, ingredient_b LIMIT 100
"""

RECIPE_SIMILARITY_SQL = NETWORK + """,
sized AS (SELECT src, count(*) AS n FROM contains_e GROUP BY src HAVING count(*) >= 4),
e AS (SELECT c.src, c.dst, s.n FROM contains_e c JOIN sized s ON s.src = c.src),
shared AS (
  SELECT a.src AS x, b.src AS y, any_value(a.n) AS nx, any_value(b.n) AS ny, count(*) AS n_shared
  FROM e a JOIN e b ON a.dst = b.dst AND a.src < b.src GROUP BY a.src, b.src)
SELECT least(CAST(substr(x, 8) AS BIGINT), CAST(substr(y, 8) AS BIGINT)) AS recipe_a,
       greatest(CAST(substr(x, 8) AS BIGINT), CAST(substr(y, 8) AS BIGINT)) AS recipe_b,
       n_shared, n_shared / (nx + ny - n_shared) AS jaccard
FROM shared WHERE 4 * n_shared >= 3 * (nx + ny - n_shared)
"""

RECIPE_KEY_COLLISIONS_SQL = r"""
WITH t AS (
  SELECT DISTINCT recipe_id AS text,
         CAST(regexp_extract(recipe_id, '^\s*([0-9]{1,18})\s*$', 1) AS BIGINT) AS k
  FROM recipe_ingredients WHERE regexp_matches(recipe_id, '^\s*([0-9]{1,18})\s*$'))
SELECT k AS recipe_id, count(*) AS n_texts, list_sort(list(text)) AS texts FROM t GROUP BY k HAVING count(*) >= 2
"""

RECIPE_CARD_SQL = NETWORK + """,
lists AS (
  SELECT src, list_sort(list({'name': substr(dst, 12), 'qty': qty, 'unit': unit, 'comment': comment})) AS ingredients
  FROM contains_e GROUP BY src)
SELECT r.recipe_id, r.title, coalesce(l.ingredients, []) AS ingredients
FROM recipe_v r LEFT JOIN lists l ON l.src = r.id
"""

VERTEX_PROPERTIES_LONG_SQL = NETWORK + """,
r AS (UNPIVOT (SELECT id, label, CAST(recipe_id AS VARCHAR) AS recipe_id, title, sodium, date, calories, descr,
                      protein, fat, rating FROM recipe_v)
      ON recipe_id, title, sodium, date, calories, descr, protein, fat, rating INTO NAME property VALUE value),
c AS (UNPIVOT (SELECT id, label, CAST(category_id AS VARCHAR) AS category_id, category FROM category_v)
      ON category_id, category INTO NAME property VALUE value)
SELECT id, label, property, value FROM r
UNION ALL SELECT id, label, property, value FROM c
UNION ALL SELECT id, label, 'incredient_name', incredient_name FROM ingredient_v
"""

_PROFILE = "SELECT '{label}' AS label, '{p}' AS property, count(*) AS n_rows, count(*) - count({p}) AS n_null, count(*) FILTER (WHERE {p} = '') AS n_empty, count({p}) - count(*) FILTER (WHERE {p} = '') AS n_filled FROM {table}"

PROPERTY_NULL_PROFILE_SQL = NETWORK + "\n" + "\nUNION ALL\n".join(
    [_PROFILE.format(label="recipe", p=p, table="recipe_v") for p in ("title", "sodium", "date", "calories", "descr", "protein", "fat", "rating")]
    + [_PROFILE.format(label="categories", p="category", table="category_v")]
    + [_PROFILE.format(label="contains", p=p, table="contains_e") for p in ("comment", "qty", "unit")]
)

INGREDIENT_SUBSTITUTES_SQL = NETWORK + """,
basket AS (
    SELECT src, list_sort(list(substr(dst, strpos(dst, ':') + 1))) AS items FROM contains_e GROUP BY src HAVING count(*) >= 4
),
member AS (SELECT src, items, unnest(items) AS name FROM basket),
held AS (SELECT src, name, list_filter(items, lambda x: x <> name) AS context FROM member)
SELECT a.name AS ingredient_a, b.name AS ingredient_b, count(DISTINCT a.context) AS n_contexts,
       count(DISTINCT a.src) + count(DISTINCT b.src) AS n_recipes
FROM held a JOIN held b ON a.context = b.context AND a.name < b.name GROUP BY a.name, b.name
"""
