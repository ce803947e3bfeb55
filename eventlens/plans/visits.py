"""Jobs over the site visit log (``visit_actions``), ``city_info`` and ``products``.

Each job takes the Spark session and the folder holding the input tables and
returns the result DataFrame; nothing is collected. The ``*_SQL`` constants
state the same results in plain SQL over the raw tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import clickstream as ops
from eventlens.sources.tables import read_table
from eventlens.sources.visits import ingest_visit_actions as _ingest

_VISIT_COLS = ["session_id", "page_id", "action_time", "click_category_id",
               "order_category_ids", "pay_category_ids"]


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then pays."""
    visits = read_table(spark, data_dir, "visit_actions",
                        columns=["click_category_id", "order_category_ids", "pay_category_ids"])
    return ops.top_categories(visits, n)


def top_sessions_per_category(spark: SparkSession, data_dir: str, n: int = 10,
                              k: int = 10) -> DataFrame:
    """For each top category, its ``k`` busiest sessions."""
    visits = read_table(spark, data_dir, "visit_actions",
                        columns=["session_id", "click_category_id", "order_category_ids",
                                 "pay_category_ids"])
    return ops.top_sessions_per_category(visits, n, k)


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-jump conversion rates along the sorted page path."""
    return ops.page_conversion(read_table(spark, data_dir, "visit_actions"))


def area_top_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top product names per area, with the city split of their clicks."""
    visits = read_table(spark, data_dir, "visit_actions", columns=["city_id", "click_product_id"])
    return ops.area_top_products(visits, read_table(spark, data_dir, "products"),
                                 read_table(spark, data_dir, "city_info"), n)


def visit_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and sessions per area and city with subtotals."""
    visits = read_table(spark, data_dir, "visit_actions", columns=["city_id", "session_id"])
    return ops.visit_rollup_counts(visits, read_table(spark, data_dir, "city_info"))


def visit_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with the clicked product's name."""
    visits = read_table(spark, data_dir, "visit_actions",
                        columns=["session_id", "action_time", "click_product_id"])
    return ops.visit_product_lookup(visits, read_table(spark, data_dir, "products"))


def ingest_visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned visit log (valid rows only; rejects are in the source module)."""
    return _ingest(read_table(spark, data_dir, "visit_actions"))[0]


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, sessions and searches followed by a click, per keyword."""
    return ops.search_keywords(read_table(
        spark, data_dir, "visit_actions", columns=["session_id", "action_time", "search_keyword", "click_category_id"]))


def cogroup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products clicked, ordered and paid in each session."""
    return ops.session_products(read_table(
        spark, data_dir, "visit_actions",
        columns=["session_id", "click_product_id", "order_product_ids", "pay_product_ids"]))


_ACTS_SQL = """
acts AS (
  SELECT click_category_id AS category_id, 0 AS kind, session_id FROM visit_actions
   WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 1, session_id
    FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x, session_id FROM visit_actions
           WHERE order_category_ids <> 'null')
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 2, session_id
    FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x, session_id FROM visit_actions
           WHERE pay_category_ids <> 'null')
),
counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 0) AS clicks,
         count(*) FILTER (WHERE kind = 1) AS orders,
         count(*) FILTER (WHERE kind = 2) AS pays
    FROM acts WHERE category_id IS NOT NULL GROUP BY category_id
),
top AS (
  SELECT category_id, clicks, orders, pays,
         CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank
    FROM counts QUALIFY rank <= 10
)"""

TOP_CATEGORIES_SQL = "WITH " + _ACTS_SQL + "\nSELECT * FROM top"

TOP_SESSIONS_PER_CATEGORY_SQL = "WITH " + _ACTS_SQL + """,
sess AS (
  SELECT a.category_id, a.session_id, count(*) AS actions
    FROM acts a JOIN top t ON a.category_id = t.category_id
   GROUP BY a.category_id, a.session_id
)
SELECT category_id, session_id, actions,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY actions DESC, session_id) AS INTEGER) AS rank
  FROM sess QUALIFY rank <= 10
"""

PAGE_CONVERSION_SQL = """
WITH ordered AS (
  SELECT page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, action_date, user_id,
              search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
              pay_category_ids, pay_product_ids, city_id) AS dst
    FROM visit_actions
),
jumps AS (SELECT page_id AS src_page, dst AS dst_page, count(*) AS jumps FROM ordered
           WHERE dst IS NOT NULL GROUP BY 1, 2),
pages AS (SELECT DISTINCT page_id FROM visit_actions WHERE page_id IS NOT NULL),
steps AS (SELECT page_id AS src_page, lead(page_id) OVER (ORDER BY page_id) AS dst_page FROM pages),
views AS (SELECT page_id AS src_page, count(*) AS views FROM visit_actions GROUP BY 1)
SELECT j.src_page, j.dst_page, j.jumps, v.views,
       CAST(round(CAST(j.jumps AS DECIMAL(38,10)) * 100 / v.views, 2) AS DOUBLE) AS pct
  FROM jumps j JOIN steps s ON j.src_page = s.src_page AND j.dst_page = s.dst_page
  JOIN views v ON j.src_page = v.src_page
"""

AREA_TOP_PRODUCTS_SQL = """
WITH clicks AS (
  SELECT c.area, p.name AS product_name, c.city_name
    FROM visit_actions v JOIN city_info c ON v.city_id = c.city_id
    JOIN products p ON v.click_product_id = p.product_id
   WHERE v.click_product_id > -1
),
per_city AS (SELECT area, product_name, city_name, count(*) AS n FROM clicks GROUP BY ALL),
per_product AS (SELECT area, product_name, sum(n)::BIGINT AS clicks, count(*) AS ncities FROM per_city GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS INTEGER) AS rnk
             FROM per_product QUALIFY rnk <= 3),
city_rank AS (
  SELECT pc.area, pc.product_name, pc.city_name, pc.n, r.clicks, r.ncities,
         row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY pc.n DESC, pc.city_name) AS cr,
         floor(100 * pc.n / r.clicks)::BIGINT AS p
    FROM per_city pc JOIN ranked r USING (area, product_name)
),
remarks AS (
  SELECT area, product_name,
         string_agg(city_name || ' ' || CAST(p AS VARCHAR) || '%', ', ' ORDER BY cr) FILTER (WHERE cr <= 2)
         || CASE WHEN max(ncities) > 2
                 THEN ', 其他 ' || CAST(100 - sum(p) FILTER (WHERE cr <= 2) AS VARCHAR) || '%' ELSE '' END
           AS city_remark
    FROM city_rank GROUP BY area, product_name
)
SELECT r.area, r.product_name, r.clicks, r.rnk AS rank, m.city_remark
  FROM ranked r JOIN remarks m USING (area, product_name)
"""

VISIT_ROLLUP_COUNTS_SQL = """
WITH j AS (SELECT c.area, c.city_name, v.session_id FROM visit_actions v JOIN city_info c ON v.city_id = c.city_id)
SELECT 0 AS level, area, city_name, count(*) AS actions, count(DISTINCT session_id) AS sessions FROM j GROUP BY area, city_name
UNION ALL
SELECT 1, area, NULL, count(*), count(DISTINCT session_id) FROM j GROUP BY area
UNION ALL
SELECT 2, NULL, NULL, count(*), count(DISTINCT session_id) FROM j
"""

VISIT_PRODUCT_LOOKUP_SQL = """
SELECT v.session_id, v.action_time, v.click_product_id,
       CASE WHEN v.click_product_id = -1 THEN '' ELSE coalesce(p.name, '') END AS product_name
  FROM visit_actions v LEFT JOIN products p ON v.click_product_id = p.product_id
"""

SEARCH_KEYWORDS_SQL = """
WITH s AS (SELECT session_id, action_time AS t, trim(lower(nfc_normalize(search_keyword)), E' \\t\\r\\n') AS keyword
             FROM visit_actions WHERE search_keyword <> 'null'),
k AS (SELECT *, row_number() OVER () AS id FROM s WHERE keyword <> ''),
d AS (SELECT DISTINCT session_id, t FROM k),
n AS (SELECT *, lead(t) OVER (PARTITION BY session_id ORDER BY t) AS upto FROM d),
c AS (SELECT DISTINCT n.session_id, n.t FROM n JOIN visit_actions v
          ON v.session_id = n.session_id AND v.click_category_id > -1 AND v.action_time > n.t
         AND (n.upto IS NULL OR v.action_time < n.upto))
SELECT keyword, count(*) AS searches, count(DISTINCT k.session_id) AS sessions, count(c.t) AS clicked
  FROM k LEFT JOIN c ON c.session_id = k.session_id AND c.t = k.t GROUP BY keyword
"""

COGROUP_SESSIONS_SQL = """
WITH r AS (SELECT session_id, 'c' AS kind, click_product_id AS id FROM visit_actions WHERE click_product_id <> -1
           UNION ALL
           SELECT session_id, 'o', TRY_CAST(unnest(string_split(order_product_ids, ',')) AS BIGINT) FROM visit_actions
           UNION ALL
           SELECT session_id, 'p', TRY_CAST(unnest(string_split(pay_product_ids, ',')) AS BIGINT) FROM visit_actions)
SELECT session_id, coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'c'), []) AS clicked,
       coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'o'), []) AS ordered,
       coalesce(list(id ORDER BY id) FILTER (WHERE kind = 'p'), []) AS paid
  FROM r WHERE id IS NOT NULL GROUP BY session_id
"""
