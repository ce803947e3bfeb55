"""Jobs over the shop behaviour log (``user_behavior``).

The ``*_SQL`` constants restate results in SQL. Those that depend on arrival
order use a ``seq`` column (the row's position in the table), which the tests
add to the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import behavior as ops
from eventlens.operators import relational
from eventlens.sources.tables import read_table


def _ordered(spark, data_dir):
    return read_table(spark, data_dir, "user_behavior", ordered=True)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most viewed items per one-hour window sliding every five minutes."""
    return ops.hot_items(_ordered(spark, data_dir))


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour, in arrival order."""
    return ops.page_views_hourly(_ordered(spark, data_dir))


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers per hour, in arrival order."""
    return ops.unique_visitors_hourly(_ordered(spark, data_dir))


def pv_uv_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and viewers per five-second window sliding every second."""
    return ops.pv_uv_sliding(_ordered(spark, data_dir))


def session_counts(spark: SparkSession, data_dir: str, gap_ms: int = 500) -> DataFrame:
    """Events per user session."""
    return ops.session_counts(read_table(spark, data_dir, "user_behavior", columns=["user_id", "ts"]), gap_ms)


def late_data_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, late and dropped status of every row for its hourly window."""
    return ops.late_data_routing(_ordered(spark, data_dir))


def behavior_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-behaviour totals (the streaming job keeps them up to date)."""
    return ops.behavior_totals(read_table(spark, data_dir, "user_behavior", columns=["behavior"]))


def item_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """pv, cart, fav and buy counts per item."""
    return ops.item_action_counts(read_table(spark, data_dir, "user_behavior", columns=["item_id", "behavior"]))


def sample_behavior(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                    with_replacement: bool = False, seed: int = 42) -> DataFrame:
    """Random sample of behaviour rows."""
    return ops.sample_behavior(read_table(spark, data_dir, "user_behavior"), fraction, with_replacement, seed)


def dynamic_action_pattern(spark: SparkSession, data_dir: str,
                           patterns: list[tuple] | None = None) -> DataFrame:
    """Rows matching the live (previous, action) pattern; default ('pv', 'buy')."""
    patterns = patterns or [(None, "pv", "buy")]
    pat = spark.createDataFrame(patterns, "from_ts long, previous string, action string")
    return ops.dynamic_action_pattern(_ordered(spark, data_dir), pat)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, users who view, then put in the cart, then buy."""
    return ops.purchase_funnel(read_table(spark, data_dir, "user_behavior",
                                          columns=["category_id", "user_id", "behavior", "ts"]))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first active day, and those active again on each later day."""
    return ops.user_retention(read_table(spark, data_dir, "user_behavior", columns=["user_id", "ts"]))


def versioned_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with the item's price in force at that moment."""
    actions = read_table(spark, data_dir, "user_behavior", columns=["user_id", "item_id", "behavior", "ts"])
    prices = read_table(spark, data_dir, "item_prices", ordered=True)
    return relational.value_in_force(actions, prices, "item_id", "ts", "price", "seq")


def subtract_rows(spark: SparkSession, data_dir: str, left: str = "pv", right: str = "buy") -> DataFrame:
    """``left`` actions on items that the user has no ``right`` action on."""
    actions = read_table(spark, data_dir, "user_behavior", columns=["user_id", "item_id", "category_id", "behavior"])

    def of(behavior: str) -> DataFrame:
        return actions.where(F.col("behavior") == behavior).drop("behavior")

    return relational.subtract_rows(of(left), of(right).distinct())


def keyed_timer(spark: SparkSession, data_dir: str, delay: int = 5) -> DataFrame:
    """One signal per user and moment, ``delay`` seconds after an action."""
    actions = read_table(spark, data_dir, "user_behavior", columns=["user_id", "ts"])
    return relational.keyed_timer(actions, "user_id", "ts", delay).withColumnRenamed("fire_at", "fire_ts")


_SEEN = """seen AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                  FROM user_behavior)"""

HOT_ITEMS_SQL = f"""
WITH {_SEEN},
win AS (SELECT item_id, s.start + 3600 AS wend
          FROM seen, generate_series(ts // 300 * 300 - 3300, ts // 300 * 300, 300) AS s(start)
         WHERE behavior = 'pv' AND (m IS NULL OR s.start + 3600 > m)),
cnt AS (SELECT wend, item_id, count(*) AS views FROM win GROUP BY ALL)
SELECT make_timestamp(wend * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY wend ORDER BY views DESC, item_id) AS INTEGER) AS rank,
       item_id, views
  FROM cnt QUALIFY rank <= 5
"""

PAGE_VIEWS_HOURLY_SQL = f"""
WITH {_SEEN}
SELECT make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end, count(*) AS views
  FROM seen WHERE behavior = 'pv' AND (m IS NULL OR ts // 3600 * 3600 + 3600 > m) GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
WITH {_SEEN}
SELECT make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end, count(DISTINCT user_id) AS visitors
  FROM seen WHERE behavior = 'pv' AND (m IS NULL OR ts // 3600 * 3600 + 3600 > m) GROUP BY 1
"""

PV_UV_SLIDING_SQL = f"""
WITH {_SEEN},
win AS (SELECT user_id, s.start FROM seen, generate_series(ts - 4, ts, 1) AS s(start)
         WHERE behavior = 'pv' AND (m IS NULL OR s.start + 5 > m))
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 5) * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
  FROM win GROUP BY start
"""

SESSION_COUNTS_SQL = """
WITH d AS (SELECT user_id, ts, count(*) AS n FROM user_behavior
            WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR (ts - prev) * 1000 >= 500 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000 + 500000) AS session_end, sum(n)::BIGINT AS events
  FROM s GROUP BY user_id, sid
"""

LATE_DATA_ROUTING_SQL = """
WITH seen AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
                FROM user_behavior)
SELECT user_id, item_id, behavior, ts, make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       CASE WHEN wm IS NULL OR ts // 3600 * 3600 + 3600 > wm THEN 'on_time'
            WHEN wm < ts // 3600 * 3600 + 3600 + 600 THEN 'late' ELSE 'dropped' END AS status
  FROM seen
"""

BEHAVIOR_RUNNING_TOTALS_SQL = """
SELECT behavior, count(*) AS events FROM user_behavior GROUP BY behavior
"""

ITEM_ACTION_COUNTS_SQL = """
SELECT item_id, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
  FROM user_behavior GROUP BY item_id
"""

DYNAMIC_ACTION_PATTERN_SQL = """
WITH r AS (SELECT user_id, ts, behavior,
                  lag(behavior) OVER (PARTITION BY user_id ORDER BY ts, seq) AS previous,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn
             FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, ts, previous, behavior FROM r WHERE rn > 1 AND previous = 'pv' AND behavior = 'buy'
"""

PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT category_id, user_id, min(ts) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.category_id, v.user_id, min(b.ts) AS t
        FROM v LEFT JOIN user_behavior b ON b.behavior = 'cart' AND b.user_id = v.user_id AND b.ts >= v.t
                                        AND b.category_id IS NOT DISTINCT FROM v.category_id GROUP BY ALL),
p AS (SELECT c.category_id, c.user_id, c.t AS carted, min(b.ts) AS t
        FROM c LEFT JOIN user_behavior b ON b.behavior = 'buy' AND b.user_id = c.user_id AND b.ts >= c.t
                                        AND b.category_id IS NOT DISTINCT FROM c.category_id GROUP BY ALL)
SELECT category_id, count(*) AS viewers, count(carted) AS carters, count(t) AS buyers FROM p GROUP BY category_id
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY user_id),
s AS (SELECT first, count(*) AS n FROM f GROUP BY first)
SELECT DATE '1970-01-01' + first::INTEGER AS cohort_day, (day - first)::INTEGER AS day_no,
       any_value(n) AS cohort_users, count(*) AS active_users
  FROM d JOIN f USING (user_id) JOIN s USING (first) GROUP BY first, day
"""

VERSIONED_LOOKUP_SQL = """
WITH p AS (SELECT item_id, ts, price FROM item_prices
           QUALIFY row_number() OVER (PARTITION BY item_id, ts ORDER BY seq DESC) = 1)
SELECT b.user_id, b.item_id, b.behavior, b.ts, p.price
  FROM user_behavior b ASOF JOIN p ON b.item_id = p.item_id AND b.ts >= p.ts WHERE p.price IS NOT NULL
"""

SUBTRACT_ROWS_SQL = """
SELECT user_id, item_id, category_id FROM user_behavior v
 WHERE behavior = 'pv' AND NOT EXISTS (
       SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = v.user_id AND b.item_id = v.item_id
                                       AND b.category_id IS NOT DISTINCT FROM v.category_id)
"""

KEYED_TIMER_SQL = """
SELECT DISTINCT user_id, ts + 5 AS fire_ts FROM user_behavior
"""
