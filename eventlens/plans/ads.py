"""Jobs over the ad click stream (``ad_clicks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import ads as ops
from eventlens.sources.tables import read_table


def _clicks(spark, data_dir, ordered=False):
    return read_table(spark, data_dir, "ad_clicks", ordered=ordered)


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province over one-hour windows sliding every five seconds."""
    return ops.ad_clicks_by_province(_clicks(spark, data_dir, True))


def click_flood_alerts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Warnings at the click reaching the daily per-ad limit."""
    return ops.click_flood_alerts(_clicks(spark, data_dir, True), limit)


def click_blacklist(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Users listed for good and the click that listed them."""
    return ops.click_blacklist(_clicks(spark, data_dir, True), limit)


def daily_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final clicks per day, province, city and ad."""
    return ops.daily_ad_counts(_clicks(spark, data_dir))


def click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ten-second bucket over each trailing minute."""
    return ops.click_trend(read_table(spark, data_dir, "ad_clicks", columns=["ts_ms"]))


def top_ads_per_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Three most clicked ads per province."""
    return ops.top_ads_per_province(_clicks(spark, data_dir), n)


def ad_message_relay(spark: SparkSession, data_dir: str, delimiter: str = ",") -> DataFrame:
    """Clicks re-encoded as delimited messages."""
    return ops.ad_message_relay(_clicks(spark, data_dir), delimiter)


def province_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract/add changelog of per-province click counts."""
    return ops.province_count_changelog(read_table(spark, data_dir, "ad_clicks", columns=["province"]))


AD_CLICKS_BY_PROVINCE_SQL = """
WITH seen AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                FROM ad_clicks),
win AS (SELECT province, s.start + 3600000 AS wend
          FROM seen, generate_series(ts_ms // 5000 * 5000 - 3595000, ts_ms // 5000 * 5000, 5000) AS s(start)
         WHERE province IS NOT NULL AND (m IS NULL OR s.start + 3600000 > m))
SELECT make_timestamp(wend * 1000) AS window_end, province, count(*) AS clicks FROM win GROUP BY ALL
"""

CLICK_FLOOD_ALERTS_SQL = """
WITH r AS (SELECT user_id, ad_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, ts_ms,
                  row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp(ts_ms * 1000) AS DATE)
                                     ORDER BY seq) AS n
             FROM ad_clicks)
SELECT user_id, ad_id, day, ts_ms FROM r WHERE n = 100
"""

CLICK_BLACKLIST_SQL = """
WITH r AS (SELECT user_id, ad_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, ts_ms, seq,
                  row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp(ts_ms * 1000) AS DATE)
                                     ORDER BY seq) AS n
             FROM ad_clicks),
hit AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS first FROM r WHERE n = 30)
SELECT user_id, ad_id, day, ts_ms FROM hit WHERE first = 1
"""

DAILY_AD_COUNTS_SQL = """
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, province, city, ad_id, count(*) AS clicks
  FROM ad_clicks GROUP BY ALL
"""

CLICK_TREND_SQL = """
WITH b AS (SELECT ts_ms // 10000 * 10000 AS b, count(*) AS clicks FROM ad_clicks GROUP BY 1)
SELECT make_timestamp(e.e * 1000) AS window_end, make_timestamp(b * 1000) AS bucket_start, clicks
  FROM b, generate_series(b + 10000, b + 60000, 10000) AS e(e)
"""

TOP_ADS_PER_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, count(*) AS clicks FROM ad_clicks WHERE province IS NOT NULL GROUP BY ALL)
SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank,
       ad_id, clicks FROM c QUALIFY rank <= 3
"""

AD_MESSAGE_RELAY_SQL = """
SELECT CAST(ts_ms AS VARCHAR) || ',' || coalesce(province, '') || ',' || coalesce(city, '') || ','
       || CAST(user_id AS VARCHAR) || ',' || CAST(ad_id AS VARCHAR) AS value
  FROM ad_clicks WHERE user_id IS NOT NULL
"""

PROVINCE_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT province, count(*) AS n FROM ad_clicks GROUP BY 1)
SELECT true AS is_add, province, s.v AS clicks FROM c, generate_series(1, n) AS s(v)
UNION ALL
SELECT false, province, s.v FROM c, generate_series(1, n - 1) AS s(v)
"""
