"""Jobs over keyed readings (``events`` as sensor readings) and payee totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import relational
from eventlens.operators import sensors as ops
from eventlens.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "events", ordered=True)


def value_jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings differing by at least the threshold."""
    return ops.value_jump_alerts(_events(spark, data_dir), threshold)


def rising_trend_alerts(spark: SparkSession, data_dir: str, duration_s: float = 10.0) -> DataFrame:
    """Readings rising for ``duration_s`` without a fall."""
    return ops.rising_trend_alerts(_events(spark, data_dir), duration_s)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean over each reading and the two before it."""
    return ops.moving_average(_events(spark, data_dir))


def count_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second reading, the mean of the last ten."""
    return ops.count_window_means(_events(spark, data_dir))


def running_best_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reading so far per key, as a whole row."""
    return ops.running_best_reading(_events(spark, data_dir))


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of each key after every reading: its first reading, its latest time and its highest value."""
    rows = ops.readings(_events(spark, data_dir)).where(~F.isnan("value"))
    state = relational.running_reduce(rows, "user_id", "seq", first=["event_id", "value"], latest=["ts"], highest=["value"])
    return state.select("event_id", "user_id", "first_event_id", "first_value", "latest_ts", F.col("highest_value").alias("highest"))


def running_payee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and amount per payee."""
    return ops.running_payee_totals(read_table(spark, data_dir, "transactions", ordered=True))


_R = """r AS (SELECT *, CAST(ts AS TIMESTAMP) AS t FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
                AND value IS NOT NULL)"""

VALUE_JUMP_ALERTS_SQL = f"""
WITH {_R},
p AS (SELECT user_id, t, value, lag(value) OVER (PARTITION BY user_id ORDER BY t, event_id, seq) AS previous,
             row_number() OVER (PARTITION BY user_id ORDER BY t, event_id, seq) AS rn FROM r)
SELECT user_id, t AS ts, previous, value FROM p WHERE rn > 1 AND abs(value - previous) >= 10
"""

MOVING_AVERAGE_SQL = """
SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts,
       CAST(count(*) OVER w AS INTEGER) AS n, avg(value) OVER w AS mean_value
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

COUNT_WINDOW_MEANS_SQL = f"""
WITH {_R},
n AS (SELECT user_id, row_number() OVER w AS reading_no,
             avg(value) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS mean_value
        FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t, event_id, seq))
SELECT user_id, reading_no, mean_value FROM n WHERE reading_no % 2 = 0
"""

RUNNING_BEST_READING_SQL = f"""
WITH {_R},
b AS (SELECT event_id, user_id,
             max({{'v': value, 't': -epoch_us(t), 'e': -event_id, 's': -seq, 'id': event_id, 'ts': t}})
               OVER (PARTITION BY user_id ORDER BY t, event_id, seq ROWS UNBOUNDED PRECEDING) AS best
        FROM r)
SELECT event_id, user_id, best.id AS best_event_id, best.ts AS best_ts, best.v AS best_value FROM b
"""

RUNNING_PAYEE_TOTALS_SQL = """
SELECT transaction_id, payee_id, event_time_ms,
       count(*) OVER w AS running_count,
       CAST(coalesce(sum(payment_amount) OVER w, 0) AS DECIMAL(38,2)) AS running_amount
  FROM transactions WHERE payee_id IS NOT NULL
WINDOW w AS (PARTITION BY payee_id ORDER BY event_time_ms, transaction_id, seq ROWS UNBOUNDED PRECEDING)
"""


RUNNING_REDUCE_SQL = """
SELECT event_id, user_id, first_value(event_id) OVER w AS first_event_id, first_value(value) OVER w AS first_value,
       ts AS latest_ts, max(value) OVER w AS highest
  FROM events
 WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
