"""Jobs over order events, provider receipts and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import logins as login_ops
from eventlens.operators import orders as ops
from eventlens.sources.tables import read_table


def order_timeout(spark: SparkSession, data_dir: str, timeout: int = 900) -> DataFrame:
    """Created orders paid in time or timed out."""
    return ops.order_timeout(read_table(spark, data_dir, "order_events"), timeout)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays and receipts matched or unmatched by transaction id."""
    return ops.reconcile_payments(read_table(spark, data_dir, "order_events"), read_table(spark, data_dir, "receipts"))


def order_receipt_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays with receipts from 10 s before to 20 s after them."""
    return ops.order_receipt_interval_join(read_table(spark, data_dir, "order_events"),
                                           read_table(spark, data_dir, "receipts"))


def pay_receipt_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays and receipts in the same five-second window."""
    return ops.pay_receipt_window_join(read_table(spark, data_dir, "order_events"),
                                       read_table(spark, data_dir, "receipts"))


def order_pay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each create with its next pay within 15 minutes, or a timeout."""
    return ops.order_pay_pattern(read_table(spark, data_dir, "order_events", ordered=True))


def login_fail_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding more than two failures when a failure timer fires."""
    return login_ops.login_fail_burst(read_table(spark, data_dir, "logins"))


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A failure within two seconds of the previous one."""
    return login_ops.login_fail_pairs(read_table(spark, data_dir, "logins", ordered=True))


def login_fail_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three consecutive failures within five seconds."""
    return login_ops.login_fail_streak(read_table(spark, data_dir, "logins", ordered=True))


ORDER_TIMEOUT_SQL = """
WITH c AS (SELECT order_id, min(ts) AS create_ts FROM order_events WHERE action = 'create' GROUP BY 1),
p AS (SELECT c.order_id, min(e.ts) AS pay_ts FROM c JOIN order_events e
        ON e.order_id = c.order_id AND e.action = 'pay' AND e.ts BETWEEN c.create_ts AND c.create_ts + 900
       GROUP BY 1)
SELECT c.order_id, CASE WHEN p.pay_ts IS NULL THEN 'timeout' ELSE 'paid' END AS status, c.create_ts, p.pay_ts
  FROM c LEFT JOIN p USING (order_id)
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT tx_id, arg_min(order_id, (ts, order_id)) AS order_id, min(ts) AS pay_ts
             FROM (SELECT DISTINCT * FROM order_events) WHERE action = 'pay' AND tx_id <> '' GROUP BY 1),
r AS (SELECT tx_id, arg_min(channel, (ts, channel)) AS channel, min(ts) AS receipt_ts
        FROM (SELECT DISTINCT * FROM receipts) GROUP BY 1),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.channel, r.receipt_ts,
             p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL AND r.receipt_ts - p.pay_ts BETWEEN -3 AND 5 AS ok
        FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, pay_ts, channel, receipt_ts FROM j WHERE ok
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, pay_ts, NULL, NULL FROM j WHERE NOT ok AND pay_ts IS NOT NULL
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, channel, receipt_ts FROM j WHERE NOT ok AND receipt_ts IS NOT NULL
"""

ORDER_RECEIPT_INTERVAL_JOIN_SQL = """
SELECT p.tx_id, p.order_id, p.ts AS pay_ts, r.channel, r.ts AS receipt_ts
  FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND p.tx_id <> ''
   AND r.ts BETWEEN p.ts - 10 AND p.ts + 20
 WHERE p.action = 'pay'
"""

PAY_RECEIPT_WINDOW_JOIN_SQL = """
SELECT make_timestamp(p.ts // 5 * 5 * 1000000) AS window_start, p.tx_id, p.ts AS pay_ts, r.ts AS receipt_ts
  FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND p.tx_id <> '' AND p.ts // 5 = r.ts // 5
 WHERE p.action = 'pay'
"""

ORDER_PAY_PATTERN_SQL = """
WITH e AS (SELECT *, min(CASE WHEN action = 'pay' THEN {'ts': ts, 'seq': seq} END)
                       OVER (PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                       AS nxt
             FROM order_events WHERE order_id IS NOT NULL)
SELECT order_id, ts AS create_ts,
       CASE WHEN nxt IS NOT NULL AND nxt.ts - ts < 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nxt IS NOT NULL AND nxt.ts - ts < 900 THEN nxt.ts END AS pay_ts
  FROM e WHERE action = 'create'
"""

LOGIN_FAIL_BURST_SQL = """
WITH f AS (SELECT user_id, ts, count(*) AS n FROM logins
            WHERE result = 'fail' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
timers AS (SELECT DISTINCT user_id, ts + 2 AS tt FROM f),
assigned AS (SELECT f.user_id, f.ts, any_value(f.n) AS n, min(t.tt) AS alert_ts FROM f JOIN timers t
               ON t.user_id = f.user_id AND t.tt >= f.ts GROUP BY f.user_id, f.ts)
SELECT user_id, alert_ts, sum(n)::BIGINT AS failures FROM assigned GROUP BY 1, 2 HAVING sum(n) > 2
"""

LOGIN_FAIL_PAIRS_SQL = """
WITH f AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS previous_ts
             FROM logins WHERE result = 'fail' AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, previous_ts, ts AS fail_ts FROM f WHERE previous_ts IS NOT NULL AND ts < previous_ts + 2
"""

LOGIN_FAIL_STREAK_SQL = """
WITH r AS (SELECT user_id, ts, result,
                  lag(ts, 2) OVER w AS t2, lag(ts, 1) OVER w AS t1,
                  lag(result, 2) OVER w AS r2, lag(result, 1) OVER w AS r1
             FROM logins WHERE user_id IS NOT NULL AND ts IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, t2 AS first_ts, t1 AS second_ts, ts AS third_ts FROM r
 WHERE result = 'fail' AND r1 = 'fail' AND r2 = 'fail' AND ts - t2 < 5
"""
