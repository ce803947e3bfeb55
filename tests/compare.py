"""Helpers that compare a Spark result with the same result stated in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_behavior", "visit_actions", "city_info", "products", "access_lines", "ad_clicks",
          "logins", "order_events", "receipts", "transactions", "rule_updates", "ratings", "events",
          "documents", "lineitem", "item_prices", "traffic_lines", "app_log"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views of the tables. When the SQL names the column
    ``seq``, every view also carries ``seq``, the row's position in its file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    ordered = "seq" in sql
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        if ordered:
            con.execute(f"CREATE VIEW {name} AS SELECT * EXCLUDE (file_row_number), file_row_number AS seq "
                        f"FROM read_parquet('{path}', file_row_number = true)")
        else:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, allow_empty: bool = False):
    """The Spark result and the SQL result are the same bag of rows, with the
    same column names; floats compare after rounding to ``digits``."""
    got = spark_df.collect()
    cols, want = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if not allow_empty:
        assert len(want) > 0, "SQL result is empty"
    g, w = bag(got, digits), bag(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra={extra} missing={missing}")
