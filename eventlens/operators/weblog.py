"""Web server access log parsing and analytics.

Lines are in combined log format and are split at every single space, so a
leading space gives empty fields and field positions shift; the operators use
field positions exactly as they come, and skip lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.strings import java_string_hash
from eventlens.operators.windows import global_row_number, prior_max, sliding_counts, top_n_per_window

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# File extensions of static resources left out of page rankings.
STATIC_EXTENSIONS = [".ico", ".css", ".png", ".jpg", ".js", ".jar", ".html", ".conf", ".ttf",
                     ".jpeg", ".gif", ".xml", ".log", ".txt"]


def fields(line: Column) -> Column:
    """All space-separated fields of a line, empty ones included."""
    return F.split(F.coalesce(line, F.lit("")), " ", -1)


def log_time(field3: Column) -> Column:
    """Parse ``[dd/MMM/yyyy:HH:mm:ss`` (UTC); NULL when it does not parse."""
    return F.try_to_timestamp(F.regexp_replace(field3, "^\\[", ""), F.lit(LOG_TIME_FORMAT))


def clean_access_log(lines: DataFrame) -> DataFrame:
    """Lines with at least 12 fields and an integer status below 400, as the
    eight named text fields."""
    f = lines.select(fields(F.col("line")).alias("f"))
    status = F.get(F.col("f"), 8).try_cast("long")
    agent = F.when(F.size("f") > 12, F.concat(F.get(F.col("f"), 11), F.lit(" "), F.get(F.col("f"), 12))) \
        .otherwise(F.get(F.col("f"), 11))
    return f.where((F.size("f") >= 12) & (status < 400)).select(
        F.get(F.col("f"), 0).alias("remote_addr"),
        F.get(F.col("f"), 1).alias("remote_user"),
        F.substring(F.get(F.col("f"), 3), 2, 1 << 30).alias("time_local"),
        F.get(F.col("f"), 6).alias("request"),
        F.get(F.col("f"), 8).alias("status"),
        F.get(F.col("f"), 9).alias("body_bytes"),
        F.get(F.col("f"), 10).alias("referer"),
        agent.alias("user_agent"),
    )


def hits_by_hour(lines: DataFrame, day: str | None = None) -> DataFrame:
    """Requests per hour of day (UTC), optionally only on date ``day``."""
    ts = lines.select(log_time(F.get(fields(F.col("line")), 3)).alias("ts")).where(F.col("ts").isNotNull())
    if day is not None:
        ts = ts.where(F.to_date("ts") == F.lit(day).cast("date"))
    return ts.groupBy(F.hour("ts").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def key_value_counts(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Lines per leading key, the text before the first separator."""
    key = F.substring_index(F.coalesce(F.col("line"), F.lit("")), sep, 1)
    return lines.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("lines"))


def route_urls(lines: DataFrame, pattern: str = "google") -> DataFrame:
    """Distinct request urls (field 6) routed to 'black' when they contain
    ``pattern`` and 'white' otherwise."""
    f = lines.select(fields(F.col("line")).alias("f")).where(F.size("f") >= 7)
    urls = f.select(F.get(F.col("f"), 6).alias("url")).distinct()
    return urls.select("url", F.when(F.col("url").contains(pattern), "black").otherwise("white").alias("route"))


def traffic_top_clients(lines: DataFrame, n: int = 10) -> DataFrame:
    """Clients (field 0) with most bytes served (field 9, 0 when not a number),
    over lines with at least 12 fields; exactly ``n`` rows with rank."""
    f = lines.select(fields(F.col("line")).alias("f")).where(F.size("f") >= 12)
    per = f.select(F.get(F.col("f"), 0).alias("remote_addr"),
                   F.coalesce(F.get(F.col("f"), 9).try_cast("long"), F.lit(0)).alias("b")) \
        .groupBy("remote_addr").agg(F.count(F.lit(1)).alias("requests"), F.sum("b").alias("bytes"))
    order = [F.col("bytes").desc(), F.col("remote_addr").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "remote_addr", "requests", "bytes")


def url_extension(url: Column) -> Column:
    """The url from its last '.' to the end, or '' when there is no '.' or it
    is the first character."""
    pos = F.length(url) - F.locate(".", F.reverse(url)) + 1  # 1-based position of the last '.'
    has = (F.locate(".", F.reverse(url)) > 0) & (pos > 1)
    return F.when(has, F.substring(url, pos, 1 << 30)).otherwise(F.lit(""))


def page_requests(lines: DataFrame) -> DataFrame:
    """Parsed requests in table order: ``seq``, ``t`` (epoch seconds), method, url."""
    f = lines.select("seq", fields(F.col("line")).alias("f"))
    parsed = f.select("seq", log_time(F.get(F.col("f"), 3)).alias("ts"),
                      F.regexp_replace(F.get(F.col("f"), 5), '^"', "").alias("method"),
                      F.get(F.col("f"), 6).alias("url"))
    return parsed.where(F.col("ts").isNotNull()).withColumn("t", F.unix_seconds("ts")).drop("ts")


def hot_pages(lines: DataFrame, size: int = 600, slide: int = 5, n: int = 5,
              lateness: int = 61) -> DataFrame:
    """Top ``n`` GET urls per sliding window, static files left out.

    ``lines`` carries the table-order column ``seq``. A request counts in a
    window only while the highest time of earlier lines is below the window's
    end plus ``lateness`` seconds.
    """
    req = prior_max(page_requests(lines), "seq", "t", "m")
    pages = req.where((F.col("method") == "GET") & ~url_extension(F.col("url")).isin(STATIC_EXTENSIONS)) \
        .withColumn("min_end", F.col("m") - F.lit(lateness))
    counts = sliding_counts(pages, ["url"], "t", size, slide, min_end="min_end", out="views")
    ranked = top_n_per_window(counts, "window_end", "url", "views", n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"),
                         F.col("rank").cast("int"), "url", "views")


def traffic_sorted(lines: DataFrame, buckets: int = 3) -> DataFrame:
    """Traffic records (tab-separated, the byte counts third and second from
    the end) with their total, spread over ``buckets`` by a hash of the phone
    and numbered within each by total, largest first.

    Positions come from one global order, so a bucket may span many tasks."""
    f = F.split("line", "\t", -1)

    def size(i: int):
        text = F.try_element_at(f, F.lit(i))
        return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("long"))

    bucket = F.pmod(java_string_hash(F.col("phone")).cast("long"), F.lit(1 << 31)) % buckets
    records = lines.where(F.size(f) >= 7).select(F.get(f, 1).alias("phone"), size(-3).alias("up"), size(-2).alias("down")) \
        .where("up is not null and down is not null") \
        .select(bucket.cast("int").alias("bucket"), "phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    placed = global_row_number(records, [F.col("bucket"), F.desc("total"), F.col("phone"), F.col("up")], "_place")
    starts = placed.groupBy("bucket").agg(F.min("_place").alias("_start"))
    return placed.join(starts, "bucket").select(
        "bucket", (F.col("_place") - F.col("_start") + 1).alias("position"), "phone", "up", "down", "total")


def write_traffic_buckets(records: DataFrame, path: str) -> None:
    """Each bucket as a text folder of its own, its files in order of position."""
    line = F.concat_ws("\t", "phone", "up", "down", "total").alias("value")
    records.repartitionByRange("bucket", "position").sortWithinPartitions("bucket", "position") \
        .select("bucket", line).write.partitionBy("bucket").text(path)
