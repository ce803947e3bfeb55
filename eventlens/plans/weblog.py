"""Jobs over the raw web server log (``access_lines``) and document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import text as text_ops
from eventlens.operators import weblog as ops
from eventlens.sources.tables import read_table


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed successful requests as eight text fields."""
    return ops.clean_access_log(read_table(spark, data_dir, "access_lines"))


def hits_by_hour(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Requests per hour of day."""
    return ops.hits_by_hour(read_table(spark, data_dir, "access_lines"), day)


def key_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per leading key."""
    return ops.key_value_counts(read_table(spark, data_dir, "access_lines"))


def route_urls(spark: SparkSession, data_dir: str, pattern: str = "google") -> DataFrame:
    """Distinct urls routed black or white."""
    return ops.route_urls(read_table(spark, data_dir, "access_lines"), pattern)


def traffic_top_clients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Clients with most bytes served."""
    return ops.traffic_top_clients(read_table(spark, data_dir, "access_lines"), n)


def traffic_sorted(spark: SparkSession, data_dir: str, buckets: int = 3) -> DataFrame:
    """Traffic records by client bucket, largest total first."""
    return ops.traffic_sorted(read_table(spark, data_dir, "traffic_lines"), buckets)


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five pages per sliding ten-minute window, in arrival order."""
    return ops.hot_pages(read_table(spark, data_dir, "access_lines", ordered=True))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences over all documents."""
    return text_ops.word_count(read_table(spark, data_dir, "documents", columns=["text"]))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, document, occurrences) postings."""
    return text_ops.inverted_index(read_table(spark, data_dir, "documents", columns=["doc_id", "text"]))


_FIELDS = "string_split(coalesce(line, ''), ' ')"

CLEAN_ACCESS_LOG_SQL = f"""
WITH f AS (SELECT {_FIELDS} AS f FROM access_lines)
SELECT f[1] AS remote_addr, f[2] AS remote_user, substr(f[4], 2) AS time_local, f[7] AS request,
       f[9] AS status, f[10] AS body_bytes, f[11] AS referer,
       CASE WHEN len(f) > 12 THEN f[12] || ' ' || f[13] ELSE f[12] END AS user_agent
  FROM f WHERE len(f) >= 12 AND TRY_CAST(f[9] AS BIGINT) < 400
"""

HITS_BY_HOUR_SQL = f"""
WITH t AS (SELECT try_strptime(regexp_replace({_FIELDS}[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') AS ts
             FROM access_lines)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS hits FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

KEY_VALUE_COUNTS_SQL = """
SELECT CASE WHEN position(' ' IN coalesce(line, '')) = 0 THEN coalesce(line, '')
            ELSE substr(line, 1, position(' ' IN line) - 1) END AS key,
       count(*) AS lines
  FROM access_lines GROUP BY 1
"""

ROUTE_URLS_SQL = f"""
WITH u AS (SELECT DISTINCT f[7] AS url FROM (SELECT {_FIELDS} AS f FROM access_lines) WHERE len(f) >= 7)
SELECT url, CASE WHEN contains(url, 'google') THEN 'black' ELSE 'white' END AS route FROM u
"""

TRAFFIC_TOP_CLIENTS_SQL = f"""
WITH f AS (SELECT {_FIELDS} AS f FROM access_lines),
per AS (SELECT f[1] AS remote_addr, count(*) AS requests,
               sum(coalesce(TRY_CAST(f[10] AS BIGINT), 0))::BIGINT AS bytes
          FROM f WHERE len(f) >= 12 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, remote_addr) AS INTEGER) AS rank,
       remote_addr, requests, bytes
  FROM per QUALIFY rank <= 10
"""

WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY word
"""

INVERTED_INDEX_SQL = """
WITH w AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \\n]')) AS word FROM documents
            WHERE text IS NOT NULL)
SELECT word, doc_id, count(*) AS occurrences FROM w WHERE trim(word, ' \t\n\r\v\f') <> '' GROUP BY word, doc_id
"""

HOT_PAGES_SQL = r"""
WITH f AS (SELECT seq, string_split(coalesce(line, ''), ' ') AS f FROM access_lines),
p AS (SELECT seq, try_strptime(regexp_replace(f[4], '^\[', ''), '%d/%b/%Y:%H:%M:%S') AS ts,
             regexp_replace(f[6], '^"', '') AS method, f[7] AS url FROM f),
q AS (SELECT seq, CAST(epoch(ts) AS BIGINT) AS t, method, url,
             instr(reverse(url), '.') AS k, length(url) - instr(reverse(url), '.') + 1 AS pos
        FROM p WHERE ts IS NOT NULL),
seen AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM q),
g AS (SELECT * FROM seen WHERE method = 'GET'
         AND (CASE WHEN k > 0 AND pos > 1 THEN substr(url, pos) ELSE '' END) NOT IN
             ('.ico', '.css', '.png', '.jpg', '.js', '.jar', '.html', '.conf', '.ttf', '.jpeg', '.gif', '.xml',
              '.log', '.txt')),
win AS (SELECT url, s.start + 600 AS wend FROM g, generate_series(t // 5 * 5 - 595, t // 5 * 5, 5) AS s(start)
         WHERE m IS NULL OR s.start + 600 + 61 > m),
cnt AS (SELECT wend, url, count(*) AS views FROM win GROUP BY ALL)
SELECT make_timestamp(wend * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY wend ORDER BY views DESC, url) AS INTEGER) AS rank, url, views
  FROM cnt QUALIFY rank <= 5
"""

TRAFFIC_SORTED_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM traffic_lines),
t AS (SELECT f[2] AS phone, CASE WHEN regexp_full_match(f[-3], '[0-9]+') THEN TRY_CAST(f[-3] AS BIGINT) END AS up,
             CASE WHEN regexp_full_match(f[-2], '[0-9]+') THEN TRY_CAST(f[-2] AS BIGINT) END AS down
        FROM f WHERE len(f) >= 7),
h AS (SELECT *, up + down AS total,
             list_reduce(list_prepend(0::BIGINT, list_transform(string_split(phone, ''), lambda c: ord(c)::BIGINT)),
                         lambda a, c: (a * 31 + c) % 2147483648) % 3 AS bucket
        FROM t WHERE up IS NOT NULL AND down IS NOT NULL)
SELECT bucket::INTEGER AS bucket, row_number() OVER (PARTITION BY bucket ORDER BY total DESC, phone, up) AS position,
       phone, up, down, total
  FROM h
"""
