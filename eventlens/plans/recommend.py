"""Recommendation jobs over ``ratings`` and the ``products`` catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import recommend as ops
from eventlens.session import materialize
from eventlens.sources.tables import read_table


def _ratings(spark, data_dir, ordered=False):
    return read_table(spark, data_dir, "ratings", ordered=ordered)


def _products(spark, data_dir):
    return read_table(spark, data_dir, "products")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue with category and tag lists."""
    return ops.load_catalog(_products(spark, data_dir))


def popular_products(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Products by number of ratings."""
    return ops.popular_products(_ratings(spark, data_dir), n)


def monthly_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per month and product."""
    return ops.monthly_popular_products(_ratings(spark, data_dir))


def average_ratings(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Mean score per product, best first."""
    return ops.average_ratings(_ratings(spark, data_dir), n)


def item_cf(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most co-rated products per product."""
    return ops.item_cf(_ratings(spark, data_dir), k)


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every tag word of every product."""
    return ops.tag_tfidf(_products(spark, data_dir))


def content_similarity(spark: SparkSession, data_dir: str, min_sim: float = 0.4) -> DataFrame:
    """Product pairs with tag TF-IDF cosine above ``min_sim``."""
    return ops.content_similarity(_products(spark, data_dir), min_sim)


def als_train(spark: SparkSession, data_dir: str, rank: int = 5, iterations: int = 10, reg: float = 0.01,
              seed: int = 42) -> DataFrame:
    """User and product factors of an explicit ALS model."""
    return ops.factor_table(ops.als_model(_ratings(spark, data_dir), rank, iterations, reg, seed))


def user_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten predicted products per user."""
    return ops.user_recommendations(ops.als_model(_ratings(spark, data_dir)), k)


def factor_similarity(spark: SparkSession, data_dir: str, min_sim: float = 0.4) -> DataFrame:
    """Product pairs with factor cosine above ``min_sim``."""
    model = ops.als_model(_ratings(spark, data_dir))
    return ops.factor_similarity(ops.factor_table(model), min_sim)


def rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the trained model on the rating rows."""
    ratings = _ratings(spark, data_dir)
    return ops.rating_rmse(ops.als_model(ratings), ratings)


def als_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE over ranks 5-50 and regularisations 1-0.01."""
    return ops.als_tune(_ratings(spark, data_dir))


def online_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's re-scored list after their last rating."""
    sims = materialize(ops.content_similarity(_products(spark, data_dir)))
    return ops.online_recommendations(_ratings(spark, data_dir, ordered=True), sims)


def hot_product_list(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Most rated products with details."""
    return ops.hot_product_list(_ratings(spark, data_dir), _products(spark, data_dir), n)


def search_products(spark: SparkSession, data_dir: str, pattern: str = "kettle") -> DataFrame:
    """Products whose name matches the pattern, ignoring case."""
    return ops.search_products(_products(spark, data_dir), pattern)


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the latest-rating table."""
    return ops.latest_ratings(_ratings(spark, data_dir, ordered=True))


def similar_product_details(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top similar products by tags, with details."""
    products = _products(spark, data_dir)
    return ops.similar_product_details(ops.content_similarity(products), products, n)


def extract_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings parsed from the shop application's log."""
    return ops.extract_ratings(read_table(spark, data_dir, "app_log"))


def recommendation_hit_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How well recommendations from earlier ratings predict later ones."""
    return ops.recommendation_hit_rate(_ratings(spark, data_dir), k)


LOAD_CATALOG_SQL = """
SELECT product_id, trim(name) AS name, trim(image_url) AS image_url, trim(categories) AS categories,
       trim(tags) AS tags, string_split(trim(categories), '|') AS category_list,
       CASE WHEN tags IS NULL THEN []::VARCHAR[]
            ELSE list_filter(list_transform(string_split(trim(tags), '|'), lambda x: trim(x)), lambda x: x <> '') END
         AS tag_list
  FROM products
"""

POPULAR_PRODUCTS_SQL = """
SELECT product_id, count(*) AS ratings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
  FROM ratings GROUP BY product_id
"""

MONTHLY_POPULAR_PRODUCTS_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y%m') AS yearmonth, product_id, count(*) AS ratings
  FROM ratings GROUP BY ALL
"""

AVERAGE_RATINGS_SQL = """
SELECT product_id, avg(score) AS avg_score, count(*) AS ratings,
       CAST(row_number() OVER (ORDER BY avg(score) DESC, product_id) AS INTEGER) AS rank
  FROM ratings GROUP BY product_id
"""

ITEM_CF_SQL = """
WITH pu AS (SELECT user_id, product_id, count(*) AS c FROM ratings GROUP BY 1, 2),
n AS (SELECT product_id, sum(c) AS n FROM pu GROUP BY 1),
co AS (SELECT a.product_id AS p, b.product_id AS q, sum(a.c * b.c) AS co
         FROM pu a JOIN pu b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT p, q, co / sqrt(np.n * nq.n) AS score FROM co JOIN n np ON np.product_id = p JOIN n nq ON nq.product_id = q)
SELECT p AS product_id, CAST(row_number() OVER (PARTITION BY p ORDER BY score DESC, q) AS INTEGER) AS rank,
       q AS other_id, score
  FROM s QUALIFY rank <= 10
"""

_TFIDF_SQL = """
w AS (SELECT product_id, unnest(regexp_split_to_array(lower(replace(coalesce(tags, ''), '|', ' ')), '\\s+')) AS word
        FROM products),
tf AS (SELECT product_id, word, count(*) AS tf FROM w WHERE word <> '' GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
tfidf AS (SELECT tf.product_id, tf.word, tf.tf,
                 tf.tf * ln(((SELECT count(*) FROM products) + 1.0) / (df.df + 1.0)) AS weight
            FROM tf JOIN df USING (word))"""

TAG_TFIDF_SQL = "WITH " + _TFIDF_SQL + "\nSELECT product_id, word, tf, weight FROM tfidf"

CONTENT_SIMILARITY_SQL = "WITH " + _TFIDF_SQL + """,
norms AS (SELECT product_id, sqrt(sum(weight * weight)) AS nm FROM tfidf GROUP BY 1),
dots AS (SELECT a.product_id AS p, b.product_id AS q, sum(a.weight * b.weight) AS dot
           FROM tfidf a JOIN tfidf b ON a.word = b.word AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT p, q, dot / (na.nm * nb.nm) AS score FROM dots
        JOIN norms na ON na.product_id = p JOIN norms nb ON nb.product_id = q WHERE na.nm > 0 AND nb.nm > 0)
SELECT p AS product_id, q AS other_id, score,
       CAST(row_number() OVER (PARTITION BY p ORDER BY round(score, 10) DESC, q) AS INTEGER) AS rank
  FROM s WHERE score > 0.4
"""

HOT_PRODUCT_LIST_SQL = """
WITH s AS (SELECT product_id, count(*) AS ratings, avg(score) AS avg_score FROM ratings GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY ratings DESC, product_id) AS INTEGER) AS rank FROM s QUALIFY rank <= 10)
SELECT t.rank, t.product_id, t.ratings, t.avg_score, p.name, p.image_url, p.categories, p.tags
  FROM t LEFT JOIN products p USING (product_id)
"""

SEARCH_PRODUCTS_SQL = """
SELECT product_id, name, categories, image_url FROM products WHERE regexp_matches(name, 'kettle', 'i')
"""

LATEST_RATINGS_UPSERT_SQL = """
SELECT user_id, product_id, arg_max(score, (ts, seq)) AS score, max(ts) AS ts FROM ratings GROUP BY 1, 2
"""

SIMILAR_PRODUCT_DETAILS_SQL = "WITH " + _TFIDF_SQL + """,
norms AS (SELECT product_id, sqrt(sum(weight * weight)) AS nm FROM tfidf GROUP BY 1),
dots AS (SELECT a.product_id AS p, b.product_id AS q, sum(a.weight * b.weight) AS dot
           FROM tfidf a JOIN tfidf b ON a.word = b.word AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT p, q, dot / (na.nm * nb.nm) AS score FROM dots
        JOIN norms na ON na.product_id = p JOIN norms nb ON nb.product_id = q WHERE na.nm > 0 AND nb.nm > 0),
r AS (SELECT p, q, score, CAST(row_number() OVER (PARTITION BY p ORDER BY round(score, 10) DESC, q) AS INTEGER) AS rank
        FROM s WHERE score > 0.4 QUALIFY rank <= 10)
SELECT r.p AS product_id, r.rank, r.q AS other_id, r.score, x.name, x.image_url, x.categories
  FROM r LEFT JOIN products x ON x.product_id = r.q
"""

ONLINE_RECOMMENDATIONS_SQL = "WITH " + _TFIDF_SQL + """,
norms AS (SELECT product_id, sqrt(sum(weight * weight)) AS nm FROM tfidf GROUP BY 1),
dots AS (SELECT a.product_id AS p, b.product_id AS q, sum(a.weight * b.weight) AS dot
           FROM tfidf a JOIN tfidf b ON a.word = b.word AND a.product_id <> b.product_id GROUP BY 1, 2),
sims AS (SELECT p, q, dot / (na.nm * nb.nm) AS score FROM dots
           JOIN norms na ON na.product_id = p JOIN norms nb ON nb.product_id = q
          WHERE na.nm > 0 AND nb.nm > 0 AND dot / (na.nm * nb.nm) > 0.4),
ev AS (SELECT user_id, product_id, score, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS n
         FROM ratings),
last AS (SELECT user_id, product_id AS p FROM ev WHERE n = 1),
fresh AS (SELECT l.user_id, s.q AS c FROM last l JOIN sims s ON s.p = l.p
           WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = l.user_id AND r.product_id = s.q)
           QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY round(s.score, 10) DESC, s.q) <= 20),
sc AS (SELECT f.user_id, f.c, avg(s.score * e.score) AS m, count(*) FILTER (WHERE e.score > 3) AS hi,
              count(*) FILTER (WHERE e.score <= 3) AS lo
         FROM fresh f JOIN ev e ON e.user_id = f.user_id AND e.n <= 20 JOIN sims s ON s.p = f.c AND s.q = e.product_id
        GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(m + log10(greatest(hi, 1)) - log10(greatest(lo, 1)), 10)
                     DESC, c) AS INTEGER) AS rank,
       c AS product_id, m + log10(greatest(hi, 1)) - log10(greatest(lo, 1)) AS score
  FROM sc
"""

EXTRACT_RATINGS_SQL = """
WITH m AS (SELECT string_split(trim(string_split(line, 'product_rating_prefix:')[2], E' \\t\\r\\n'), '|') AS f
             FROM app_log WHERE contains(line, 'product_rating_prefix:')),
r AS (SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS product_id,
             TRY_CAST(f[3] AS DOUBLE) AS score, TRY_CAST(f[4] AS BIGINT) AS ts
        FROM m WHERE len(f) >= 4 AND regexp_full_match(f[1] || '|' || f[2] || '|' || f[4], '[0-9]+[|][0-9]+[|][0-9]+')
                 AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?'))
SELECT * FROM r WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
"""

RECOMMENDATION_HIT_RATE_SQL = """
WITH o AS (SELECT ts, row_number() OVER (ORDER BY ts) AS i, count(*) OVER () AS n FROM ratings),
cut AS (SELECT ts AS t FROM o WHERE i = (4 * n + 4) // 5),
a AS (SELECT user_id, product_id, count(*) AS c FROM ratings, cut WHERE ts <= t GROUP BY ALL),
b AS (SELECT DISTINCT user_id, product_id FROM ratings, cut WHERE ts > t AND user_id IN (SELECT user_id FROM a)
      EXCEPT SELECT user_id, product_id FROM a),
n AS (SELECT product_id, sum(c) AS n FROM a GROUP BY ALL),
co AS (SELECT x.product_id AS p, y.product_id AS q, sum(x.c * y.c) AS co
         FROM a x JOIN a y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL),
s AS (SELECT p, q, round(co / sqrt(x.n * y.n), 9) AS score FROM co JOIN n x ON x.product_id = p JOIN n y ON y.product_id = q
      QUALIFY row_number() OVER (PARTITION BY p ORDER BY score DESC, q) <= 10),
u AS (SELECT user_id, q AS product_id, round(sum(score), 9) AS score FROM a JOIN s ON p = product_id GROUP BY ALL),
l AS (SELECT user_id, product_id FROM u ANTI JOIN a USING (user_id, product_id)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 10)
SELECT b.user_id, count(*) AS relevant, (SELECT count(*) FROM l WHERE l.user_id = b.user_id) AS recommended,
       count(l.product_id) AS hits
  FROM b LEFT JOIN l ON l.user_id = b.user_id AND l.product_id = b.product_id GROUP BY b.user_id
"""
