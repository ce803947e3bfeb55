"""Product recommendation: rating statistics, item-based collaborative
filtering, tag TF-IDF content similarity, matrix factorisation (ALS) and
online re-scoring of a user's list from recent ratings.

Pairwise similarities are computed as sparse products: rows are first reduced
to one per (user, product) or (product, word), joined on the shared key and
summed. Each unordered pair is produced once and mirrored. A user or word
shared by very many rows is a skewed join key, which adaptive execution splits
across tasks (skew-join handling is enabled in the session settings).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.top_products import top_products
from eventlens.operators.windows import global_row_number
from eventlens.session import materialize

# Names of the word and product columns in the pairwise outputs.
PAIR_COLUMNS = ["product_id", "other_id", "score"]


def load_catalog(products: DataFrame) -> DataFrame:
    """Catalogue rows with trimmed text and the category and tag lists."""
    trim = lambda c: F.regexp_replace(c, "^\\s+|\\s+$", "")
    tags = trim(F.col("tags"))
    tag_items = F.filter(F.transform(F.split(tags, "\\|", -1), trim), lambda x: x != "")
    return products.select(
        "product_id", trim("name").alias("name"), trim("image_url").alias("image_url"),
        trim("categories").alias("categories"), tags.alias("tags"),
        F.split(trim("categories"), "\\|", -1).alias("category_list"),
        F.when(tags.isNull(), F.array().cast("array<string>")).otherwise(tag_items).alias("tag_list"))


def stored_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings as they are stored: every row, with its time as a timestamp, laid
    out by user and product so that a lookup by either reads few files."""
    return ratings.withColumn("ts", F.timestamp_seconds("ts")) \
        .repartitionByRange("user_id", "product_id").sortWithinPartitions("user_id", "product_id")


def popular_products(ratings: DataFrame, n: int | None = None) -> DataFrame:
    """Rating count per product with rank (count desc, id asc)."""
    counts = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"))
    return _ranked(counts, [F.col("ratings").desc(), F.col("product_id").asc()], n) \
        .select("product_id", "ratings", "rank")


def _ranked(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Rank rows by a total order: the top ``n`` through a per-task top-k, or
    every row through range-partitioned numbering."""
    if n:
        return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return global_row_number(df, order).withColumn("rank", F.col("rank").cast("int"))


def monthly_popular_products(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC calendar month (yyyyMM) and product."""
    ym = F.date_format(F.timestamp_seconds("ts"), "yyyyMM")
    return ratings.groupBy(ym.alias("yearmonth"), "product_id").agg(F.count(F.lit(1)).alias("ratings"))


def average_ratings(ratings: DataFrame, n: int | None = None) -> DataFrame:
    """Mean score per product with rank (mean desc, id asc)."""
    stats = ratings.groupBy("product_id").agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("ratings"))
    return _ranked(stats, [F.col("avg_score").desc(), F.col("product_id").asc()], n) \
        .select("product_id", "avg_score", "ratings", "rank")


def _mirror(pairs: DataFrame) -> DataFrame:
    """Both orientations of unordered (a, b, score) pairs."""
    return pairs.select(F.col("a").alias("product_id"), F.col("b").alias("other_id"), "score") \
        .unionByName(pairs.select(F.col("b").alias("product_id"), F.col("a").alias("other_id"), "score"))


def _rank_per_product(pairs: DataFrame, k: int | None, digits: int | None = None) -> DataFrame:
    """Rank by score, then id; scores that agree to ``digits`` places, if given, are ties."""
    score = F.col("score") if digits is None else F.round("score", digits)
    w = Window.partitionBy("product_id").orderBy(score.desc(), F.col("other_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k else ranked


def item_cf(ratings: DataFrame, k: int = 10, digits: int | None = None) -> DataFrame:
    """Per product, the ``k`` products most often rated by the same users:
    ``co(p, q) / sqrt(n(p) * n(q))`` with every rating row counted, rounded to
    ``digits`` before ranking if given."""
    per_user = ratings.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("c"))
    n = per_user.groupBy("product_id").agg(F.sum("c").alias("n"))
    a = per_user.select("user_id", F.col("product_id").alias("a"), F.col("c").alias("ca"))
    b = per_user.select("user_id", F.col("product_id").alias("b"), F.col("c").alias("cb"))
    co = a.join(b, "user_id", "inner").where(F.col("a") < F.col("b")) \
        .groupBy("a", "b").agg(F.sum(F.col("ca") * F.col("cb")).alias("co"))
    na = n.select(F.col("product_id").alias("a"), F.col("n").alias("na"))
    nb = n.select(F.col("product_id").alias("b"), F.col("n").alias("nb"))
    scored = co.join(na, "a").join(nb, "b") \
        .select("a", "b", (F.col("co") / F.sqrt(F.col("na") * F.col("nb"))).alias("score"))
    if digits is not None:
        scored = scored.withColumn("score", F.round("score", digits))
    ranked = _rank_per_product(_mirror(scored), k)
    return ranked.select("product_id", F.col("rank").cast("int"), "other_id", "score")


def tag_words(products: DataFrame) -> DataFrame:
    """(product_id, word) rows: tags with '|' as a space, lower-cased, split at
    white space."""
    text = F.lower(F.regexp_replace(F.col("tags"), "\\|", " "))
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "\\s+", -1), lambda w: w != "")
    return products.select("product_id", F.explode(words).alias("word"))


def tag_tfidf(products: DataFrame) -> DataFrame:
    """Exact-term TF-IDF: ``tf * ln((N + 1) / (df + 1))`` per (product, word);
    N is a scalar subquery over the catalogue."""
    n_products = products.select(F.count(F.lit(1))).scalar()
    tf = tag_words(products).groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df, "word").select(
        "product_id", "word", "tf",
        (F.col("tf") * F.log((n_products + F.lit(1)) / (F.col("df") + F.lit(1)))).alias("weight"))


def cosine_pairs_by_term(weights: DataFrame, item: str, term: str, weight: str, min_sim: float) -> DataFrame:
    """Ordered pairs of items whose sparse term-weight vectors have cosine
    above ``min_sim``: weights are normalised per item, joined on the term
    (zero weights cannot add to a dot product and are left out) and summed."""
    norms = weights.groupBy(item).agg(F.sqrt(F.sum(F.col(weight) * F.col(weight))).alias("_norm"))
    unit = weights.join(norms.where(F.col("_norm") > 0), item) \
        .select(item, term, (F.col(weight) / F.col("_norm")).alias("_u")).where(F.col("_u") != 0)
    a = unit.select(F.col(item).alias("a"), term, F.col("_u").alias("ua"))
    b = unit.select(F.col(item).alias("b"), term, F.col("_u").alias("ub"))
    dots = a.join(b, term).where(F.col("a") < F.col("b")) \
        .groupBy("a", "b").agg(F.sum(F.col("ua") * F.col("ub")).alias("score"))
    return _mirror(dots.where(F.col("score") > min_sim))


def content_similarity(products: DataFrame, min_sim: float = 0.4) -> DataFrame:
    """All other products with tag TF-IDF cosine above ``min_sim``, ranked.

    The order in which a sum's terms arrive can change its last digits, so
    scores are ranked by their first ten decimal places."""
    pairs = cosine_pairs_by_term(tag_tfidf(products), "product_id", "word", "weight", min_sim)
    ranked = _rank_per_product(pairs, None, digits=10)
    return ranked.select("product_id", "other_id", "score", F.col("rank").cast("int"))


def _large_ids(ratings: DataFrame) -> dict[str, DataFrame]:
    """ALS reads 32-bit ids only. For each id column that holds larger ones, a
    table of its ids with a ``number`` that ALS can read instead."""
    columns = ["user_id", "product_id"]
    ends = ratings.agg(*[end(c).alias(f"{c}_{i}") for c in columns for i, end in enumerate([F.min, F.max])]).first()
    large = [c for c in columns if (ends[f"{c}_0"] or 0) < -2 ** 31 or (ends[f"{c}_1"] or 0) >= 2 ** 31]
    return {c: materialize(global_row_number(ratings.select(c).distinct(), [F.col(c)], "number")) for c in large}


def _readable(ratings: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    for c, table in numbers.items():
        ratings = ratings.join(table, c, "left").drop(c).withColumnRenamed("number", c)
    return ratings.select(F.col("user_id").cast("int"), F.col("product_id").cast("int"), "score")


@dataclass
class RatingModel:
    """A fitted ALS model and the numbers that stand for large ids in it."""

    als: ALSModel
    numbers: dict[str, DataFrame]

    def _factors(self, factors: DataFrame, column: str) -> DataFrame:
        if column not in self.numbers:
            return factors
        ids = self.numbers[column].select(F.col(column).alias("_id"), F.col("number").cast("int").alias("id"))
        return factors.join(ids, "id").select(F.col("_id").alias("id"), "features")

    @property
    def userFactors(self) -> DataFrame:
        return self._factors(self.als.userFactors, "user_id")

    @property
    def itemFactors(self) -> DataFrame:
        return self._factors(self.als.itemFactors, "product_id")

    def save(self, path: str) -> None:
        """Write the model to ``path``, and each table of numbers to ``path`` plus its column's name."""
        self.als.write().overwrite().save(path)
        for column, table in self.numbers.items():
            table.write.mode("overwrite").parquet(f"{path}_{column}")


def _fit(data: DataFrame, rank: int, iterations: int, reg: float, seed: int) -> ALSModel:
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="user_id", itemCol="product_id",
              ratingCol="score", implicitPrefs=False, coldStartStrategy="drop")
    return als.fit(data)


def als_model(ratings: DataFrame, rank: int = 5, iterations: int = 10, reg: float = 0.01, seed: int = 42) -> RatingModel:
    """Explicit-feedback ALS on (user_id, product_id, score); ids may be any 64-bit numbers."""
    numbers = _large_ids(ratings)
    return RatingModel(_fit(_readable(ratings, numbers), rank, iterations, reg, seed), numbers)


def factor_table(model: RatingModel) -> DataFrame:
    """User and product factors as (kind, id, features array<float>)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("long").alias("id"),
                                     F.col("features").cast("array<float>").alias("features"))
    items = model.itemFactors.select(F.lit("product").alias("kind"), F.col("id").cast("long").alias("id"),
                                     F.col("features").cast("array<float>").alias("features"))
    return users.unionByName(items)


def user_recommendations(model: RatingModel, k: int = 10) -> DataFrame:
    """Top ``k`` products per user by predicted score (the factor dot
    product), scores above 0 only; rated products are not removed."""
    users = model.userFactors.select(F.col("id").cast("long").alias("user_id"), F.col("features").alias("factors"))
    products = model.itemFactors.select(F.col("id").cast("long").alias("product_id"), F.col("features").alias("factors"))
    return top_products(users, products, k).drop("scored")


def factor_similarity(factors: DataFrame, min_sim: float = 0.4, blocks: int = 16) -> DataFrame:
    """Ordered product pairs whose factor vectors have cosine above
    ``min_sim``. Every pair must be scored, so products are dealt into
    ``blocks`` hash blocks and each block pair is joined in its own task
    (an equi-join on the block pair, no Cartesian product operator)."""
    items = factors.where(F.col("kind") == "product").select(
        "id", F.col("features").cast("array<double>").alias("f"))
    norm = F.sqrt(F.aggregate("f", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = items.select("id", F.transform("f", lambda x: x / norm).alias("u")).where(norm > 0)
    blk = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = unit.select(F.col("id").alias("a"), F.col("u").alias("ua"), blk.alias("_ba"),
                       F.explode(others).alias("_bb"))
    right = unit.select(F.col("id").alias("b"), F.col("u").alias("ub"), blk.alias("_bb"))
    # Pairs of two blocks meet once, whichever id is smaller; within a block each pair would meet twice.
    joined = left.where(F.col("_ba") <= F.col("_bb")).join(right, "_bb") \
        .where((F.col("_ba") < F.col("_bb")) | (F.col("a") < F.col("b")))
    dot = F.aggregate(F.zip_with("ua", "ub", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    pairs = joined.select("a", "b", dot.alias("score")).where(F.col("score") > min_sim)
    ranked = _rank_per_product(_mirror(pairs), None)
    return ranked.select("product_id", "other_id", "score", F.col("rank").cast("int"))


def rating_rmse(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """n and RMSE of predictions over rating rows whose user and product have factors."""
    return _rmse(model.als, _readable(ratings, model.numbers))


def _rmse(model: ALSModel, data: DataFrame) -> DataFrame:
    pred = model.transform(data).where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
    return pred.agg(F.count(F.lit(1)).alias("n"),
                    F.sqrt(F.avg((F.col("score") - F.col("prediction")) ** 2)).alias("rmse"))


def als_tune(ratings: DataFrame, ranks=(5, 10, 20, 50), regs=(1.0, 0.1, 0.01), iterations: int = 10,
             seed: int = 42) -> DataFrame:
    """Held-out RMSE of every (rank, reg) on a seeded 80/20 split; the lowest
    is marked best (ties to the smaller rank, then larger reg). Test rows
    whose user or product is unseen in training are dropped."""
    numbers = _large_ids(ratings)
    train, test = (materialize(_readable(part, numbers)) for part in ratings.randomSplit([0.8, 0.2], seed=seed))
    results = []
    for rank in ranks:
        for reg in regs:
            row = _rmse(_fit(train, rank, iterations, reg, seed), test).first()
            results.append((int(rank), float(reg), float(row["rmse"]) if row["rmse"] is not None else None))
    spark = ratings.sparkSession
    df = spark.createDataFrame(results, "rank int, reg double, rmse double")
    best = df.orderBy(F.col("rmse").asc_nulls_last(), F.col("rank").asc(), F.col("reg").desc()).limit(1) \
        .select("rank", "reg", F.lit(True).alias("best"))
    return df.join(best, ["rank", "reg"], "left").select("rank", "reg", "rmse",
                                                         F.coalesce("best", F.lit(False)).alias("best"))


def online_recommendations(ratings: DataFrame, sims: DataFrame, recent: int = 20, candidates: int = 20,
                           min_sim: float = 0.4) -> DataFrame:
    """Each user's list after their last rating event (events in time, then
    table order): candidates are the ``candidates`` products most similar to
    the rated product that the user has not rated; each is scored from the
    user's ``recent`` latest ratings with similarity above ``min_sim``:
    ``mean(sim * score) + log10(max(hi, 1)) - log10(max(lo, 1))``.

    Each event replaces the user's list, so the final lists depend only on
    every user's last event; they are computed with joins, never per row.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    latest = ratings.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= recent)
    last = latest.where(F.col("_n") == 1).select("user_id", F.col("product_id").alias("p"))
    rated = ratings.select("user_id", F.col("product_id").alias("c")).distinct()
    similar = sims.select(F.col("product_id").alias("p"), F.col("other_id").alias("c"), F.col("score").alias("_sim"))
    # Sums of floats differ in their last digits with the order of tasks; rounded ones tie as they should.
    nearest = Window.partitionBy("user_id").orderBy(F.round("_sim", 10).desc(), F.col("c").asc())
    cands = last.join(similar, "p").join(rated, ["user_id", "c"], "left_anti") \
        .withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= candidates).select("user_id", "c")
    rec = latest.select("user_id", F.col("product_id").alias("q"), F.col("score").alias("s"))
    pairs = cands.join(rec, "user_id").join(
        sims.where(F.col("score") > min_sim).select(F.col("product_id").alias("c"), F.col("other_id").alias("q"),
                                                    F.col("score").alias("sim")), ["c", "q"])
    scored = pairs.groupBy("user_id", "c").agg(
        F.avg(F.col("sim") * F.col("s")).alias("_m"),
        F.count_if(F.col("s") > 3).alias("_hi"), F.count_if(F.col("s") <= 3).alias("_lo"))
    score = F.col("_m") + F.log10(F.greatest(F.col("_hi"), F.lit(1))) - F.log10(F.greatest(F.col("_lo"), F.lit(1)))
    out = scored.select("user_id", F.col("c").alias("product_id"), score.alias("score"))
    w = Window.partitionBy("user_id").orderBy(F.round("score", 10).desc(), F.col("product_id").asc())
    return out.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "product_id", "score")


def hot_product_list(ratings: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Most rated products with catalogue details and their real mean score."""
    stats = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg_score"))
    top = stats.orderBy(F.col("ratings").desc(), F.col("product_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("ratings").desc(), F.col("product_id").asc())).cast("int"))
    return ranked.join(products.select("product_id", "name", "image_url", "categories", "tags"), "product_id", "left") \
        .select("rank", "product_id", "ratings", "avg_score", "name", "image_url", "categories", "tags")


def search_products(products: DataFrame, pattern: str = "kettle") -> DataFrame:
    """Products whose name contains a match of ``pattern``, ignoring case
    (Unicode-aware)."""
    return products.where(F.col("name").rlike("(?iu)" + pattern)) \
        .select("product_id", "name", "categories", "image_url")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating per (user, product): highest ts, then later in table
    order (last write wins)."""
    best = ratings.groupBy("user_id", "product_id").agg(F.max(F.struct("ts", "seq", "score")).alias("r"))
    return best.select("user_id", "product_id", F.col("r.score").alias("score"), F.col("r.ts").alias("ts"))


def similar_product_details(sims: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Each product's ``n`` most similar products with display details."""
    top = sims.where(F.col("rank") <= n)
    details = products.select(F.col("product_id").alias("other_id"), "name", "image_url", "categories")
    return top.join(details, "other_id", "left").select("product_id", "rank", "other_id", "score", "name",
                                                        "image_url", "categories")


def rating_messages(lines: DataFrame, prefix: str = "product_rating_prefix:") -> DataFrame:
    """The text between the first ``prefix`` of a log line and the next one or
    the line's end, without outer white space; other lines are skipped."""
    body = F.get(F.split("line", f"\\Q{prefix}\\E", -1), 1)
    return lines.where(F.col("line").contains(prefix)).select(F.regexp_replace(body, "^\\s+|\\s+$", "").alias("message"))


def extract_ratings(lines: DataFrame, prefix: str = "product_rating_prefix:", sep: str = "|") -> DataFrame:
    """Ratings ``<prefix>user|product|score|ts`` of a log. Messages with fewer
    than four fields or with a field that is no plain number give no row."""
    parts = F.split("message", f"\\Q{sep}\\E", -1)

    def number(i: int, kind: str, pattern: str = "[0-9]+"):
        return F.when(F.get(parts, i).rlike(f"^{pattern}\\z"), F.get(parts, i).try_cast(kind))

    return rating_messages(lines, prefix).select(
        number(0, "long").alias("user_id"), number(1, "long").alias("product_id"),
        number(2, "double", "[0-9]+(\\.[0-9]+)?").alias("score"), number(3, "long").alias("ts")).dropna()


def time_of_share(rows: DataFrame, t: str, part: int, whole: int) -> int | None:
    """The time of row number ``ceil(part * n / whole)`` of ``n`` in order of ``t``.

    Rows are counted per second and day; one number reaches the Spark driver."""
    day = F.floor(F.col(t) / 86_400)
    seconds = rows.groupBy(t).agg(F.count(F.lit(1)).alias("n")).withColumn("day", day)
    days = seconds.groupBy("day").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = F.sum("n").over(Window.partitionBy("day").orderBy(t)) + F.col("before")
    total = rows.select(F.count(F.lit(1))).scalar()
    return seconds.join(days.select("day", before.alias("before")), "day").select(t, upto.alias("upto")) \
        .where(F.col("upto") * whole >= total * part).agg(F.min(t)).first()[0]


def recommendation_hit_rate(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per user, how many of the ``k`` products recommended from the first four
    fifths of all ratings the user rates in the last fifth."""
    cut = F.lit(time_of_share(ratings, "ts", 4, 5))
    train = ratings.where(F.col("ts") <= cut)
    known = train.select("user_id", "product_id").distinct()
    relevant = ratings.where(F.col("ts") > cut).select("user_id", "product_id").distinct() \
        .join(known, ["user_id", "product_id"], "left_anti") \
        .join(known.select("user_id").distinct(), "user_id", "left_semi").withColumn("relevant", F.lit(True))
    near = item_cf(train, k, digits=9).select("product_id", "other_id", "score")
    scored = known.join(near, "product_id").groupBy("user_id", F.col("other_id").alias("product_id")) \
        .agg(F.round(F.sum("score"), 9).alias("score")).join(known, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    listed = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k) \
        .select("user_id", "product_id", F.lit(True).alias("listed"))
    both = relevant.join(listed, ["user_id", "product_id"], "full_outer")
    return both.groupBy("user_id").agg(F.count("relevant").alias("relevant"), F.count("listed").alias("recommended"),
                                       F.count_if(F.col("relevant") & F.col("listed")).alias("hits")) \
        .where(F.col("relevant") > 0)


def precision_and_recall(rates: DataFrame) -> DataFrame:
    """One row with the share of recommended products that are relevant, and of
    relevant ones that are recommended, over all users of ``recommendation_hit_rate``."""
    return rates.agg(F.try_divide(F.sum("hits"), F.sum("recommended")).alias("precision"),
                     F.try_divide(F.sum("hits"), F.sum("relevant")).alias("recall"))
