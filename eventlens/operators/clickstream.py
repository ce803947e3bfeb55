"""Site visit (clickstream) analytics: category rankings, page conversion,
per-area product rankings, roll-ups and lookups.

A visit row is one action inside a session: a search, a click, an order or a
pay. Click ids use -1 and id lists use the text ``null`` for "absent".
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.lists import id_list
from eventlens.operators.windows import global_row_number

CLICK, ORDER, PAY = 0, 1, 2


def category_actions(visits: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (row, category occurrence, kind): clicks, and each id in the
    order and pay lists. One ``explode`` covers all three kinds, so the three
    counts come from a single pass over the log."""
    extra = extra or []
    click = F.when(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1),
                   F.array(F.struct(F.col("click_category_id").alias("category_id"),
                                    F.lit(CLICK).alias("kind")))) \
        .otherwise(F.array().cast("array<struct<category_id:bigint,kind:int>>"))

    def tagged(col: str, kind: int) -> Column:
        return F.transform(id_list(F.col(col)),
                           lambda c: F.struct(c.alias("category_id"), F.lit(kind).alias("kind")))

    acts = F.concat(click, tagged("order_category_ids", ORDER), tagged("pay_category_ids", PAY))
    return visits.select(*extra, F.explode(acts).alias("a")) \
        .select(*extra, "a.category_id", "a.kind")


def category_counts(visits: DataFrame) -> DataFrame:
    """Clicks, orders and pays per category (categories with no action absent)."""
    return category_actions(visits).groupBy("category_id").agg(
        F.count_if(F.col("kind") == CLICK).alias("clicks"),
        F.count_if(F.col("kind") == ORDER).alias("orders"),
        F.count_if(F.col("kind") == PAY).alias("pays"),
    )


def top_categories(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then pays.

    Ties after the three counts go to the smaller category id. The top-k is a
    ``TakeOrderedAndProject``: each task keeps its own n best rows, so only
    n rows per task reach the final single-partition step.
    """
    order = [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(),
             F.col("category_id").asc()]
    top = category_counts(visits).orderBy(*order).limit(n)
    return top.select("category_id", "clicks", "orders", "pays",
                      F.row_number().over(Window.orderBy(*order)).alias("rank"))


def top_sessions_per_category(visits: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each of the top ``n`` categories, the ``k`` sessions with most actions
    on it (clicks, order and pay occurrences together).

    The top categories are at most ``n`` rows, so the semi-join broadcasts them;
    the per-session counts aggregate map-side before the shuffle.
    """
    top = top_categories(visits, n).select("category_id")
    acts = category_actions(visits, extra=["session_id"])
    counts = acts.join(F.broadcast(top), "category_id", "left_semi") \
        .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("actions"))
    w = Window.partitionBy("category_id").orderBy(F.col("actions").desc(), F.col("session_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("category_id", "session_id", "actions", "rank")


def page_conversion(visits: DataFrame, path: list[int] | None = None) -> DataFrame:
    """Single-jump conversion rate between consecutive pages of the page path.

    A jump is a pair of consecutive rows of a session (ordered by action time,
    page and the remaining columns). It is on the path when its destination is
    the next page after its source in the path. The default path is the sorted
    list of all distinct page ids, with no cap on its length; it is computed as
    a "next distinct page" table with a window over distinct pages instead of
    being collected to the Spark driver.
    ``pct`` is 100 * jumps / views(source), rounded half up to 2 decimals.
    """
    order_cols = ["action_time", "page_id", "action_date", "user_id", "search_keyword",
                  "click_category_id", "click_product_id", "order_category_ids",
                  "order_product_ids", "pay_category_ids", "pay_product_ids", "city_id"]
    w = Window.partitionBy("session_id").orderBy(*order_cols)
    jumps = visits.select("session_id", *[c for c in order_cols]) \
        .withColumn("dst_page", F.lead("page_id").over(w)) \
        .filter(F.col("dst_page").isNotNull()) \
        .groupBy(F.col("page_id").alias("src_page"), "dst_page").agg(F.count(F.lit(1)).alias("jumps"))
    views = visits.groupBy(F.col("page_id").alias("src_page")).agg(F.count(F.lit(1)).alias("views"))
    if path is None:
        pages = visits.select("page_id").where(F.col("page_id").isNotNull()).distinct()
        numbered = global_row_number(pages, [F.col("page_id")], "_pos")
        steps = numbered.select(F.col("page_id").alias("src_page"), "_pos").join(
            numbered.select(F.col("page_id").alias("dst_page"), (F.col("_pos") - 1).alias("_pos")), "_pos") \
            .drop("_pos")
    else:
        spark = visits.sparkSession
        pairs = [(int(a), int(b)) for a, b in zip(path, path[1:])]
        steps = spark.createDataFrame(pairs, "src_page bigint, dst_page bigint")
    on_path = jumps.join(steps, ["src_page", "dst_page"], "inner")
    return on_path.join(views, "src_page", "inner").select(
        "src_page", "dst_page", "jumps", "views",
        (F.expr("(20000 * jumps + views) div (2 * views)") / 100).alias("pct"))  # half up, in whole numbers


def share_remark(counts: DataFrame, keys: list[str], label: str, weight: str,
                 top: int = 2, other: str = "其他") -> DataFrame:
    """Text remark on how a group's total splits over labels, such as
    ``A 40%, B 33%, 其他 27%``.

    The ``top`` labels by weight (then label ascending) are shown with
    floor(100 * weight / total); when the group has more than ``top`` labels
    the rest is shown under ``other`` as 100 minus the shown percentages.
    Works on per-(keys, label) weights; the list per group is bounded by the
    number of distinct labels of that group.
    """
    grouped = counts.groupBy(*keys).agg(
        F.sum(weight).alias(weight),
        F.sum(weight).alias("_total"),
        F.count(F.lit(1)).alias("_labels"),
        F.sort_array(F.collect_list(F.struct((-F.col(weight)).alias("neg"), F.col(label).alias("label"),
                                             F.col(weight).alias("w")))).alias("_items"))
    shown = F.slice(F.col("_items"), 1, top)
    pcts = F.transform(shown, lambda x: F.struct(
        x["label"].alias("label"), F.floor(x["w"] * 100 / F.col("_total")).cast("long").alias("p")))
    parts = F.transform(pcts, lambda x: F.concat(x["label"], F.lit(" "), x["p"].cast("string"), F.lit("%")))
    rest = F.lit(100) - F.aggregate(pcts, F.lit(0).cast("long"), lambda acc, x: acc + x["p"])
    remark = F.when(F.col("_labels") > top,
                    F.array_join(F.concat(parts, F.array(F.concat(F.lit(other + " "), rest.cast("string"),
                                                                  F.lit("%")))), ", ")) \
        .otherwise(F.array_join(parts, ", "))
    return grouped.select(*keys, weight, remark.alias("remark"))


def area_top_products(visits: DataFrame, products: DataFrame, cities: DataFrame,
                      n: int = 3) -> DataFrame:
    """Per area, the ``n`` most clicked product names (ties share a rank and are
    all kept), with a remark on the cities the clicks come from.

    Clicks are first counted per (city, product) before any join, so the joins
    see one row per pair instead of one per click. One aggregation per (area,
    product name) then gives both the total and the city remark (its list is
    bounded by the number of cities), and a rank per area keeps the top.
    """
    clicks = visits.where(F.col("click_product_id") > -1) \
        .groupBy("city_id", F.col("click_product_id").alias("product_id")) \
        .agg(F.count(F.lit(1)).alias("clicks"))
    joined = clicks.join(cities.select("city_id", "city_name", "area"), "city_id", "inner") \
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id", "inner")
    per_city = joined.groupBy("area", "product_name", "city_name").agg(F.sum("clicks").alias("clicks"))
    remarks = share_remark(per_city, ["area", "product_name"], "city_name", "clicks")
    w = Window.partitionBy("area").orderBy(F.col("clicks").desc())
    ranked = remarks.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= n)
    return ranked.select("area", "product_name", "clicks", F.col("rank").cast("int"),
                         F.col("remark").alias("city_remark"))


def visit_rollup_counts(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Actions and distinct sessions per (area, city), per area and overall.

    ``rollup`` produces the three grouping levels in one aggregation; the
    distinct session count is exact at every level.
    """
    joined = visits.select("city_id", "session_id").join(
        cities.select("city_id", "city_name", "area"), "city_id", "inner")
    rolled = joined.rollup("area", "city_name").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "area", "city_name", "actions", "sessions")


def visit_product_lookup(visits: DataFrame, products: DataFrame, max_broadcast_rows: int = 5_000_000
                         ) -> DataFrame:
    """Every visit row with the clicked product's name ("" when none).

    A catalogue of at most ``max_broadcast_rows`` rows (checked with a count)
    is broadcast, so the visit log is read once and never shuffled, whatever
    its hot keys. A larger catalogue is joined by key, with the rows whose
    product is -1 (most rows) split off first so the hot key is not shuffled
    to one task.
    """
    base = visits.select("session_id", "action_time", "click_product_id")
    names = products.select(F.col("product_id").alias("click_product_id"), F.col("name").alias("pname"))
    out_cols = ["session_id", "action_time", "click_product_id",
                F.when(F.col("click_product_id") == -1, F.lit("")).otherwise(F.coalesce(F.col("pname"), F.lit("")))
                .alias("product_name")]
    if products.count() <= max_broadcast_rows:
        return base.join(F.broadcast(names), "click_product_id", "left").select(*out_cols)
    absent = F.col("click_product_id").isNull() | (F.col("click_product_id") == -1)
    no_product = base.where(absent).withColumn("product_name", F.lit(""))
    with_product = base.where(~absent).join(names, "click_product_id", "left").select(*out_cols)
    return no_product.unionByName(with_product)


@F.arrow_udf(T.StringType())
def _plain_keyword(raw: pa.Array) -> pa.Array:
    """Composed (NFC), lower-case and without outer white space."""
    return pa.array([text and normalize("NFC", text).lower().strip() for text in raw.to_pylist()], pa.string())


def search_keywords(visits: DataFrame) -> DataFrame:
    """Per keyword: searches, sessions that searched for it, and searches that
    led to a click before the session's next search.

    A session is reduced to its distinct seconds before it is read in order."""
    keyword = _plain_keyword(F.when(F.col("search_keyword") != "null", F.col("search_keyword")))
    actions = visits.select("session_id", "action_time", F.nullif(keyword, F.lit("")).alias("keyword"),
                            (F.col("click_category_id") > -1).alias("click")) \
        .where(F.col("keyword").isNotNull() | F.col("click"))
    moments = actions.groupBy("session_id", "action_time", "keyword") \
        .agg(F.count(F.lit(1)).alias("n"), F.max("click").alias("click")) \
        .groupBy("session_id", "action_time").agg(
            F.max("click").alias("click"),
            F.collect_list(F.when(F.col("keyword").isNotNull(), F.struct("keyword", "n"))).alias("searched"))
    later = Window.partitionBy("session_id").orderBy(F.desc("action_time")).rowsBetween(Window.unboundedPreceding, -1)
    time = F.col("action_time")
    next_click = F.min(F.when(F.col("click"), time)).over(later)
    next_search = F.min(F.when(F.size("searched") > 0, time)).over(later)
    led = next_click.isNotNull() & (next_search.isNull() | (next_click < next_search))
    searches = moments.withColumn("led", led).select("session_id", "led", F.inline("searched"))
    return searches.groupBy("keyword").agg(
        F.sum("n").alias("searches"), F.count_distinct("session_id").alias("sessions"),
        F.sum(F.when(F.col("led"), F.col("n")).otherwise(0)).alias("clicked"))


def session_products(visits: DataFrame) -> DataFrame:
    """Per session, the products clicked, ordered and paid: one ascending list
    each, repeats kept, in one pass over the log. Sessions without any of them
    give no row."""
    click = F.col("click_product_id")
    lists = {"clicked": F.when(click != -1, F.array(click)).otherwise(F.array().cast("array<bigint>")),
             "ordered": id_list(F.col("order_product_ids")), "paid": id_list(F.col("pay_product_ids"))}
    some = visits.select("session_id", *[ids.alias(name) for name, ids in lists.items()]) \
        .where(" or ".join(f"size({name}) > 0" for name in lists))
    return some.groupBy("session_id").agg(
        *[F.sort_array(F.flatten(F.collect_list(name))).alias(name) for name in lists])
