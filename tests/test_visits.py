from pyspark.sql import functions as F

from eventlens.operators import clickstream as ops
from eventlens.plans import visits as plans
from eventlens.sources.visits import ingest_visit_actions
from tests.compare import assert_same


def test_top_categories_matches_sql(spark, sf001):
    assert_same(plans.top_categories(spark, sf001), sf001, plans.TOP_CATEGORIES_SQL)


def test_top_sessions_matches_sql(spark, sf001):
    assert_same(plans.top_sessions_per_category(spark, sf001), sf001, plans.TOP_SESSIONS_PER_CATEGORY_SQL)


def test_page_conversion_matches_sql(spark, sf001):
    assert_same(plans.page_conversion(spark, sf001), sf001, plans.PAGE_CONVERSION_SQL)


def test_area_top_products_matches_sql(spark, sf001):
    assert_same(plans.area_top_products(spark, sf001), sf001, plans.AREA_TOP_PRODUCTS_SQL)


def test_visit_rollup_matches_sql(spark, sf001):
    assert_same(plans.visit_rollup_counts(spark, sf001), sf001, plans.VISIT_ROLLUP_COUNTS_SQL)


def test_visit_product_lookup_matches_sql(spark, sf001):
    assert_same(plans.visit_product_lookup(spark, sf001), sf001, plans.VISIT_PRODUCT_LOOKUP_SQL)


def _visit(**kw):
    row = dict(action_date="2024-03-01", user_id=1, session_id="s1", page_id=1,
               action_time="2024-03-01 00:00:00", search_keyword="null", click_category_id=-1,
               click_product_id=-1, order_category_ids="null", order_product_ids="null",
               pay_category_ids="null", pay_product_ids="null", city_id=1)
    row.update(kw)
    return row


def test_top_categories_counts_repeats_and_skips_bad_items(spark):
    rows = [_visit(click_category_id=5), _visit(click_category_id=5),
            _visit(order_category_ids="5, 6,,x,6", order_product_ids="1"),
            _visit(pay_category_ids=" 7 ")]
    df = spark.createDataFrame(rows)
    got = {r.category_id: (r.clicks, r.orders, r.pays, r.rank) for r in ops.top_categories(df, 10).collect()}
    assert got == {5: (2, 1, 0, 1), 6: (0, 2, 0, 2), 7: (0, 0, 1, 3)}


def test_share_remark_only_names_other_beyond_two(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", "x", 1), ("b", "y", 1), ("b", "z", 1)],
                               "g string, city string, n long")
    got = {r.g: r.remark for r in ops.share_remark(df, ["g"], "city", "n").collect()}
    assert got == {"a": "x 66%, y 33%", "b": "x 33%, y 33%, 其他 34%"}


def test_ingest_rejects_bad_rows(spark):
    rows = [_visit(search_keyword="Kettle "), _visit(action_time="2024-13-01 00:00:00"),
            _visit(order_category_ids="1,a"), _visit(pay_category_ids="3, ,4")]
    clean, rejects = ingest_visit_actions(spark.createDataFrame(rows).select(*[F.col(c) for c in _visit()]))
    got = clean.collect()
    assert len(got) == 2 and rejects.count() == 2
    assert got[0].action_type == "search" and got[0].search_keyword == "Kettle "
    assert got[1].pay_category_ids == [3, 4] and got[1].action_type == "pay"
