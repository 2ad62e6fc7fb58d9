"""Small cases where the as-written and intended forms of a report or rule differ."""

import datetime as dt

from mallpulse.plans import metrics as M
from mallpulse.plans import reports as R
from mallpulse.plans import rules as RU
from tests.builders import TS, codes, make_tables


def shopper(cid, dob=None):
    return (cid, f"F{cid}", f"L{cid}", None, None, None, None, None, f"s{cid}@x.org", dob, None, None)


def world(spark):
    # A made-up mall: shop 1 "Tilda's" sits twice in North Mall (duplicate bridge rows).
    shops = [(1, "Tilda's", 1, None, None, 1), (2, "Other", 1, None, None, 1)]
    mall_store = [(1, 9, 1), (2, 9, 1), (3, 10, 2)]
    products = [(10, "Coat", None, 2, None, "$50"), (11, "Wine", None, 1, None, "$9")]
    store_product = [(1, 1, 10), (2, 2, 11)]
    maker = [(1, 8, 10)]
    reviews = [(1, "ok", None, 10, 5), (2, "ok", None, 10, 5), (3, "ok", None, 10, 5), (3, "ok", None, 10, 5)]
    orders = [(100, 4, 1, dt.date(2026, 6, 27), TS), (101, 4, 2, dt.date(2026, 6, 28), TS),
              (102, 4, 2, dt.date(2026, 6, 29), TS)]
    lines = [(1, 100, 10, 1), (2, 101, 10, 9), (3, 102, 10, 9), (4, 101, 11, 1)]
    sched = [(1, 1, 11, 0, 10), (2, 1, 11, 20, 30)]
    return make_tables(spark, ref_code=codes(), shop=shops, mall_store=mall_store, product=products,
                       store_product=store_product, maker_product=maker, product_review=reviews, order_header=orders,
                       order_line=lines, store_schedule=sched,
                       shopper=[shopper(1, dt.date(2010, 1, 1)), shopper(2, dt.date(2005, 7, 2))])


def test_repeat_customers_counts_joined_rows_not_orders(spark):
    t = world(spark)
    got = {r.customer_id for r in R.repeat_customers(t, "tilda's", "north mall", "ACME & SONS").collect()}
    # One purchase x three good reviews x two stocking paths = 6 >= 3.
    assert got == {1, 2}
    assert R.repeat_customers_intended(t, "tilda's", "north mall", "ACME & SONS").count() == 0


def test_store_category_weights_and_distinct(spark):
    t = world(spark)
    written = sorted(r[0] for r in R.store_category_customers(t, "North Mall", "Tilda's", "Clothing").collect())
    assert written == [2, 4]  # two paths per line; customer 2 has two lines
    assert R.store_category_customers_intended(t, "North Mall", "Tilda's", "Clothing").first()[0] == 2


def test_weekday_report_ignores_order_date(spark):
    t = world(spark)
    # Three coat lines x two paths in North Mall x two Saturday rows of shop 1.
    assert R.weekday_category_customers(t, "North Mall", "Clothing", "Saturday").first()[0] == 12
    # 2026-06-27 is a Saturday: only customer 1 bought on that weekday.
    assert R.weekday_category_customers_intended(t, "North Mall", "Clothing", "Saturday").first()[0] == 1


def test_recent_heavy_buyers_forms(spark):
    t = world(spark)
    assert R.recent_heavy_buyers(t, "North Mall", "Clothing", threshold=3).collect()[0][0] == 4
    assert R.recent_heavy_buyers_intended(t, "North Mall", "Clothing", threshold=15).first()[0] == 1


def test_rating_percent_divides_first(spark):
    t = world(spark)
    written = {r.product_id: r.product_rating for r in M.product_rating_percent(t).collect()}
    intended = {r.product_id: r.product_rating for r in M.product_rating_percent_intended(t).collect()}
    assert written == {10: 0, 11: None} and intended == {10: 80, 11: None}


def test_underage_forms(spark):
    t = world(spark)
    written = {r.line_item_id for r in RU.underage_purchases(t, as_of=dt.datetime(2026, 7, 1)).collect()}
    intended = {r.line_item_id for r in RU.underage_purchases_intended(t).collect()}
    assert written == {4} and intended == {4}
    assert RU.underage_purchases(t, as_of=dt.datetime(2027, 7, 3)).count() == 0  # the customer ages out
    assert RU.underage_purchases_intended(t).count() == 1  # still underage on the order date


def test_order_limit_forms(spark):
    t = world(spark)
    assert RU.order_limit_exceeded(t, limit=1).count() == 1
    assert RU.order_limit_exceeded_intended(t, limit=8).count() == 2
