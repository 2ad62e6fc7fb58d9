import datetime as dt

import pytest
from pyspark.sql import functions as F

from mallpulse.plans import loaders as L
from tests.builders import TS, codes, make_tables


@pytest.fixture(scope="module")
def t(spark):
    # Made-up shoppers and products for the test.
    shoppers = [(1, "Ana", "Lee", None, None, None, None, None, "ana@x.org", dt.date(1990, 1, 1), None, None),
                (2, "Bo", "Kim", None, None, None, None, None, "bo@x.org", None, None, None),
                (3, "Bo", "Kim ", None, None, None, None, None, "BO@x.org", None, None, None),
                (4, "Cy", "Ng", None, None, None, None, None, None, None, None, None)]
    products = [(10, "Mug", None, 2, None, "$5.00"), (11, "Cap", None, 2, None, "7"),
                (12, "cap ", None, 2, None, "7.00"), (13, "Hat", None, 2, None, "N/A")]
    orders = [(100, 4, 1, dt.date(2026, 4, 1), TS), (101, 4, 1, dt.date(2026, 4, 2), TS),
              (102, 4, 4, dt.date(2026, 4, 3), TS)]
    lines = [(50, 100, 10, 1), (50, 100, 10, 1), (51, 101, 11, 2)]
    return make_tables(spark, ref_code=codes(), shopper=shoppers, product=products, order_header=orders,
                       order_line=lines)


def request_rows(spark, rows):
    from mallpulse.sources.schemas import SCHEMAS
    return spark.createDataFrame([(r[0], TS, *r[1:]) for r in rows], SCHEMAS["line_request"])


def test_line_item_reasons_in_order(spark, t):
    # request_id, product_name, cost, first, last, email, quantity, order_id
    reqs = request_rows(spark, [
        (1, "mug ", "$5", "ANA", "lee", "Ana@X.org", " 3 ", 100),   # accepted
        (2, "mug", "5", "Ana", "Lee", "ana@x.org", "2.5", None),     # bad quantity first
        (3, "mug", "five", "Ana", "Lee", "ana@x.org", "1", None),    # bad cost
        (4, "Cap", "7", "Ana", "Lee", "ana@x.org", "1", None),       # two caps at 7 -> ambiguous
        (5, "Tea", "1", "Ana", "Lee", "ana@x.org", "1", None),       # no such product
        (6, "Mug", "5", "Bo", "Kim", "bo@x.org", "1", None),         # two shoppers match
        (7, "Mug", "5", "Cy", "Ng", None, "1", None),                # NULL email never matches
        (8, "Mug", "5", "Ana", "Lee", "ana@x.org", "1", None),       # Ana has two orders
        (9, "Mug", "5", "Ana", "Lee", "ana@x.org", "1", 102),        # order 102 is not hers
        (10, "Mug", "5", "Ana", "Lee", "ana@x.org", None, 101),      # missing quantity last
        (11, "Mug", "5.00", "Ana", "Lee", "ana@x.org", "-3", 101),   # accepted, no rules
    ])
    out = {r.request_id: r for r in L.load_line_items(t, reqs).collect()}
    assert {k: out[k].reason for k in out} == {
        1: None, 2: "bad_value:quantity", 3: "bad_value:cost", 4: "ambiguous:product", 5: "not_found:product",
        6: "ambiguous:customer", 7: "not_found:customer", 8: "ambiguous:orders", 9: "not_found:orders",
        10: "null:quantity", 11: None}
    assert (out[1].line_item_id, out[1].order_id, out[1].product_id, out[1].quantity) == (52, 100, 10, 3)
    assert (out[11].line_item_id, out[11].quantity) == (53, -3)
    assert all(out[k].line_item_id is None and out[k].order_id is None for k in out if out[k].reason)
    assert {r.status for r in out.values()} == {"accepted", "rejected"}


def test_accept_or_reject_partitions_requests(spark):
    reqs = request_rows(spark, [
        (1, "Mug", "$5", "A", "B", "e", "1", None), (2, None, "$5", "A", "B", "e", "1", None),
        (3, "Mug", "x", None, "B", "e", "1", None), (4, "M" * 101, "1", "A", "B", "e", "1", None),
        (5, "Mug", None, "A", "B", "e", None, None), (6, "Mug ", "1", "A", "B", "e" * 100 + "   ", "1", None)])
    out = {r.request_id: r.reason for r in L.accept_or_reject(reqs).collect()}
    assert out == {1: None, 2: "null:product_name", 3: "bad_value:cost", 4: "too_long:product_name",
                   5: "null:quantity", 6: None}


def test_products_always_get_a_new_type(spark, t):
    reqs = spark.createDataFrame(
        [(1, "Mug", "Clothing", "apparel", None, "$1"), (2, "Mug", "Clothing", None, None, None),
         (3, "Mug", None, None, None, "1"), (4, "Mug", "Home", None, None, "12,5x")],
        "request_id bigint, product_name string, product_type_name string, product_type_descr string, "
        "product_descr string, cost string")
    out = {r.request_id: r for r in L.load_products(t, reqs).collect()}
    assert (out[1].product_type_id, out[1].product_id) == (13, 14)
    assert (out[2].product_type_id, out[2].product_id, out[2].cost) == (14, 15, None)
    assert out[3].reason == "null:product_type_name" and out[4].reason == "bad_value:cost"


def test_order_load_dates_on_as_of(spark, t):
    reqs = spark.createDataFrame([(1, "online ", "Ana", "Lee", "ana@x.org"), (2, "Phone", "Ana", "Lee", "ana@x.org"),
                                  (3, "Online", "Bo", "Kim", "bo@x.org")],
                                 "request_id bigint, order_type_name string, first_name string, last_name string, "
                                 "email string")
    out = {r.request_id: r for r in L.load_orders(t, reqs, as_of=dt.datetime(2026, 7, 1, 9)).collect()}
    assert (out[1].order_id, out[1].customer_id, out[1].order_type_id, out[1].order_date) == \
        (103, 1, 4, dt.date(2026, 7, 1))
    assert out[2].reason == "not_found:order_type" and out[3].reason == "ambiguous:customer"


def test_schedule_times_and_lookups(spark, t):
    shops = spark.createDataFrame([(1, "Tilda's", 1, None, None, 1)], t["shop"].schema)
    tt = dict(t, shop=shops)
    reqs = spark.createDataFrame([(1, "saturday", "TILDA'S ", "09:00", "25:00"), (2, "Saturday", "Tilda's", "9:00", "10:00"),
                                  (3, "Sunday", "Tilda's", "09:00", "10:00"), (4, "Saturday", "Tilda's", "22:00", "02:00:00.5")],
                                 "request_id bigint, day_name string, store_name string, open_time string, close_time string")
    out = {r.request_id: r for r in L.load_schedules(tt, reqs).collect()}
    assert out[1].reason == "bad_value:close_time" and out[2].reason == "bad_value:open_time"
    assert out[3].reason == "not_found:day"
    assert (out[4].schedule_id, out[4].store_id, out[4].day_id, out[4].close_time) == (1, 1, 11, 72005000000)


def test_write_load_round_trip(spark, t, scratch_dir):
    reqs = request_rows(spark, [(1, "Mug", "5", "Ana", "Lee", "ana@x.org", "4", 100),
                                (2, "Tea", "5", "Ana", "Lee", "ana@x.org", "4", 100)])
    from mallpulse.sources.tables import materialize
    res = materialize(L.load_line_items(t, reqs), f"{scratch_dir}/result")
    from mallpulse.sources import added_rows
    for first in (True, False):  # a batch is written once
        assert L.write_load(res, scratch_dir, "load", {"order_line": L.LINE_ITEM_COLUMNS}) == first
        assert [tuple(r) for r in added_rows(spark, scratch_dir, "order_line").collect()] == [(52, 100, 10, 4)]
        rejects = added_rows(spark, scratch_dir, "rejects", "request_id bigint, reason string")
        assert [tuple(r) for r in rejects.collect()] == [(2, "not_found:product")]
    assert res.where(F.col("status") == "accepted").count() + res.where(F.col("status") == "rejected").count() == 2


def test_appended_rows_fit_their_table(spark, scratch_dir):
    """Rows of every kind of load read back with the declared schema, beside older rows."""
    from mallpulse.sources import read_table
    from mallpulse.sources.tables import append
    path = f"{scratch_dir}/product"
    append(spark.createDataFrame([(1, "Mug", None, 3, "blue", "$5")], read_table(spark, f"{scratch_dir}", "product").schema), path, "product")
    new = spark.createDataFrame([("Tea", 2, 4)], "product_name string, product_id int, product_type_id bigint") \
        .withColumn("cost", F.lit("12.5").cast("decimal(10,5)"))
    append(new, path, "product")
    rows = {tuple(r) for r in read_table(spark, path, "product").collect()}
    assert rows == {(1, "Mug", None, 3, "blue", "$5"), (2, "Tea", None, 4, None, "12.50000")}


def test_product_load_appends_the_type_before_its_product(spark, t, small_dir):
    from mallpulse import jobs
    from mallpulse.sources import load_tables
    reqs = spark.createDataFrame([(7, "Mug", "Cups", None, "blue", "$1,299.99"), (8, "Tea", None, None, None, "5"),
                                  (9, "Pot", "Cups", "more cups", None, None)],
                                 "request_id bigint, product_name string, product_type_name string, "
                                 "product_type_descr string, product_descr string, cost string")
    rows = {r.request_id: r for r in jobs.load_products(spark, small_dir, reqs).collect()}
    old = load_tables(spark, small_dir)
    first = old["product"].agg(F.max("product_id")).first()[0] + 1
    kind = old["ref_code"].agg(F.max("code_id")).first()[0] + 1
    assert [(rows[i].product_id, rows[i].product_type_id) for i in (7, 9)] == [(first, kind), (first + 1, kind + 1)]
    assert (rows[8].status, rows[8].reason) == ("rejected", "null:product_type_name")
