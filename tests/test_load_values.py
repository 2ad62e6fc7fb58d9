"""Ids, reasons and values of the loads, row by row. All names and requests are made up for the tests."""

import pytest

from mallpulse import jobs
from mallpulse.plans import loaders as L
from mallpulse.plans import sales
from tests.builders import codes, make_tables


@pytest.fixture(scope="module")
def t(spark):
    more = [(20, "location", "Gate 1", None, None, None), (21, "location", "Gate 2", None, None, None), (22, "location", "GATE 2 ", None, None, None),
            (23, "store_type", "Kiosk", None, None, None)]
    products = [(30, "Mug", None, 1, None, "$5.00"), (31, "mug ", None, 2, None, "7"), (32, "Cap", None, 1, None, "7"), (33, "Hat", None, 1, None, None),
                (34, "Hat", None, 1, None, "3")]
    return make_tables(spark, ref_code=codes() + more, product=products, shop=[(40, "Tilda's", 20, None, None, 23)],
                       product_review=[(50, "old", None, 30, 5)], maker_product=[(60, 8, 30), (60, 8, 30)])


def loaded(df, *columns):
    return {r.request_id: r.reason or tuple(r[c] for c in columns) for r in df.collect()}


def test_reviews(spark, t):
    asked = [(3, "fine", None, "Mug ", "ALCOHOL", "good", "Four stars "), (1, None, "😀" * 100, "Cap", "Alcohol", "Poor", "two stars"),
             (2, "x", None, "Mug", "Clothing", "Good", "four stars"), (4, "x", None, "Mug", "Toys", "Good", "four stars"),
             (5, "x", None, "Tea", "Alcohol", "Good", "four stars"), (6, "x", None, "Hat", "Alcohol", "Good", "four stars"),
             (7, "x", None, "Cap", "Alcohol", "Good", None), (8, "x" * 101, None, "Cap", "Alcohol", "Good", "four stars"), (9, "x", "y" * 101, "Cap", "Alcohol", "Good", "four stars")]
    requests = spark.createDataFrame(asked, "request_id bigint, review_name string, review_descr string, product_name string, product_type_name string, "
                                            "rating_short_name string, rating_descr string")
    assert loaded(L.load_reviews(t, requests), "review_id", "product_id", "rating_id", "review_name") == {
        1: (51, 32, 6, None), 3: (52, 30, 5, "fine"), 2: "ambiguous:product_type", 4: "not_found:product_type", 5: "not_found:product",
        6: "ambiguous:product", 7: "not_found:rating", 8: "too_long:review_name", 9: "too_long:review_descr"}


def test_stores(spark, t):
    asked = [(5, "New", "gate 1", "1" * 20 + "  ", "kiosk "), (2, "Old", "Gate 1", None, "Kiosk"), (3, "x", "Gate 2", None, "Kiosk"), (4, "x", "Gate 9", None, "Kiosk"),
             (1, "x", "Gate 1", None, "Shop"), (6, None, "Gate 1", None, "Kiosk"), (7, "x" * 101, "Gate 1", None, "Kiosk"), (8, "x", "Gate 1", "1" * 21, "Kiosk")]
    requests = spark.createDataFrame(asked, "request_id bigint, store_name string, location_name string, phone_number string, store_type_name string")
    assert loaded(L.load_stores(t, requests), "store_id", "location_id", "store_type_id", "store_name") == {
        2: (41, 20, 23, "Old"), 5: (42, 20, 23, "New"), 3: "ambiguous:location", 4: "not_found:location", 1: "not_found:store_type",
        6: "null:store_name", 7: "too_long:store_name", 8: "too_long:phone_number"}


def test_malls_and_their_locations(spark, t):
    asked = [(9, "1 Way", None, "East", None), (2, "2 Way", "big", "East", "new"), (3, None, None, None, None), (4, "3 Way", None, None, None),
             (5, "4 Way", "x" * 101, "West", None), (6, "x" * 101, None, "West", None)]
    requests = spark.createDataFrame(asked, "request_id bigint, address string, mall_location_descr string, mall_name string, mall_descr string")
    assert loaded(L.load_malls(t, requests), "mall_location_id", "mall_id", "mall_name") == {
        2: (1, 24, "East"), 9: (2, 25, "East"), 3: "null:address", 4: "null:mall_name", 5: "too_long:mall_location_descr", 6: "too_long:address"}
    old = spark.createDataFrame([(7,)], "mall_location_id bigint")
    assert loaded(L.load_malls(t, requests, old), "mall_location_id", "mall_id")[9] == (9, 25)


def test_manufacturer_links(spark, t):
    from decimal import Decimal
    asked = [(4, "MUG", Decimal(5), "acme & sons"), (2, "mug", Decimal(7), "Other Co "), (1, "Mug", Decimal(6), "Other Co"), (3, "Mug", Decimal(5), "Nobody"),
             (5, "Hat", None, "Other Co"), (6, "Hat", Decimal(3), "Other Co")]
    requests = spark.createDataFrame(asked, "request_id bigint, product_name string, cost decimal(38,5), manufacturer_name string")
    assert loaded(L.load_manufacturer_products(t, requests), "manufacturer_product_id", "manufacturer_id", "product_id") == {
        2: (61, 12, 31), 4: (62, 8, 30), 6: (63, 12, 34), 1: "not_found:product", 3: "not_found:manufacturer", 5: "not_found:product"}


def test_children_point_to_their_parents(spark):
    requests = spark.createDataFrame([(i,) for i in (90, 5, 7, 1000)], "request_id bigint").repartition(4)
    got = sorted(tuple(r) for r in L.parent_child_keys(requests, 10, 500).collect())
    assert got == [(5, 11, 501), (7, 12, 502), (90, 13, 503), (1000, 14, 504)]


def test_products_by_name(spark, t):
    assert sorted(r.product_id for r in sales.find_products_by_name(t, "MUG  ").collect()) == [30, 31]
    assert sales.find_products_by_name(t, " Mug").count() == sales.find_products_by_name(t, "x").count() == 0


def test_new_malls_appear_with_their_locations(spark, small_dir):
    """Both tables of a load are read back together."""
    requests = spark.createDataFrame([(1, "1 Way", None, "East", None), (2, None, None, "West", None)],
                                     "request_id bigint, address string, mall_location_descr string, mall_name string, mall_descr string")
    got = jobs.load_malls(spark, small_dir, requests).collect()
    assert sorted((r.request_id, r.status, r.mall_location_id) for r in got) == [(1, "accepted", 1), (2, "rejected", None)]
