"""The consistent copy of the tables: what stays, what goes, and what is only cleared."""

import os
from mallpulse.plans.publish import CONSISTENT_TABLES_SQL, PARENTS_FIRST, publish_consistent_tables
from mallpulse.sources.tables import load_tables
from tests.builders import TS, make_tables


def test_faults_cascade_and_optional_references_are_cleared(spark, scratch_dir):
    day = TS.date()
    t = make_tables(
        spark,
        ref_code=[(1, "product_type", "Shoes", None, None, None), (2, "product_type", None, None, None, None),
                  (3, "rating", "Good", None, 4, None), (4, "order_type", "Online", None, None, None),
                  (5, "location", "East", None, None, None), (6, "store_type", "Kiosk", None, None, None)],
        shop=[(1, "One", 5, 70, None, 6), (2, "Two", 5, None, None, 99)],
        shopper=[(1, "Ann", "Lee", *[None] * 9)],
        product=[(1, "boot", 50, 1, None, None), (2, "hat", None, 2, None, None), (3, "sock", 51, 1, None, None)],
        store_product=[(50, 1, 1), (51, 2, 3)],
        product_review=[(1, None, None, 1, 3), (1, None, None, 1, 3), (2, None, None, 2, 3)],
        review_comment=[(1, 1, "fine", day), (2, 2, "fine", day), (3, 1, None, day)],
        order_header=[(1, 4, 1, day, TS), (2, 4, 8, day, TS)],
        order_line=[(1, 1, 1, 2), (1, 1, 1, 2), (2, 2, 1, 1), (3, 1, 2, 1), (4, 2, 77, 1)],
        card_purchase=[(1, 1, 1, None, day), (2, 1, 2, 1, day)])
    gone = {tuple(r) for r in publish_consistent_tables(t, scratch_dir).collect()}
    assert gone == {
        ("ref_code", 2, True), ("shop", 2, True), ("product", 2, False), ("store_product", 51, False),
        ("product_review", 2, False), ("review_comment", 2, False), ("review_comment", 3, True), ("order_header", 2, True),
        ("order_line", 2, False), ("order_line", 3, False), ("order_line", 4, True), ("card_purchase", 2, False)}
    copy = load_tables(spark, scratch_dir, PARENTS_FIRST)
    assert [r.order_id for r in copy["order_line"].collect()] == [1]
    assert copy["product_review"].count() == 1
    assert {(r.product_id, r.store_product_id) for r in copy["product"].collect()} == {(1, 50), (3, None)}
    assert [(r.store_id, r.schedule_id) for r in copy["shop"].collect()] == [(1, None)]
