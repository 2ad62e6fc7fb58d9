from collections import Counter, defaultdict

import pytest

from mallpulse.plans import approximate as A
from mallpulse.plans import baskets as B
from mallpulse.plans import loaders as L
from mallpulse.plans import sales as S
from mallpulse.sources.tables import load_tables
from tests.oracle import assert_same

SQL_CASES = [
    (S.units_by_product, S.UNITS_BY_PRODUCT_SQL), (S.orders_per_day, S.ORDERS_PER_DAY_SQL),
    (S.orders_in_date_range, S.ORDERS_IN_DATE_RANGE_SQL), (S.late_orders, S.LATE_ORDERS_SQL),
    (S.line_item_details, S.LINE_ITEM_DETAILS_SQL), (S.customer_age_at_order, S.CUSTOMER_AGE_AT_ORDER_SQL),
    (S.monthly_customer_cohorts, S.MONTHLY_CUSTOMER_COHORTS_SQL), (S.inactive_customers, S.INACTIVE_CUSTOMERS_SQL),
    (S.top_products_by_type, S.TOP_PRODUCTS_BY_TYPE_SQL), (S.product_store_paths, S.PRODUCT_STORE_PATHS_SQL),
    (S.product_sales_by_mall, S.PRODUCT_SALES_BY_MALL_SQL),
    (S.review_rating_distribution, S.REVIEW_RATING_DISTRIBUTION_SQL),
    (S.manufacturer_review_summary, S.MANUFACTURER_REVIEW_SUMMARY_SQL),
    (S.unstocked_products, S.UNSTOCKED_PRODUCTS_SQL), (S.store_weekly_hours, S.STORE_WEEKLY_HOURS_SQL),
    (S.schedule_anomalies, S.SCHEDULE_ANOMALIES_SQL), (S.dedupe_order_lines, S.DEDUPE_ORDER_LINES_SQL),
    
    
]


@pytest.mark.parametrize("build,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(tables, duck, build, sql):
    assert_same(build(tables), duck, sql)


def test_quantity_and_keys_match_sql(tables, duck):
    from mallpulse.functions import parse_quantity, quantity_status
    q = tables["line_request"].select("request_id", parse_quantity("quantity").alias("quantity"),
                                      quantity_status("quantity").alias("parse_status"))
    assert_same(q, duck, L.PARSE_QUANTITY_SQL)
    assert_same(L.assign_request_keys(tables["line_request"], tables["order_line"], "line_item_id"), duck,
                L.ASSIGN_KEYS_SQL)


def _lines(tables):
    return [tuple(r) for r in tables["order_line"].distinct().select("line_item_id", "order_id", "product_id",
                                                                      "quantity").collect()]


def test_top_products_meet_bounds(tables):
    lines = _lines(tables)
    n = len(lines)
    c = Counter(p for _, _, p, _ in lines)
    got = {r.product_id: r.approx_lines for r in A.approx_top_products(tables).collect()}
    assert all(p in got for p, k in c.items() if k >= 0.01 * n)
    assert all(c[p] >= 0.009 * n and abs(v - c[p]) <= 0.001 * n for p, v in got.items())


def test_quantiles_meet_rank_bounds(tables):
    units = defaultdict(lambda: None)
    for _, o, _, q in _lines(tables):
        if q is not None:
            units[o] = (units[o] or 0) + q
    vals = sorted(v for v in units.values() if v is not None)
    n = len(vals)
    for r in A.approx_order_size_quantiles(tables).collect():
        assert r.units in set(vals)
        below = sum(v <= r.units for v in vals)
        above = sum(v >= r.units for v in vals)
        assert below >= (r.q - 0.01) * n and above >= (1 - r.q - 0.01) * n


def test_distinct_customers_per_mall_within_error(tables, duck):
    exact = dict(duck.sql("""
        SELECT ms.mall_id, count(DISTINCT o.customer_id) FROM order_line ol
        JOIN order_header o ON o.order_id = ol.order_id JOIN store_product sp ON sp.product_id = ol.product_id
        JOIN shop s ON s.store_id = sp.store_id JOIN mall_store ms ON ms.store_id = s.store_id
        JOIN ref_code r ON r.code_id = ms.mall_id AND r.code_set = 'mall' GROUP BY ms.mall_id""").fetchall())
    got = {r.mall_id: r.approx_customers for r in A.approx_customers_by_mall(tables).collect()}
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert abs(got[m] - e) <= 0.05 * e
        if e < 1000:
            assert got[m] == e


def test_co_purchased_pairs_match_brute_force(spark, small_dir):
    from mallpulse.sources import load_tables
    t = load_tables(spark, small_dir)
    products = {r[0] for r in t["product"].select("product_id").collect()}
    baskets = defaultdict(set)
    for _, o, p, _ in _lines(t):
        if p in products:
            baskets[o].add(p)
    pairs = Counter((a, b) for items in baskets.values() for a in items for b in items if a < b)
    want = {k: v for k, v in pairs.items() if v >= 5}
    got = {(r.product_a, r.product_b): r.n_orders for r in B.co_purchased_products(t, min_orders=5).collect()}
    assert got == want and want


def test_identity_clusters_match_union_find(spark, tables):
    rows = tables["shopper"].select("customer_id", "first_name", "last_name", "email", "phone_number").collect()
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(v):
        return v.strip().lower() if v is not None else None

    first = {}
    for r in rows:
        keys = []
        if r.email is not None:
            keys.append(("e", norm(r.email)))
        if r.phone_number is not None:
            keys.append(("p", norm(r.first_name), norm(r.last_name), norm(r.phone_number)))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.customer_id
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    want = {c: (min(ms), len(ms)) for ms in members.values() for c in ms}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in B.shopper_identity_clusters(tables).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())
