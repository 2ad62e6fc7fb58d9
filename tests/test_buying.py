import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mallpulse.plans import buying, metrics, stored_metrics
from tests.builders import TS, make_tables
from tests.oracle import assert_same


def test_heavy_weeks_and_shared_customers(tables, duck):
    assert_same(buying.heavy_buying_weeks(tables), duck, buying.HEAVY_BUYING_WEEKS_SQL)
    assert_same(buying.mall_customer_overlap(tables), duck, buying.MALL_CUSTOMER_OVERLAP_SQL)


def test_customers_of_many_malls_are_counted_for_every_pair(spark):
    malls = range(1000, 1130)
    bought = {customer: {m for m in malls if m % 13 == customer or m in (1000 + customer, 1063, 1064)} for customer in range(1, 5)}
    bought[5] = set(malls)
    lines = [(customer, m) for customer, ms in bought.items() for m in sorted(ms)]
    t = make_tables(  # made up: each mall has one store, which alone stocks one product
        spark, ref_code=[(m, "mall", "Mall", None, None, None) for m in malls], shop=[(m, "Shop", 1, None, None, 1) for m in malls],
        mall_store=[(m, m, m) for m in malls], store_product=[(m, m, m) for m in malls],
        order_header=[(customer, 1, customer, None, TS) for customer in bought],
        order_line=[(i, customer, m, 1) for i, (customer, m) in enumerate(lines)])
    got = {(r.mall_a, r.mall_b): (r.shared_customers, r.all_customers) for r in buying.mall_customer_overlap(t).collect()}
    of = {m: {customer for customer, ms in bought.items() if m in ms} for m in malls}
    assert got == {(a, b): (len(of[a] & of[b]), len(of[a] | of[b])) for a, b in combinations(malls, 2)}


def test_no_list_grows_with_what_a_customer_bought(tables):
    plan = buying.mall_customer_overlap(tables)._jdf.queryExecution().executedPlan().toString()
    by_customer = re.findall(r"keys=\[customer_id#\d+L?\], functions=\[(.*)", plan)
    assert by_customer and not any("collect_" in functions for functions in by_customer)


def test_malls_share_all_revenue(tables, duck):
    got = {(r.mall_id, r.month): r.revenue for r in buying.split_revenue_by_mall(tables).collect()}
    want = {r[:2]: r[2] for r in duck.sql(buying.SPLIT_REVENUE_BY_MALL_SQL).fetchall()}
    assert got == pytest.approx(want, rel=1e-9)
    assert {mall for mall, _ in got} > {None}


def recounted(t):
    """All metrics counted afresh: {(metric, id): value}."""
    parts = {"total_orders": metrics.customer_order_count_intended(t), "num_stores": metrics.mall_store_count(t).drop("mall_name"),
             "product_rating": metrics.product_rating_percent_intended(t), "total_products": metrics.manufacturer_product_count(t).drop("manufacturer_name")}
    return {(name, r[0]): r[1] for name, df in parts.items() for r in df.collect()}


def test_metrics_after_several_changes_equal_a_recount(tables, scratch_dir):
    def part(keep, move=None):
        """Each table's rows whose key has one of these remainders; those with the remainder `move` name the next parent."""
        out = {}
        for name, parent in ("order_header", "customer_id"), ("mall_store", "mall_id"), ("product_review", "product_id"), ("maker_product", "manufacturer_id"):
            kind = F.col(tables[name].columns[0]) % 5
            out[name] = tables[name].where(kind.isin(keep)).withColumn(parent, F.when(kind == move, F.col(parent) + 1).otherwise(F.col(parent)))
        return out
    stored_metrics.store_metrics(dict(tables, **part([0, 1, 2])), scratch_dir)
    steps = [("more", part([3]), {}, part([0, 1, 2, 3])), ("less", {}, part([0]), part([1, 2, 3])),
             ("moved", part([1], 1), part([1]), part([1, 2, 3], 1)), ("one table", {"mall_store": part([4])["mall_store"]}, {}, None)]
    for batch, added, removed, after in steps:
        assert stored_metrics.change_metrics(tables, scratch_dir, batch, added, removed)
        assert not stored_metrics.change_metrics(tables, scratch_dir, batch, added, removed)
        after = after or dict(part([1, 2, 3], 1), mall_store=part([1, 2, 3, 4], 1)["mall_store"])
        got = {(r.metric, r.id): r.value for r in stored_metrics.stored_metrics(tables, scratch_dir).collect()}
        assert got == recounted(dict(tables, **after))
