from mallpulse.plans import lines, sales
from tests.oracle import assert_same


def test_stored_lines_meet_their_orders_without_a_shuffle(spark, tables, duck, scratch_dir):
    stored = lines.store_lines_by_order(tables, scratch_dir)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        for df in lines.order_totals(stored), lines.purchases_by_customer(stored):
            df.collect()
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin [order_id" in plan and "hashpartitioning(order_id" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert_same(lines.order_totals(stored), duck, lines.ORDER_TOTALS_SQL)
    got = {r.customer_id: (r.n_lines, r.units, r.spend) for r in lines.purchases_by_customer(stored).collect()}
    want = {r.customer_id: (r.n_lines, r.units, r.spend) for r in sales.customer_purchase_summary(tables).where("n_lines > 0").collect()}
    assert {k: got[k] for k in want} == want
