"""Ingest, clean-table writes, merges, SQL access and plan shape."""

import datetime as dt

from pyspark.sql import functions as F
from mallpulse.plans import lines as LN
from mallpulse.plans import metrics as M
from mallpulse.plans import reports as R
from mallpulse.plans import sales as S
from mallpulse.plans import sql as Q


def test_merge_is_idempotent(spark, tables, scratch_dir):
    target = f"{scratch_dir}/lines"
    LN.initial_line_table(tables, target, cut=dt.datetime(2026, 6, 1))
    first = LN.merge_lines(tables["order_line"], target)
    n = first.count()
    again = LN.merge_lines(tables["order_line"], target)
    assert again.count() == n == tables["order_line"].select("line_item_id").distinct().count()
    assert again.groupBy("line_item_id").count().where("count > 1").count() == 0


def test_sql_functions_equal_dataframe_metrics(spark, tables):
    got = Q.sql_metric_functions(spark, tables)
    orders = {r.customer_id: r.total_orders for r in M.customer_order_count_intended(tables).collect()}
    ratings = {r.product_id: r.product_rating for r in M.product_rating_percent(tables).collect()}
    stores = {r.mall_id: r.num_stores for r in M.mall_store_count(tables).collect()}
    made = {r.manufacturer_id: r.total_products for r in M.manufacturer_product_count(tables).collect()}
    want = {"total_orders": orders, "rating_percent": ratings, "num_stores": stores, "total_products": made}
    for r in got.collect():
        assert want[r.function_name][r.id] == r.value
    assert got.count() == sum(len(v) for v in want.values())


def test_report_views_read_back(spark, tables):
    p = R.busiest_names(tables)
    counts = {r.view_name: r.n_rows for r in Q.report_sql_views(spark, tables, p).collect()}
    assert counts["repeat_customers"] == R.repeat_customers(tables, p["store"], p["mall"], p["manufacturer"]).count()
    assert spark.sql("SELECT * FROM weekday_category_customers").count() == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_without_cartesian_products(tables):
    p = R.busiest_names(tables)
    for df in (R.repeat_customers(tables, p["store"], p["mall"], p["manufacturer"]),
               R.weekday_category_customers(tables, p["mall"], "Shoes", "Saturday"),
               S.customer_purchase_summary(tables), S.product_sales_by_mall(tables)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_filter_and_columns_reach_the_scan(tables):
    plan = _plan(S.orders_in_date_range(tables))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date>" in plan


def test_dedupe_keeps_every_distinct_line(tables, scratch_dir):
    out = LN.write_deduplicated_lines(tables["order_line"], f"{scratch_dir}/clean")
    assert out.count() == tables["order_line"].select("line_item_id").distinct().count()
    assert out.where(F.col("quantity").isNull()).count() == \
        tables["order_line"].distinct().where(F.col("quantity").isNull()).count()


def test_a_frequent_key_is_joined_in_several_tasks(spark):
    from mallpulse.operators.relations import spread_join
    rows = spark.range(4000).select(F.col("id"), (F.col("id") % 10 == 0).cast("long").alias("key"))
    per_key = rows.groupBy("key").agg(F.count("*").alias("n"))
    joined = spread_join(rows, per_key.hint("shuffle_hash"), "key", "id")
    assert joined.groupBy("key").agg(F.count("*"), F.max("n")).orderBy("key").collect() == [(0, 3600, 3600), (1, 400, 400)]
    salts = rows.select("key", F.pmod(F.xxhash64("id"), F.lit(16)).alias("salt")).distinct()
    assert salts.count() == 32
    assert spread_join(rows, per_key.where("key = 1"), "key", "id", "left_semi").count() == 400
