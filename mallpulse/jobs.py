"""Ready-to-run jobs: each reads the retail tables from a folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table.  Jobs that write (loads, ingest, merges) write
under a fresh folder inside ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.plans import (approximate, baskets, buying, corrections, daily_sales, integrity, lines, loaders, metrics,
                             models, order_requests, people, publish, reports, rules, sales)
from mallpulse.plans import sql as sqlplans
from mallpulse.sources.schemas import ACTIVITY_TABLES, TABLES
from mallpulse.sources.tables import load_tables, materialize, work_dir
from mallpulse.streaming import jobs as streams


def _t(spark, data_dir):
    return load_tables(spark, data_dir)


def _names(t):
    return reports.busiest_names(t)


# ---- reports ----------------------------------------------------------------------------------

def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir); p = _names(t)
    return reports.repeat_customers(t, p["store"], p["mall"], p["manufacturer"])


def repeat_customers_intended(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.repeat_customers_intended(t, p["store"], p["mall"], p["manufacturer"])


def store_category_customers(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.store_category_customers(t, p["mall"], p["store"], "Clothing")


def store_category_customers_intended(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.store_category_customers_intended(t, p["mall"], p["store"], "Clothing")


def weekday_category_customers(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.weekday_category_customers(t, p["mall"], "Shoes", "Saturday")


def weekday_category_customers_intended(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.weekday_category_customers_intended(t, p["mall"], "Shoes", "Saturday")


def recent_heavy_buyers(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.recent_heavy_buyers(t, p["mall"], "Clothing")


def recent_heavy_buyers_intended(spark, data_dir):
    t = _t(spark, data_dir); p = _names(t)
    return reports.recent_heavy_buyers_intended(t, p["mall"], "Clothing")


def report_sql_views(spark, data_dir):
    return sqlplans.report_sql_views(spark, _t(spark, data_dir))


def sql_metric_functions(spark, data_dir):
    return sqlplans.sql_metric_functions(spark, _t(spark, data_dir))


# ---- metrics and rules ------------------------------------------------------------------------

def _simple(module, name):
    fn = getattr(module, name)

    def job(spark, data_dir):
        return fn(_t(spark, data_dir))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


customer_order_count = _simple(metrics, "customer_order_count")
customer_order_count_intended = _simple(metrics, "customer_order_count_intended")
mall_store_count = _simple(metrics, "mall_store_count")
manufacturer_product_count = _simple(metrics, "manufacturer_product_count")
product_rating_percent = _simple(metrics, "product_rating_percent")
product_rating_percent_intended = _simple(metrics, "product_rating_percent_intended")
underage_purchases = _simple(rules, "underage_purchases")
underage_purchases_intended = _simple(rules, "underage_purchases_intended")
low_rated_manufacturer = _simple(rules, "low_rated_manufacturer")
low_rated_manufacturer_intended = _simple(rules, "low_rated_manufacturer_intended")
rating_out_of_range = _simple(rules, "rating_out_of_range")
order_limit_exceeded = _simple(rules, "order_limit_exceeded")
order_limit_exceeded_intended = _simple(rules, "order_limit_exceeded_intended")
rule_flags = _simple(rules, "rule_flags")
rule_gate = _simple(rules, "rule_gate")
rule_gate_intended = _simple(rules, "rule_gate_intended")

# ---- integrity and profiles -------------------------------------------------------------------

not_null_violations = _simple(integrity, "not_null_violations")
length_violations = _simple(integrity, "length_violations")
primary_key_violations = _simple(integrity, "primary_key_violations")
foreign_key_violations = _simple(integrity, "foreign_key_violations")
table_row_counts = _simple(integrity, "table_row_counts")
column_fill_counts = _simple(integrity, "column_fill_counts")
ambiguous_names = _simple(integrity, "ambiguous_names")

# ---- sales analytics --------------------------------------------------------------------------

units_by_product = _simple(sales, "units_by_product")
orders_per_day = _simple(sales, "orders_per_day")
orders_in_date_range = _simple(sales, "orders_in_date_range")
late_orders = _simple(sales, "late_orders")
line_item_details = _simple(sales, "line_item_details")
daily_sales_by_product_type = _simple(sales, "daily_sales_by_product_type")
customer_purchase_summary = _simple(sales, "customer_purchase_summary")
customer_age_at_order = _simple(sales, "customer_age_at_order")
monthly_customer_cohorts = _simple(sales, "monthly_customer_cohorts")
inactive_customers = _simple(sales, "inactive_customers")
top_products_by_type = _simple(sales, "top_products_by_type")
product_store_paths = _simple(sales, "product_store_paths")
product_sales_by_mall = _simple(sales, "product_sales_by_mall")
review_rating_distribution = _simple(sales, "review_rating_distribution")
manufacturer_review_summary = _simple(sales, "manufacturer_review_summary")
unstocked_products = _simple(sales, "unstocked_products")
store_weekly_hours = _simple(sales, "store_weekly_hours")
schedule_anomalies = _simple(sales, "schedule_anomalies")
approx_customers_by_mall = _simple(approximate, "approx_customers_by_mall")
approx_order_size_quantiles = _simple(approximate, "approx_order_size_quantiles")
approx_top_products = _simple(approximate, "approx_top_products")
co_purchased_products = _simple(baskets, "co_purchased_products")
shopper_identity_clusters = _simple(baskets, "shopper_identity_clusters")
heavy_buying_weeks = _simple(buying, "heavy_buying_weeks")
mall_customer_overlap = _simple(buying, "mall_customer_overlap")
split_revenue_by_mall = _simple(buying, "split_revenue_by_mall")


def product_recommendations(spark, data_dir):
    """Ten products for every customer, learned from card purchases and orders."""
    bought = models.purchase_strength(load_tables(spark, data_dir, TABLES + ACTIVITY_TABLES))
    return models.recommend_products(materialize(bought, work_dir(spark, "bought")))


def review_rating_model(spark, data_dir):
    """Predicted rating of every review."""
    return models.review_rating_model(load_tables(spark, data_dir, TABLES + ACTIVITY_TABLES))


def find_products_by_name(spark, data_dir, name=None):
    """Products carrying ``name``; by default the name of the most repeated product name."""
    t = _t(spark, data_dir)
    if name is None:
        amb = integrity.ambiguous_names(t).where("entity = 'product'").orderBy("n_ids", "name_key",
                                                                               ascending=[False, True]).first()
        name = amb["name_key"] + "  " if amb else ""
    return sales.find_products_by_name(t, name)


# ---- typed text ------------------------------------------------------------------------------

def parse_cost(spark, data_dir):
    """Every product's cost text as decimal(10,5) with its parse status."""
    from pyspark.sql import functions as F
    from mallpulse.functions.text import cost_status, parse_cost as cost
    return _t(spark, data_dir)["product"].select("product_id", cost("cost").alias("cost"),
                                                 cost_status("cost").alias("parse_status"))


def parse_quantity(spark, data_dir):
    """Every request's quantity text as an integer with its parse status."""
    from mallpulse.functions.text import parse_quantity as qty, quantity_status
    return _t(spark, data_dir)["line_request"].select("request_id", qty("quantity").alias("quantity"),
                                                      quantity_status("quantity").alias("parse_status"))


# ---- request checks and loads -----------------------------------------------------------------

def accept_or_reject(spark, data_dir):
    return loaders.accept_or_reject(_t(spark, data_dir)["line_request"])


def resolve_product_names(spark, data_dir):
    t = _t(spark, data_dir)
    return loaders.resolve_product_names(t["line_request"], t["product"])


def resolve_customer_orders(spark, data_dir):
    t = _t(spark, data_dir)
    return loaders.resolve_customer_orders(t["line_request"], t["shopper"], t["order_header"])


def assign_keys(spark, data_dir):
    t = _t(spark, data_dir)
    return loaders.assign_request_keys(t["line_request"], t["order_line"], "line_item_id")


def run_load(spark, result: DataFrame, purpose: str, targets: dict) -> DataFrame:
    """Write a load result once, then add its accepted rows to the target tables and write its rejects, all or nothing.

    ``targets`` maps a table name to its columns.
    """
    base = work_dir(spark, purpose)
    done = materialize(result, f"{base}/result")
    loaders.write_load(done, f"{base}/tables", purpose, targets)
    return done


def load_line_items(spark, data_dir):
    t = _t(spark, data_dir)
    return run_load(spark, loaders.load_line_items(t), "load_line_items",
                    {"order_line": loaders.LINE_ITEM_COLUMNS})


def orders_from_requests(spark, data_dir):
    """New orders, one for each shopper and day, from the line requests that name no order."""
    t = _t(spark, data_dir)
    return order_requests.orders_from_requests(t, t["line_request"], work_dir(spark, "new-orders"))


def load_daily_requests(spark, data_dir):
    """Load all line requests day by day under the business rules for orders."""
    t = _t(spark, data_dir)
    return order_requests.load_daily_requests(t, t["line_request"], work_dir(spark, "daily-requests"))


def suggest_product_names(spark, data_dir):
    """The closest product name for every line request whose product name is unknown."""
    t = _t(spark, data_dir)
    return corrections.suggest_product_names(t["line_request"], t["product"])


def register_shoppers(spark, data_dir):
    """All shoppers, with the people added whom line requests name but no record matches."""
    t = _t(spark, data_dir)
    return people.register_shoppers(t, t["line_request"], work_dir(spark, "register"))


def merge_shopper_records(spark, data_dir):
    """One shopper record for each person, who takes over the orders of all records."""
    return people.merge_shopper_records(_t(spark, data_dir), work_dir(spark, "merge-shoppers"))


def load_orders(spark, data_dir, requests: DataFrame):
    """Append an order for each accepted request (columns: see `loaders.load_orders`)."""
    done = run_load(spark, loaders.load_orders(_t(spark, data_dir), requests), "load_orders",
                    {"order_header": loaders.ORDER_COLUMNS})
    return done.drop("entered_at")


def load_products(spark, data_dir, requests: DataFrame):
    """Append a product type and its product for each accepted request."""
    done = run_load(spark, loaders.load_products(_t(spark, data_dir), requests), "load_products", {
        "ref_code": (F.col("product_type_id").alias("code_id"), F.lit("product_type").alias("code_set"),
                     F.col("product_type_name").alias("code_name"), F.col("product_type_descr").alias("code_descr")),
        "product": ("product_id", "product_name", "product_type_id", "product_descr", "cost")})
    return done.select("request_id", "status", "reason", "product_type_id", "product_id", "cost")


def load_reviews(spark, data_dir, requests: DataFrame):
    """Append a review for each accepted request."""
    done = run_load(spark, loaders.load_reviews(_t(spark, data_dir), requests), "load_reviews",
                    {"product_review": loaders.REVIEW_COLUMNS})
    return done.select("request_id", "status", "reason", "review_id", "product_id", "rating_id")


def load_stores(spark, data_dir, requests: DataFrame):
    """Append a store for each accepted request."""
    done = run_load(spark, loaders.load_stores(_t(spark, data_dir), requests), "load_stores",
                    {"shop": ("store_id", "store_name", "location_id", "phone_number", "store_type_id")})
    return done.select("request_id", "status", "reason", "store_id", "location_id", "store_type_id")


def load_malls(spark, data_dir, requests: DataFrame):
    """Append a mall location and its mall for each accepted request."""
    done = run_load(spark, loaders.load_malls(_t(spark, data_dir), requests), "load_malls", {
        "mall_location": ("mall_location_id", "mall_location_descr", "address"),
        "ref_code": (F.col("mall_id").alias("code_id"), F.lit("mall").alias("code_set"), F.col("mall_name").alias("code_name"),
                     F.col("mall_descr").alias("code_descr"), "address")})
    return done.select("request_id", "status", "reason", "mall_location_id", "mall_id")


def load_schedules(spark, data_dir, requests: DataFrame):
    """Append opening hours for each accepted request."""
    return run_load(spark, loaders.load_schedules(_t(spark, data_dir), requests), "load_schedules",
                    {"store_schedule": ("schedule_id", "store_id", "day_id", "open_time", "close_time")})


def load_manufacturer_products(spark, data_dir, requests: DataFrame):
    """Append a link from a manufacturer to a product for each accepted request."""
    return run_load(spark, loaders.load_manufacturer_products(_t(spark, data_dir), requests), "load_manufacturer_products",
                    {"maker_product": ("manufacturer_product_id", "manufacturer_id", "product_id")})


# ---- clean tables, ingest and merges ----------------------------------------------------------

def dedupe_order_lines(spark, data_dir):
    t = _t(spark, data_dir)
    return lines.write_deduplicated_lines(t["order_line"], f"{work_dir(spark, 'dedupe')}/order_line")


def store_lines_by_order(spark, data_dir):
    """Lines and units of every order, from orders and lines stored by order."""
    return lines.order_totals(lines.store_lines_by_order(_t(spark, data_dir), work_dir(spark, "by-order")))


def merge_order_lines(spark, data_dir):
    t = _t(spark, data_dir)
    base = work_dir(spark, "merge")
    lines.initial_line_table(t, f"{base}/order_line")
    return lines.merge_lines(t["order_line"], f"{base}/order_line")


def refresh_daily_sales(spark, data_dir):
    """Daily sales stored at a cut, then brought up to date with the orders entered since."""
    t = _t(spark, data_dir)
    base = work_dir(spark, "daily-sales")
    daily_sales.store_daily_sales(t, base)
    return daily_sales.refresh_daily_sales(t, base)


def ingest_retail_tables(spark, data_dir):
    """Check every table, write clean and quarantined rows, return one status row per key."""
    t = _t(spark, data_dir)
    base = work_dir(spark, "ingest")
    parts = []
    for name in t:
        # One write per table: clean and quarantined rows land in status=clean / status=quarantined.
        checked = integrity.row_reasons(t, name).withColumn(
            "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
        checked.write.partitionBy("status").parquet(f"{base}/{name}")
        reasons = spark.read.schema(checked.schema).parquet(f"{base}/{name}")
        parts.append(integrity.ingest_status(t, name, reasons))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_consistent_tables(spark, data_dir):
    """Rows left out of a copy of the tables in which every foreign key holds."""
    return publish.publish_consistent_tables(load_tables(spark, data_dir, TABLES + ACTIVITY_TABLES), work_dir(spark, "consistent"))


# ---- streams ----------------------------------------------------------------------------------

def stream_customer_order_counts(spark, data_dir):
    base = work_dir(spark, "stream-counts")
    streams.run_customer_order_counts(spark, streams.glob_of(f"{data_dir.rstrip('/')}/order_header.parquet"),
                                      f"{base}/out", f"{base}/checkpoint")
    return streams.read_customer_order_counts(spark, f"{base}/out")


def stream_order_limit_alerts(spark, data_dir):
    t = _t(spark, data_dir)
    base = work_dir(spark, "stream-alerts")
    streams.run_order_limit_alerts(spark, streams.glob_of(f"{data_dir.rstrip('/')}/order_line.parquet"),
                                   t["order_header"], t["product"], f"{base}/out", f"{base}/checkpoint")
    return streams.read_order_limit_alerts(spark, f"{base}/out")


def stream_daily_units(spark, data_dir):
    t = _t(spark, data_dir)
    base = work_dir(spark, "stream-daily")
    streams.run_daily_units(spark, streams.glob_of(f"{data_dir.rstrip('/')}/order_header.parquet"),
                            t["order_line"], f"{base}/out", f"{base}/checkpoint", stats_dir=f"{base}/line_stats")
    return streams.read_daily_units(spark, f"{base}/out")


def stream_daily_units_closed(spark, data_dir):
    """Daily totals of the order stream, each day once when its allowed lateness has passed."""
    base = work_dir(spark, "stream-closed-days")
    streams.run_closed_days(spark, streams.glob_of(f"{data_dir.rstrip('/')}/order_header.parquet"), _t(spark, data_dir)["order_line"],
                            f"{base}/out", f"{base}/checkpoint")
    return streams.read_closed_days(spark, f"{base}/out")


def stream_load_line_items(spark, data_dir):
    t = _t(spark, data_dir)
    base = work_dir(spark, "stream-loads")
    streams.run_line_item_loader(spark, streams.glob_of(f"{data_dir.rstrip('/')}/line_request.parquet"),
                                 t, f"{base}/out", f"{base}/checkpoint")
    return streams.read_line_item_loads(spark, f"{base}/out")
