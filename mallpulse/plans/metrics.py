"""Derived metrics attached to their host tables.

Each metric is an aggregate over the child table, left-joined back to the
host, so it is computed for all hosts in one pass instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.relations import codes, existing, rated_reviews, spread_join


def customer_order_count(t) -> DataFrame:
    """As written: every order row with its customer's order count (total_orders).

    Counts are aggregated per customer (partial aggregation absorbs the
    busiest customer) and joined back with that customer's orders dealt over
    several tasks; a window would hold them all in one.
    """
    orders = t["order_header"].select("order_id", "customer_id")
    n = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return spread_join(orders, n, "customer_id", "order_id").select("order_id", "customer_id", "total_orders")


def customer_order_count_intended(t) -> DataFrame:
    """Orders of every shopper, 0 for shoppers who never ordered."""
    n = t["order_header"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return t["shopper"].select("customer_id").join(n, "customer_id", "left") \
        .select("customer_id", F.coalesce("total_orders", F.lit(0)).alias("total_orders"))


def mall_store_count(t) -> DataFrame:
    """Store links of every mall code, duplicate links included (num_stores)."""
    links = existing(t["mall_store"].select("mall_id", "store_id"), t["shop"], "store_id")
    n = links.groupBy("mall_id").agg(F.count(F.lit(1)).alias("num_stores"))
    malls = codes(t, "mall").select(F.col("code_id").alias("mall_id"), F.col("code_name").alias("mall_name"))
    return malls.join(n, "mall_id", "left") \
        .select("mall_id", "mall_name", F.coalesce("num_stores", F.lit(0)).alias("num_stores"))


def manufacturer_product_count(t) -> DataFrame:
    """Product links of every manufacturer code, duplicate links included (total_products)."""
    links = existing(t["maker_product"].select("manufacturer_id", "product_id"), t["product"], "product_id")
    n = links.groupBy("manufacturer_id").agg(F.count(F.lit(1)).alias("total_products"))
    makers = codes(t, "manufacturer").select(F.col("code_id").alias("manufacturer_id"),
                                             F.col("code_name").alias("manufacturer_name"))
    return makers.join(n, "manufacturer_id", "left") \
        .select("manufacturer_id", "manufacturer_name",
                F.coalesce("total_products", F.lit(0)).alias("total_products"))


def _rating_totals(t) -> DataFrame:
    return rated_reviews(t).groupBy("product_id").agg(
        F.sum("rating").cast("long").alias("total"), F.count(F.lit(1)).alias("n"))


def product_rating_percent(t) -> DataFrame:
    """As written: (total div (n * 5)) * 100, integer division first; NULL when unreviewed."""
    pct = (F.expr("total div (n * 5)") * 100).cast("int")
    return t["product"].select("product_id").join(_rating_totals(t), "product_id", "left") \
        .select("product_id", pct.alias("product_rating"))


def product_rating_percent_intended(t) -> DataFrame:
    """(total * 100) div (n * 5): the mean rating as a whole percentage of five stars."""
    pct = F.expr("(total * 100) div (n * 5)").cast("int")
    return t["product"].select("product_id").join(_rating_totals(t), "product_id", "left") \
        .select("product_id", pct.alias("product_rating"))


# Reference SQL (DuckDB dialect).
CUSTOMER_ORDER_COUNT_SQL = """
SELECT order_id, customer_id, count(*) OVER (PARTITION BY customer_id) AS total_orders FROM order_header
"""

CUSTOMER_ORDER_COUNT_INTENDED_SQL = """
SELECT s.customer_id, (SELECT count(*) FROM order_header o WHERE o.customer_id = s.customer_id) AS total_orders
FROM shopper s
"""

MALL_STORE_COUNT_SQL = """
SELECT r.code_id AS mall_id, r.code_name AS mall_name,
       (SELECT count(*) FROM mall_store ms JOIN shop s ON s.store_id = ms.store_id
         WHERE ms.mall_id = r.code_id) AS num_stores
FROM ref_code r WHERE r.code_set = 'mall'
"""

MANUFACTURER_PRODUCT_COUNT_SQL = """
SELECT r.code_id AS manufacturer_id, r.code_name AS manufacturer_name,
       (SELECT count(*) FROM maker_product mp JOIN product p ON p.product_id = mp.product_id
         WHERE mp.manufacturer_id = r.code_id) AS total_products
FROM ref_code r WHERE r.code_set = 'manufacturer'
"""

_RATING_TOTALS_SQL = """
WITH t AS (
  SELECT rv.product_id, sum(rt.code_value) AS total, count(*) AS n
  FROM (SELECT DISTINCT * FROM product_review) rv
  JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating'
  GROUP BY rv.product_id
)
"""

PRODUCT_RATING_PERCENT_SQL = _RATING_TOTALS_SQL + """
SELECT p.product_id, CAST(trunc(t.total / (t.n * 5)) * 100 AS INTEGER) AS product_rating
FROM product p LEFT JOIN t ON t.product_id = p.product_id
"""

PRODUCT_RATING_PERCENT_INTENDED_SQL = _RATING_TOTALS_SQL + """
SELECT p.product_id, CAST(trunc(t.total * 100 / (t.n * 5)) AS INTEGER) AS product_rating
FROM product p LEFT JOIN t ON t.product_id = p.product_id
"""
