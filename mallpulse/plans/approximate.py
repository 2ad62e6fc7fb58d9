"""Bounded-memory approximate answers: distinct customers, quantiles and heavy hitters.

Each uses a mergeable sketch that Spark builds per task and combines, so no
group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.relations import codes, distinct_lines, distinct_lines_by_order
from mallpulse.plans.sales import mall_products

# HLL sketch size: 2^16 registers keep the relative error near 0.4%, and
# the sketch stays exact (list and set modes) for small distinct counts.
HLL_LG_K = 16


def approx_customers_by_mall(t) -> DataFrame:
    """Approximate distinct customers per mall who bought a product one of its shops stocks.

    Each line's customer goes into an HLL sketch per (mall, product) partial
    aggregate; sketches merge per mall.  Columns: mall_id, approx_customers.
    """
    orders = t["order_header"].select("order_id", "customer_id")
    buyers = t["order_line"].select("order_id", "product_id").join(orders, "order_id") \
        .groupBy("product_id").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sk"))
    malls = codes(t, "mall").select(F.col("code_id").alias("mall_id"))
    per_mall = mall_products(t).join(malls, "mall_id", "left_semi").join(buyers, "product_id") \
        .groupBy("mall_id").agg(F.hll_union_agg("sk", True).alias("sk"))
    return per_mall.select("mall_id", F.hll_sketch_estimate("sk").cast("double").alias("approx_customers")) \
        .where(F.col("approx_customers") > 0)


def order_units(t) -> DataFrame:
    """Units per order over distinct lines, for orders with a non-NULL quantity."""
    return distinct_lines_by_order(t["order_line"], t["order_line"]).groupBy("order_id").agg(F.sum("quantity").alias("units")) \
        .where(F.col("units").isNotNull())


def approx_order_size_quantiles(t, quantiles=(0.5, 0.9, 0.99), accuracy=10000) -> DataFrame:
    """Approximate quantiles of units per order (rank error about 1/accuracy)."""
    qs = F.percentile_approx("units", list(quantiles), accuracy)
    return order_units(t).agg(qs.alias("u")).select(
        F.posexplode("u").alias("i", "units")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("units").cast("long"))


def approx_top_products(t, share=0.01) -> DataFrame:
    """Products on at least ``share`` of all distinct order lines.

    Once copies of lines are collapsed, each task keeps one counter per product, which is less than a sketch
    with candidates and a second pass would cost, so the counts are exact.  Columns: product_id, approx_lines.
    """
    counts = distinct_lines(t).groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("n"))
    return counts.join(F.broadcast(total), F.lit(True)) \
        .where(F.col("product_id").isNotNull() & (F.col("c") >= F.lit(share) * F.col("n"))) \
        .select("product_id", F.col("c").cast("double").alias("approx_lines"))
