"""How customers buy over time and across malls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.functions.text import name_key, parse_amount
from mallpulse.operators.relations import codes, dealt, distinct_lines_by_order, existing, spread_join, stocking_paths
from mallpulse.plans.loaders import amount_sql


def heavy_buying_weeks(t, days: int = 7, threshold: int = 15) -> DataFrame:
    """Every span of ``days`` days in which a customer ordered more than ``threshold`` units of one product type.

    A span ends on a day with such an order; types are told apart by name, ignoring case and trailing spaces.
    Lines are summed to one row for each customer, type and day before the spans are formed, so even the busiest
    customer is a short list of days.  Columns: customer_id, product_type, last_day, units.
    """
    orders = existing(t["order_header"].where("order_date is not null").select("order_id", "customer_id", "order_date"), t["shopper"], "customer_id")
    lines = distinct_lines_by_order(t["order_line"], t["order_line"]).join(orders, "order_id") \
        .groupBy("customer_id", "order_date", "product_id").agg(F.sum("quantity").alias("units"))
    types = codes(t, "product_type").select(F.col("code_id").alias("product_type_id"), name_key("code_name").alias("product_type"))
    typed = t["product"].select("product_id", "product_type_id").join(types, "product_type_id").select("product_id", "product_type")
    daily = spread_join(lines, typed, "product_id", "customer_id").groupBy("customer_id", "product_type", "order_date").agg(F.sum("units").alias("units"))
    span = Window.partitionBy("customer_id", "product_type").orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
    return daily.select("customer_id", "product_type", F.col("order_date").alias("last_day"), F.sum("units").over(span).cast("long").alias("units")) \
        .where(F.col("units") > threshold)


def mall_customer_overlap(t) -> DataFrame:
    """Customers of both malls, and of at least one, for every pair of malls: mall_a, mall_b, shared_customers, all_customers.

    A mall's customers are those who ordered a product that one of its stores stocks.  The malls of a product, and of a
    customer, are kept as one bit for each mall, so even the busiest customer takes no more space than any other.
    Customers of the same malls are counted together, and pairs are formed from these few groups.
    """
    malls = codes(t, "mall").agg(F.sort_array(F.collect_set("code_id")).alias("malls"))  # the mall codes are a fixed small table
    places = malls.select(F.posexplode("malls").alias("place", "mall_id"))
    words = [f"malls_from_{at}" for at in range(0, max(codes(t, "mall").count(), 1), 64)]  # columns of 64 malls each
    stocked = stocking_paths(t).join(places, "mall_id").groupBy("product_id") \
        .agg(*[F.expr(f"bit_or(if(place div 64 = {i}, shiftleft(1L, place % 64), 0L))").alias(word) for i, word in enumerate(words)])
    orders = t["order_header"].select("order_id", "customer_id")
    bought = dealt(t["order_line"].select("order_id", "product_id"), t["order_line"], "order_id").join(orders, "order_id").select("customer_id", "product_id")
    sets = spread_join(bought, stocked, "product_id", "customer_id", table=t["order_line"]) \
        .groupBy("customer_id").agg(*[F.bit_or(word).alias(word) for word in words]).groupBy(*words).agg(F.count("*").alias("n"))
    # The groups take few bytes but form many pairs, so they are dealt to all cores.
    has_mall = f"getbit(array({', '.join(words)})[place div 64], CAST(place % 64 AS INT)) = 1"
    sets = sets.repartition(sets.sparkSession.sparkContext.defaultParallelism).crossJoin(malls).select(F.expr(f"filter(malls, (mall, place) -> {has_mall})").alias("malls"), "n")
    customers = sets.select(F.explode("malls").alias("mall_id"), "n").groupBy("mall_id").agg(F.sum("n").alias("n"))

    def pairs(df: DataFrame, *more: str) -> DataFrame:
        """Every pair of a sorted array ``malls``."""
        first = df.select(F.posexplode("malls").alias("at", "mall_a"), "malls", *more)
        return first.select("mall_a", F.explode(F.expr("slice(malls, at + 2, size(malls))")).alias("mall_b"), *more)
    shared = pairs(sets, "n").groupBy("mall_a", "mall_b").agg(F.sum("n").alias("shared"))
    everyone = pairs(malls)
    count = F.coalesce("shared", F.lit(0))
    return everyone.join(shared, ["mall_a", "mall_b"], "left") \
        .join(customers.select(F.col("mall_id").alias("mall_a"), F.col("n").alias("n_a")), "mall_a", "left") \
        .join(customers.select(F.col("mall_id").alias("mall_b"), F.col("n").alias("n_b")), "mall_b", "left") \
        .select("mall_a", "mall_b", count.alias("shared_customers"),
                (F.coalesce("n_a", F.lit(0)) + F.coalesce("n_b", F.lit(0)) - count).alias("all_customers"))


def split_revenue_by_mall(t) -> DataFrame:
    """Monthly revenue of each mall, with a sale shared evenly by all outlets of its product: mall_id, month, revenue.

    An outlet is a store in a mall that stocks the product; mall_id is NULL for products without one, so the malls of a
    month add up to its whole revenue.  Sales are summed for each product and month first, and only these sums are split.
    """
    orders = t["order_header"].where("order_date is not null").select("order_id", F.trunc("order_date", "month").alias("month"))
    units = distinct_lines_by_order(t["order_line"], t["order_line"]).where("quantity is not null").join(orders, "order_id") \
        .groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    prices = t["product"].select("product_id", parse_amount("cost").alias("price")).where("price is not null")
    outlets = existing(stocking_paths(t), codes(t, "mall").select(F.col("code_id").alias("mall_id")), "mall_id").distinct() \
        .groupBy("product_id", "mall_id").agg(F.count("*").alias("outlets"))
    total = outlets.groupBy("product_id").agg(F.sum("outlets").alias("all_outlets"), F.collect_list(F.struct("mall_id", "outlets")).alias("malls"))
    sales = units.join(prices, "product_id").join(total, "product_id", "left") \
        .select("month", (F.col("units") * F.col("price")).cast("double").alias("revenue"), "all_outlets", F.explode_outer("malls").alias("mall"))
    share = F.coalesce(F.col("mall.outlets") / F.col("all_outlets"), F.lit(1.0))
    return sales.groupBy(F.col("mall.mall_id").alias("mall_id"), "month").agg(F.sum(F.col("revenue") * share).alias("revenue"))


# Reference SQL (DuckDB dialect) with the default parameters.
_LINES = "(SELECT DISTINCT * FROM order_line)"
_OUTLETS = """(SELECT DISTINCT sp.product_id, ms.store_id, ms.mall_id FROM store_product sp JOIN shop s ON s.store_id = sp.store_id
  JOIN mall_store ms ON ms.store_id = s.store_id JOIN ref_code m ON m.code_id = ms.mall_id AND m.code_set = 'mall')"""

HEAVY_BUYING_WEEKS_SQL = f"""
WITH d AS (
  SELECT o.customer_id, lower(rtrim(c.code_name)) AS product_type, o.order_date, sum(l.quantity) AS units
  FROM {_LINES} l JOIN order_header o ON o.order_id = l.order_id JOIN shopper s ON s.customer_id = o.customer_id
  JOIN product p ON p.product_id = l.product_id JOIN ref_code c ON c.code_id = p.product_type_id AND c.code_set = 'product_type'
  WHERE o.order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.customer_id, a.product_type, a.order_date AS last_day, CAST(sum(b.units) AS BIGINT) AS units
FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.product_type = b.product_type AND b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY 1, 2, 3 HAVING sum(b.units) > 15
"""

MALL_CUSTOMER_OVERLAP_SQL = f"""
WITH c AS (
  SELECT DISTINCT x.mall_id, o.customer_id FROM order_line l JOIN order_header o ON o.order_id = l.order_id JOIN {_OUTLETS} x ON x.product_id = l.product_id),
m AS (SELECT code_id AS id FROM ref_code WHERE code_set = 'mall')
SELECT a.id AS mall_a, b.id AS mall_b,
  (SELECT count(*) FROM (SELECT customer_id FROM c WHERE mall_id = a.id INTERSECT SELECT customer_id FROM c WHERE mall_id = b.id)) AS shared_customers,
  (SELECT count(DISTINCT customer_id) FROM c WHERE mall_id IN (a.id, b.id)) AS all_customers
FROM m a JOIN m b ON a.id < b.id
"""

SPLIT_REVENUE_BY_MALL_SQL = f"""
WITH x AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM {_OUTLETS})
SELECT x.mall_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       sum(CAST(l.quantity * {amount_sql('p.cost')} AS DOUBLE) / coalesce(x.n, 1)) AS revenue
FROM {_LINES} l JOIN order_header o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id LEFT JOIN x ON x.product_id = l.product_id
WHERE o.order_date IS NOT NULL AND l.quantity IS NOT NULL AND {amount_sql('p.cost')} IS NOT NULL GROUP BY 1, 2
"""
