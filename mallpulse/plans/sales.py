"""Sales, customer and catalogue analytics over the whole order history.

Aggregations run partial-then-final (map-side combine), so the hot product
and the busiest customer add at most one partial row per task to a shuffle.
Replayed order lines are collapsed by line_item_id before anything is summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.functions.clock import TICKS_PER_DAY, TICKS_PER_HOUR, age_in_years, as_timestamp, valid_ticks
from mallpulse.functions.text import parse_amount
from mallpulse.operators.relations import codes, distinct_lines, distinct_lines_by_order, distinct_reviews, existing, stocking_paths


def units_by_product(t) -> DataFrame:
    """Lines and units per product_id in order_line: product_id, n_lines, units."""
    return distinct_lines(t).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("long").alias("units"))


def orders_per_day(t) -> DataFrame:
    """Orders and distinct ordering customers per order date."""
    return t["order_header"].where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), F.countDistinct("customer_id").alias("n_customers"))


def orders_in_date_range(t, start=dt.date(2026, 6, 1), end=dt.date(2026, 6, 30)) -> DataFrame:
    """Orders with start <= order_date <= end (filter pushed to the scan)."""
    return t["order_header"].where(F.col("order_date").between(F.lit(start), F.lit(end))) \
        .select("order_id", "customer_id", "order_date")


def late_orders(t, min_delay=1) -> DataFrame:
    """Orders entered at least ``min_delay`` days after their order date."""
    entered = F.to_date("entered_at")
    return t["order_header"].where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", entered.alias("entered_date"),
        F.datediff(entered, F.col("order_date")).alias("delay_days")).where(F.col("delay_days") >= min_delay)


def line_item_details(t) -> DataFrame:
    """Distinct lines with their order, shopper and product, following the foreign keys."""
    types = codes(t, "product_type").select(F.col("code_id").alias("product_type_id"),
                                            F.col("code_name").alias("product_type_name"))
    prods = t["product"].select("product_id", "product_name", "product_type_id").join(types, "product_type_id", "left")
    orders = t["order_header"].select("order_id", "order_date", "customer_id")
    shoppers = t["shopper"].select("customer_id", "first_name", "last_name")
    # Orders get their shoppers first: there are fewer of them than lines, which then move once by order and once by product.
    return distinct_lines_by_order(t["order_line"], t["order_line"]).join(orders.join(shoppers, "customer_id"), "order_id").join(prods, "product_id") \
        .select("line_item_id", "order_id", "order_date", "customer_id", "first_name", "last_name", "product_id",
                "product_name", "product_type_name", "quantity")


def _priced_lines(t) -> DataFrame:
    prices = t["product"].select("product_id", "product_type_id", parse_amount("cost").alias("price"))
    return distinct_lines(t).join(prices, "product_id")


def daily_sales_by_product_type(t) -> DataFrame:
    """Lines, units and revenue per order date and product type id."""
    orders = t["order_header"].where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = _priced_lines(t).join(orders, "order_id")
    return lines.groupBy("order_date", "product_type_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,5)").alias("revenue"))


def customer_purchase_summary(t) -> DataFrame:
    """Per shopper with an order: orders, lines, units, spend, first and last order date.

    Lines are summed per order first, so the join to orders carries one row per order.
    """
    prices = t["product"].select("product_id", parse_amount("cost").alias("price"))
    per_order = distinct_lines(t).join(prices, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("spend"))
    orders = existing(t["order_header"].select("order_id", "customer_id", "order_date"), t["shopper"], "customer_id")
    return orders.join(per_order, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.sum("units").cast("long").alias("units"), F.sum("spend").cast("decimal(38,5)").alias("spend"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def customer_age_at_order(t) -> DataFrame:
    """Each order of an existing shopper with the shopper's age in whole years on the order date."""
    shoppers = t["shopper"].select("customer_id", "date_of_birth")
    return t["order_header"].select("order_id", "customer_id", "order_date").join(shoppers, "customer_id") \
        .select("order_id", "customer_id", age_in_years("date_of_birth", "order_date").cast("int").alias("age_years"))


def monthly_customer_cohorts(t) -> DataFrame:
    """Customers by month of first order, and how many order in each later month."""
    months = t["order_header"].where(F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("activity_month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return months.join(first, "customer_id").groupBy("cohort_month", "activity_month") \
        .agg(F.count(F.lit(1)).alias("n_customers"))


def inactive_customers(t, as_of=dt.date(2026, 7, 1), days=90) -> DataFrame:
    """Shoppers with no order dated in [as_of - days, as_of], with their last order date."""
    as_of = as_timestamp(as_of).date()
    window = F.col("order_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    per = t["order_header"].groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.max(window.cast("int")).alias("_active"))
    return t["shopper"].select("customer_id").join(per, "customer_id", "left") \
        .where(F.coalesce("_active", F.lit(0)) == 0).select("customer_id", "last_order_date")


def top_products_by_type(t, k=10) -> DataFrame:
    """The ``k`` best-selling products by units within every product type.

    Units are aggregated per product first, so the ranking window sees one row
    per product, not per line.
    """
    units = units_by_product(t).where(F.col("units").isNotNull())
    prods = t["product"].select("product_id", "product_type_id")
    ranked = units.join(prods, "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("product_type_id").orderBy(F.desc("units"), "product_id")))
    return ranked.where(F.col("rank") <= k).select("product_type_id", F.col("rank").cast("int"), "product_id", "units")


def product_store_paths(t) -> DataFrame:
    """Per product: distinct stocking shops and stocking paths (duplicates counted)."""
    shops = t["shop"].select("store_id")
    sp = t["store_product"].select("store_id", "product_id").join(shops, "store_id", "left_semi")
    stores = sp.groupBy("product_id").agg(F.countDistinct("store_id").alias("n_stores"))
    paths = stocking_paths(t).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_paths"))
    return t["product"].select("product_id").join(stores, "product_id", "left").join(paths, "product_id", "left") \
        .select("product_id", F.coalesce("n_stores", F.lit(0)).alias("n_stores"),
                F.coalesce("n_paths", F.lit(0)).alias("n_paths"))


def mall_products(t) -> DataFrame:
    """Distinct (mall_id, product_id) pairs: the mall has an existing shop stocking the product."""
    return stocking_paths(t).select("mall_id", "product_id").distinct()


def product_sales_by_mall(t) -> DataFrame:
    """Per mall code: distinct lines and units of products one of its shops stocks.

    Lines are summed per product first; the small (mall, product) table then
    attributes each product's totals to every mall stocking it.
    """
    per_product = units_by_product(t)
    per_mall = mall_products(t).join(per_product, "product_id").groupBy("mall_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"))
    malls = codes(t, "mall").select(F.col("code_id").alias("mall_id"))
    return malls.join(per_mall, "mall_id", "left").select(
        "mall_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def review_rating_distribution(t) -> DataFrame:
    """Reviews per (product type, rating value), invalid and missing ratings included."""
    ratings = codes(t, "rating").select(F.col("code_id").alias("rating_id"), F.col("code_value").alias("rating"))
    prods = t["product"].select("product_id", "product_type_id")
    return distinct_reviews(t).join(prods, "product_id").join(ratings, "rating_id", "left") \
        .groupBy("product_type_id", "rating").agg(F.count(F.lit(1)).alias("n_reviews"))


def manufacturer_review_summary(t) -> DataFrame:
    """Per manufacturer code: linked products, valid-rated reviews and their mean."""
    links = t["maker_product"].select("manufacturer_id", "product_id") \
        .join(t["product"].select("product_id"), "product_id", "left_semi").distinct()
    ratings = codes(t, "rating").where(F.col("code_value").between(0, 5)) \
        .select(F.col("code_id").alias("rating_id"), F.col("code_value").alias("rating"))
    per_product = distinct_reviews(t).join(ratings, "rating_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    per_maker = links.join(per_product, "product_id", "left").groupBy("manufacturer_id").agg(
        F.count(F.lit(1)).alias("n_products"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
        F.sum("s").alias("s"))
    makers = codes(t, "manufacturer").select(F.col("code_id").alias("manufacturer_id"))
    return makers.join(per_maker, "manufacturer_id", "left").select(
        "manufacturer_id", F.coalesce("n_products", F.lit(0)).alias("n_products"),
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        F.when(F.col("n_reviews") > 0, F.col("s") / F.col("n_reviews")).cast("double").alias("avg_rating"))


def unstocked_products(t) -> DataFrame:
    """Products no existing shop stocks or with no existing manufacturer code."""
    stocked = t["store_product"].join(t["shop"].select("store_id"), "store_id", "left_semi") \
        .select("product_id").distinct().withColumn("stocked", F.lit(True))
    makers = codes(t, "manufacturer").select(F.col("code_id").alias("manufacturer_id"))
    made = t["maker_product"].join(makers, "manufacturer_id", "left_semi").select("product_id").distinct() \
        .withColumn("made", F.lit(True))
    out = t["product"].select("product_id").join(stocked, "product_id", "left").join(made, "product_id", "left") \
        .select("product_id", F.coalesce("stocked", F.lit(False)).alias("stocked"),
                F.coalesce("made", F.lit(False)).alias("made"))
    return out.where(~F.col("stocked") | ~F.col("made"))


def store_weekly_hours(t) -> DataFrame:
    """Per shop: distinct open days and weekly opening hours from its valid schedule rows."""
    s = t["store_schedule"].where(valid_ticks("open_time") & valid_ticks("close_time"))
    length = F.when(F.col("close_time") > F.col("open_time"), F.col("close_time") - F.col("open_time")) \
        .when(F.col("close_time") < F.col("open_time"), F.col("close_time") + TICKS_PER_DAY - F.col("open_time")) \
        .otherwise(F.lit(0))
    per = s.groupBy("store_id").agg(F.countDistinct("day_id").alias("open_days"),
                                    (F.sum(length) / F.lit(TICKS_PER_HOUR)).alias("weekly_hours"))
    return t["shop"].select("store_id").join(per, "store_id", "left").select(
        "store_id", F.coalesce("open_days", F.lit(0)).alias("open_days"),
        F.coalesce("weekly_hours", F.lit(0.0)).cast("double").alias("weekly_hours"))


def schedule_anomalies(t) -> DataFrame:
    """Schedule rows that are impossible, overnight, or share a store and day with another row."""
    s = t["store_schedule"]
    shared = s.groupBy("store_id", "day_id").agg(F.count(F.lit(1)).alias("_n"))
    v = valid_ticks("open_time") & valid_ticks("close_time")
    out = s.join(shared, ["store_id", "day_id"]).select(
        "schedule_id", "store_id", "day_id", (~v).alias("invalid_time"),
        (v & (F.col("close_time") < F.col("open_time"))).alias("overnight"), (F.col("_n") > 1).alias("shared_day"))
    return out.where(F.col("invalid_time") | F.col("overnight") | F.col("shared_day"))


def find_products_by_name(t, name) -> DataFrame:
    """Products whose name matches ``name`` ignoring case and trailing spaces."""
    from mallpulse.functions.text import name_key
    return t["product"].where(name_key("product_name") == name_key(F.lit(name))).select("product_id", "product_name")


def dedupe_order_lines(t) -> DataFrame:
    """One row per distinct line_item_id, nothing else dropped or changed."""
    return distinct_lines(t).select("line_item_id", "order_id", "product_id", "quantity")


# Reference SQL (DuckDB dialect) with the default parameters.
_DISTINCT_LINES = "(SELECT DISTINCT * FROM order_line)"

UNITS_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units
FROM {_DISTINCT_LINES} GROUP BY product_id
"""

ORDERS_PER_DAY_SQL = """
SELECT order_date, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM order_header WHERE order_date IS NOT NULL GROUP BY order_date
"""

ORDERS_IN_DATE_RANGE_SQL = """
SELECT order_id, customer_id, order_date FROM order_header
WHERE order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
"""

LATE_ORDERS_SQL = """
SELECT order_id, order_date, CAST(entered_at AS DATE) AS entered_date,
       CAST(CAST(entered_at AS DATE) - order_date AS INTEGER) AS delay_days
FROM order_header WHERE order_date IS NOT NULL AND CAST(entered_at AS DATE) - order_date >= 1
"""

LINE_ITEM_DETAILS_SQL = f"""
SELECT ol.line_item_id, o.order_id, o.order_date, s.customer_id, s.first_name, s.last_name, p.product_id,
       p.product_name, t.code_name AS product_type_name, ol.quantity
FROM {_DISTINCT_LINES} ol JOIN order_header o ON o.order_id = ol.order_id
JOIN shopper s ON s.customer_id = o.customer_id JOIN product p ON p.product_id = ol.product_id
LEFT JOIN ref_code t ON t.code_id = p.product_type_id AND t.code_set = 'product_type'
"""

CUSTOMER_AGE_AT_ORDER_SQL = """
SELECT o.order_id, o.customer_id,
       CAST(CASE WHEN CAST(s.date_of_birth + to_months(CAST(12 * (year(o.order_date) - year(s.date_of_birth)) AS INTEGER)) AS DATE) > o.order_date
            THEN year(o.order_date) - year(s.date_of_birth) - 1
            ELSE year(o.order_date) - year(s.date_of_birth) END AS INTEGER) AS age_years
FROM order_header o JOIN shopper s ON s.customer_id = o.customer_id
"""

MONTHLY_CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS activity_month
           FROM order_header WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(activity_month) AS cohort_month FROM m GROUP BY customer_id)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month, CAST(m.activity_month AS DATE) AS activity_month,
       count(*) AS n_customers
FROM m JOIN f USING (customer_id) GROUP BY f.cohort_month, m.activity_month
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT s.customer_id, (SELECT max(order_date) FROM order_header o WHERE o.customer_id = s.customer_id)
       AS last_order_date
FROM shopper s
WHERE NOT EXISTS (SELECT 1 FROM order_header o WHERE o.customer_id = s.customer_id
                  AND o.order_date BETWEEN DATE '2026-07-01' - INTERVAL 90 DAY AND DATE '2026-07-01')
"""

TOP_PRODUCTS_BY_TYPE_SQL = f"""
WITH u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM {_DISTINCT_LINES} GROUP BY product_id),
r AS (SELECT p.product_type_id, u.product_id, u.units,
             row_number() OVER (PARTITION BY p.product_type_id ORDER BY u.units DESC, u.product_id) AS rank
      FROM u JOIN product p ON p.product_id = u.product_id WHERE u.units IS NOT NULL)
SELECT product_type_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM r WHERE rank <= 10
"""

PRODUCT_STORE_PATHS_SQL = """
SELECT p.product_id,
  (SELECT count(DISTINCT sp.store_id) FROM store_product sp JOIN shop s ON s.store_id = sp.store_id
    WHERE sp.product_id = p.product_id) AS n_stores,
  (SELECT count(*) FROM store_product sp JOIN shop s ON s.store_id = sp.store_id
    JOIN mall_store ms ON ms.store_id = s.store_id WHERE sp.product_id = p.product_id) AS n_paths
FROM product p
"""

PRODUCT_SALES_BY_MALL_SQL = f"""
WITH mp AS (SELECT DISTINCT ms.mall_id, sp.product_id FROM store_product sp
            JOIN shop s ON s.store_id = sp.store_id JOIN mall_store ms ON ms.store_id = s.store_id),
a AS (SELECT mp.mall_id, count(*) AS n_lines, coalesce(sum(ol.quantity), 0) AS units
      FROM mp JOIN {_DISTINCT_LINES} ol ON ol.product_id = mp.product_id GROUP BY mp.mall_id)
SELECT r.code_id AS mall_id, coalesce(a.n_lines, 0) AS n_lines, CAST(coalesce(a.units, 0) AS BIGINT) AS units
FROM ref_code r LEFT JOIN a ON a.mall_id = r.code_id WHERE r.code_set = 'mall'
"""

REVIEW_RATING_DISTRIBUTION_SQL = """
SELECT p.product_type_id, rt.code_value AS rating, count(*) AS n_reviews
FROM (SELECT DISTINCT * FROM product_review) rv JOIN product p ON p.product_id = rv.product_id
LEFT JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating'
GROUP BY p.product_type_id, rt.code_value
"""

MANUFACTURER_REVIEW_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT mp.manufacturer_id, mp.product_id FROM maker_product mp
           JOIN product p ON p.product_id = mp.product_id),
v AS (SELECT DISTINCT rv.review_id, rv.product_id, rt.code_value FROM product_review rv
      JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating' WHERE rt.code_value BETWEEN 0 AND 5)
SELECT r.code_id AS manufacturer_id,
  (SELECT count(*) FROM l WHERE l.manufacturer_id = r.code_id) AS n_products,
  (SELECT count(*) FROM l JOIN v ON v.product_id = l.product_id WHERE l.manufacturer_id = r.code_id) AS n_reviews,
  (SELECT avg(v.code_value) FROM l JOIN v ON v.product_id = l.product_id WHERE l.manufacturer_id = r.code_id)
    AS avg_rating
FROM ref_code r WHERE r.code_set = 'manufacturer'
"""

UNSTOCKED_PRODUCTS_SQL = """
WITH f AS (
  SELECT p.product_id,
    EXISTS (SELECT 1 FROM store_product sp JOIN shop s ON s.store_id = sp.store_id
            WHERE sp.product_id = p.product_id) AS stocked,
    EXISTS (SELECT 1 FROM maker_product mp JOIN ref_code r ON r.code_id = mp.manufacturer_id
              AND r.code_set = 'manufacturer' WHERE mp.product_id = p.product_id) AS made
  FROM product p)
SELECT * FROM f WHERE NOT stocked OR NOT made
"""

STORE_WEEKLY_HOURS_SQL = """
WITH v AS (
  SELECT store_id, day_id,
    CASE WHEN close_time > open_time THEN close_time - open_time
         WHEN close_time < open_time THEN close_time + 864000000000 - open_time ELSE 0 END AS len
  FROM store_schedule
  WHERE open_time >= 0 AND open_time < 864000000000 AND close_time >= 0 AND close_time < 864000000000)
SELECT s.store_id, coalesce((SELECT count(DISTINCT day_id) FROM v WHERE v.store_id = s.store_id), 0) AS open_days,
  coalesce((SELECT sum(len) / 36000000000.0 FROM v WHERE v.store_id = s.store_id), 0.0) AS weekly_hours
FROM shop s
"""

SCHEDULE_ANOMALIES_SQL = """
WITH f AS (
  SELECT schedule_id, store_id, day_id,
    NOT (open_time >= 0 AND open_time < 864000000000 AND close_time >= 0 AND close_time < 864000000000)
      AS invalid_time,
    (open_time >= 0 AND open_time < 864000000000 AND close_time >= 0 AND close_time < 864000000000)
      AND close_time < open_time AS overnight,
    count(*) OVER (PARTITION BY store_id, day_id) > 1 AS shared_day
  FROM store_schedule)
SELECT * FROM f WHERE invalid_time OR overnight OR shared_day
"""

DEDUPE_ORDER_LINES_SQL = f"SELECT line_item_id, order_id, product_id, quantity FROM {_DISTINCT_LINES}"

_PRICE_SQL = ("CASE WHEN regexp_full_match(trim(regexp_replace(p.cost, '[$,]', '', 'g'), ' \t\n\r\f' || chr(11)), "
              "'[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(regexp_replace(p.cost, '[$,]', '', 'g'), "
              "' \t\n\r\f' || chr(11)) AS DECIMAL(38,5)) END")

DAILY_SALES_BY_PRODUCT_TYPE_SQL = f"""
SELECT o.order_date, p.product_type_id, count(*) AS n_lines, CAST(sum(ol.quantity) AS BIGINT) AS units,
       CAST(sum(ol.quantity * {_PRICE_SQL}) AS DECIMAL(38,5)) AS revenue
FROM {_DISTINCT_LINES} ol JOIN order_header o ON o.order_id = ol.order_id
JOIN product p ON p.product_id = ol.product_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date, p.product_type_id
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH l AS (
  SELECT ol.order_id, ol.line_item_id, ol.quantity, ol.quantity * {_PRICE_SQL} AS spend
  FROM {_DISTINCT_LINES} ol LEFT JOIN product p ON p.product_id = ol.product_id)
SELECT s.customer_id, count(DISTINCT o.order_id) AS n_orders, count(l.line_item_id) AS n_lines,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.spend) AS DECIMAL(38,5)) AS spend,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shopper s JOIN order_header o ON o.customer_id = s.customer_id LEFT JOIN l ON l.order_id = o.order_id
GROUP BY s.customer_id
"""
