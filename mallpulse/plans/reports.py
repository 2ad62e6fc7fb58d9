"""Customer reports over purchases, availability, makers and reviews.

An order names no store, so "bought from store S in mall M" means "bought a
product that S stocks in M".  Each report exists in two forms:

* as written — counts of rows of the flat join of lines, orders, shoppers and
  the product's review, maker and stocking-path branches.  Every branch depends
  only on the product, so each is reduced to a per-product weight and the
  weights are multiplied (eager aggregation): the fan-out is counted, never
  produced, and the big line table only meets a small per-product table.
* intended — distinct customers or orders, via semi joins to the set of
  qualifying products; duplicates and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.clock import as_timestamp
from mallpulse.operators.relations import (code_ids_named, distinct_lines_by_order, existing,
                                           product_weights, products_of_type, rated_reviews,
                                           spread_join, stocking_paths, with_customer)


def _one_row_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """A global sum as exactly one row, 0 on empty input."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(name))


def _weighted_lines(t, weights: DataFrame) -> DataFrame:
    """Distinct lines of existing products carrying their product's weight ``w``.

    Lines are filtered to weighted products before the replayed copies are
    collapsed, so only the matching lines are shuffled.
    """
    lines = t["order_line"].select("line_item_id", "order_id", "product_id")
    lines = spread_join(lines, weights, "product_id", "line_item_id")
    return distinct_lines_by_order(lines, t["order_line"])


def _per_customer(t, lines: DataFrame, order_filter=None) -> DataFrame:
    """Sum line weights per order, then per customer of an existing order and shopper."""
    per_order = lines.groupBy("order_id").agg(F.sum("w").alias("w"))
    orders = existing(t["order_header"].select("order_id", "customer_id", "order_date"),
                      t["shopper"], "customer_id")
    if order_filter is not None:
        orders = orders.where(order_filter)
    return per_order.join(orders.select("order_id", "customer_id"), "order_id") \
        .groupBy("customer_id").agg(F.sum("w").alias("w"))


def _existing_products(t, df: DataFrame) -> DataFrame:
    return existing(df, t["product"], "product_id")


def repeat_customers(t, store, mall, manufacturer, min_rating=4, threshold=3) -> DataFrame:
    """Shoppers with at least ``threshold`` joined rows of purchases of a product stocked by
    ``store`` in ``mall``, made by ``manufacturer`` and reviewed at ``min_rating`` or more.

    Each line weighs good reviews x maker links x stocking paths of its
    product; duplicate bridge rows multiply.  Columns: customer_id, first_name, last_name.
    """
    good = product_weights(rated_reviews(t).where(F.col("rating") >= min_rating), "wr")
    makers = t["maker_product"].join(
        code_ids_named(t, "manufacturer", manufacturer).withColumnRenamed("code_id", "manufacturer_id"),
        "manufacturer_id", "left_semi")
    made = product_weights(makers, "wm")
    paths = product_weights(stocking_paths(t, store=store, mall=mall), "wp")
    weights = _existing_products(
        t, good.join(made, "product_id").join(paths, "product_id")
        .select("product_id", (F.col("wr") * F.col("wm") * F.col("wp")).alias("w")))
    per_customer = _per_customer(t, _weighted_lines(t, weights)).where(F.col("w") >= threshold)
    return t["shopper"].select("customer_id", "first_name", "last_name") \
        .join(per_customer.select("customer_id"), "customer_id", "left_semi")


def _qualifying_products(t, store=None, mall=None, manufacturer=None, min_rating=None,
                         product_type=None, day=None) -> DataFrame:
    """Existing products meeting every given condition: product_id (distinct)."""
    prods = t["product"].select("product_id")
    if product_type is not None:
        prods = prods.join(products_of_type(t, product_type), "product_id", "left_semi")
    if min_rating is not None:
        prods = prods.join(rated_reviews(t).where(F.col("rating") >= min_rating), "product_id", "left_semi")
    if manufacturer is not None:
        makers = t["maker_product"].join(
            code_ids_named(t, "manufacturer", manufacturer).withColumnRenamed("code_id", "manufacturer_id"),
            "manufacturer_id", "left_semi")
        prods = prods.join(makers, "product_id", "left_semi")
    if store is not None or mall is not None or day is not None:
        paths = stocking_paths(t, store=store, mall=mall)
        if day is not None:
            paths = paths.join(_scheduled_on(t, day), "store_id", "left_semi")
        prods = prods.join(paths, "product_id", "left_semi")
    return prods.distinct()


def _scheduled_on(t, day) -> DataFrame:
    """store_schedule rows of a day named ``day``: store_id (with repeats)."""
    days = code_ids_named(t, "day", day).withColumnRenamed("code_id", "day_id")
    return t["store_schedule"].select("store_id", "day_id").join(days, "day_id", "left_semi").select("store_id")


def repeat_customers_intended(t, store, mall, manufacturer, min_rating=4, threshold=3) -> DataFrame:
    """Shoppers with more than ``threshold`` distinct orders containing a qualifying product."""
    prods = _qualifying_products(t, store=store, mall=mall, manufacturer=manufacturer, min_rating=min_rating)
    orders = spread_join(t["order_line"].select("order_id", "product_id"), prods, "product_id", "order_id", "left_semi") \
        .select("order_id").distinct()
    per_customer = with_customer(orders, t).groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold)
    return t["shopper"].select("customer_id", "first_name", "last_name") \
        .join(per_customer, "customer_id", "left_semi")


def store_category_customers(t, mall, store, product_type) -> DataFrame:
    """Per shopper (not shown), the joined-row count of type-``product_type`` purchases
    stocked by ``store`` in ``mall``.  Column: num_customers."""
    paths = product_weights(stocking_paths(t, store=store, mall=mall), "w")
    weights = paths.join(products_of_type(t, product_type), "product_id", "left_semi")
    per_customer = _per_customer(t, _weighted_lines(t, weights)).where(F.col("w") > 0)
    return per_customer.select(F.col("w").cast("long").alias("num_customers"))


def store_category_customers_intended(t, mall, store, product_type) -> DataFrame:
    """Number of distinct shoppers who bought a qualifying product (one row)."""
    prods = _qualifying_products(t, store=store, mall=mall, product_type=product_type)
    return _distinct_buyers(t, prods)


def _distinct_buyers(t, prods: DataFrame, order_filter=None) -> DataFrame:
    orders = spread_join(t["order_line"].select("order_id", "product_id"), prods, "product_id", "order_id", "left_semi") \
        .select("order_id").distinct()
    heads = existing(t["order_header"].select("order_id", "customer_id", "order_date"),
                     t["shopper"], "customer_id")
    if order_filter is not None:
        heads = heads.where(order_filter)
    buyers = orders.join(heads, "order_id").select("customer_id").distinct()
    return buyers.agg(F.count(F.lit(1)).alias("num_customers"))


def weekday_category_customers(t, mall, product_type, day) -> DataFrame:
    """Joined-row count of type-``product_type`` purchases stocked in ``mall`` by stores
    with an opening-hours row on ``day``; the order date is not read.  One row."""
    sched = _scheduled_on(t, day).groupBy("store_id").agg(F.count(F.lit(1)).alias("ws"))
    paths = stocking_paths(t, mall=mall).join(sched, "store_id") \
        .groupBy("product_id").agg(F.sum("ws").alias("w"))
    weights = paths.join(products_of_type(t, product_type), "product_id", "left_semi")
    lines = with_customer(_weighted_lines(t, weights), t)
    return _one_row_total(lines, "w", "num_customers")


def weekday_category_customers_intended(t, mall, product_type, day) -> DataFrame:
    """Distinct shoppers who, on weekday ``day``, bought a type-``product_type`` product
    stocked in ``mall`` by a store open that day.  One row."""
    prods = _qualifying_products(t, mall=mall, product_type=product_type, day=day)
    on_day = F.lower(F.date_format("order_date", "EEEE")) == F.lower(F.rtrim(F.lit(day)))
    return _distinct_buyers(t, prods, order_filter=on_day)


def recent_heavy_buyers(t, mall, product_type, as_of=None, days=7, threshold=15) -> DataFrame:
    """Per shopper with more than ``threshold`` joined rows of type-``product_type``
    purchases stocked in ``mall`` whose order date is at most ``days`` after the
    date of ``as_of`` (so every earlier order passes), that count."""
    as_of = as_timestamp(as_of)
    paths = product_weights(stocking_paths(t, mall=mall), "w")
    weights = paths.join(products_of_type(t, product_type), "product_id", "left_semi")
    recent = F.datediff(F.col("order_date"), F.lit(as_of.date())) <= days
    per_customer = _per_customer(t, _weighted_lines(t, weights), order_filter=recent) \
        .where(F.col("w") > threshold)
    return per_customer.select(F.col("w").cast("long").alias("num_customers"))


def recent_heavy_buyers_intended(t, mall, product_type, as_of=None, days=7, threshold=15) -> DataFrame:
    """Number of shoppers who ordered more than ``threshold`` units of qualifying
    products between ``as_of - days`` and ``as_of`` (dates, both included).  One row."""
    as_of = as_timestamp(as_of).date()
    prods = _qualifying_products(t, mall=mall, product_type=product_type)
    lines = distinct_lines_by_order(spread_join(
        t["order_line"].select("line_item_id", "order_id", "product_id", "quantity"), prods, "product_id", "order_id", "left_semi"), t["order_line"])
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    in_window = F.col("order_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    heads = existing(t["order_header"].select("order_id", "customer_id", "order_date"),
                     t["shopper"], "customer_id").where(in_window)
    per_customer = per_order.join(heads, "order_id").groupBy("customer_id") \
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    return per_customer.where(F.col("units") > threshold).agg(F.count(F.lit(1)).alias("num_customers"))


def busiest_names(t) -> dict[str, str]:
    """Default audit targets: the mall with most store links, the shop name held by
    most shops, and the manufacturer with most product links.

    Each is one name computed from the fixed code and shop tables.
    """
    ms = t["mall_store"].groupBy("mall_id").agg(F.count(F.lit(1)).alias("n"))
    mall = t["ref_code"].where(F.col("code_set") == "mall").join(
        ms.withColumnRenamed("mall_id", "code_id"), "code_id") \
        .orderBy(F.desc("n"), "code_id").select("code_name").first()
    shop = t["shop"].groupBy(F.lower(F.rtrim("store_name")).alias("k")) \
        .agg(F.count(F.lit(1)).alias("n"), F.min("store_name").alias("name")) \
        .orderBy(F.desc("n"), "k").select("name").first()
    mp = t["maker_product"].groupBy("manufacturer_id").agg(F.count(F.lit(1)).alias("n"))
    maker = t["ref_code"].where(F.col("code_set") == "manufacturer").join(
        mp.withColumnRenamed("manufacturer_id", "code_id"), "code_id") \
        .orderBy(F.desc("n"), "code_id").select("code_name").first()
    return {"mall": mall[0] if mall else None, "store": shop[0] if shop else None,
            "manufacturer": maker[0] if maker else None}


# Reference SQL (DuckDB dialect) for the reports with their default targets,
# written as the flat join so that it checks the weighted rewrite independently.
BUSIEST_NAMES_SQL = """
params AS (
  SELECT
    (SELECT r.code_name FROM ref_code r
       JOIN (SELECT mall_id, count(*) AS n FROM mall_store GROUP BY mall_id) m ON m.mall_id = r.code_id
      WHERE r.code_set = 'mall' ORDER BY m.n DESC, r.code_id LIMIT 1) AS mall,
    (SELECT min(store_name) FROM shop GROUP BY lower(rtrim(store_name))
      ORDER BY count(*) DESC, lower(rtrim(store_name)) LIMIT 1) AS store,
    (SELECT r.code_name FROM ref_code r
       JOIN (SELECT manufacturer_id, count(*) AS n FROM maker_product GROUP BY manufacturer_id) m
         ON m.manufacturer_id = r.code_id
      WHERE r.code_set = 'manufacturer' ORDER BY m.n DESC, r.code_id LIMIT 1) AS maker
),
pm AS (
  SELECT lower(rtrim(mall)) AS mall_key, lower(rtrim(store)) AS store_key, lower(rtrim(maker)) AS maker_key
  FROM params
),
ol AS (SELECT DISTINCT * FROM order_line),
rv AS (SELECT DISTINCT * FROM product_review),
purchases AS MATERIALIZED (
  SELECT ol.line_item_id, ol.product_id, ol.quantity, o.order_id, o.order_date, s.customer_id,
         s.first_name, s.last_name
  FROM ol JOIN order_header o ON o.order_id = ol.order_id
  JOIN shopper s ON s.customer_id = o.customer_id
  JOIN product p ON p.product_id = ol.product_id
),
paths AS MATERIALIZED (
  SELECT sp.product_id, sh.store_id, sh.store_name, ml.code_name AS mall_name
  FROM store_product sp JOIN shop sh ON sh.store_id = sp.store_id
  JOIN mall_store ms ON ms.store_id = sh.store_id
  JOIN ref_code ml ON ml.code_id = ms.mall_id AND ml.code_set = 'mall'
),
typed AS MATERIALIZED (
  SELECT p.product_id, t.code_name AS type_name
  FROM product p JOIN ref_code t ON t.code_id = p.product_type_id AND t.code_set = 'product_type'
),
good_reviews AS MATERIALIZED (
  SELECT rv.product_id FROM rv JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating'
  WHERE rt.code_value >= 4
),
maker_links AS MATERIALIZED (
  SELECT mp.product_id FROM maker_product mp
  JOIN ref_code mf ON mf.code_id = mp.manufacturer_id AND mf.code_set = 'manufacturer'
  JOIN pm ON lower(rtrim(mf.code_name)) = pm.maker_key
),
mall_paths AS MATERIALIZED (
  SELECT paths.* FROM paths JOIN pm ON lower(rtrim(paths.mall_name)) = pm.mall_key
),
store_mall_paths AS MATERIALIZED (
  SELECT mall_paths.* FROM mall_paths JOIN pm ON lower(rtrim(mall_paths.store_name)) = pm.store_key
)
"""

REPEAT_CUSTOMERS_SQL = "WITH " + BUSIEST_NAMES_SQL + """
SELECT pu.customer_id, pu.first_name, pu.last_name
FROM purchases pu
JOIN good_reviews g ON g.product_id = pu.product_id
JOIN maker_links mp ON mp.product_id = pu.product_id
JOIN store_mall_paths pa ON pa.product_id = pu.product_id
GROUP BY pu.customer_id, pu.first_name, pu.last_name
HAVING count(*) >= 3
"""

REPEAT_CUSTOMERS_INTENDED_SQL = "WITH " + BUSIEST_NAMES_SQL + """,
q AS (
  SELECT p.product_id FROM product p
  WHERE p.product_id IN (SELECT product_id FROM good_reviews)
    AND p.product_id IN (SELECT product_id FROM maker_links)
    AND p.product_id IN (SELECT product_id FROM store_mall_paths)
)
SELECT customer_id, first_name, last_name FROM purchases
WHERE product_id IN (SELECT product_id FROM q)
GROUP BY customer_id, first_name, last_name
HAVING count(DISTINCT order_id) > 3
"""

STORE_CATEGORY_CUSTOMERS_SQL = "WITH " + BUSIEST_NAMES_SQL + """
SELECT count(*) AS num_customers
FROM purchases pu JOIN typed ty ON ty.product_id = pu.product_id
JOIN store_mall_paths pa ON pa.product_id = pu.product_id
WHERE lower(rtrim(ty.type_name)) = 'clothing'
GROUP BY pu.customer_id
"""

STORE_CATEGORY_CUSTOMERS_INTENDED_SQL = "WITH " + BUSIEST_NAMES_SQL + """
SELECT count(DISTINCT pu.customer_id) AS num_customers
FROM purchases pu JOIN typed ty ON ty.product_id = pu.product_id
JOIN store_mall_paths pa ON pa.product_id = pu.product_id
WHERE lower(rtrim(ty.type_name)) = 'clothing'
"""

WEEKDAY_CATEGORY_CUSTOMERS_SQL = "WITH " + BUSIEST_NAMES_SQL + """
SELECT count(*) AS num_customers
FROM purchases pu JOIN typed ty ON ty.product_id = pu.product_id
JOIN mall_paths pa ON pa.product_id = pu.product_id
JOIN store_schedule sc ON sc.store_id = pa.store_id
JOIN ref_code d ON d.code_id = sc.day_id AND d.code_set = 'day'
WHERE lower(rtrim(ty.type_name)) = 'shoes' AND lower(rtrim(d.code_name)) = 'saturday'
"""

WEEKDAY_CATEGORY_CUSTOMERS_INTENDED_SQL = "WITH " + BUSIEST_NAMES_SQL + """
SELECT count(DISTINCT pu.customer_id) AS num_customers
FROM purchases pu JOIN typed ty ON ty.product_id = pu.product_id
JOIN mall_paths pa ON pa.product_id = pu.product_id
JOIN store_schedule sc ON sc.store_id = pa.store_id
JOIN ref_code d ON d.code_id = sc.day_id AND d.code_set = 'day'
WHERE lower(rtrim(ty.type_name)) = 'shoes' AND lower(rtrim(d.code_name)) = 'saturday'
  AND strftime(pu.order_date, '%A') = 'Saturday'
"""

RECENT_HEAVY_BUYERS_SQL = "WITH " + BUSIEST_NAMES_SQL + """
SELECT count(*) AS num_customers
FROM purchases pu JOIN typed ty ON ty.product_id = pu.product_id
JOIN mall_paths pa ON pa.product_id = pu.product_id
WHERE lower(rtrim(ty.type_name)) = 'clothing'
  AND pu.order_date - DATE '2026-07-01' <= 7
GROUP BY pu.customer_id
HAVING count(*) > 15
"""

RECENT_HEAVY_BUYERS_INTENDED_SQL = "WITH " + BUSIEST_NAMES_SQL + """,
q AS (
  SELECT DISTINCT pa.product_id FROM mall_paths pa JOIN typed ty ON ty.product_id = pa.product_id
  WHERE lower(rtrim(ty.type_name)) = 'clothing'
),
per AS (
  SELECT customer_id, coalesce(sum(quantity), 0) AS units FROM purchases
  WHERE product_id IN (SELECT product_id FROM q)
    AND order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01'
  GROUP BY customer_id
)
SELECT count(*) AS num_customers FROM per WHERE units > 15
"""
