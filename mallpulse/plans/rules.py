"""Business-rule audits: the rows that break each rule, rule flags and load gates.

Each audit returns its violating rows; a flag is whether any exists.  The
as-written forms evaluate each rule literally, over the whole database; the
intended forms evaluate what the rule is for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.clock import as_timestamp
from mallpulse.operators.relations import (code_ids_named, dealt, existing, lines_of_orders, products_of_type,
                                           rated_reviews)


def _typed_lines(t, product_type, order_line: DataFrame | None = None) -> DataFrame:
    """Distinct lines of existing products of the type, with order, shopper birth date.

    ``order_line`` is the stored table if ``t`` has only a part of it.
    """
    prods = products_of_type(t, product_type)
    lines = t["order_line"].select("line_item_id", "order_id", "product_id") \
        .join(prods, "product_id", "left_semi")
    lines = dealt(lines, order_line or t["order_line"], "line_item_id").dropDuplicates(["line_item_id"])
    orders = t["order_header"].select("order_id", "customer_id", "order_date")
    shoppers = t["shopper"].select("customer_id", "date_of_birth")
    return lines.join(orders, "order_id").join(shoppers, "customer_id")


def underage_purchases(t, as_of=None, product_type="Alcohol", min_age=21, order_line: DataFrame | None = None) -> DataFrame:
    """As written: alcohol lines of shoppers born after ``as_of`` minus min_age x 365.25 days.

    Judged by age at ``as_of``, not at purchase.  Columns: customer_id, order_id, line_item_id.
    """
    cutoff = as_timestamp(as_of) - dt.timedelta(days=min_age * 365.25)
    born_after = F.col("date_of_birth").cast("timestamp_ntz") > F.lit(cutoff).cast("timestamp_ntz")
    return _typed_lines(t, product_type, order_line).where(born_after).select("customer_id", "order_id", "line_item_id")


def underage_purchases_intended(t, product_type="Alcohol", min_age=21) -> DataFrame:
    """Alcohol lines ordered before the shopper's ``min_age`` birthday."""
    turns = F.add_months(F.col("date_of_birth"), 12 * min_age)
    return _typed_lines(t, product_type).where(F.col("order_date") < turns) \
        .select("customer_id", "order_id", "line_item_id")


def _maker_links(t, manufacturer) -> DataFrame:
    ids = code_ids_named(t, "manufacturer", manufacturer).withColumnRenamed("code_id", "manufacturer_id")
    return t["maker_product"].select("manufacturer_id", "product_id").join(ids, "manufacturer_id", "left_semi")


def low_rated_manufacturer(t, manufacturer=None, below=3, threshold=10) -> DataFrame:
    """As written: products whose low reviews x maker links exceed ``threshold``.

    ``manufacturer=None`` audits every manufacturer.  Columns: product_id, low_reviews.
    """
    low = rated_reviews(t).where(F.col("rating") < below).groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("r"))
    links = _maker_links(t, manufacturer).groupBy("product_id").agg(F.count(F.lit(1)).alias("m"))
    prods = existing(low.join(links, "product_id"), t["product"], "product_id")
    return prods.select("product_id", (F.col("r") * F.col("m")).alias("low_reviews")) \
        .where(F.col("low_reviews") > threshold)


def low_rated_manufacturer_intended(t, manufacturer=None, below=3, threshold=10) -> DataFrame:
    """Manufacturers with more than ``threshold`` distinct products that have a review below ``below``."""
    low = existing(rated_reviews(t).where(F.col("rating") < below).select("product_id"),
                   t["product"], "product_id")
    links = _maker_links(t, manufacturer).join(low, "product_id", "left_semi").distinct()
    return links.groupBy("manufacturer_id").agg(F.count(F.lit(1)).alias("low_rated_products")) \
        .where(F.col("low_rated_products") > threshold)


def low_rated_products(t, below=3, threshold=10) -> DataFrame:
    """Products of the manufacturers that `low_rated_manufacturer_intended` returns: product_id."""
    makers = low_rated_manufacturer_intended(t, None, below, threshold).select("manufacturer_id")
    return t["maker_product"].join(makers, "manufacturer_id", "left_semi").select("product_id").distinct()


def rating_out_of_range(t, lo=0, hi=5) -> DataFrame:
    """Reviews whose rating code value lies outside [lo, hi]: review_id, rating_id, rating."""
    return rated_reviews(t).where(~F.col("rating").between(lo, hi)).select("review_id", "rating_id", "rating")


def _counted_lines(t, order_line: DataFrame | None = None) -> DataFrame:
    """Distinct lines whose order and product exist; ``order_line`` is the stored table if ``t`` has only a part of it."""
    order_line = order_line or t["order_line"]
    lines = existing(t["order_line"].select("line_item_id", "order_id", "product_id", "quantity"),
                     t["product"], "product_id")
    return lines_of_orders(lines, order_line, t["order_header"])


def order_limit_exceeded(t, limit=10, order_line: DataFrame | None = None) -> DataFrame:
    """As written: orders with more than ``limit`` line rows, quantity not read."""
    return _counted_lines(t, order_line).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count")) \
        .where(F.col("line_count") > limit)


def order_limit_exceeded_intended(t, limit=10) -> DataFrame:
    """(order, product) pairs with more than ``limit`` units: order_id, product_id, total_quantity."""
    return _counted_lines(t).groupBy("order_id", "product_id") \
        .agg(F.sum("quantity").cast("long").alias("total_quantity")) \
        .where(F.col("total_quantity") > limit)


def _flag(df: DataFrame, name: str) -> DataFrame:
    """1 if ``df`` has any row, else 0; stops at the first row."""
    return df.limit(1).agg(F.count(F.lit(1)).cast("int").alias(name))


def rule_flags(t, as_of=None, manufacturer=None) -> DataFrame:
    """One row: for each as-written rule, 1 if any violation exists."""
    flags = [
        _flag(underage_purchases(t, as_of), "underage_flag"),
        _flag(low_rated_manufacturer(t, manufacturer), "low_rated_flag"),
        _flag(rating_out_of_range(t), "rating_flag"),
        _flag(order_limit_exceeded(t), "order_limit_flag"),
    ]
    out = flags[0].withColumn("_k", F.lit(1))
    for f in flags[1:]:
        out = out.join(f.withColumn("_k", F.lit(1)), "_k")
    return out.drop("_k")


def split_batch(t, cut) -> tuple[dict, DataFrame, DataFrame]:
    """Split orders at ``cut`` (entered_at): stored tables, batch orders, batch lines."""
    cut = as_timestamp(cut)
    entered = F.col("entered_at") < F.lit(cut).cast("timestamp_ntz")
    heads = t["order_header"]
    stored_heads, batch_heads = heads.where(entered), heads.where(~entered)
    batch_lines = t["order_line"].join(batch_heads.select("order_id"), "order_id", "left_semi")
    stored_lines = t["order_line"].join(batch_heads.select("order_id"), "order_id", "left_anti")
    stored = dict(t)
    stored["order_header"], stored["order_line"] = stored_heads, stored_lines
    return stored, batch_heads, batch_lines


def rule_gate(t, cut=None, as_of=None, product_type="Alcohol", min_age=21, limit=10) -> DataFrame:
    """As written: accept or reject every batch order together, judged on stored data only.

    Columns: order_id, status, reason.
    """
    stored, batch_heads, _ = split_batch(t, cut or dt.datetime(2026, 6, 1))
    f1 = _flag(underage_purchases(stored, as_of, product_type, min_age, t["order_line"]), "f1")
    f2 = _flag(order_limit_exceeded(stored, limit, t["order_line"]), "f2")
    flags = f1.withColumn("_k", F.lit(1)).join(f2.withColumn("_k", F.lit(1)), "_k")
    reason = F.when(F.col("f1") > 0, "rule:underage_purchases").when(F.col("f2") > 0, "rule:order_limit_exceeded")
    # The flags are one row; broadcasting it is bounded.
    return batch_heads.select("order_id").withColumn("_k", F.lit(1)).join(F.broadcast(flags), "_k") \
        .select("order_id", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                reason.alias("reason"))


def rule_gate_intended(t, cut=None, product_type="Alcohol", min_age=21, below=3, threshold=10,
                       limit=10) -> DataFrame:
    """Reject only the batch lines that take part in a violation over stored plus batch data.

    Columns: line_item_id, status, reason (first applicable rule).
    """
    _, _, batch_lines = split_batch(t, cut or dt.datetime(2026, 6, 1))
    lines = dealt(batch_lines.select("line_item_id", "order_id", "product_id"), t["order_line"], "line_item_id").dropDuplicates(["line_item_id"])
    under = underage_purchases_intended(t, product_type, min_age).select("line_item_id", F.lit(1).alias("r1"))
    blocked = low_rated_products(t, below, threshold).withColumn("r2", F.lit(1))
    over = order_limit_exceeded_intended(t, limit).select("order_id", "product_id", F.lit(1).alias("r3"))
    out = lines.join(under, "line_item_id", "left").join(blocked, "product_id", "left") \
        .join(over, ["order_id", "product_id"], "left")
    reason = (F.when(F.col("r1").isNotNull(), "rule:underage_purchases")
              .when(F.col("r2").isNotNull(), "rule:low_rated_manufacturer")
              .when(F.col("r3").isNotNull(), "rule:order_limit_exceeded"))
    return out.select("line_item_id", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                      reason.alias("reason"))


# Reference SQL (DuckDB dialect) with the default parameters.
_ALCOHOL_LINES_SQL = """
WITH al AS (
  SELECT DISTINCT s.customer_id, o.order_id, ol.line_item_id, o.order_date, s.date_of_birth
  FROM order_line ol JOIN order_header o ON o.order_id = ol.order_id
  JOIN shopper s ON s.customer_id = o.customer_id
  JOIN product p ON p.product_id = ol.product_id
  JOIN ref_code t ON t.code_id = p.product_type_id AND t.code_set = 'product_type'
  WHERE lower(rtrim(t.code_name)) = 'alcohol'
)
"""

UNDERAGE_PURCHASES_SQL = _ALCOHOL_LINES_SQL + """
SELECT customer_id, order_id, line_item_id FROM al
WHERE CAST(date_of_birth AS TIMESTAMP) > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7670 DAY - INTERVAL 6 HOUR
"""

UNDERAGE_PURCHASES_INTENDED_SQL = _ALCOHOL_LINES_SQL + """
SELECT customer_id, order_id, line_item_id FROM al
WHERE order_date < CAST(date_of_birth + INTERVAL 252 MONTH AS DATE)
"""

_LOW_REVIEWS_SQL = """
WITH rv AS (SELECT DISTINCT review_id, product_id, rating_id FROM product_review),
low AS (
  SELECT rv.product_id, count(*) AS r FROM rv
  JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating'
  WHERE rt.code_value < 3 GROUP BY rv.product_id
),
links AS (
  SELECT mp.product_id, mp.manufacturer_id FROM maker_product mp
  JOIN ref_code mf ON mf.code_id = mp.manufacturer_id AND mf.code_set = 'manufacturer'
)
"""

LOW_RATED_MANUFACTURER_SQL = _LOW_REVIEWS_SQL + """
SELECT p.product_id, low.r * count(*) AS low_reviews
FROM product p JOIN low ON low.product_id = p.product_id JOIN links l ON l.product_id = p.product_id
GROUP BY p.product_id, low.r HAVING low.r * count(*) > 10
"""

LOW_RATED_MANUFACTURER_INTENDED_SQL = _LOW_REVIEWS_SQL + """
SELECT l.manufacturer_id, count(DISTINCT l.product_id) AS low_rated_products
FROM links l JOIN low ON low.product_id = l.product_id JOIN product p ON p.product_id = l.product_id
GROUP BY l.manufacturer_id HAVING count(DISTINCT l.product_id) > 10
"""

RATING_OUT_OF_RANGE_SQL = """
SELECT DISTINCT rv.review_id, rv.rating_id, rt.code_value AS rating
FROM product_review rv JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating'
WHERE rt.code_value > 5 OR rt.code_value < 0
"""

_COUNTED_LINES_SQL = """
WITH cl AS (
  SELECT DISTINCT ol.* FROM order_line ol
  WHERE ol.order_id IN (SELECT order_id FROM order_header)
    AND ol.product_id IN (SELECT product_id FROM product)
)
"""

ORDER_LIMIT_EXCEEDED_SQL = _COUNTED_LINES_SQL + """
SELECT order_id, count(*) AS line_count FROM cl GROUP BY order_id HAVING count(*) > 10
"""

ORDER_LIMIT_EXCEEDED_INTENDED_SQL = _COUNTED_LINES_SQL + """
SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM cl GROUP BY order_id, product_id HAVING sum(quantity) > 10
"""

RULE_FLAGS_SQL = f"""
SELECT
  CAST((SELECT count(*) > 0 FROM ({UNDERAGE_PURCHASES_SQL})) AS INTEGER) AS underage_flag,
  CAST((SELECT count(*) > 0 FROM ({LOW_RATED_MANUFACTURER_SQL})) AS INTEGER) AS low_rated_flag,
  CAST((SELECT count(*) > 0 FROM ({RATING_OUT_OF_RANGE_SQL})) AS INTEGER) AS rating_flag,
  CAST((SELECT count(*) > 0 FROM ({ORDER_LIMIT_EXCEEDED_SQL})) AS INTEGER) AS order_limit_flag
"""

RULE_GATE_SQL = """
WITH batch AS (SELECT order_id FROM order_header WHERE entered_at >= TIMESTAMP '2026-06-01 00:00:00'),
sh AS (SELECT * FROM order_header WHERE entered_at < TIMESTAMP '2026-06-01 00:00:00'),
sl AS (SELECT DISTINCT * FROM order_line WHERE order_id NOT IN (SELECT order_id FROM batch)),
f1 AS (
  SELECT count(*) > 0 AS hit FROM sl JOIN sh ON sh.order_id = sl.order_id
  JOIN shopper s ON s.customer_id = sh.customer_id JOIN product p ON p.product_id = sl.product_id
  JOIN ref_code t ON t.code_id = p.product_type_id AND t.code_set = 'product_type'
  WHERE lower(rtrim(t.code_name)) = 'alcohol'
    AND CAST(s.date_of_birth AS TIMESTAMP) > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7670 DAY - INTERVAL 6 HOUR),
f2 AS (
  SELECT count(*) > 0 AS hit FROM (
    SELECT sl.order_id FROM sl JOIN sh ON sh.order_id = sl.order_id JOIN product p ON p.product_id = sl.product_id
    GROUP BY sl.order_id HAVING count(DISTINCT sl.line_item_id) > 10))
SELECT order_id,
  CASE WHEN (SELECT hit FROM f1) OR (SELECT hit FROM f2) THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN (SELECT hit FROM f1) THEN 'rule:underage_purchases'
       WHEN (SELECT hit FROM f2) THEN 'rule:order_limit_exceeded' END AS reason
FROM batch
"""

RULE_GATE_INTENDED_SQL = f"""
WITH bl AS (
  SELECT DISTINCT ol.line_item_id, ol.order_id, ol.product_id FROM order_line ol
  WHERE ol.order_id IN (SELECT order_id FROM order_header WHERE entered_at >= TIMESTAMP '2026-06-01 00:00:00')),
under AS (SELECT line_item_id FROM ({UNDERAGE_PURCHASES_INTENDED_SQL})),
blocked AS (SELECT DISTINCT product_id FROM maker_product
            WHERE manufacturer_id IN (SELECT manufacturer_id FROM ({LOW_RATED_MANUFACTURER_INTENDED_SQL}))),
over AS (SELECT order_id, product_id FROM ({ORDER_LIMIT_EXCEEDED_INTENDED_SQL})),
r AS (
  SELECT bl.line_item_id, CASE
    WHEN bl.line_item_id IN (SELECT line_item_id FROM under) THEN 'rule:underage_purchases'
    WHEN bl.product_id IN (SELECT product_id FROM blocked) THEN 'rule:low_rated_manufacturer'
    WHEN EXISTS (SELECT 1 FROM over WHERE over.order_id = bl.order_id AND over.product_id = bl.product_id)
      THEN 'rule:order_limit_exceeded' END AS reason
  FROM bl)
SELECT line_item_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r
"""
