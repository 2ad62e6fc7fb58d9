"""A stored table of daily sales, brought up to date for the days that new orders belong to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.clock import as_timestamp
from mallpulse.functions.text import parse_amount
from mallpulse.operators.relations import lines_of_orders
from mallpulse.plans.sales import _DISTINCT_LINES, _PRICE_SQL
from mallpulse.sources.tables import materialize, path_exists, write_whole

DEFAULT_CUT = dt.datetime(2026, 6, 1)


def _entered_since(cut) -> Column:
    return F.col("entered_at") >= F.lit(as_timestamp(cut)).cast("timestamp_ntz")


def daily_sales(t, orders: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue of ``orders`` per order date; undated orders are left out.

    Missing quantities, products and prices add nothing, and a sum to which nothing adds is NULL.
    """
    orders = orders.where("order_date is not null").select("order_id", "order_date")
    prices = t["product"].select("product_id", parse_amount("cost").alias("price"))
    lines = lines_of_orders(t["order_line"], t["order_line"], orders)
    per_order = lines.join(prices, "product_id", "left").groupBy("order_id").agg(
        F.count("*").alias("n_lines"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("revenue"))
    return orders.join(per_order, "order_id", "left").groupBy("order_date").agg(
        F.count("*").alias("n_orders"), F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("decimal(38,5)").alias("revenue"))


def store_daily_sales(t, path: str, cut=DEFAULT_CUT) -> DataFrame:
    """Write the daily sales of all orders entered before ``cut`` to ``path``/stored."""
    return materialize(daily_sales(t, t["order_header"].where(~_entered_since(cut))), f"{path}/stored")


def refresh_daily_sales(t, path: str, cut=DEFAULT_CUT) -> DataFrame:
    """Recompute the days that orders entered since ``cut`` are dated on; all other days keep their stored row.

    Refreshes are numbered, and of a day's rows the one of the latest refresh counts. A refresh that stops midway is not
    read, and one that is run again gives the same rows. Columns: those of daily_sales, refreshed.
    """
    orders, spark = t["order_header"], t["order_header"].sparkSession
    days = orders.where(_entered_since(cut)).select("order_date").distinct()
    again, log, number = daily_sales(t, orders.join(days, "order_date", "left_semi")), f"{path}/refreshed", 1
    if path_exists(spark, log):
        number += spark.read.parquet(log).agg(F.max("refresh")).first()[0] or 0
    write_whole(again, f"{log}/refresh={number}")
    rows = spark.read.schema(again.schema).parquet(f"{path}/stored").withColumn("refresh", F.lit(0)) \
        .unionByName(spark.read.parquet(log).select(*again.columns, "refresh"))
    latest = rows.groupBy("order_date").agg(F.max(F.struct("refresh", *[c for c in again.columns if c != "order_date"])).alias("row"))
    return latest.select("order_date", "row.*").withColumn("refreshed", F.col("refresh") == number).drop("refresh")


REFRESH_DAILY_SALES_SQL = f"""
WITH l AS (
  SELECT ol.order_id, count(*) AS n_lines, sum(ol.quantity) AS units, sum(ol.quantity * {_PRICE_SQL}) AS revenue
  FROM {_DISTINCT_LINES} ol LEFT JOIN product p ON p.product_id = ol.product_id GROUP BY ol.order_id)
SELECT o.order_date, count(*) AS n_orders, CAST(coalesce(sum(l.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(sum(l.units) AS BIGINT) AS units, CAST(sum(l.revenue) AS DECIMAL(38,5)) AS revenue,
       bool_or(o.entered_at >= TIMESTAMP '2026-06-01') AS refreshed
FROM order_header o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.order_date IS NOT NULL GROUP BY o.order_date
"""
