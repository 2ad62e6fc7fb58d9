"""Clean order-line tables: collapse replays and merge new batches by line id."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.clock import as_timestamp
from mallpulse.functions.text import parse_amount
from mallpulse.operators.relations import dealt, distinct_lines_by_order, task_count
from mallpulse.sources.schemas import SCHEMAS
from mallpulse.sources.tables import Tables, append, materialize

LINE_COLUMNS = ("line_item_id", "order_id", "product_id", "quantity")


def write_deduplicated_lines(lines: DataFrame, path: str, order_line: DataFrame | None = None) -> DataFrame:
    """Write one row per line_item_id to ``path`` and return the written table.

    ``order_line`` is the stored table that ``lines`` come from, if they are only a part of it.
    """
    return materialize(dealt(lines, order_line or lines, "line_item_id").dropDuplicates(["line_item_id"]).select(*LINE_COLUMNS), path)


def initial_line_table(t, path: str, cut=dt.datetime(2026, 6, 1)) -> DataFrame:
    """Start the clean table with the distinct lines of orders entered before ``cut``."""
    cut = as_timestamp(cut)
    early = t["order_header"].where(F.col("entered_at") < F.lit(cut).cast("timestamp_ntz")).select("order_id")
    lines = t["order_line"].join(early, "order_id", "left_semi")
    return write_deduplicated_lines(lines, path, t["order_line"])


def merge_lines(batch: DataFrame, target_path: str) -> DataFrame:
    """Insert batch rows whose line_item_id the target lacks; matching ids stay unchanged.

    The anti join reads the files that the target had when the merge began, so its own appends do not disturb
    it.  A merge that stopped midway can be run again: it adds the rows that are still missing, and no others.
    """
    spark = batch.sparkSession
    schema = SCHEMAS["order_line"]
    target = spark.read.schema(schema).parquet(target_path)
    new = batch.dropDuplicates(["line_item_id"]).select(*LINE_COLUMNS) \
        .join(target.select("line_item_id"), "line_item_id", "left_anti")
    append(new, target_path, "order_line")
    return spark.read.schema(schema).parquet(target_path)


def store_lines_by_order(t, folder: str, buckets: int | None = None) -> Tables:
    """Store orders and their distinct lines in buckets of the same orders, and return ``t`` with the stored tables.

    Both tables are sorted by order_id and cut by its hash into equally many files, one for each bucket.  The session's
    catalog knows this, so joins of the two on order_id, and sums for each order, need no shuffle.  An order's lines
    are few, so buckets are of about equal size; by default there are as many as a task for each needs.
    """
    spark = t["order_line"].sparkSession
    buckets = buckets or task_count(t["order_line"])
    stored = Tables(t)
    for name, rows in ("order_header", t["order_header"]), ("order_line", distinct_lines_by_order(t["order_line"], t["order_line"])):
        table = f"{name}_by_order_{uuid.uuid4().hex}"
        rows.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id") \
            .option("path", f"{folder}/{name}").saveAsTable(table)
        stored[name] = spark.table(table)
    return stored


def order_totals(stored) -> DataFrame:
    """Lines and units of every order, from tables that `store_lines_by_order` stored.

    Columns: order_id, customer_id, order_date, n_lines (0 if none), units (NULL if no line has a quantity).
    """
    lines = stored["order_line"].groupBy("order_id").agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"))
    return stored["order_header"].join(lines, "order_id", "left") \
        .select("order_id", "customer_id", "order_date", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "units")


def purchases_by_customer(stored) -> DataFrame:
    """Lines, units and spend of every customer with an order line, from stored tables: customer_id, n_lines, units, spend.

    Lines meet their orders where they lie; what is shuffled are sums for each customer and product.
    """
    prices = stored["product"].select("product_id", parse_amount("cost").alias("price"))
    bought = stored["order_line"].join(stored["order_header"].select("order_id", "customer_id"), "order_id") \
        .groupBy("customer_id", "product_id").agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"))
    return bought.join(prices, "product_id", "left").groupBy("customer_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,5)").alias("spend"))


# Reference SQL (DuckDB dialect).
ORDER_TOTALS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, count(l.line_item_id) AS n_lines, CAST(sum(l.quantity) AS BIGINT) AS units
FROM order_header o LEFT JOIN (SELECT DISTINCT * FROM order_line) l ON l.order_id = o.order_id GROUP BY 1, 2, 3
"""
