"""Relational building blocks shared by the reports, rules and loaders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.text import name_key


def codes(t, code_set: str) -> DataFrame:
    """Rows of one code set of the shared code table."""
    return t["ref_code"].where(F.col("code_set") == code_set)


def code_ids_named(t, code_set: str, name) -> DataFrame:
    """Ids of the codes of ``code_set`` whose name matches ``name`` (case and trailing spaces ignored).

    ``name=None`` selects every code of the set.
    """
    c = codes(t, code_set)
    if name is not None:
        c = c.where(name_key("code_name") == name_key(F.lit(name)))
    return c.select(F.col("code_id"))


TASK_ROWS = 500_000  # rows of a large table that one task sorts or collapses


def task_count(table: DataFrame) -> int:
    """Tasks among which to deal a stored table, so that none gets many more than TASK_ROWS rows."""
    return max(math.ceil(table.count() / TASK_ROWS), int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` to tasks by the hash of ``keys``, in shares that stay small however large the table is.

    Adaptive execution merges shares by their compressed bytes, and short rows compress so well that millions of them
    would land in one task's memory.  ``table`` is the stored table that the rows come from: Parquet files tell its
    number of rows without being read.
    """
    if table.count() <= TASK_ROWS * table.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(task_count(table), *keys)


def distinct_lines(t) -> DataFrame:
    """Order lines with replayed copies collapsed, one row per line_item_id."""
    return t["order_line"].dropDuplicates(["line_item_id"])


def distinct_lines_by_order(lines: DataFrame, order_line: DataFrame) -> DataFrame:
    """Collapse replayed ``lines``, which come from the table ``order_line``, after one shuffle on order_id.

    Copies share their order, so deduplicating on (order_id, line_item_id)
    equals deduplicating on line_item_id, and the hash partitioning on
    order_id also serves later per-order aggregates and joins to the order
    table: one shuffle of the line table instead of two.  Orders are small
    groups, so this partitioning is not skewed by hot products or customers.
    """
    return dealt(lines, order_line, "order_id").dropDuplicates(["order_id", "line_item_id"])


def lines_of_orders(lines: DataFrame, order_line: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ``lines`` whose order is among ``orders``.

    A semi join would be moved before the shuffle of `distinct_lines_by_order` and replace it by one of its own, whose
    shares can become too large for a task's memory.
    """
    return distinct_lines_by_order(lines, order_line).join(orders.select("order_id").distinct(), "order_id")


def distinct_reviews(t) -> DataFrame:
    """Reviews with repeated copies collapsed, one row per review_id."""
    return t["product_review"].dropDuplicates(["review_id"])


def existing(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` names an existing ``parent`` row (inner-join semantics)."""
    pk = parent_key or key
    p = parent.select(F.col(pk).alias(key))
    return df.join(p, key, "left_semi")


SALTS = 16  # tasks over which the rows of one frequent key are dealt


def spread_join(rows: DataFrame, per_key: DataFrame, key: str | list[str], deal_by: str, how: str = "inner",
                table: DataFrame | None = None) -> DataFrame:
    """Join a large table to a table with few rows for each ``key``, without one task for a frequent key.

    ``per_key`` is repeated SALTS times, and ``rows`` are dealt over the copies by the hash of ``deal_by``.
    With ``table``, the stored table that the rows come from, tasks get small shares of them (see `dealt`).
    """
    keys = [*([key] if isinstance(key, str) else key), "_salt"]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(deal_by), F.lit(SALTS)).cast("int"))
    if table is not None:
        salted = dealt(salted, table, *keys)
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, keys, how).drop("_salt")


def rated_reviews(t) -> DataFrame:
    """Distinct reviews joined to their rating code: review_id, product_id, rating_id, rating."""
    ratings = codes(t, "rating").select(F.col("code_id").alias("rating_id"),
                                        F.col("code_value").alias("rating"))
    return distinct_reviews(t).select("review_id", "product_id", "rating_id").join(ratings, "rating_id")


def stocking_paths(t, store=None, mall=None) -> DataFrame:
    """One row per stocking path: a store_product row of the product and a mall_store row of its store.

    The store must exist in ``shop``.  ``store`` and ``mall`` restrict the
    shop name and the mall code name (case and trailing spaces ignored).
    Columns: product_id, store_id, mall_id.
    """
    shops = t["shop"].select("store_id", "store_name")
    if store is not None:
        shops = shops.where(name_key("store_name") == name_key(F.lit(store)))
    links = t["mall_store"].select("store_id", "mall_id")
    if mall is not None:
        links = links.join(code_ids_named(t, "mall", mall).withColumnRenamed("code_id", "mall_id"),
                           "mall_id", "left_semi")
    sp = t["store_product"].select("store_id", "product_id")
    return sp.join(shops.select("store_id"), "store_id").join(links, "store_id")


def product_weights(paths: DataFrame, name: str = "w") -> DataFrame:
    """Number of rows per product: (product_id, <name>)."""
    return paths.groupBy("product_id").agg(F.count(F.lit(1)).alias(name))


def products_of_type(t, product_type) -> DataFrame:
    """Existing products whose type code is named ``product_type``: product_id."""
    types = code_ids_named(t, "product_type", product_type).withColumnRenamed("code_id", "product_type_id")
    return t["product"].select("product_id", "product_type_id").join(types, "product_type_id", "left_semi") \
        .select("product_id")


def with_customer(lines: DataFrame, t, need_shopper: bool = True,
                  order_cols=("customer_id",)) -> DataFrame:
    """Join lines to their order (and require the order's shopper to exist)."""
    orders = t["order_header"].select("order_id", *order_cols)
    if need_shopper and "customer_id" in order_cols:
        orders = existing(orders, t["shopper"], "customer_id")
    return lines.join(orders, "order_id")
