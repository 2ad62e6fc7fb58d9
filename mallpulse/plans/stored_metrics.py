"""The derived metrics kept in a store and brought up to date by changes alone.

Every metric is a sum over the rows of one table, so rows that are added or removed only change the sums of the ids they
name. The store keeps signed sums, one row for each metric, id and batch of changes; adding a batch reads the changed
rows and nothing else. A changed row is one that is removed as it was and added as it is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.relations import codes, distinct_reviews
from mallpulse.sources.batches import add_together, added_rows

METRICS = {"total_orders": "order_header", "num_stores": "mall_store", "product_rating": "product_review", "total_products": "maker_product"}
_SUMS = "metric string, id bigint, n bigint, total bigint"


def _counted(t, metric: str, rows: DataFrame) -> DataFrame:
    """id and value of each row that counts for the metric, as `metrics` defines it; rows of missing parents do not."""
    if metric == "total_orders":
        return rows.select(F.col("customer_id").alias("id"), F.lit(0).alias("value"))
    if metric == "num_stores":
        return rows.join(t["shop"], "store_id", "left_semi").select(F.col("mall_id").alias("id"), F.lit(0).alias("value"))
    if metric == "total_products":
        return rows.join(t["product"], "product_id", "left_semi").select(F.col("manufacturer_id").alias("id"), F.lit(0).alias("value"))
    ratings = codes(t, "rating").select(F.col("code_id").alias("rating_id"), F.col("code_value").alias("value"))
    return distinct_reviews({"product_review": rows}).join(F.broadcast(ratings), "rating_id").select(F.col("product_id").alias("id"), "value")


def change_metrics(t, folder: str, batch: str, added: Mapping[str, DataFrame], removed: Mapping[str, DataFrame]) -> bool:
    """Bring the stored metrics up to date with rows added to and removed from their tables.

    Both map a table name to rows of that table; other names are passed over. ``t`` gives shops, products and codes.
    Each id that the rows name gets one signed sum. False if the batch was applied before, which changes nothing.
    """
    parts = []
    for metric, table in METRICS.items():
        for sign, changes in (1, added), (-1, removed):
            if table in changes:
                parts.append(_counted(t, metric, changes[table]).select(
                    F.lit(metric).alias("metric"), "id", F.lit(sign).alias("n"), (F.col("value") * sign).alias("total")))
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part)
    sums = sums.groupBy("metric", "id").agg(F.sum("n").alias("n"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")).where("n <> 0 or total <> 0")
    return add_together(t["ref_code"].sparkSession, folder, batch, {"metric_sums": sums})


def store_metrics(t, folder: str) -> bool:
    """Count everything once and start the store with it."""
    return change_metrics(t, folder, "stored", {table: t[table] for table in METRICS.values()}, {})


def stored_metrics(t, folder: str) -> DataFrame:
    """The metrics as of the last batch: metric, id, value.

    There is one row for each shopper, mall, product and manufacturer; value is 0, or NULL for a rating, where nothing counts.
    """
    ids = t["shopper"].select(F.lit("total_orders").alias("metric"), F.col("customer_id").alias("id")) \
        .unionByName(t["product"].select(F.lit("product_rating").alias("metric"), F.col("product_id").alias("id")))
    for metric, code_set in ("num_stores", "mall"), ("total_products", "manufacturer"):
        ids = ids.unionByName(codes(t, code_set).select(F.lit(metric).alias("metric"), F.col("code_id").alias("id")))
    sums = added_rows(ids.sparkSession, folder, "metric_sums", _SUMS).groupBy("metric", "id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rating = F.when(F.col("n") > 0, F.expr("(total * 100) div (n * 5)"))
    return ids.join(sums, ["metric", "id"], "left").select(
        "metric", "id", F.when(F.col("metric") == "product_rating", rating).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("value"))
