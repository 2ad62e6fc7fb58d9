"""Bounded random samples of documents, the same however the table is split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASHES = 1 << 40


def sample_ids(rows: DataFrame, group: str, n: int) -> DataFrame:
    """About ``n`` rows of each group, and never more, those whose doc_id has the smallest hash: the columns of ``rows``.

    Groups are few, such as languages. Each is first cut down to the share of all hashes that holds about 2 * n of its
    rows, so that a group with most of the table is no more to sort than any other.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(HASHES))
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size"))
    near = rows.join(F.broadcast(sizes), group).where(place.cast("double") * F.col("_size") < F.lit(2.0 * n * HASHES)).drop("_size")
    order = Window.partitionBy(group).orderBy(place, "doc_id")
    return near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place")
