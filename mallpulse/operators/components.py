"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.sources.tables import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Give every linked node the smallest node it can reach, itself included.

    ``links`` has two columns of one orderable type; direction, repeats and links from a node to itself do
    not matter.  Columns of the result: node, component.

    Every round turns the links towards smaller nodes twice: first each node hands its larger neighbours to
    its smallest one, then each node's smaller neighbours are tied to the smallest of them.  Chains shrink
    geometrically, so the number of rounds grows with the logarithm of the longest one.  Rounds go on until
    nothing changes and are written to new tables under ``folder``, which must be shared storage: a lost
    executor costs one round, and joins with a hub node can be split because both sides are plain scans.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).where("big > small").distinct()
    links, seen, round_no = materialize(links, f"{folder}/links-0"), None, 0
    while True:
        round_no += 1
        both = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        lowest = materialize(both.groupBy(F.col("big").alias("small")).agg(F.min("small").alias("lowest"))
                             .where("lowest < small"), f"{folder}/lowest-{round_no}")
        raised = materialize(links.join(lowest, "small", "left").select("big", F.coalesce("lowest", "small").alias("small"))
                             .distinct(), f"{folder}/raised-{round_no}")
        root = materialize(raised.groupBy("big").agg(F.min("small").alias("root")), f"{folder}/root-{round_no}")
        moved = raised.join(root, "big").where("small <> root").select(F.col("small").alias("big"), F.col("root").alias("small"))
        links = materialize(root.withColumnRenamed("root", "small").unionByName(moved).distinct(),
                            f"{folder}/links-{round_no}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    top = links.select("small").distinct()
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")) \
        .unionByName(top.select(F.col("small").alias("node"), F.col("small").alias("component")))
