"""Market-basket pairs and shopper identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.text import strip_space
from mallpulse.operators.components import connected_components
from mallpulse.operators.relations import dealt
from mallpulse.sources.tables import materialize, work_dir


def co_purchased_products(t, min_orders=50) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` distinct orders.

    A pair can only reach ``min_orders`` if each of its products does, so
    (A-priori pruning) pairs are formed only between frequent products of the
    same order, and only from distinct (order, product) rows.
    Columns: product_a, product_b, n_orders.
    """
    bought = t["order_line"].select("order_id", "product_id").join(t["product"].select("product_id"), "product_id", "left_semi")
    op = dealt(bought, t["order_line"], "order_id").distinct()
    frequent = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders) \
        .select("product_id")
    fop = dealt(op.join(frequent, "product_id", "left_semi"), t["order_line"], "order_id")
    a = fop.select("order_id", F.col("product_id").alias("product_a"))
    b = fop.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")) \
        .where(F.col("n_orders") >= min_orders)


def _norm(c):
    return F.lower(strip_space(F.col(c)))


def shopper_identity_clusters(t) -> DataFrame:
    """Connected components of shoppers linked by equal email or equal name and phone.

    Each shared key links its shoppers to the key's smallest id (a star, not
    all pairs).  Only linked shoppers take part in the search for components;
    the others are clusters of their own.  Columns: customer_id, cluster_id, cluster_size.
    """
    s = t["shopper"].select("customer_id", *[_norm(c).alias(c) for c in ("email", "first_name", "last_name", "phone_number")])

    def keyed_by(*columns: str) -> DataFrame:
        # As JSON, so that no text can look like another combination of columns.
        return s.dropna(subset=list(columns)).select("customer_id", F.to_json(F.struct(*columns)).alias("k"))
    keyed = keyed_by("email").unionByName(keyed_by("first_name", "last_name", "phone_number"))
    hub = keyed.groupBy("k").agg(F.min("customer_id").alias("hub"))
    star = keyed.join(hub, "k").where(F.col("customer_id") != F.col("hub")).select(
        F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    folder = work_dir(star.sparkSession, "identity")
    groups = materialize(connected_components(star, f"{folder}/rounds"), f"{folder}/groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    linked = groups.join(sizes, "component")
    return s.select("customer_id").join(linked, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"))


# Reference SQL (DuckDB dialect): all pairs of distinct products per order, unpruned.
CO_PURCHASED_PRODUCTS_SQL = """
WITH op AS (SELECT DISTINCT ol.order_id, ol.product_id FROM order_line ol
            JOIN product p ON p.product_id = ol.product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 50
"""
