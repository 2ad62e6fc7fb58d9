"""Shopper records: one record for each person, and new records for people whom requests name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.text import name_key
from mallpulse.operators.keys import assign_keys, max_id
from mallpulse.operators.relations import spread_join
from mallpulse.plans.baskets import shopper_identity_clusters
from mallpulse.sources.batches import add_together
from mallpulse.sources.schemas import SCHEMAS
from mallpulse.sources.tables import materialize

PERSON = ("first_name", "last_name", "email")


def merge_shopper_records(t, folder: str, batch: str = "merged") -> DataFrame:
    """Merge the records of each person, linked by email or by name and phone, and give their orders to the merged one.

    A person keeps the smallest customer_id of the records, and in every other column the first value that is not
    NULL, in customer_id order.  ``folder`` gets, together or not at all: ``shopper``, the merged records;
    ``order_header``, all orders with the person's customer_id; ``customer_map``, old_customer_id and customer_id of
    every record that was merged away.  Orders of unknown customers keep their customer_id.
    Columns: customer_id, n_records, the other columns of shopper, n_orders.
    """
    people = materialize(shopper_identity_clusters(t), f"{folder}/people/{batch}")
    records = t["shopper"].join(people, "customer_id")
    columns = [field.name for field in SCHEMAS["shopper"].fields if field.name != "customer_id"]

    def first_value(name: str):
        value = F.when(F.col(name).isNotNull(), F.struct("customer_id", name))  # min passes over NULL
        return F.min(value)[name].alias(name)
    merged = records.groupBy(F.col("cluster_id").alias("person")).agg(F.count("*").alias("n_records"), *[first_value(name) for name in columns])

    moved = materialize(people.where("customer_id <> cluster_id").select(F.col("customer_id").alias("old_customer_id"), F.col("cluster_id").alias("customer_id")),
                        f"{folder}/moved/{batch}")
    owner = moved.select(F.col("old_customer_id").alias("customer_id"), F.col("customer_id").alias("_new"))
    orders = materialize(spread_join(t["order_header"], owner, "customer_id", "order_id", "left")
                         .withColumn("customer_id", F.coalesce("_new", "customer_id")).drop("_new"), f"{folder}/orders/{batch}")
    counts = orders.groupBy(F.col("customer_id").alias("person")).agg(F.count("*").alias("n_orders"))
    result = materialize(merged.join(counts, "person", "left").select(
        F.col("person").alias("customer_id"), "n_records", *columns, F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")), f"{folder}/result/{batch}")
    add_together(result.sparkSession, folder, batch, {"shopper": result, "order_header": orders, "customer_map": moved})
    return result


def register_shoppers(t, requests: DataFrame, folder: str, batch: str = "registered") -> DataFrame:
    """Add the people whom requests name by first name, last name and email, but who have no shopper record.

    People are told apart ignoring case and trailing spaces, and each is added once, as written in their first request,
    with customer_ids that follow on in the order of those requests.  The new rows are added to ``shopper`` in
    ``folder``; the result holds old and new rows with the columns of shopper.
    """
    keys = [f"_{name}" for name in PERSON]

    def keyed(df: DataFrame, *more: str) -> DataFrame:
        return df.select(*more, *PERSON, *[name_key(name).alias(key) for name, key in zip(PERSON, keys)]).dropna(subset=list(PERSON))
    named = keyed(requests, "request_id").groupBy(*keys).agg(F.min(F.struct("request_id", *PERSON)).alias("first")) \
        .join(keyed(t["shopper"]).select(*keys), keys, "left_anti").select("first.*")
    named = materialize(named, f"{folder}/named/{batch}")
    new = assign_keys(named, "request_id", max_id(t["shopper"], "customer_id"), "customer_id")
    columns = [(F.col(f.name) if f.name in (*PERSON, "customer_id") else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["shopper"].fields]
    new = materialize(new.select(*columns), f"{folder}/new/{batch}")
    add_together(new.sparkSession, folder, batch, {"shopper": new})
    return t["shopper"].unionByName(new)


# Reference SQL (DuckDB dialect).
REGISTER_SHOPPERS_SQL = """
WITH first AS (
  SELECT arg_min(first_name, request_id) AS first_name, arg_min(last_name, request_id) AS last_name, arg_min(email, request_id) AS email,
         min(request_id) AS request_id
  FROM line_request r WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shopper s WHERE lower(rtrim(s.first_name)) = lower(rtrim(r.first_name))
                    AND lower(rtrim(s.last_name)) = lower(rtrim(r.last_name)) AND lower(rtrim(s.email)) = lower(rtrim(r.email)))
  GROUP BY lower(rtrim(first_name)), lower(rtrim(last_name)), lower(rtrim(email)))
SELECT * FROM shopper
UNION ALL BY NAME
SELECT (SELECT max(customer_id) FROM shopper) + row_number() OVER (ORDER BY request_id) AS customer_id, first_name, last_name, email FROM first
"""
