"""Orders and order lines from line requests: new orders for those that name none, and loads day by day under the rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.text import parse_amount, parse_quantity
from mallpulse.operators.keys import assign_keys, max_id
from mallpulse.operators.relations import spread_join
from mallpulse.plans.guards import ORDER_LIMIT, broken_rules, order_units
from mallpulse.plans.loaders import (_lookup_reason, _resolve_customers, _resolve_products, amount_sql, first_failure, line_item_checks,
                                     quantity_sql)
from mallpulse.sources.batches import add_together, added_rows
from mallpulse.sources.tables import materialize

DAILY_RULES = ("underage_purchases", "order_limit_exceeded")
_RESULTS = "request_id bigint, status string, reason string, line_item_id bigint, order_id bigint, product_id bigint, quantity int"
_UNITS = "order_id bigint, product_id bigint, units bigint"


def orders_from_requests(t, requests: DataFrame, folder: str, batch: str = "orders") -> DataFrame:
    """New orders with their lines from requests that name no order, one order for each shopper and day.

    A request counts if its quantity is a whole number from 1 to 10 and if exactly one product has its name and cost
    and exactly one shopper its names and email.  A shopper's requests for one product on one day are one line; lines
    of more than ten units are left out, and orders without lines are not made.

    Orders go to ``order_header`` and lines to ``order_line`` of ``folder`` together or not at all; requests that
    ended up in no order go to ``rejects`` with their reason.
    Columns: line_item_id, order_id, customer_id, order_date, product_id, quantity.
    """
    r = requests.where("order_id is null").select("request_id", "received_at", "product_name", "cost", "first_name", "last_name", "email", "quantity")
    r = _resolve_customers(_resolve_products(r, t["product"], parse_amount), t["shopper"])
    quantity = parse_quantity("quantity")
    reason = first_failure((~F.coalesce(quantity.between(1, ORDER_LIMIT), F.lit(False)), "bad_value:quantity"),
                           *_lookup_reason("product", "product"), *_lookup_reason("customer", "customer"))
    checked = materialize(r.select("request_id", "customer_id", F.to_date("received_at").alias("order_date"), "received_at", "product_id",
                                   quantity.alias("quantity"), reason.alias("reason")), f"{folder}/checked/{batch}")

    usable, line = checked.where("reason is null"), ["customer_id", "order_date", "product_id"]
    lines = materialize(usable.groupBy(*line).agg(F.sum("quantity").alias("units"), F.max("received_at").alias("entered_at")), f"{folder}/lines/{batch}")
    kept = lines.where(F.col("units") <= ORDER_LIMIT)
    orders = materialize(assign_keys(kept.groupBy("customer_id", "order_date").agg(F.max("entered_at").alias("entered_at")), "customer_id",
                                     max_id(t["order_header"], "order_id"), "order_id", then=("order_date",)), f"{folder}/orders/{batch}")
    new = kept.drop("entered_at").join(orders.drop("entered_at"), ["customer_id", "order_date"])
    new = materialize(assign_keys(new, "order_id", max_id(t["order_line"], "line_item_id"), "line_item_id", then=("product_id",))
                      .select("line_item_id", "order_id", "customer_id", "order_date", "product_id", F.col("units").cast("int").alias("quantity")),
                      f"{folder}/new/{batch}")

    too_many = spread_join(usable, lines.where(F.col("units") > ORDER_LIMIT).select(*line), line, "request_id") \
        .select("request_id", F.lit("too_many:quantity").alias("reason"))
    rejects = checked.where("reason is not null").select("request_id", "reason").unionByName(too_many)
    add_together(new.sparkSession, folder, batch, {"order_header": orders, "order_line": new, "rejects": rejects})
    return new


def load_daily_requests(t, requests: DataFrame, folder: str) -> DataFrame:
    """Load the line requests that ``folder`` has not seen yet, day by day, under the business rules for orders.

    The requests received on one day are judged together with all lines stored or accepted before.  Days follow each
    other in one pass: only the units of an order and product carry over from day to day, so each such pair is judged
    by itself.  Stored units are added up once, on the first load into the folder, and then kept up to date there.

    Accepted lines, their units, and the outcome of every request are added together, so a load that stops midway
    leaves nothing, and one that is repeated loads no request twice.  Line ids follow the day, then request_id.
    Columns: request_id, status, reason, line_item_id, order_id, product_id, quantity, for all requests loaded so far.
    """
    spark = requests.sparkSession
    add_together(spark, folder, "stored", {"order_units": order_units(t["order_line"])})
    seen = added_rows(spark, folder, "results", _RESULTS)
    new = requests.join(seen.select("request_id"), "request_id", "left_anti")
    checks, reason, values = line_item_checks(t, new)
    work, batch = f"{folder}/work/{uuid.uuid4().hex}", f"requests-{uuid.uuid4().hex}"
    rows = materialize(checks.select("request_id", F.to_date("received_at").alias("day"), reason.alias("reason"),
                                     *[value.alias(name) for name, value in values.items()]), f"{work}/checked")
    judged = materialize(broken_rules(t, rows, DAILY_RULES, added_rows(spark, folder, "order_units", _UNITS), "day"), f"{work}/judged")

    base = max(max_id(t["order_line"], "line_item_id"), max_id(seen, "line_item_id"))
    accepted = assign_keys(judged.where("reason is null"), "request_id", base, "line_item_id", before=("day",)).withColumn("status", F.lit("accepted"))
    rejected = judged.where("reason is not null").select(
        "request_id", F.lit("rejected").alias("status"), "reason", F.lit(None).cast("bigint").alias("line_item_id"),
        *[F.lit(None).cast(judged.schema[name].dataType).alias(name) for name in values])
    results = materialize(accepted.select(*rejected.columns).unionByName(rejected), f"{work}/results")
    lines = results.where("status = 'accepted'")
    if not results.isEmpty():
        add_together(spark, folder, batch, {
            "order_line": lines, "results": results, "rejects": results.where("status = 'rejected'").select("request_id", "reason"),
            "order_units": lines.groupBy("order_id", "product_id").agg(F.sum("quantity").cast("long").alias("units"))})
    return added_rows(spark, folder, "results", _RESULTS)


# Reference SQL (DuckDB dialect).
ORDERS_FROM_REQUESTS_SQL = f"""
WITH p AS (
  SELECT lower(rtrim(product_name)) AS name, {amount_sql('cost')} AS cost, min(product_id) AS product_id
  FROM product GROUP BY 1, 2 HAVING count(DISTINCT product_id) = 1),
s AS (
  SELECT lower(rtrim(first_name)) AS f, lower(rtrim(last_name)) AS l, lower(rtrim(email)) AS e, min(customer_id) AS customer_id
  FROM shopper GROUP BY 1, 2, 3 HAVING count(DISTINCT customer_id) = 1),
lines AS (
  SELECT s.customer_id, CAST(r.received_at AS DATE) AS order_date, p.product_id, sum({quantity_sql('r.quantity')}) AS quantity
  FROM line_request r JOIN p ON p.name = lower(rtrim(r.product_name)) AND p.cost = {amount_sql('r.cost')}
  JOIN s ON s.f = lower(rtrim(r.first_name)) AND s.l = lower(rtrim(r.last_name)) AND s.e = lower(rtrim(r.email))
  WHERE r.order_id IS NULL AND {quantity_sql('r.quantity')} BETWEEN 1 AND 10 GROUP BY 1, 2, 3),
kept AS (
  SELECT *, (SELECT max(order_id) FROM order_header) + dense_rank() OVER (ORDER BY customer_id, order_date) AS order_id
  FROM lines WHERE quantity <= 10)
SELECT (SELECT max(line_item_id) FROM order_line) + row_number() OVER (ORDER BY order_id, product_id) AS line_item_id,
       order_id, customer_id, order_date, product_id, CAST(quantity AS INTEGER) AS quantity
FROM kept
"""
