"""Bulk loaders: turn name-based requests into new rows, explaining every reject.

A load converts typed values, resolves names to keys (one aggregated join
per dimension, never one lookup per request), applies its checks in a fixed
order and keeps the first failure as ``reason``.  Accepted requests are then
numbered densely after the largest existing id, in request order.  A request
yields all of its rows or none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.clock import as_timestamp, parse_time_of_day
from mallpulse.functions.text import (parse_amount, parse_cost, parse_quantity, trimmed_length)
from mallpulse.operators.keys import assign_keys, max_id
from mallpulse.operators.relations import codes
from mallpulse.operators.resolve import resolve_key
from mallpulse.plans.guards import broken_rules, rating_rule
from mallpulse.sources.batches import add_together
from mallpulse.sources.tables import materialize, work_dir

NAME_LIMIT = 100


def first_failure(*checks) -> F.Column:
    """The first (condition, reason) pair that holds, else NULL."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _lookup_reason(prefix: str, table: str):
    s = F.col(f"{prefix}_status")
    return [(s == "not_found", f"not_found:{table}"), (s == "ambiguous", f"ambiguous:{table}")]


def _too_long(cols, limit=NAME_LIMIT):
    return [(trimmed_length(c) > lim, f"too_long:{c}") for c, lim in
            ((c if isinstance(c, tuple) else (c, limit)) for c in cols)]


def finish(checked: DataFrame, reason: F.Column, ids: dict[str, int], values: dict[str, F.Column],
           order_col: str = "request_id", judge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Split on ``reason``, number accepted rows, and shape one row per request.

    ``ids`` maps each new id column to the largest existing id; ``values``
    gives the other output columns.  Rejected requests carry NULL ids and values.
    ``judge`` may give a reason to further rows, after seeing all that passed.

    Where rows are judged or numbered, the checked requests are first written once, so that the lookups behind
    them are not repeated for every step.
    """
    rows = checked.select(order_col, reason.cast("string").alias("reason"), *[v.alias(k) for k, v in values.items()])
    if ids or judge:
        folder = work_dir(checked.sparkSession, "checked")
        rows = materialize(rows, f"{folder}/requests")
        if judge:
            rows = materialize(judge(rows), f"{folder}/judged")
    passed = F.col("reason").isNull()
    rows = rows.select(order_col, F.when(passed, "accepted").otherwise("rejected").alias("status"), "reason",
                       *[F.when(passed, F.col(k)).alias(k) for k in values])
    if not ids:
        return rows
    columns = [order_col, "status", "reason", *ids, *values]
    accepted = assign_keys(rows.where("status = 'accepted'"), order_col, 0, "_rank")
    accepted = accepted.select("*", *[(F.col("_rank") + F.lit(base)).cast("bigint").alias(col) for col, base in ids.items()])
    rejected = rows.where("status = 'rejected'").select("*", *[F.lit(None).cast("bigint").alias(col) for col in ids])
    return accepted.select(*columns).unionByName(rejected.select(*columns))


def _texts(*names: str) -> dict[str, F.Column]:
    """Request columns that a load appends as they are."""
    return {n: F.col(n).cast("string") for n in names}


def write_load(result: DataFrame, folder: str, batch: str, targets: dict) -> bool:
    """Add the accepted rows to each target table, and the rejected requests to ``rejects``, all or nothing.

    ``targets`` maps a table name to its columns.  ``result`` should be a written (materialised) table so that ids do
    not shift between the writes.  False if the batch was written before.
    """
    accepted = result.where(F.col("status") == "accepted")
    rows = {name: accepted.select(*columns) for name, columns in targets.items()}
    rejects = result.where(F.col("status") == "rejected").select("request_id", "reason")
    return add_together(result.sparkSession, folder, batch, rows | {"rejects": rejects})


# ---- line items -------------------------------------------------------------------------------

def own_value_checks(requests: DataFrame) -> list:
    """Checks of a line-item request on its own values, in order."""
    q, c = F.col("quantity"), F.col("cost")
    return [
        (q.isNotNull() & parse_quantity(q).isNull(), "bad_value:quantity"),
        (c.isNotNull() & parse_cost(c).isNull(), "bad_value:cost"),
        (F.col("product_name").isNull(), "null:product_name"),
        (F.col("first_name").isNull(), "null:first_name"),
        (F.col("last_name").isNull(), "null:last_name"),
        (q.isNull(), "null:quantity"),
        *_too_long(["product_name", "first_name", "last_name", "email"]),
    ]


def accept_or_reject(requests: DataFrame) -> DataFrame:
    """Split requests on their own values: request_id, status, reason."""
    reason = first_failure(*own_value_checks(requests))
    return requests.select("request_id", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                           reason.alias("reason"))


def resolve_product_names(requests: DataFrame, product: DataFrame) -> DataFrame:
    """Resolve product name and parsed cost: request_id, match_status, product_id, n_matches."""
    r = _resolve_products(requests, product)
    return r.select("request_id", F.col("product_status").alias("match_status"),
                    "product_id", F.col("product_matches").alias("n_matches"))


def _resolve_products(requests: DataFrame, product: DataFrame, read_cost=parse_cost) -> DataFrame:
    dim = product.select("product_id", "product_name", read_cost("cost").alias("_cost"))
    req = requests.withColumn("_req_cost", read_cost("cost"))
    return resolve_key(req, dim, [("product_name", "product_name"), ("_req_cost", "_cost")],
                       "product_id", "product", normalise={"product_name"}).drop("_req_cost")


def _resolve_customers(requests: DataFrame, shopper: DataFrame) -> DataFrame:
    return resolve_key(requests, shopper, [("first_name", "first_name"), ("last_name", "last_name"),
                                           ("email", "email")],
                       "customer_id", "customer", normalise={"first_name", "last_name", "email"})


def _resolve_orders(requests: DataFrame, order_header: DataFrame) -> DataFrame:
    """The resolved shopper's orders, narrowed to the request's order_id when given.

    Adds orders_status ('ok', 'not_found', 'ambiguous') and orders_id.
    """
    heads = order_header.select("order_id", "customer_id").where(F.col("customer_id").isNotNull())
    per_customer = heads.groupBy(F.col("customer_id").alias("_cid")) \
        .agg(F.countDistinct("order_id").alias("_n_all"), F.min("order_id").alias("_first_all"))
    pairs = heads.select(F.col("order_id").alias("_oid"), F.col("customer_id").alias("_cid2"), F.lit(1).alias("_hit")) \
        .distinct()
    r = requests.join(per_customer, F.col("customer_id") == F.col("_cid"), "left") \
        .join(pairs, (F.col("order_id") == F.col("_oid")) & (F.col("customer_id") == F.col("_cid2")), "left")
    n = F.when(F.col("order_id").isNotNull(), F.coalesce("_hit", F.lit(0))) \
        .otherwise(F.coalesce("_n_all", F.lit(0)))
    found = F.when(F.col("order_id").isNotNull(), F.col("_oid")).otherwise(F.col("_first_all"))
    return (r.withColumn("orders_status", F.when(n == 0, "not_found").when(n == 1, "ok").otherwise("ambiguous"))
            .withColumn("orders_id", F.when(n == 1, found))
            .drop("_cid", "_n_all", "_first_all", "_oid", "_cid2", "_hit"))


def resolve_customer_orders(requests: DataFrame, shopper: DataFrame, order_header: DataFrame) -> DataFrame:
    """Shopper by names and email, then that shopper's order: request_id, match_status, customer_id, order_id."""
    r = _resolve_orders(_resolve_customers(requests, shopper), order_header)
    status = F.when(F.col("customer_status") != "ok", F.concat(F.col("customer_status"), F.lit(":customer"))) \
        .when(F.col("orders_status") != "ok", F.concat(F.col("orders_status"), F.lit(":orders"))) \
        .otherwise(F.lit("ok"))
    return r.select("request_id", status.alias("match_status"), "customer_id",
                    F.when(status == "ok", F.col("orders_id")).alias("order_id"))


def line_item_checks(t, requests: DataFrame) -> tuple[DataFrame, F.Column, dict[str, F.Column]]:
    """Line-item requests with their lookups, the first check that fails, and the values of a line."""
    r = _resolve_products(requests, t["product"], parse_amount)  # a line's cost has no upper bound
    r = _resolve_customers(r, t["shopper"])
    r = _resolve_orders(r, t["order_header"])
    q = F.col("quantity")
    reason = first_failure(
        (q.isNotNull() & parse_quantity(q).isNull(), "bad_value:quantity"),
        (F.col("cost").isNotNull() & parse_amount("cost").isNull(), "bad_value:cost"),
        *_lookup_reason("product", "product"),
        *_lookup_reason("customer", "customer"),
        *_lookup_reason("orders", "orders"),
        (q.isNull(), "null:quantity"),
    )
    return r, reason, {"order_id": F.col("orders_id"), "product_id": F.col("product_id"), "quantity": parse_quantity("quantity")}


def load_line_items(t, requests: DataFrame | None = None, id_base: int | None = None, rules: tuple[str, ...] = (),
                    order_units: DataFrame | None = None) -> DataFrame:
    """New order lines from requests naming product, cost, shopper and optional order.

    Accepted lines are numbered densely after the largest existing line id, in
    request order.  With ``id_base`` (continuous loads) a line's id is
    ``id_base + request_id`` instead, stable across batches and restarts.
    Columns: request_id, status, reason, line_item_id, order_id, product_id, quantity.

    Requests that pass all checks but break one of the business ``rules`` (see `guards.LINE_RULES`) are rejected with
    reason ``rule:<name>``.  ``order_units``, stored totals of each order and product, saves adding up all stored lines.
    """
    req = requests if requests is not None else t["line_request"]
    r, reason, values = line_item_checks(t, req.select("request_id", "product_name", "cost", "first_name", "last_name", "email",
                                                       "quantity", "order_id"))
    judge = (lambda rows: broken_rules(t, rows, rules, order_units)) if rules else None
    if id_base is not None:
        values = {"line_item_id": F.lit(id_base) + F.col("request_id"), **values}
        return finish(r, reason, {}, values, judge=judge)
    return finish(r, reason, {"line_item_id": max_id(t["order_line"], "line_item_id")}, values, judge=judge)


LINE_ITEM_COLUMNS = ("line_item_id", "order_id", "product_id", "quantity")


# ---- orders -----------------------------------------------------------------------------------

def load_orders(t, requests: DataFrame, as_of=None) -> DataFrame:
    """New orders from requests naming the order type and the shopper, dated on ``as_of``.

    Request columns: request_id, order_type_name, first_name, last_name, email.
    Columns: request_id, status, reason, order_id, customer_id, order_type_id, order_date, entered_at.
    """
    now = as_timestamp(as_of)
    r = _resolve_customers(requests, t["shopper"])
    types = codes(t, "order_type")
    r = resolve_key(r, types, [("order_type_name", "code_name")], "code_id", "order_type", normalise={"code_name"})
    reason = first_failure(*_lookup_reason("customer", "customer"), *_lookup_reason("order_type", "order_type"))
    return finish(r, reason, {"order_id": max_id(t["order_header"], "order_id")},
                  {"customer_id": F.col("customer_id"), "order_type_id": F.col("order_type_id"),
                   "order_date": F.lit(now.date()), "entered_at": F.lit(now).cast("timestamp_ntz")})


ORDER_COLUMNS = ("order_id", "order_type_id", "customer_id", "order_date", "entered_at")


# ---- products and product types ---------------------------------------------------------------

def load_products(t, requests: DataFrame) -> DataFrame:
    """New products, each with a new product type of its own, even for a known type name.

    Request columns: request_id, product_name, product_type_name, product_type_descr,
    product_descr, cost.  Columns: request_id, status, reason, product_type_id, product_id, cost and the
    request's texts.
    """
    c = F.col("cost")
    reason = first_failure(
        (c.isNotNull() & parse_cost(c).isNull(), "bad_value:cost"),
        (F.col("product_type_name").isNull(), "null:product_type_name"),
        (F.col("product_name").isNull(), "null:product_name"),
        *_too_long(["product_name", "product_type_name", "product_type_descr", "product_descr"]),
    )
    return finish(requests, reason,
                  {"product_type_id": max_id(t["ref_code"], "code_id"), "product_id": max_id(t["product"], "product_id")},
                  {"cost": parse_cost("cost"), **_texts("product_name", "product_descr", "product_type_name", "product_type_descr")})


# ---- reviews ----------------------------------------------------------------------------------

def load_reviews(t, requests: DataFrame, rules: tuple[str, ...] = ()) -> DataFrame:
    """New reviews naming the product, its type, and the rating by short name and description.

    Request columns: request_id, review_name, review_descr, product_name, product_type_name,
    rating_short_name, rating_descr.  Columns: request_id, status, reason, review_id, product_id, rating_id,
    review_name, review_descr.  With rules=("rating_out_of_range",), a rating whose value is not 0 to 5 is rejected.
    """
    r = resolve_key(requests, codes(t, "product_type"), [("product_type_name", "code_name")], "code_id",
                    "product_type", normalise={"code_name"})
    r = resolve_key(r, t["product"], [("product_name", "product_name"), ("product_type_id", "product_type_id")],
                    "product_id", "product", normalise={"product_name"})
    r = resolve_key(r, codes(t, "rating"), [("rating_short_name", "code_name"), ("rating_descr", "code_descr")],
                    "code_id", "rating", normalise={"code_name", "code_descr"})
    reason = first_failure(*_lookup_reason("product_type", "product_type"), *_lookup_reason("product", "product"),
                           *_lookup_reason("rating", "rating"), *_too_long(["review_name", "review_descr"]))
    judge = (lambda rows: rating_rule(t, rows)) if "rating_out_of_range" in rules else None
    return finish(r, reason, {"review_id": max_id(t["product_review"], "review_id")},
                  {"product_id": F.col("product_id"), "rating_id": F.col("rating_id"), **_texts("review_name", "review_descr")}, judge=judge)


REVIEW_COLUMNS = ("review_id", "review_name", "review_descr", "product_id", "rating_id")


# ---- stores -----------------------------------------------------------------------------------

def load_stores(t, requests: DataFrame) -> DataFrame:
    """New stores naming their location and store type.

    Request columns: request_id, store_name, location_name, phone_number, store_type_name.
    Columns: request_id, status, reason, store_id, location_id, store_type_id, store_name, phone_number.
    """
    r = resolve_key(requests, codes(t, "location"), [("location_name", "code_name")], "code_id", "location",
                    normalise={"code_name"})
    r = resolve_key(r, codes(t, "store_type"), [("store_type_name", "code_name")], "code_id", "store_type",
                    normalise={"code_name"})
    reason = first_failure(*_lookup_reason("location", "location"), *_lookup_reason("store_type", "store_type"),
                           (F.col("store_name").isNull(), "null:store_name"),
                           *_too_long([("store_name", 100), ("phone_number", 20)]))
    return finish(r, reason, {"store_id": max_id(t["shop"], "store_id")},
                  {"location_id": F.col("location_id"), "store_type_id": F.col("store_type_id"),
                   **_texts("store_name", "phone_number")})


# ---- malls ------------------------------------------------------------------------------------

def load_malls(t, requests: DataFrame, existing_locations: DataFrame | None = None) -> DataFrame:
    """A mall location and the mall pointing to it, from one request: both or neither.

    Request columns: request_id, address, mall_location_descr, mall_name, mall_descr.
    Columns: request_id, status, reason, mall_location_id, mall_id and the request's texts.
    """
    reason = first_failure((F.col("address").isNull(), "null:address"),
                           (F.col("mall_name").isNull(), "null:mall_name"),
                           *_too_long(["address", "mall_location_descr", "mall_name", "mall_descr"]))
    base_loc = max_id(existing_locations, "mall_location_id") if existing_locations is not None else 0
    return finish(requests, reason, {"mall_location_id": base_loc, "mall_id": max_id(t["ref_code"], "code_id")},
                  _texts("address", "mall_location_descr", "mall_name", "mall_descr"))


# ---- schedules --------------------------------------------------------------------------------

def load_schedules(t, requests: DataFrame) -> DataFrame:
    """Opening-hour rows naming the day and the store, with times as text.

    Request columns: request_id, day_name, store_name, open_time, close_time (text).
    Columns: request_id, status, reason, schedule_id, store_id, day_id, open_time, close_time.
    """
    r = resolve_key(requests, codes(t, "day"), [("day_name", "code_name")], "code_id", "day",
                    normalise={"code_name"})
    r = resolve_key(r, t["shop"], [("store_name", "store_name")], "store_id", "store", normalise={"store_name"})
    reason = first_failure((parse_time_of_day("open_time").isNull(), "bad_value:open_time"),
                           (parse_time_of_day("close_time").isNull(), "bad_value:close_time"),
                           *_lookup_reason("day", "day"), *_lookup_reason("store", "store"))
    return finish(r, reason, {"schedule_id": max_id(t["store_schedule"], "schedule_id")},
                  {"store_id": F.col("store_id"), "day_id": F.col("day_id"),
                   "open_time": parse_time_of_day("open_time"), "close_time": parse_time_of_day("close_time")})


# ---- manufacturer links -----------------------------------------------------------------------

def load_manufacturer_products(t, requests: DataFrame) -> DataFrame:
    """Maker-product links naming the product with its cost and the manufacturer.

    Request columns: request_id, product_name, cost (decimal), manufacturer_name.
    Columns: request_id, status, reason, manufacturer_product_id, manufacturer_id, product_id.
    """
    r = resolve_key(requests, codes(t, "manufacturer"), [("manufacturer_name", "code_name")], "code_id",
                    "manufacturer", normalise={"code_name"})
    dim = t["product"].select("product_id", "product_name", parse_amount("cost").alias("_cost"))
    r = resolve_key(r, dim, [("product_name", "product_name"), ("cost", "_cost")], "product_id", "product",
                    normalise={"product_name"})
    reason = first_failure(*_lookup_reason("manufacturer", "manufacturer"), *_lookup_reason("product", "product"))
    return finish(r, reason, {"manufacturer_product_id": max_id(t["maker_product"], "manufacturer_product_id")},
                  {"manufacturer_id": F.col("manufacturer_id"), "product_id": F.col("product_id")})


# ---- keys -------------------------------------------------------------------------------------

def assign_request_keys(requests: DataFrame, existing_ids: DataFrame, id_col: str) -> DataFrame:
    """request_id, new_id: dense ids after the largest existing ``id_col``, in request order."""
    base = max_id(existing_ids, id_col)
    return assign_keys(requests.select("request_id"), "request_id", base, "new_id")


def parent_child_keys(requests: DataFrame, parent_base: int, child_base: int) -> DataFrame:
    """request_id, product_type_id, product_id: both ids from the request's rank."""
    n = assign_keys(requests.select("request_id"), "request_id", 0, "_k")
    return n.select("request_id", (F.col("_k") + parent_base).alias("product_type_id"),
                    (F.col("_k") + child_base).alias("product_id"))


# Reference SQL (DuckDB dialect).  DuckDB would read '3.5' as 4, so the
# digits-only pattern guards every cast.
PARSE_QUANTITY_SQL = """
SELECT request_id,
  CASE WHEN regexp_full_match(trim(quantity, ' \t\n\r'), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(quantity, ' \t\n\r') AS INTEGER) END AS quantity,
  CASE WHEN quantity IS NULL THEN 'null'
       WHEN regexp_full_match(trim(quantity, ' \t\n\r'), '[+-]?[0-9]+')
            AND TRY_CAST(trim(quantity, ' \t\n\r') AS INTEGER) IS NOT NULL THEN 'ok'
       ELSE 'bad' END AS parse_status
FROM line_request
"""

ASSIGN_KEYS_SQL = """
SELECT request_id, coalesce((SELECT max(line_item_id) FROM order_line), 0)
       + row_number() OVER (ORDER BY request_id) AS new_id
FROM line_request
"""

# White space as Java's \s sees it, for DuckDB's trim.
_WS = "' \t\n\r\f" + chr(11) + "'"
_COST_TEXT = f"trim(regexp_replace({{c}}, '[$,]', '', 'g'), {_WS})"
_COST_SQL = (f"CASE WHEN regexp_full_match({_COST_TEXT}, '[+-]?[0-9]+([.][0-9]+)?') "
             f"THEN TRY_CAST({_COST_TEXT} AS DECIMAL(10,5)) END")
_QTY_TEXT = f"trim({{c}}, {_WS})"
_QTY_SQL = f"CASE WHEN regexp_full_match({_QTY_TEXT}, '[+-]?[0-9]+') THEN TRY_CAST({_QTY_TEXT} AS INTEGER) END"


def cost_sql(col: str) -> str:
    """DuckDB expression reading a typed cost like :func:`parse_cost`."""
    return _COST_SQL.replace("{c}", col)


def amount_sql(col: str) -> str:
    """DuckDB expression reading a typed cost like :func:`parse_amount`."""
    return cost_sql(col).replace("DECIMAL(10,5)", "DECIMAL(38,5)")


def quantity_sql(col: str) -> str:
    """DuckDB expression reading a quantity like :func:`parse_quantity`."""
    return _QTY_SQL.replace("{c}", col)


PARSE_COST_SQL = f"""
SELECT product_id, {cost_sql('cost')} AS cost,
       CASE WHEN cost IS NULL THEN 'null' WHEN {cost_sql('cost')} IS NOT NULL THEN 'ok' ELSE 'bad' END AS parse_status
FROM product
"""

ACCEPT_OR_REJECT_SQL = f"""
WITH r AS (
  SELECT request_id, CASE
    WHEN quantity IS NOT NULL AND {quantity_sql('quantity')} IS NULL THEN 'bad_value:quantity'
    WHEN cost IS NOT NULL AND {cost_sql('cost')} IS NULL THEN 'bad_value:cost'
    WHEN product_name IS NULL THEN 'null:product_name'
    WHEN first_name IS NULL THEN 'null:first_name'
    WHEN last_name IS NULL THEN 'null:last_name'
    WHEN quantity IS NULL THEN 'null:quantity'
    WHEN length(rtrim(product_name)) > 100 THEN 'too_long:product_name'
    WHEN length(rtrim(first_name)) > 100 THEN 'too_long:first_name'
    WHEN length(rtrim(last_name)) > 100 THEN 'too_long:last_name'
    WHEN length(rtrim(email)) > 100 THEN 'too_long:email'
  END AS reason FROM line_request)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r
"""

_LINE_LOOKUPS_SQL = f"""
WITH r AS (SELECT *, {cost_sql('cost')} AS pc FROM line_request),
pk AS (
  SELECT lower(rtrim(product_name)) AS k, {cost_sql('cost')} AS c, count(DISTINCT product_id) AS n,
         min(product_id) AS id
  FROM product WHERE product_name IS NOT NULL AND {cost_sql('cost')} IS NOT NULL GROUP BY 1, 2),
ck AS (
  SELECT lower(rtrim(first_name)) AS f, lower(rtrim(last_name)) AS l, lower(rtrim(email)) AS e,
         count(DISTINCT customer_id) AS n, min(customer_id) AS id
  FROM shopper WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL GROUP BY 1, 2, 3),
oc AS (SELECT customer_id, count(DISTINCT order_id) AS n, min(order_id) AS id FROM order_header GROUP BY 1),
j AS (
  SELECT r.request_id, r.quantity, r.cost, r.order_id AS req_order, coalesce(pk.n, 0) AS pn,
         CASE WHEN pk.n = 1 THEN pk.id END AS pid, coalesce(ck.n, 0) AS cn, CASE WHEN ck.n = 1 THEN ck.id END AS cid
  FROM r
  LEFT JOIN pk ON pk.k = lower(rtrim(r.product_name)) AND pk.c = r.pc
  LEFT JOIN ck ON ck.f = lower(rtrim(r.first_name)) AND ck.l = lower(rtrim(r.last_name))
              AND ck.e = lower(rtrim(r.email))),
j2 AS (
  SELECT j.*,
    CASE WHEN req_order IS NOT NULL
         THEN (SELECT count(DISTINCT o.order_id) FROM order_header o WHERE o.order_id = j.req_order AND o.customer_id = j.cid)
         ELSE coalesce(oc.n, 0) END AS onum,
    CASE WHEN req_order IS NOT NULL THEN req_order ELSE oc.id END AS oid
  FROM j LEFT JOIN oc ON oc.customer_id = j.cid)
"""

RESOLVE_PRODUCT_NAMES_SQL = _LINE_LOOKUPS_SQL + """
SELECT request_id, CASE WHEN pn = 0 THEN 'not_found' WHEN pn = 1 THEN 'ok' ELSE 'ambiguous' END AS match_status,
       pid AS product_id, pn AS n_matches FROM j
"""

RESOLVE_CUSTOMER_ORDERS_SQL = _LINE_LOOKUPS_SQL + """
SELECT request_id,
  CASE WHEN cn = 0 THEN 'not_found:customer' WHEN cn > 1 THEN 'ambiguous:customer'
       WHEN onum = 0 THEN 'not_found:orders' WHEN onum > 1 THEN 'ambiguous:orders' ELSE 'ok' END AS match_status,
  cid AS customer_id, CASE WHEN cn = 1 AND onum = 1 THEN oid END AS order_id
FROM j2
"""

LOAD_LINE_ITEMS_SQL = _LINE_LOOKUPS_SQL + f""",
reasons AS (
  SELECT j2.*, CASE
    WHEN quantity IS NOT NULL AND {quantity_sql('quantity')} IS NULL THEN 'bad_value:quantity'
    WHEN cost IS NOT NULL AND {amount_sql('cost')} IS NULL THEN 'bad_value:cost'
    WHEN pn = 0 THEN 'not_found:product' WHEN pn > 1 THEN 'ambiguous:product'
    WHEN cn = 0 THEN 'not_found:customer' WHEN cn > 1 THEN 'ambiguous:customer'
    WHEN onum = 0 THEN 'not_found:orders' WHEN onum > 1 THEN 'ambiguous:orders'
    WHEN quantity IS NULL THEN 'null:quantity' END AS reason
  FROM j2)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN (SELECT coalesce(max(line_item_id), 0) FROM order_line)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS line_item_id,
  CASE WHEN reason IS NULL THEN oid END AS order_id, CASE WHEN reason IS NULL THEN pid END AS product_id,
  CASE WHEN reason IS NULL THEN {quantity_sql('quantity')} END AS quantity
FROM reasons
"""
