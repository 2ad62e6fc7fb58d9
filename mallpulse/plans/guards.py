"""Business rules for the rows of a load, judged by the orders and products that the load touches.

The audits in `rules` read the whole history. A load asks less: whether its own rows break a rule together with what
is stored. Only the stored rows that share a key with the load are looked at, and the units already ordered can come
from stored totals instead of all order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.relations import codes, distinct_lines, products_of_type
from mallpulse.plans.rules import low_rated_products

LINE_RULES = ("underage_purchases", "low_rated_manufacturer", "order_limit_exceeded")
MIN_AGE = 21
ORDER_LIMIT = 10


def order_units(order_line: DataFrame) -> DataFrame:
    """Units of each product in each order, repeated lines once: order_id, product_id, units."""
    return distinct_lines({"order_line": order_line}).groupBy("order_id", "product_id").agg(F.sum("quantity").cast("long").alias("units"))


def over_limit(lines: DataFrame, stored: DataFrame, step: str, limit: int = ORDER_LIMIT) -> DataFrame:
    """Steps in which an order would get more than ``limit`` units of one product: order_id, product_id, step.

    ``lines`` are judged step by step, such as day by day. The lines of a step count together; they are added to the
    stored units if these allow it, and are left out of all later steps if not.
    """
    new = lines.groupBy("order_id", "product_id", F.col(step).alias("step")).agg(F.sum("quantity").cast("long").alias("units"))
    steps = new.groupBy("order_id", "product_id").agg(F.sort_array(F.collect_list(F.struct("step", "units"))).alias("steps"))
    before = stored.join(steps, ["order_id", "product_id"], "left_semi").groupBy("order_id", "product_id").agg(F.sum("units").alias("before"))
    none = F.filter(F.transform("steps", lambda s: s["step"]), lambda s: F.lit(False))

    def judge(state, s):
        total = state["total"] + s["units"]
        return F.when(total > limit, F.struct(state["total"].alias("total"), F.concat(state["over"], F.array(s["step"])).alias("over"))) \
            .otherwise(F.struct(total.alias("total"), state["over"].alias("over")))
    start = F.struct(F.coalesce("before", F.lit(0)).cast("long").alias("total"), none.alias("over"))
    return steps.join(before, ["order_id", "product_id"], "left") \
        .select("order_id", "product_id", F.explode(F.aggregate("steps", start, judge)["over"]).alias("step"))


def broken_rules(t, rows: DataFrame, rules: tuple[str, ...] = LINE_RULES, stored: DataFrame | None = None, step: str | None = None) -> DataFrame:
    """Give new order lines that break a rule the reason ``rule:<name>``.

    ``rows`` has order_id, product_id, quantity and reason; rows that have a reason already are left as they are. The
    rules apply in the order of `LINE_RULES`, each to the rows that passed the ones before:
    underage_purchases, alcohol in an order dated before its shopper turned 21; low_rated_manufacturer, a product whose
    manufacturer has more than ten products with a review below 3; order_limit_exceeded, more than ten units of a
    product in one order, together with the ``stored`` units (from `order_units`; all stored lines by default).
    """
    if unknown := set(rules) - set(LINE_RULES):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    passed = F.col("reason").isNull()
    if "underage_purchases" in rules:
        alcohol = products_of_type(t, "Alcohol").distinct().withColumn("_alcohol", F.lit(True))
        touched = rows.where(passed).join(alcohol, "product_id", "left_semi").select("order_id").distinct()
        minors = t["order_header"].select("order_id", "customer_id", "order_date").join(touched, "order_id", "left_semi") \
            .join(t["shopper"].select("customer_id", "date_of_birth"), "customer_id") \
            .where(F.col("order_date") < F.add_months("date_of_birth", 12 * MIN_AGE)).select("order_id", F.lit(True).alias("_minor")).distinct()
        rows = rows.join(alcohol, "product_id", "left").join(minors, "order_id", "left") \
            .withColumn("reason", F.when(passed & F.col("_alcohol") & F.col("_minor"), "rule:underage_purchases").otherwise(F.col("reason"))) \
            .drop("_alcohol", "_minor")
    if "low_rated_manufacturer" in rules:
        low = low_rated_products(t).withColumn("_low", F.lit(True))
        rows = rows.join(low, "product_id", "left") \
            .withColumn("reason", F.when(passed & F.col("_low"), "rule:low_rated_manufacturer").otherwise(F.col("reason"))).drop("_low")
    if "order_limit_exceeded" in rules:
        rows = rows.withColumn("_step", F.col(step) if step else F.lit(0))
        over = over_limit(rows.where(passed), stored if stored is not None else order_units(t["order_line"]), "_step") \
            .select("order_id", "product_id", F.col("step").alias("_step"), F.lit(True).alias("_over"))
        rows = rows.join(over, ["order_id", "product_id", "_step"], "left") \
            .withColumn("reason", F.when(passed & F.col("_over"), "rule:order_limit_exceeded").otherwise(F.col("reason"))).drop("_over", "_step")
    return rows


def rating_rule(t, rows: DataFrame, lowest: int = 0, highest: int = 5) -> DataFrame:
    """Give new reviews (rating_id, reason) whose rating lies outside the range the reason ``rule:rating_out_of_range``."""
    bad = codes(t, "rating").where(~F.col("code_value").between(lowest, highest)).select(F.col("code_id").alias("rating_id"), F.lit(True).alias("_bad"))
    return rows.join(F.broadcast(bad), "rating_id", "left") \
        .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_bad"), "rule:rating_out_of_range").otherwise(F.col("reason"))).drop("_bad")
