"""Small hand-made retail tables for unit tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

from mallpulse.sources.schemas import ACTIVITY_TABLES, SCHEMAS, TABLES


def make_tables(spark, **rows):
    """A table mapping with the given rows; other tables are empty."""
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLES + ACTIVITY_TABLES}


TS = dt.datetime(2026, 5, 1, 12, 0)


def codes():
    return [
        (1, "product_type", "Alcohol", None, None, None),
        (2, "product_type", "Clothing", None, None, None),
        (3, "product_type", "clothing ", None, None, None),
        (4, "order_type", "Online", None, None, None),
        (5, "rating", "Good", "four stars", 4, None),
        (6, "rating", "Poor", "two stars", 2, None),
        (7, "rating", "Six", "above", 6, None),
        (8, "manufacturer", "Acme & Sons", None, None, None),
        (9, "mall", "North Mall", None, None, "1 Main St"),
        (10, "mall", "NORTH MALL ", None, None, "2 Main St"),
        (11, "day", "Saturday", None, None, None),
        (12, "manufacturer", "Other Co", None, None, None),
    ]
