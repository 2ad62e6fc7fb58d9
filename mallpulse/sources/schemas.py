"""Declared schemas of the raw retail tables.

Every table is read with its declared schema, never inferred.  The first
column of each table is its key.  ``REQUIRED`` lists the columns the retail
model declares NOT NULL, ``LIMITS`` the character limits of text columns, and
``FOREIGN_KEYS`` the declared references between tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "ref_code": "code_id bigint, code_set string, code_name string, code_descr string, "
    "code_value int, address string",
    "shop": "store_id bigint, store_name string, location_id bigint, schedule_id bigint, "
    "phone_number string, store_type_id bigint",
    "mall_store": "mall_store_id bigint, mall_id bigint, store_id bigint",
    "store_schedule": "schedule_id bigint, store_id bigint, day_id bigint, open_time bigint, "
    "close_time bigint",
    "shopper": "customer_id bigint, first_name string, last_name string, address string, "
    "city string, state string, zip string, area_code int, email string, date_of_birth date, "
    "phone_number string, create_date date",
    "product": "product_id bigint, product_name string, store_product_id bigint, "
    "product_type_id bigint, product_descr string, cost string",
    "store_product": "store_product_id bigint, store_id bigint, product_id bigint",
    "maker_product": "manufacturer_product_id bigint, manufacturer_id bigint, product_id bigint",
    "product_review": "review_id bigint, review_name string, review_descr string, "
    "product_id bigint, rating_id bigint",
    "order_header": "order_id bigint, order_type_id bigint, customer_id bigint, order_date date, "
    "entered_at timestamp_ntz",
    "order_line": "line_item_id bigint, order_id bigint, product_id bigint, quantity int",
    "line_request": "request_id bigint, received_at timestamp_ntz, product_name string, "
    "cost string, first_name string, last_name string, email string, quantity string, "
    "order_id bigint",
}

# Tables that hang on the others: what customers wrote with a review, and till purchases that belong to no order.
_ACTIVITY_DDL = {
    "review_comment": "comment_id bigint, review_id bigint, comment_body string, review_date date",
    "card_purchase": "purchase_id bigint, customer_id bigint, product_id bigint, quantity int, bought_on date",
}

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}


def _struct(ddl: str) -> T.StructType:
    fields = [part.strip().split() for part in ddl.split(",")]
    return T.StructType([T.StructField(name, _TYPES[typ], True) for name, typ in fields])


SCHEMAS: dict[str, T.StructType] = {name: _struct(ddl) for name, ddl in (_DDL | _ACTIVITY_DDL).items()}

TABLES: tuple[str, ...] = tuple(_DDL)
ACTIVITY_TABLES: tuple[str, ...] = tuple(_ACTIVITY_DDL)

# The key of every table is its first column.
KEY_COLUMN: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Code sets that live in ref_code.
CODE_SETS = ("store_type", "order_type", "day", "rating", "product_type", "location", "mall",
             "manufacturer")


def _all_but(table: str, *optional: str) -> tuple[str, ...]:
    return tuple(f.name for f in SCHEMAS[table].fields if f.name not in optional)


# Columns the retail model declares NOT NULL.  ref_code is special: code_value
# is required for rating codes and address for mall codes (see CONDITIONAL_REQUIRED).
REQUIRED: dict[str, tuple[str, ...]] = {
    "ref_code": ("code_id", "code_set", "code_name"),
    "shop": _all_but("shop", "schedule_id", "phone_number"),
    "mall_store": _all_but("mall_store"),
    "store_schedule": _all_but("store_schedule"),
    "shopper": ("customer_id", "first_name", "last_name"),
    "product": _all_but("product", "store_product_id", "product_descr", "cost"),
    "store_product": _all_but("store_product"),
    "maker_product": _all_but("maker_product"),
    "product_review": _all_but("product_review", "review_name", "review_descr"),
    "order_header": _all_but("order_header"),
    "order_line": _all_but("order_line"),
    "line_request": (),
    "review_comment": _all_but("review_comment"),
    "card_purchase": _all_but("card_purchase", "quantity"),
}

# (table, column, code_set): the column is required only on rows of that code set.
CONDITIONAL_REQUIRED = (
    ("ref_code", "code_value", "rating"),
    ("ref_code", "address", "mall"),
)

# Character limits of text columns, counted after removing trailing spaces.
LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "ref_code": (("code_name", 100), ("code_descr", 100), ("address", 100)),
    "shop": (("store_name", 100), ("phone_number", 20)),
    "shopper": (("first_name", 100), ("last_name", 100), ("address", 100), ("city", 100),
                ("state", 50), ("zip", 10), ("email", 100), ("phone_number", 20)),
    "product": (("product_name", 100), ("product_descr", 100), ("cost", 100)),
    "product_review": (("review_name", 100), ("review_descr", 100)),
}

# (child table, column, parent table, code set or None).  A code reference
# needs a ref_code row with that code_id in the named code set.
FOREIGN_KEYS: tuple[tuple[str, str, str, str | None], ...] = (
    ("shop", "location_id", "ref_code", "location"),
    ("shop", "store_type_id", "ref_code", "store_type"),
    ("shop", "schedule_id", "store_schedule", None),
    ("mall_store", "mall_id", "ref_code", "mall"),
    ("mall_store", "store_id", "shop", None),
    ("store_schedule", "store_id", "shop", None),
    ("store_product", "store_id", "shop", None),
    ("store_schedule", "day_id", "ref_code", "day"),
    ("product", "store_product_id", "store_product", None),
    ("product", "product_type_id", "ref_code", "product_type"),
    ("store_product", "product_id", "product", None),
    ("maker_product", "product_id", "product", None),
    ("product_review", "product_id", "product", None),
    ("order_line", "product_id", "product", None),
    ("maker_product", "manufacturer_id", "ref_code", "manufacturer"),
    ("product_review", "rating_id", "ref_code", "rating"),
    ("order_header", "order_type_id", "ref_code", "order_type"),
    ("order_header", "customer_id", "shopper", None),
    ("order_line", "order_id", "order_header", None),
    ("review_comment", "review_id", "product_review", None),
    ("card_purchase", "customer_id", "shopper", None),
    ("card_purchase", "product_id", "product", None),
)
