"""SQL access: the derived metrics as SQL functions and the reports as named views.

Tables are exposed as temporary views; the functions are SQL functions whose
correlated subqueries Spark decorrelates into one aggregate and a left join,
so evaluating them for every id is a single pass, not one query per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.plans import reports as R

METRIC_FUNCTIONS_SQL = {
    "total_orders": """
CREATE OR REPLACE TEMPORARY FUNCTION total_orders(cid BIGINT) RETURNS INT
RETURN (SELECT CAST(count(*) AS INT) FROM order_header o WHERE o.customer_id = cid)""",
    "num_stores": """
CREATE OR REPLACE TEMPORARY FUNCTION num_stores(mid BIGINT) RETURNS INT
RETURN (SELECT CAST(count(*) AS INT) FROM mall_store ms JOIN shop s ON s.store_id = ms.store_id
        WHERE ms.mall_id = mid)""",
    "rating_percent": """
CREATE OR REPLACE TEMPORARY FUNCTION rating_percent(pid BIGINT) RETURNS INT
RETURN (SELECT CAST((sum(rt.code_value) div (count(*) * 5)) * 100 AS INT)
        FROM (SELECT DISTINCT review_id, product_id, rating_id FROM product_review) rv
        JOIN ref_code rt ON rt.code_id = rv.rating_id AND rt.code_set = 'rating'
        WHERE rv.product_id = pid)""",
    "total_products": """
CREATE OR REPLACE TEMPORARY FUNCTION total_products(mid BIGINT) RETURNS INT
RETURN (SELECT CAST(count(*) AS INT) FROM maker_product mp JOIN product p ON p.product_id = mp.product_id
        WHERE mp.manufacturer_id = mid)""",
}

METRIC_CALLS_SQL = """
SELECT 'total_orders' AS function_name, customer_id AS id, total_orders(customer_id) AS value FROM shopper
UNION ALL
SELECT 'num_stores', code_id, num_stores(code_id) FROM ref_code WHERE code_set = 'mall'
UNION ALL
SELECT 'rating_percent', product_id, rating_percent(product_id) FROM product
UNION ALL
SELECT 'total_products', code_id, total_products(code_id) FROM ref_code WHERE code_set = 'manufacturer'
"""


def register_tables(spark: SparkSession, t) -> None:
    """Expose every table as a temporary view under its own name."""
    for name, df in t.items():
        df.createOrReplaceTempView(name)


def register_metric_functions(spark: SparkSession, t) -> None:
    """Register total_orders, num_stores, rating_percent and total_products for SQL use."""
    register_tables(spark, t)
    for ddl in METRIC_FUNCTIONS_SQL.values():
        spark.sql(ddl)


def sql_metric_functions(spark: SparkSession, t) -> DataFrame:
    """Every metric function evaluated for every id: function_name, id, value."""
    register_metric_functions(spark, t)
    return spark.sql(METRIC_CALLS_SQL)


REPORT_VIEWS = ("repeat_customers", "store_category_customers", "weekday_category_customers",
                "recent_heavy_buyers")


def register_report_views(spark: SparkSession, t, names: dict | None = None, as_of=None) -> dict[str, DataFrame]:
    """Publish the four as-written reports as temporary views (lazy; nothing is stored)."""
    p = names or R.busiest_names(t)
    views = {
        "repeat_customers": R.repeat_customers(t, p["store"], p["mall"], p["manufacturer"]),
        "store_category_customers": R.store_category_customers(t, p["mall"], p["store"], "Clothing"),
        "weekday_category_customers": R.weekday_category_customers(t, p["mall"], "Shoes", "Saturday"),
        "recent_heavy_buyers": R.recent_heavy_buyers(t, p["mall"], "Clothing", as_of=as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def report_sql_views(spark: SparkSession, t, names: dict | None = None) -> DataFrame:
    """Rows each report view returns when selected from SQL: view_name, n_rows."""
    register_report_views(spark, t, names)
    parts = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS n_rows FROM {v}") for v in REPORT_VIEWS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("n_rows").cast("long"))
