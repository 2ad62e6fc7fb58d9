"""A copy of the tables in which every foreign key holds.

A row whose parent is missing would be dropped by some joins and kept by others, so reports over raw tables disagree.
The copy leaves out such rows, and all rows that depend on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.relations import dealt
from mallpulse.plans.integrity import foreign_key_violations, foreign_keys_of, not_null_violations
from mallpulse.sources.schemas import CONDITIONAL_REQUIRED, KEY_COLUMN, REQUIRED, SCHEMAS
from mallpulse.sources.tables import write_whole

PARENTS_FIRST = ("ref_code", "shop", "shopper", "product", "mall_store", "store_schedule", "store_product", "maker_product",
                 "product_review", "review_comment", "order_header", "order_line", "card_purchase")
# References that are cleared, and never remove a row, when the row they name does not stay.
OPTIONAL = ("schedule_id", "store_product_id")
LEFT_OUT = "row_key bigint, own_fault boolean"


def rows_left_out(t, table: str, left_out: dict[str, DataFrame]) -> DataFrame:
    """Keys of the rows of ``table`` that cannot stay, given those of its parents: row_key, own_fault.

    Only keys and references are read, and every join has a plain scan on both sides, so adaptive execution can split
    a parent that very many rows name. Rows that share a key stay or go together.
    """
    own = [not_null_violations(t, (table,))]
    dependent = []
    needed = [fk for fk in foreign_keys_of(table) if fk[1] not in OPTIONAL]
    if needed:
        own.append(foreign_key_violations(t, (table,)).where(~F.col("fk_column").isin(*OPTIONAL)))
    for _, col, parent, _ in needed:
        gone = left_out[parent].select(F.col("row_key").alias(col))
        dependent.append(t[table].select(F.col(KEY_COLUMN[table]).alias("row_key"), col).join(gone, col, "left_semi"))
    faults = [rows.select("row_key", F.lit(True).alias("own_fault")) for rows in own] \
        + [rows.select("row_key", F.lit(False).alias("own_fault")) for rows in dependent]
    return reduce(DataFrame.unionByName, faults).groupBy("row_key").agg(F.max("own_fault").alias("own_fault"))


def publish_consistent_tables(t, folder: str) -> DataFrame:
    """Write the rows that stay to ``<folder>/<table>.parquet`` and list those left out.

    A row stays if it has all required values and each row that it names stays too. A shop's schedule and a product's
    store link are optional: they become NULL when the row they name does not stay. Repeated rows are written once.
    Columns: table_name, row_key, own_fault (whether the row itself lacks a value or names a row that does not exist,
    and not only depends on rows left out).
    """
    spark = t["ref_code"].sparkSession
    left_out, kept = {}, {}
    for table in PARENTS_FIRST:
        path = f"{folder}/left_out/table_name={table}"
        write_whole(rows_left_out(t, table, left_out), path)
        left_out[table] = spark.read.schema(LEFT_OUT).parquet(path)
        key = KEY_COLUMN[table]
        kept[table] = dealt(t[table].where(F.col(key).isNotNull()), t[table], key).dropDuplicates([key]) \
            .join(left_out[table].select(F.col("row_key").alias(key)), key, "left_anti")
    for table in PARENTS_FIRST:
        rows = kept[table]
        for _, col, parent, _ in foreign_keys_of(table):
            if col in OPTIONAL:
                there = kept[parent].select(F.col(KEY_COLUMN[parent]).alias("_there"))
                rows = rows.join(there, F.col(col) == F.col("_there"), "left").withColumn(col, F.col("_there"))
        write_whole(rows.select(*SCHEMAS[table].names), f"{folder}/{table}.parquet")
    return spark.read.schema(f"{LEFT_OUT}, table_name string").parquet(f"{folder}/left_out") \
        .select("table_name", "row_key", "own_fault")


# Reference SQL (DuckDB dialect): one step for each table, which judges its rows against the judged rows of its parents.
def _judged_sql(table: str) -> str:
    key = KEY_COLUMN[table]
    own = [f"c.{col} IS NULL" for col in REQUIRED[table]]
    own += [f"c.{col} IS NULL AND c.code_set = '{code_set}'" for tab, col, code_set in CONDITIONAL_REQUIRED if tab == table]
    joins, gone = "", ["false"]
    for i, (_, col, parent, code_set) in enumerate(fk for fk in foreign_keys_of(table) if fk[1] not in OPTIONAL):
        joins += f" LEFT JOIN judged_{parent} p{i} ON p{i}.k = c.{col}" + (f" AND p{i}.code_set = '{code_set}'" if code_set else "")
        own.append(f"p{i}.k IS NULL")
        gone.append(f"p{i}.own OR p{i}.dependent")
    extra = ", any_value(c.code_set) AS code_set" if table == "ref_code" else ""
    return (f"judged_{table} AS (SELECT c.{key} AS k, bool_or({' OR '.join(own)}) AS own, "
            f"coalesce(bool_or({' OR '.join(gone)}), false) AS dependent{extra} FROM {table} c{joins} GROUP BY c.{key})")


CONSISTENT_TABLES_SQL = "WITH " + ",\n".join(map(_judged_sql, PARENTS_FIRST)) + "\n" + "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, k AS row_key, own AS own_fault FROM judged_{table} WHERE own OR dependent"
    for table in PARENTS_FIRST)
