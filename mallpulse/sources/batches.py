"""Rows that appear in several tables together, or not at all.

A folder of batches holds one subfolder for each table and, in ``batches``, one row for each finished batch, written
last. Rows count only once that row is there, so a job that stops between two tables leaves nothing that readers see,
and a batch that is already there is not added again. One job at a time may add to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mallpulse.sources.schemas import SCHEMAS
from mallpulse.sources.tables import Tables, append, path_exists

_FINISHED = "batch string, attempt string, tables array<string>"


def finished_batches(spark: SparkSession, folder: str) -> list:
    """Batches whose rows count: batch, attempt, tables."""
    if not path_exists(spark, f"{folder}/batches"):
        return []
    return spark.read.schema(_FINISHED).parquet(f"{folder}/batches").orderBy("batch").collect()  # one row for each load


def add_together(spark: SparkSession, folder: str, batch: str, rows: dict[str, DataFrame]) -> bool:
    """Add rows to several tables of ``folder`` at once; False if ``batch`` was added before.

    Rows of a declared table take its columns and types. Each frame should be a written table or a plain selection
    of one, so that ids do not shift between the writes.
    """
    if any(done.batch == batch for done in finished_batches(spark, folder)):
        return False
    attempt = uuid.uuid4().hex
    for name, new in rows.items():
        append(new, f"{folder}/{name}/{attempt}", name if name in SCHEMAS else None)
    spark.createDataFrame([(batch, attempt, list(rows))], _FINISHED).coalesce(1).write.mode("append").parquet(f"{folder}/batches")
    return True


def added_rows(spark: SparkSession, folder: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All rows that finished batches added to a table; ``schema`` may be left out for declared tables."""
    schema = schema or SCHEMAS[name]
    paths = [f"{folder}/{name}/{done.attempt}" for done in finished_batches(spark, folder) if name in done.tables]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def with_added_rows(t, folder: str) -> Tables:
    """The tables ``t``, each with the rows that finished batches of ``folder`` added to it."""
    spark = t["ref_code"].sparkSession
    names = {name for done in finished_batches(spark, folder) for name in done.tables} & set(t)
    return Tables(dict(t) | {name: t[name].unionByName(added_rows(spark, folder, name)) for name in names})
