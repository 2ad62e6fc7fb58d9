"""Reading and writing the retail tables.

Every table is read as Parquet with its declared schema (no inference), so
column pruning and filter pushdown reach the scan.  Writers append to, or
create, Parquet directories whose paths the caller gives; none deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.sources.schemas import SCHEMAS, TABLES

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Tables(dict):
    """Mapping from table name to a lazily read DataFrame."""

    def __missing__(self, name: str) -> DataFrame:
        raise KeyError(f"unknown table {name!r}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, data_dir: str, names=TABLES) -> Tables:
    """Read the retail tables stored as ``<data_dir>/<name>.parquet``."""
    data_dir = data_dir.rstrip("/")
    return Tables({n: read_table(spark, f"{data_dir}/{n}.parquet", n) for n in names})


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run on storage that all executors share.

    It lies in the folder that ``spark.checkpoint.dir`` names or, where that is unset, in /tmp/mallpulse on the
    session's default file system. On a cluster that must be a shared one; a local one would spread the data over the
    machines' own disks, so it is refused.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        hadoop = spark._jvm.org.apache.hadoop.fs
        base = hadoop.FileSystem.get(spark._jsc.hadoopConfiguration()).makeQualified(hadoop.Path("/tmp")).toString()
        if base.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/mallpulse/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_whole(df: DataFrame, path: str) -> None:
    """Write a new folder ``path`` that is there with all of its rows or not at all.

    The rows go to a folder beside it that readers pass over, which then gets its name; an attempt that stops midway
    is never read. Shared storage must rename folders in one step, as HDFS does.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not rename {attempt} to {path}")


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let jobs that end in this block give back the disk space of their shuffles at once."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and read it back, cutting its lineage.

    A written table survives executor loss, unlike cached or locally
    checkpointed blocks, and later stages read it instead of recomputing it.
    So the shuffle files behind it are dropped as soon as it is written.
    """
    with _shuffles_dropped(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, table: str | None = None) -> None:
    """Append rows to a Parquet table directory.

    With ``table``, the rows take the declared columns and types of that table; columns that ``df`` lacks are NULL.
    """
    if table:
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[table].fields])
    df.write.mode("append").parquet(path)
