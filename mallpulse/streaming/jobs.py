"""Structured Streaming jobs over arriving orders, lines and load requests.

Every job checkpoints its progress and state in a folder the caller gives,
so a stopped job restarts where it left off.  Sinks are idempotent: each
micro-batch writes its own ``batch_id=<n>`` folder exactly once, so a batch
replayed after a failure adds nothing twice, and readers take the latest
version of each key.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mallpulse.operators.keys import max_id
from mallpulse.operators.relations import dealt
from mallpulse.sources.schemas import SCHEMAS
from mallpulse.sources.tables import path_exists, write_whole

# Keep large streaming state (seen ids, running totals) off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder or a glob), with the declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, once.

    A batch replayed after a restart reads the same offsets from the same
    state, so it produces the same rows; if an earlier attempt finished
    the folder, the write is skipped and nothing is added twice.
    """
    target = f"{path}/batch_id={batch_id}"
    if path_exists(df.sparkSession, target):
        # Still evaluate the batch so its state-store updates are committed.
        df.write.format("noop").mode("append").save()
    else:
        write_whole(df, target)


def _run(query_df: DataFrame, mode: str, handler, checkpoint: str, max_batches: int | None = None) -> None:
    """Run until the available input is processed, or stop after ``max_batches`` batches.

    Stopping early models a job that is interrupted; a later run resumes from
    the checkpoint.
    """
    w = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if max_batches is None:
        w.foreachBatch(handler).trigger(availableNow=True).start().awaitTermination()
        return
    done = threading.Event()
    seen = []

    def counted(df, bid):
        handler(df, bid)
        seen.append(bid)
        if len(seen) >= max_batches:
            done.set()

    q = w.foreachBatch(counted).trigger(availableNow=True).start()
    while q.isActive and not done.is_set():
        done.wait(0.2)
    q.stop()


def latest_versions(spark: SparkSession, path: str, keys, schema_cols) -> DataFrame:
    """The last written version of every key in a changelog of ``batch_id=<n>`` folders."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*schema_cols)


# ---- running order counts per customer --------------------------------------------------------

def customer_order_counts_stream(orders: DataFrame) -> DataFrame:
    """Running count, latest order date and latest entry per customer; replayed orders count once."""
    return orders.dropDuplicates(["order_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.max("order_date").alias("last_order_date"),
        F.max("entered_at").alias("last_entered_at"))


COUNT_COLUMNS = ("customer_id", "n_orders", "last_order_date", "last_entered_at")


def run_customer_order_counts(spark, source: str, out_dir: str, checkpoint: str, files_per_batch=None,
                              max_batches=None):
    """Maintain the per-customer table at ``out_dir`` from the order stream at ``source``."""
    _use_rocksdb(spark)
    q = customer_order_counts_stream(read_stream(spark, source, "order_header", files_per_batch))
    _run(q, "update", lambda df, bid: _write_batch(df, out_dir, bid), checkpoint, max_batches=max_batches)


def read_customer_order_counts(spark, out_dir: str) -> DataFrame:
    return latest_versions(spark, out_dir, ["customer_id"], COUNT_COLUMNS)


# ---- order limit alerts ----------------------------------------------------------------------

def order_totals_stream(lines: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Running units per (order, product) of lines whose order and product exist; replays once."""
    known = lines.dropDuplicates(["line_item_id"]) \
        .join(order_header.select("order_id"), "order_id", "left_semi") \
        .join(product.select("product_id"), "product_id", "left_semi")
    return known.groupBy("order_id", "product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))


def run_order_limit_alerts(spark, source: str, order_header: DataFrame, product: DataFrame, out_dir: str,
                           checkpoint: str, limit: int = 10, files_per_batch=None, max_batches=None):
    """Write running totals to ``out_dir/totals`` and each pair's first alert to ``out_dir/alerts``."""
    _use_rocksdb(spark)
    q = order_totals_stream(read_stream(spark, source, "order_line", files_per_batch), order_header, product)

    def handle(df, bid):
        df = df.persist()
        _write_batch(df, f"{out_dir}/totals", bid)
        over = df.where(F.col("total_quantity") > limit)
        if path_exists(spark, f"{out_dir}/alerts"):
            earlier = spark.read.parquet(f"{out_dir}/alerts").where(F.col("batch_id") < bid) \
                .select("order_id", "product_id")
            over = over.join(earlier, ["order_id", "product_id"], "left_anti")
        _write_batch(over.withColumn("alerted_in_batch", F.lit(bid)), f"{out_dir}/alerts", bid)
        df.unpersist()

    _run(q, "update", handle, checkpoint, max_batches=max_batches)


def read_order_limit_alerts(spark, out_dir: str, limit: int = 10) -> DataFrame:
    """Pairs whose final total exceeds ``limit``: order_id, product_id, total_quantity."""
    totals = latest_versions(spark, f"{out_dir}/totals", ["order_id", "product_id"],
                             ("order_id", "product_id", "total_quantity"))
    return totals.where(F.col("total_quantity") > limit)


# ---- daily units with allowed lateness ---------------------------------------------------------

def order_line_stats(order_line: DataFrame) -> DataFrame:
    """Per order: distinct lines and units (static side of the daily stream)."""
    return dealt(order_line, order_line, "line_item_id").dropDuplicates(["line_item_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"))


def daily_units_stream(orders: DataFrame, line_stats: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Daily orders, lines and units; orders entered after their day plus the lateness are dropped."""
    day = F.col("order_date").cast("timestamp_ntz")
    on_time = F.col("order_date").isNotNull() & (F.col("entered_at") < day + F.expr(f"INTERVAL {lateness_days} DAYS"))
    counted = orders.where(on_time).withColumn("day_ts", day.cast("timestamp")) \
        .withWatermark("day_ts", f"{lateness_days} days") \
        .dropDuplicates(["order_id", "day_ts"])
    joined = counted.join(line_stats, "order_id", "left")
    return joined.groupBy("day_ts").agg(F.count(F.lit(1)).alias("n_orders"),
                                        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                                        F.sum("units").cast("long").alias("units"))


def run_daily_units(spark, source: str, order_line: DataFrame, out_dir: str, checkpoint: str,
                    lateness_days: int = 3, files_per_batch=None, max_batches=None, stats_dir: str | None = None):
    """Keep daily totals current at ``out_dir``; the static line stats are written once first."""
    _use_rocksdb(spark)
    stats = order_line_stats(order_line)
    if stats_dir:
        stats.write.mode("ignore").parquet(stats_dir)
        stats = spark.read.parquet(stats_dir)
    q = daily_units_stream(read_stream(spark, source, "order_header", files_per_batch), stats, lateness_days)
    _run(q, "update", lambda df, bid: _write_batch(df, out_dir, bid), checkpoint, max_batches=max_batches)


def read_daily_units(spark, out_dir: str) -> DataFrame:
    latest = latest_versions(spark, out_dir, ["day_ts"], ("day_ts", "n_orders", "n_lines", "units"))
    return latest.select(F.to_date("day_ts").alias("order_date"), "n_orders", "n_lines", "units")


# ---- days emitted once, when they close --------------------------------------------------------

CLOSED_DAYS = "order_date date, n_orders bigint, n_lines bigint, units bigint"
SHARES = 8  # groups into which the orders of one day are dealt
_CLOCK_LAG = 1000  # milliseconds that the watermark stays behind, so that rows entered at the same time are no latecomers


def closed_days_stream(orders: DataFrame, line_stats: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Totals of each day, in SHARES parts that come out together when the day's allowed lateness has passed.

    The clock is the latest ``entered_at`` of any order, counted or not. So no order may be filtered out before the
    state: those without a date, or entered too late, go to a group of their own that keeps nothing.
    """
    clock = orders.withColumn("entered", F.col("entered_at").cast("timestamp")).withWatermark("entered", f"{_CLOCK_LAG} milliseconds")
    deadline = F.date_add("order_date", lateness_days).cast("timestamp")
    rows = clock.join(line_stats, "order_id", "left").select(
        F.when(F.col("entered") < deadline, F.unix_millis(deadline)).alias("deadline"), "order_date",
        F.pmod(F.xxhash64("order_id"), F.lit(SHARES)).alias("share"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "units", "entered")

    def add_up(key, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            day, n_orders, n_lines, units = state.get
            state.remove()
            yield pd.DataFrame({"order_date": [day], "n_orders": [n_orders], "n_lines": [n_lines], "units": pd.array([units], "Int64")})
        elif pd.notna(key[0]):
            day, n_orders, n_lines, units = state.get if state.exists else (None, 0, 0, None)
            for part in parts:
                day, n_orders, n_lines = part["order_date"].iloc[0], n_orders + len(part), n_lines + int(part["n_lines"].sum())
                if part["units"].notna().any():
                    units = (units or 0) + int(part["units"].sum())
            state.update((day, n_orders, n_lines, units))
            # Fires once the watermark is later, which is when the clock has reached the deadline.
            state.setTimeoutTimestamp(int(key[0]) - _CLOCK_LAG - 1)

    return rows.groupBy("deadline", "share").applyInPandasWithState(add_up, CLOSED_DAYS, CLOSED_DAYS, "append", GroupStateTimeout.EventTimeTimeout)


def run_closed_days(spark, source: str, order_line: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = 3,
                    files_per_batch=None, max_batches=None):
    """Add each day to ``out_dir/days`` once, as soon as an order is entered at or after the end of its lateness.

    Orders must arrive in ``entered_at`` order. An order counts for its day if it was entered before the end of the
    day's lateness. The line totals of orders are written once, beside the output.
    """
    _use_rocksdb(spark)
    stats = f"{out_dir}/line_stats"
    if not path_exists(spark, stats):
        write_whole(order_line_stats(order_line), stats)
    q = closed_days_stream(read_stream(spark, source, "order_header", files_per_batch), spark.read.parquet(stats), lateness_days)
    whole = ("order_date", F.sum("n_orders").alias("n_orders"), F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"))
    _run(q, "append", lambda df, bid: _write_batch(df.groupBy(whole[0]).agg(*whole[1:]), f"{out_dir}/days", bid), checkpoint, max_batches=max_batches)


def read_closed_days(spark, out_dir: str) -> DataFrame:
    """All days that have closed so far: order_date, n_orders, n_lines, units."""
    return spark.read.schema(CLOSED_DAYS).parquet(f"{out_dir}/days").select("order_date", "n_orders", "n_lines", "units")


# ---- continuous line-item loads ----------------------------------------------------------------

def run_line_item_loader(spark, source: str, t, out_dir: str, checkpoint: str, files_per_batch=None,
                         max_batches=None):
    """Load line-item requests as they arrive; each request is processed exactly once.

    The largest existing line id is fixed on the first start and kept beside
    the checkpoint; a request's line id is that base plus its request id, so
    ids never collide and a replayed batch reproduces the same ids.
    """
    from mallpulse.plans.loaders import load_line_items

    base_dir = f"{checkpoint}/id_base"
    if path_exists(spark, f"{base_dir}/_SUCCESS"):
        base = spark.read.parquet(base_dir).first()[0]
    else:
        base = max_id(t["order_line"], "line_item_id")
        spark.createDataFrame([(base,)], "base bigint").write.mode("errorifexists").parquet(base_dir)

    def handle(df, bid):
        result = load_line_items(t, df, id_base=base).persist()
        _write_batch(result, f"{out_dir}/results", bid)
        _write_batch(result.where("status = 'accepted'").select("line_item_id", "order_id", "product_id", "quantity"),
                     f"{out_dir}/order_line", bid)
        _write_batch(result.where("status = 'rejected'").select("request_id", "reason"), f"{out_dir}/rejects", bid)
        result.unpersist()

    _run(read_stream(spark, source, "line_request", files_per_batch), "append", handle, checkpoint,
         max_batches=max_batches)


def read_line_item_loads(spark, out_dir: str) -> DataFrame:
    return latest_versions(spark, f"{out_dir}/results", ["request_id"],
                           ("request_id", "status", "reason", "line_item_id", "order_id", "product_id", "quantity"))


def glob_of(path: str) -> str:
    """A glob matching exactly one file path, since a file stream reads folders or globs."""
    return path[:-1] + f"[{path[-1]}]"

