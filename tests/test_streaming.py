import datetime as dt

import pytest
from pyspark.sql import functions as F

from mallpulse.plans import loaders as L
from mallpulse.plans import rules as RU
from mallpulse.streaming import jobs as J
from tests.oracle import assert_same


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_inputs(spark, tables):
    import tempfile
    d = tempfile.mkdtemp(prefix="mallpulse-stream-")
    # Orders arrive in entry order: one file per quarter of the span, written oldest first.
    heads = tables["order_header"]
    cuts = ["2024-01-01", "2025-01-01", "2025-09-01", "2026-03-01", "2027-01-01"]
    for lo, hi in zip(cuts, cuts[1:]):
        heads.where((F.col("entered_at") >= F.lit(lo).cast("timestamp_ntz"))
                    & (F.col("entered_at") < F.lit(hi).cast("timestamp_ntz"))) \
            .coalesce(1).write.mode("append").parquet(f"{d}/order_header")
    # Replays: every line once more in a later file.
    lines = tables["order_line"]
    lines.repartition(3).unionByName(lines.where(F.col("line_item_id") % 7 == 0)).repartition(4) \
        .write.parquet(f"{d}/order_line")
    tables["line_request"].repartition(3).write.parquet(f"{d}/line_request")
    return d


def test_customer_counts_survive_restart(spark, tables, split_inputs, scratch_dir):
    src = f"{split_inputs}/order_header"
    J.run_customer_order_counts(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", files_per_batch=1, max_batches=2)
    J.run_customer_order_counts(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", files_per_batch=1)
    J.run_customer_order_counts(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", files_per_batch=1)
    want = tables["order_header"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.max("order_date").alias("last_order_date"),
        F.max("entered_at").alias("last_entered_at"))
    assert rows(J.read_customer_order_counts(spark, f"{scratch_dir}/out")) == rows(want)


def test_alerts_once_and_totals_final(spark, tables, split_inputs, scratch_dir):
    src = f"{split_inputs}/order_line"
    args = (spark, src, tables["order_header"], tables["product"], f"{scratch_dir}/out", f"{scratch_dir}/ck")
    J.run_order_limit_alerts(*args, files_per_batch=1, max_batches=1)
    J.run_order_limit_alerts(*args, files_per_batch=1)
    got = J.read_order_limit_alerts(spark, f"{scratch_dir}/out")
    assert rows(got) == rows(RU.order_limit_exceeded_intended(tables))
    alerts = spark.read.parquet(f"{scratch_dir}/out/alerts")
    assert alerts.count() == alerts.select("order_id", "product_id").distinct().count()


def test_daily_units_drop_late_orders(spark, tables, split_inputs, scratch_dir):
    J.run_daily_units(spark, f"{split_inputs}/order_header", tables["order_line"], f"{scratch_dir}/out",
                      f"{scratch_dir}/ck", files_per_batch=1, max_batches=2, stats_dir=f"{scratch_dir}/stats")
    J.run_daily_units(spark, f"{split_inputs}/order_header", tables["order_line"], f"{scratch_dir}/out",
                      f"{scratch_dir}/ck", files_per_batch=1, stats_dir=f"{scratch_dir}/stats")
    got = J.read_daily_units(spark, f"{scratch_dir}/out")
    oh = tables["order_header"].where(F.col("order_date").isNotNull() & (
        F.col("entered_at") < F.col("order_date").cast("timestamp_ntz") + F.expr("INTERVAL 3 DAYS")))
    stats = J.order_line_stats(tables["order_line"])
    want = oh.join(stats, "order_id", "left").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.sum("units").cast("long").alias("units"))
    assert rows(got) == rows(want)


def test_line_loads_exactly_once(spark, tables, split_inputs, scratch_dir):
    src = f"{split_inputs}/line_request"
    J.run_line_item_loader(spark, src, tables, f"{scratch_dir}/out", f"{scratch_dir}/ck", files_per_batch=1,
                           max_batches=1)
    J.run_line_item_loader(spark, src, tables, f"{scratch_dir}/out", f"{scratch_dir}/ck", files_per_batch=1)
    got = J.read_line_item_loads(spark, f"{scratch_dir}/out")
    batch = L.load_line_items(tables)
    cols = ["request_id", "status", "reason", "order_id", "product_id", "quantity"]
    assert rows(got.select(*cols)) == rows(batch.select(*cols))
    ids = got.where("status = 'accepted'").select("line_item_id")
    top = tables["order_line"].agg(F.max("line_item_id")).first()[0]
    assert ids.distinct().count() == ids.count() and ids.where(F.col("line_item_id") <= top).count() == 0
    appended = spark.read.parquet(f"{scratch_dir}/out/order_line")
    assert appended.count() == ids.count()


CLOSED_DAYS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_line) GROUP BY order_id)
SELECT order_date, count(*) AS n_orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines, CAST(sum(units) AS BIGINT) AS units
FROM order_header LEFT JOIN l USING (order_id)
WHERE entered_at < order_date + INTERVAL 3 DAY AND order_date + INTERVAL 3 DAY <= (SELECT max(entered_at) FROM order_header)
GROUP BY order_date"""


def test_each_day_comes_out_once_when_it_closes(spark, tables, duck, split_inputs, scratch_dir):
    args = (spark, f"{split_inputs}/order_header", tables["order_line"], f"{scratch_dir}/out", f"{scratch_dir}/ck")
    J.run_closed_days(*args, files_per_batch=1, max_batches=2)
    early = rows(J.read_closed_days(spark, f"{scratch_dir}/out"))
    for _ in range(2):  # the rest, and once more without new orders
        J.run_closed_days(*args, files_per_batch=1)
    got = J.read_closed_days(spark, f"{scratch_dir}/out")
    assert_same(got, duck, CLOSED_DAYS_SQL)
    assert 0 < len(early) < got.count() and set(early) <= set(rows(got))


def test_orders_that_do_not_count_still_move_the_clock(spark, tables, scratch_dir):
    """Made-up orders: the last one has no date, and it is entered exactly when the first day closes."""
    heads = [(1, 1, 1, dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 9)), (2, 1, 1, dt.date(2026, 6, 1), dt.datetime(2026, 6, 3, 23, 59, 59, 999999)),
             (3, 1, 1, dt.date(2026, 6, 2), dt.datetime(2026, 6, 3, 23, 59, 59, 999999)), (4, 1, 1, None, dt.datetime(2026, 6, 4))]
    spark.createDataFrame(heads, tables["order_header"].schema).coalesce(1).write.parquet(f"{scratch_dir}/heads")
    lines = spark.createDataFrame([(1, 1, 1, None), (2, 2, 1, None)], tables["order_line"].schema)
    J.run_closed_days(spark, f"{scratch_dir}/heads", lines, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert rows(J.read_closed_days(spark, f"{scratch_dir}/out")) == [(dt.date(2026, 6, 1), 2, 2, None)]


def test_a_half_written_batch_adds_nothing(spark, scratch_dir):
    good = spark.range(3)
    broken = good.select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        J._write_batch(broken, f"{scratch_dir}/log", 0)
    for _ in range(2):  # the replay after the restart, and another one
        J._write_batch(good, f"{scratch_dir}/log", 0)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/log").collect()) == [0, 1, 2]
