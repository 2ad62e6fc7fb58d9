"""Dense surrogate keys for new rows, independent of partitioning.

New rows get ``base + k`` where ``k`` is the row's 1-based rank in the order
of a unique column (the request id).  A global ``row_number`` window would
pull every row into one task; instead the rows are cut into ranges whose
bounds are plain values in the plan, each range is ranked by itself, and the
small table of range sizes gives each range its offset.  Rows and sizes thus
always agree on the ranges, however often the plan is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.operators.ranges import range_bounds, range_number


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of ``col``, or 0 for an empty table (one aggregate, one scalar)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(rows: DataFrame, order_col: str, base: int, id_col: str, num_partitions: int | None = None,
                before: tuple[str, ...] = (), then: tuple[str, ...] = ()) -> DataFrame:
    """Add ``id_col`` = ``base`` + 1-based rank of ``order_col`` (unique, ascending).

    The ids are consecutive and the same however the input is split. Rows may be ordered by the columns ``before``
    first, which should have few values, such as days, and by the columns ``then`` where ``order_col`` repeats.
    """
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.withColumn("_range", range_number(order_col, range_bounds(rows, order_col, n)))
    # One row per range: bounded by the number of ranges, so broadcasting it is safe.
    parts = [*before, "_range"]
    sizes = ranged.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*parts).orderBy(order_col, *then))
    return ranged.withColumn("_place", place).join(F.broadcast(offsets), parts) \
        .withColumn(id_col, F.lit(base) + F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")
