import datetime as dt

from mallpulse.plans import daily_sales as D
from tests.builders import make_tables
from tests.oracle import assert_same


def test_refresh_equals_a_rebuild_and_can_be_run_again(tables, duck, scratch_dir):
    D.store_daily_sales(tables, scratch_dir + "/sales")
    for _ in range(2):
        assert_same(D.refresh_daily_sales(tables, scratch_dir + "/sales"), duck, D.REFRESH_DAILY_SALES_SQL)


def test_later_refreshes_replace_earlier_ones(spark, scratch_dir):
    """Made-up orders of one day that arrive between refreshes."""
    heads = [(i, 4, 1, dt.date(2026, 6, 1 + i // 9), dt.datetime(2026, 6, 2, i)) for i in range(10)]

    def shop(n):
        return make_tables(spark, order_header=heads[:n], product=[(1, "Mug", None, 2, None, "$2.50")], order_line=[(i, i, 1, 2) for i in range(n)])
    D.store_daily_sales(shop(1), scratch_dir)
    for n in (1, 5, 9, 10):
        got = D.refresh_daily_sales(shop(n), scratch_dir, dt.datetime(2026, 6, 2))
        assert sorted(map(tuple, got.drop("refreshed").collect())) == sorted(map(tuple, D.daily_sales(shop(n), shop(n)["order_header"]).collect()))
