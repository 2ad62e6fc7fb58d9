import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mallpulse.functions import (age_in_years, cost_status, format_ticks, name_key, parse_cost,
                                 parse_quantity, parse_time_of_day, quantity_status)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_cost_formats(spark):
    texts = ["85.00", "$85.00", "$85", "$1,299.99", "  12.5  ", "12,50", "N/A", "", None, "-3.25",
             "99999.999994", "99999.999995", "100000", "1.2.3", ".5", "$ 7 "]
    rows = one_col(spark, texts).select("v", parse_cost("v").alias("c"), cost_status("v").alias("s")).collect()
    got = {r.v: (r.c, r.s) for r in rows}
    assert got["85.00"] == (Decimal("85.00000"), "ok")
    assert got["$85"] == (Decimal("85.00000"), "ok")
    assert got["$1,299.99"] == (Decimal("1299.99000"), "ok")
    assert got["  12.5  "][0] == Decimal("12.50000")
    assert got["12,50"][0] == Decimal("1250.00000")
    assert got["N/A"] == (None, "bad") and got[""] == (None, "bad") and got[None] == (None, "null")
    assert got["-3.25"][0] == Decimal("-3.25000")
    assert got["99999.999994"][0] == Decimal("99999.99999")
    assert got["99999.999995"] == (None, "bad")  # rounds up to 100000, out of range
    assert got["100000"] == (None, "bad") and got["1.2.3"] == (None, "bad") and got[".5"] == (None, "bad")
    assert got["$ 7 "][0] == Decimal("7.00000")


def test_quantity_text(spark):
    texts = [" 2 ", "2.5", "two", "-3", "99999999999", None, "", "+4", "2147483647", "2147483648"]
    rows = one_col(spark, texts).select("v", parse_quantity("v").alias("q"), quantity_status("v").alias("s")).collect()
    got = {r.v: (r.q, r.s) for r in rows}
    assert got[" 2 "] == (2, "ok") and got["-3"] == (-3, "ok") and got["+4"] == (4, "ok")
    assert got["2.5"] == (None, "bad") and got["two"] == (None, "bad") and got[""] == (None, "bad")
    assert got["99999999999"] == (None, "bad") and got["2147483648"] == (None, "bad")
    assert got["2147483647"] == (2147483647, "ok") and got[None] == (None, "null")


def test_time_of_day_round_trip(spark):
    ticks = [0, 324000000000, 863999999999, 900000000000, 12345678901]
    df = one_col(spark, ticks, "bigint").select("v", format_ticks("v").alias("t"))
    rows = df.select("v", "t", parse_time_of_day("t").alias("back")).collect()
    got = {r.v: (r.t, r.back) for r in rows}
    assert got[324000000000] == ("09:00:00.0000000", 324000000000)
    assert got[863999999999] == ("23:59:59.9999999", 863999999999)
    assert got[900000000000] == ("25:00:00.0000000", None)  # 25:00 is not a time of day
    assert got[12345678901][1] == 12345678901


@pytest.mark.parametrize("text,ticks", [("09:30", 342000000000), ("09:30:15", 342150000000),
                                        ("09:30:15.5", 342155000000), ("23:59", 863400000000),
                                        ("24:00", None), ("09:60", None), ("9:30", None), ("09:30:15.12345678", None)])
def test_time_forms(spark, text, ticks):
    assert one_col(spark, [text]).select(parse_time_of_day("v")).first()[0] == ticks


def test_age_turns_on_birthday(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2021, 2, 28), 21), (dt.date(2000, 2, 29), dt.date(2021, 2, 27), 20),
            (dt.date(2000, 6, 15), dt.date(2021, 6, 14), 20), (dt.date(2000, 6, 15), dt.date(2021, 6, 15), 21),
            (None, dt.date(2021, 6, 15), None), (dt.date(2030, 1, 1), dt.date(2026, 1, 1), -4)]
    df = spark.createDataFrame(rows, "b date, d date, want int")
    for r in df.select(age_in_years("b", "d").alias("a"), "want").collect():
        assert r.a == r.want


def test_name_key_ignores_case_and_trailing_spaces_only(spark):
    df = one_col(spark, ["Tilda's ", "tilda's", " Tilda's", "Café", "Café"])
    keys = [r[0] for r in df.select(name_key("v")).collect()]
    assert keys[0] == keys[1]
    assert keys[2] != keys[1]  # leading spaces count
    assert keys[3] != keys[4]  # composed and decomposed accents differ
    assert df.where(F.col("v").isNull()).count() == 0
