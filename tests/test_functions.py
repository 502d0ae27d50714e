import datetime as dt

from stardepot.functions import calendar as C
from stardepot.functions.numeric import percent, ratio, round_half_even


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(2024, 12, 30, 1), (2016, 1, 1, 5), (2023, 7, 9, 7)], "y int, m int, d int, dow int")
    d = C.date_from_parts("y", "m", "d")
    rows = df.select(
        C.iso_week(d).alias("w"), C.iso_week_year(d).alias("iy"), C.month_name("m").alias("mn"),
        C.day_name("dow").alias("dn"), C.quarter_of_month("m").alias("q"), C.is_weekend("dow").alias("we"),
        C.calendar_weekday(d).alias("cw"),
    ).collect()
    assert [(r.w, r.iy) for r in rows] == [(1, 2025), (53, 2015), (27, 2023)]
    assert [r.mn for r in rows] == ["December", "January", "July"]
    assert [r.dn for r in rows] == ["Monday", "Friday", "Sunday"]
    assert [r.q for r in rows] == [4, 1, 3]
    assert [r.we for r in rows] == [False, False, True]
    assert [r.cw for r in rows] == [1, 5, 7]


def test_try_date_from_parts(spark):
    rows = spark.createDataFrame([(2023, 2, 30), (2024, 2, 29)], "y int, m int, d int").select(
        C.try_date_from_parts("y", "m", "d").alias("d")).collect()
    assert rows[0].d is None and rows[1].d == dt.date(2024, 2, 29)


def test_round_half_even_and_ratios(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (1, 3)], "n long, t long")
    rows = df.select(percent("n", "t").alias("p"), ratio("n", "t").alias("r")).collect()
    assert rows[0].p == 12.5 and rows[1].p is None and rows[1].r is None and rows[2].p == 33.33
    ties = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "x double").select(
        round_half_even("x", 2).alias("a"), round_half_even("x", 0).alias("b")).collect()
    assert ties[0].a == 0.12 and ties[2].b == 2.0
