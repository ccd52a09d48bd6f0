import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.functions import columns as C
from martforge.functions import intervals as I


def _label(spark, schedule, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    start, end = schedule(F.col("t"))
    return [(r.s, r.e) for r in df.select(start.alias("s"), end.alias("e")).collect()]


def D(*p):
    return dt.datetime(*p)


def test_fixed_and_calendar_intervals(spark):
    assert _label(spark, lambda t: I.every(t, minutes=15), [D(2024, 1, 1, 10, 44, 59)]) == [(D(2024, 1, 1, 10, 30), D(2024, 1, 1, 10, 45))]
    assert _label(spark, lambda t: I.every(t, hours=6), [D(2024, 1, 1, 6)]) == [(D(2024, 1, 1, 6), D(2024, 1, 1, 12))]
    assert _label(spark, lambda t: I.daily_at(t, 6), [D(2024, 1, 1, 5, 59), D(2024, 1, 1, 6)]) == [
        (D(2023, 12, 31, 6), D(2024, 1, 1, 6)), (D(2024, 1, 1, 6), D(2024, 1, 2, 6))]
    assert _label(spark, lambda t: I.calendar(t, "week"), [D(2024, 1, 7, 23)]) == [(D(2024, 1, 1), D(2024, 1, 8))]
    assert _label(spark, lambda t: I.calendar(t, "quarter"), [D(2024, 5, 31)]) == [(D(2024, 4, 1), D(2024, 7, 1))]
    assert _label(spark, lambda t: I.calendar(t, "month"), [D(2024, 2, 29, 12)]) == [(D(2024, 2, 1), D(2024, 3, 1))]
    with pytest.raises(ValueError):
        I.calendar(F.col("t"), "decade")


def test_irregular_intervals(spark):
    # 2024-01-05 is a Friday, 2024-01-06/07 the weekend.
    assert _label(spark, I.weekdays, [D(2024, 1, 6, 9), D(2024, 1, 5, 9), D(2024, 1, 8, 0)]) == [
        (D(2024, 1, 5), D(2024, 1, 8)), (D(2024, 1, 5), D(2024, 1, 8)), (D(2024, 1, 8), D(2024, 1, 9))]
    hours = _label(spark, lambda t: I.at_hours(t, [6, 12, 18]), [D(2024, 1, 2, 5), D(2024, 1, 2, 12), D(2024, 1, 2, 20)])
    assert hours == [(D(2024, 1, 1, 18), D(2024, 1, 2, 6)), (D(2024, 1, 2, 12), D(2024, 1, 2, 18)),
                     (D(2024, 1, 2, 18), D(2024, 1, 3, 6))]
    half = _label(spark, I.first_and_fifteenth, [D(2024, 2, 14, 23), D(2024, 2, 15), D(2024, 2, 29)])
    assert half == [(D(2024, 2, 1), D(2024, 2, 15)), (D(2024, 2, 15), D(2024, 3, 1)), (D(2024, 2, 15), D(2024, 3, 1))]


def test_formatting_helpers(spark):
    df = spark.createDataFrame([("b", 12.345, 1234567.125), ("a", 0.05, 0.0)], "k string, p double, m double")
    rows = df.select(C.format_pct("p").alias("p"), C.format_money("m").alias("m"), C.pad_right("k", 3).alias("k")).collect()
    assert [(r.p, r.m, r.k) for r in rows] == [("12.3%", "$1,234,567.13", "b  "), ("0.1%", "$0.00", "a  ")]
    assert df.agg(C.join_values("k").alias("j")).first().j == "a, b"
