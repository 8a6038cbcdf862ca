"""Typing of raw text, calendar parts, durations and speeds."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from cabtrail.functions import calendar_columns, decode_flag, elapsed_seconds, speed_per_hour, typed
from cabtrail.plans.trips import normalize_trips


def _one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("x")).first().x


def _as(type_name):
    def conv(c):
        return typed(c, type_name)

    return conv


def test_timestamp_text_must_be_exact(spark):
    ts = _as("timestamp_ntz")
    assert _one(spark, ts, " 2019-02-28 10:00:00 ") == dt.datetime(2019, 2, 28, 10, 0, 0)
    for bad in ["2019-02-30 10:00:00", "25:61:00", "2019-2-3 1:2:3", "2019-01-01T10:00:00", "2019-01-01", "junk",
                "N/A", "NULL", "—", "ＮＵＬＬ", None]:
        assert _one(spark, ts, bad) is None, bad


def test_integer_text_drops_fraction(spark):
    as_int = _as("int")
    cases = {"1": 1, "1.0": 1, " 2 ": 2, "2.7": 2, "-0.5": 0, ".5": 0, "0.0": 0, "9.0": 9, "-3": -3}
    for text, want in cases.items():
        assert _one(spark, as_int, text) == want, text
    for bad in ["1e3", "abc", "99999999999", "", None, "0123456789abcdefghij,\"012"]:
        assert _one(spark, as_int, bad) is None, bad


def test_double_and_decimal(spark):
    assert _one(spark, _as("double"), " 2.5 ") == 2.5
    assert _one(spark, _as("double"), "NaN") is None
    assert str(_one(spark, _as("decimal(12,2)"), "7.8")) == "7.80"
    assert _one(spark, _as("decimal(12,2)"), "x") is None


def test_flag_is_false_only_for_exact_n(spark):
    df = spark.createDataFrame([("N",), ("Y",), ("n",), (None,), (" N",), ("Ｎ",)], "f string")
    got = [r.x for r in df.select(decode_flag("f").alias("x")).collect()]
    assert got == [False, True, True, True, True, True]


def test_calendar_of_a_sunday_night(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 5, 3, 23, 59, 59),)], "ts timestamp_ntz")
    row = df.select(*[c.alias(n) for n, c in calendar_columns("ts").items()]).first()
    assert (row.day, row.day_name, row.year, row.month, row.hour) == (7, "Sun", 2020, 5, 23)


def test_elapsed_seconds_ignore_daylight_saving(spark):
    # 02:30 does not exist in New York on 2020-03-08; naive times must not shift.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 8, 3, 10, 0, 500000))], "a timestamp_ntz, b timestamp_ntz"
        )
        secs = df.select(elapsed_seconds("a", "b").alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == 2400.5


def test_speed_is_null_for_zero_time_and_negative_when_reversed(spark):
    df = spark.createDataFrame([(2.0, 0.0), (2.0, -3600.0), (None, 60.0), (1.0, 1800.0)], "d double, s double")
    got = [r.v for r in df.select(speed_per_hour("d", "s").alias("v")).collect()]
    assert got == [None, -2.0, None, 2.0]


def test_typing_a_trip_stays_short_enough_to_be_compiled(spark, sf001, capsys):
    # The JVM interprets methods of more than 8,000 bytes, for every row.
    normalize_trips(spark, sf001).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 7000


def test_white_space_and_missing_digits(spark):
    as_int, as_decimal = _as("int"), _as("decimal(12,2)")
    assert [_one(spark, as_int, t) for t in ["\t7.\r\n", " +.9 ", "-", ".", "+", "1 2", " "]] == [7, 0, None, None, None, None, None]
    assert str(_one(spark, as_decimal, "\t.5\n")) == "0.50"
    assert _one(spark, _as("double"), " -1e2\n") == -100.0
