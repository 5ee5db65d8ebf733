"""Clock, service-day and text expressions on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelink.functions import (
    clock_seconds,
    last4_int,
    route_int,
    service_date,
    service_sec,
    tap_key,
    time_period,
    yyyymmdd_date,
)


def test_service_day_boundaries(spark):
    rows = [
        (dt.datetime(2025, 3, 4, 3, 59, 59),),
        (dt.datetime(2025, 3, 4, 4, 0, 0),),
        (dt.datetime(2025, 3, 4, 23, 59, 59),),
        (dt.datetime(2025, 3, 5, 0, 0, 0),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.select(service_date("ts").alias("d"), service_sec("ts").alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [
        (dt.date(2025, 3, 3), 3 * 3600 + 59 * 60 + 59 + 86400),
        (dt.date(2025, 3, 4), 14400),
        (dt.date(2025, 3, 4), 86399),
        (dt.date(2025, 3, 4), 86400),
        (None, None),
    ]


def test_clock_text_past_midnight(spark):
    df = spark.createDataFrame([("25:10:05",), (" 04:00:00 ",), ("bad",), ("12:xx:00",), (None,)], "c string")
    got = [r.s for r in df.select(clock_seconds("c").alias("s")).collect()]
    assert got == [25 * 3600 + 10 * 60 + 5, 14400, None, None, None]


def test_text_fields(spark):
    df = spark.createDataFrame(
        [("51E", "001234"), (" 45 ", "9876 "), ("ABC", "12"), (None, None), ("7", "AB1234")], "r string, b string"
    )
    got = [(x.r, x.b) for x in df.select(route_int("r").alias("r"), last4_int("b").alias("b")).collect()]
    assert got == [(51, 1234), (45, 9876), (None, 12), (None, None), (7, 1234)]


def test_tap_key_null_parts(spark):
    df = spark.createDataFrame(
        [("123", dt.date(2025, 3, 4), 50000), (None, dt.date(2025, 3, 4), 1)], "c string, d date, s int"
    )
    got = [r.k for r in df.select(tap_key("c", "d", "s").alias("k")).collect()]
    assert got == ["123_2025-03-04_50000", "_2025-03-04_1"]


def test_time_period_bands(spark):
    secs = [None, 100, 14399, 14400, 21599, 21600, 32399, 32400, 55799, 55800, 66599, 66600, 100799]
    df = spark.createDataFrame([(s,) for s in secs], "s int")
    got = [r.p for r in df.select(time_period("s").alias("p")).collect()]
    assert got == ["", "", "", "MA", "MA", "AM", "AM", "HP", "HP", "PM", "PM", "SO", "SO"]


def test_yyyymmdd(spark):
    df = spark.createDataFrame([("20250304",), ("2025-03-04",), (None,)], "t string")
    got = [r.d for r in df.select(yyyymmdd_date("t").alias("d")).collect()]
    assert got == [dt.date(2025, 3, 4), None, None]
    assert df.select(F.lit(1)).count() == 3
