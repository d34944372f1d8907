"""Scalar helpers on hand-worked values."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions import text, times


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_local_date_and_hour_at_utc_plus_8(spark):
    df = spark.createDataFrame([(1619193599999,), (1619193600000,)], "ms long").select(
        F.timestamp_millis("ms").alias("t")
    )
    rows = df.select(
        times.local_date(F.col("t")).alias("d"), times.two_digits(times.local_hour(F.col("t"))).alias("h")
    ).collect()
    assert [(r.d, r.h) for r in rows] == [(dt.date(2021, 4, 23), "23"), (dt.date(2021, 4, 24), "00")]


def test_local_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        v = one(spark, times.local_date(F.timestamp_millis(F.lit(1619193600000))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == dt.date(2021, 4, 24)


def test_order_hour_is_not_padded(spark):
    assert one(spark, F.hour(times.parse_local_datetime(F.lit("2024-01-01 05:00:00"))).cast("string")) == "5"


def test_bad_local_datetimes_are_null(spark):
    for bad in ["", "0000-00-00 00:00:00", "2026-02-30 10:00:00", "2026-03-01", "2026-03-01T10:00:00"]:
        assert one(spark, times.parse_local_datetime(F.lit(bad))) is None


def test_mask_phone(spark):
    cases = {
        "13900001234": "139****1234",
        "1234567": "123****4567",
        "123456": "123456",
        "139-0000-1234": "139-0000-1234",
        "+86 13900001234": "+86 139****1234",
        "": "",
    }
    for raw, masked in cases.items():
        assert one(spark, text.mask_phone(F.lit(raw))) == masked
    assert one(spark, text.mask_phone(F.lit(None).cast("string"))) is None


def test_age_uses_365_day_years(spark):
    born = F.lit("1991-04-30")
    assert one(spark, times.age_years(born, dt.date(2021, 4, 21))) == 29
    assert one(spark, times.age_years(born, dt.date(2021, 4, 22))) == 30
    assert one(spark, times.age_years(F.lit("0000-00-00"), dt.date(2021, 4, 22))) is None


def test_percent_rounds_half_even_on_binary_value(spark):
    assert one(spark, text.percent(F.lit(1), F.lit(32))) == 3.12
    assert one(spark, text.percent(F.lit(2.675), F.lit(100))) == 2.67
    assert one(spark, text.percent(F.lit(0), F.lit(0))) is None
    assert one(spark, text.percent(F.lit(0), F.lit(5))) == 0.0


def test_tokens_split_han_characters_and_keep_latin_runs(spark):
    got = one(spark, text.tokens(F.lit("小米手机 8GB Red-Widget")))
    assert got == ["小", "米", "手", "机", "8gb", "red", "widget"]
    assert one(spark, text.tokens(F.lit(None).cast("string"))) == []


def test_amount_parsing(spark):
    assert float(one(spark, text.to_amount(F.lit("59.9")))) == 59.9
    assert one(spark, text.to_amount(F.lit("abc"))) is None


def test_hour_map_folds_rows(spark):
    from shoplens.functions.times import hour_map

    df = spark.createDataFrame([("a", "05", 1.0), ("a", "07", 2.0), ("b", "05", 3.0)], "day string, hour string, v double")
    got = {r.day: r.m for r in df.groupBy("day").agg(hour_map("hour", "v").alias("m")).collect()}
    assert got == {"a": {"05": 1.0, "07": 2.0}, "b": {"05": 3.0}}
