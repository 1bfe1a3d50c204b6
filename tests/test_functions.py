import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions import blank_to_null, strict_cast, surrogate_key, typed, whole_days
from marketlens.functions.columns import NULL_KEY_PART


def test_whole_days_truncates_toward_zero(spark):
    start = datetime(2018, 1, 1, 12, 0, 0)
    cases = [
        (start, datetime(2018, 1, 2, 14, 0, 0), 1),  # +26 h
        (start, datetime(2017, 12, 31, 10, 0, 0), -1),  # -26 h
        (start, datetime(2018, 1, 1, 1, 0, 0), 0),  # -11 h
        (start, datetime(2018, 4, 11, 12, 0, 0), 100),
        (start, None, None),
    ]
    df = spark.createDataFrame(cases, "a timestamp_ntz, b timestamp_ntz, expected int")
    rows = df.select(whole_days("a", "b").alias("days"), "expected").collect()
    assert [r.days for r in rows] == [r.expected for r in rows]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_whole_days_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(datetime(2017, 10, 15, 0, 30), datetime(2017, 10, 16, 0, 45))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(whole_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_blank_becomes_null_and_text_is_kept(spark):
    df = spark.createDataFrame([("",), (" ",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(blank_to_null("s")).collect()] == [None, " ", "x", None]


def test_typed_cast_converts_and_fails_on_malformed_text(spark):
    good = spark.createDataFrame([("27.99",), ("",), (None,)], "v string")
    assert [r[0] for r in good.select(typed("v", "decimal(18,2)").cast("string")).collect()] == ["27.99", None, None]
    bad = spark.createDataFrame([("12,5",)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        bad.select(typed("v", "decimal(18,2)")).collect()


def test_strict_cast_fails_on_blank_when_blank_is_not_null(spark):
    df = spark.createDataFrame([("",)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        df.select(strict_cast("v", "int")).collect()


def test_strict_cast_fails_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2018-13-45 99:00:00",)], "v string")
        with pytest.raises(Exception, match="cannot convert"):
            df.select(typed("v", "timestamp_ntz")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_surrogate_key_is_md5_of_joined_parts_with_null_marker(spark):
    df = spark.createDataFrame([("abc", 1), (None, 2), ("abc", None)], "o string, i int")
    keys = [r[0] for r in df.select(surrogate_key("o", "i")).collect()]
    expected = [
        hashlib.md5(b"abc-1").hexdigest(),
        hashlib.md5(f"{NULL_KEY_PART}-2".encode()).hexdigest(),
        hashlib.md5(f"abc-{NULL_KEY_PART}".encode()).hexdigest(),
    ]
    assert keys == expected


def test_ratio_is_null_on_zero_denominator(spark):
    from marketlens.functions import ratio

    df = spark.createDataFrame([(1, 0), (1, 4)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 0.25]
    assert df.select(F.lit(1)).count() == 2
