import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riverbed.functions import (calendar_parts, email_key, epoch_ms_to_utc_date, epoch_ms_to_whole_second_ts,
                                round_half_up, songplay_key, state_code)
from riverbed.functions.numbers import strict_cast, text_to_int, text_to_long, text_to_whole
from riverbed.functions.time import epoch_ms_to_ts


def one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_epoch_conversion_ignores_session_time_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(1704067207179,)], "ts bigint")
        r = df.select(epoch_ms_to_whole_second_ts("ts").alias("s"), epoch_ms_to_ts("ts").alias("m"),
                      epoch_ms_to_utc_date("ts").alias("d")).first()
        assert r["s"] == dt.datetime(2024, 1, 1, 0, 0, 7)
        assert r["m"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
        assert r["d"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_songplay_key(spark):
    df = spark.createDataFrame([(7, 1704067207179), (None, 1704067207179)], "s int, ts bigint")
    keys = [r[0] for r in df.select(songplay_key("s", epoch_ms_to_whole_second_ts("ts"))).collect()]
    assert keys == ["1cd53c0de8b210e4eb7491b630f33a30", None]


def test_calendar_parts_sunday_and_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 5, 6, 7),)], "t timestamp_ntz")
    p = calendar_parts("t")
    r = df.select(*[c.alias(k) for k, c in p.items()]).first()
    assert (r["week"], r["year"], r["weekday"], r["hour"], r["day"], r["month"]) == (52, 2023, 0, 5, 1, 1)


def test_round_half_up(spark):
    df = spark.createDataFrame([(218.5,), (218.49,), (-90.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [Decimal(219), Decimal(218), Decimal(-91), None]


def test_text_conversions(spark):
    assert one(spark, text_to_long(F.col("v")), "1.76E12", "v string") == 1_760_000_000_000
    assert one(spark, text_to_int(F.col("v")), "39", "v string") == 39
    assert one(spark, text_to_whole(F.col("v")), "218.5", "v string") == Decimal(219)
    assert one(spark, text_to_whole(F.col("v")), "218.4999999999", "v string") == Decimal(218)
    assert [one(spark, text_to_int(F.col("v")), v, "v string") for v in ("200.0", "2E2")] == [200, 200]
    with pytest.raises(Exception, match="cannot convert"):
        one(spark, text_to_int(F.col("v")), "abc", "v string")
    with pytest.raises(Exception, match="cannot convert"):
        one(spark, strict_cast(F.col("v"), "double"), "x1", "v string")


def test_state_code_and_email_key(spark):
    df = spark.createDataFrame([("A-B, NY-NJ", "  Ann@X.org "), ("Town, TX", "b@y"), ("Nowhere", None), (None, "c")],
                               "loc string, email string")
    rows = df.select(state_code("loc"), email_key("email")).collect()
    assert [tuple(r) for r in rows] == [("NY", "ann@x.org"), ("TX", "b@y"), (None, None), (None, "c")]
