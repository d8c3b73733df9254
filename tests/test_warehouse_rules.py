import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_dir, plan_sql
from riverbed import schemas
from riverbed.operators.quality import EmptyTableError, conform, raise_on_empty, row_count_report
from riverbed.plans import keyed, landing
from riverbed.sinks.tables import TableStore

EVENTS = ("artist string, firstname string, lastname string, gender string, level string, page string, "
          "song string, length decimal(18,0), sessionid int, ts bigint, userid int, location string, useragent string")
SONGS = ("title string, artist_name string, duration decimal(18,0), song_id string, artist_id string, "
         "artist_location string, artist_latitude decimal(18,0), artist_longitude decimal(18,0), year int")


def test_quality_check_names_first_empty_table(spark):
    a = spark.range(3)
    empty = spark.range(0)
    report = row_count_report([("a", a), ("b", empty), ("c", empty)])
    assert [tuple(r) for r in report.collect()] == [("a", 3, True), ("b", 0, False), ("c", 0, False)]
    with pytest.raises(EmptyTableError, match="table b"):
        raise_on_empty(report)


def test_conform_rejects_nulls_and_optionally_long_text(spark):
    df = spark.createDataFrame([(None, "x")], "userid int, first_name string")
    with pytest.raises(Exception, match="null users.userid"):
        conform("users", df).collect()
    long = spark.createDataFrame([(1, "y" * 257)], "userid int, first_name string")
    assert conform("users", long).count() == 1
    with pytest.raises(Exception, match="longer than 256"):
        conform("users", long, text_limits=True).collect()


def test_replace_twice_and_append_twice(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, "a", "b", "F", "free")], schemas.USERS)
    store.replace("users", df, schemas.USERS)
    store.replace("users", df, schemas.USERS)
    assert store.read("users").count() == 1
    store.append("users", df, schemas.USERS)
    assert store.read("users").count() == 2


def test_failed_replace_keeps_old_contents(spark, scratch):
    store = TableStore(spark, scratch)
    good = spark.createDataFrame([(1, "a", "b", "F", "free")], schemas.USERS)
    store.replace("users", good, schemas.USERS)
    bad = spark.createDataFrame([(None, "a", "b", "F", "free")], schemas.USERS)
    with pytest.raises(Exception):
        store.replace("users", conform("users", bad), schemas.USERS)
    assert [r["userid"] for r in store.read("users").collect()] == [1]


def test_star_refresh_report_matches_sql(spark):
    folder = data_dir("sf0.1")
    assert_same_rows(landing.star_refresh_job(spark, folder), folder, plan_sql("star_refresh_report"), ordered=True)


@pytest.mark.parametrize("folder, table", [("sf0.001", "songplays"), ("sf0.01", "songs")])
def test_star_refresh_raises_naming_first_empty_table(spark, folder, table):
    # sf0.001 log files spell keys in lower case, so the mapped (case-sensitive) paths find no user id;
    # sf0.01 has no song files in its landing zone.
    with pytest.raises(EmptyTableError, match=f"table {table}"):
        landing.star_refresh_job(spark, data_dir(folder))


def test_playlist_orders_items(spark, scratch):
    rows = [("A", "f", 10, "l", 5, "t10", 1), ("B", "f", 2, "l", 5, "t2", 1)]
    table = spark.createDataFrame(rows, schemas.MUSIC_ARTIST)
    out = keyed.session_playlist(table, 1, 5).collect()
    assert [r["song_title"] for r in out] == ["t2", "t10"]
