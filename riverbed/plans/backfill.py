"""The song-play fact kept by day as log files arrive in any order.

A play belongs to the day on which it happened, however late its file. Loading files rewrites only the days
that they hold plays of: stored and new versions of a play meet there, and the one written last, by file and
line, stays. Which files are loaded is kept next to the fact, and written after it, so a load that fails is
repeated without harm.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.keys import songplay_key
from riverbed.functions.numbers import blank_to_null, round_half_up, text_to_int
from riverbed.functions.time import epoch_ms_to_utc_date, epoch_ms_to_whole_second_ts
from riverbed.operators.keyed import last_write_wins
from riverbed.operators.relational import song_plays
from riverbed.schemas import flat_schema
from riverbed.session import job_dir, materialize
from riverbed.sinks.tables import TableStore

PLAY = ["sessionid", "iteminsession", "ts"]
WRITTEN = ["log_file", "line_no"]
#: The fact and, at its end, where each row was written.
FACT = flat_schema("play_date date, ts bigint, sessionid int, iteminsession int, playid string, start_time timestamp_ntz, userid int, level string, "
                   "songid string, artistid string, location string, user_agent string, log_file string, line_no int")
FILES = flat_schema("log_file string")


def songs_by_play(catalog: DataFrame) -> DataFrame:
    """One catalog song, that with the smallest ids, per title, artist and whole-second length."""
    best = F.min(F.struct("song_id", "artist_id")).alias("match")
    return catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), round_half_up("duration").alias("seconds")).agg(best)


def dated_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Song plays of ``log`` in the layout of ``FACT``, one row per play: its last-written version."""
    start_time = epoch_ms_to_whole_second_ts("ts")
    values = ["userId", "level", "location", "userAgent", "song", "artist", "length"]
    plays = last_write_wins(song_plays(log), ["sessionId", "itemInSession", "ts"], WRITTEN, [*values, *WRITTEN])
    matched = plays.withColumn("seconds", round_half_up("length")).join(songs_by_play(catalog), ["song", "artist", "seconds"], "left")
    return matched.select(
        epoch_ms_to_utc_date("ts").alias("play_date"), "ts", F.col("sessionId").cast("int").alias("sessionid"),
        F.col("itemInSession").cast("int").alias("iteminsession"), songplay_key("sessionId", start_time).alias("playid"), start_time.alias("start_time"),
        text_to_int(blank_to_null(F.col("userId")), "userId").alias("userid"), "level", F.col("match.song_id").alias("songid"),
        F.col("match.artist_id").alias("artistid"), "location", F.col("userAgent").alias("user_agent"), *WRITTEN)


def load_files(store: TableStore, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Load the log files of ``log`` that are not loaded yet; returns the fact.

    A play that ends up without a user fails the load, which then changes nothing.
    """
    store.create("songplays_by_day", FACT, ["play_date"])
    store.create("loaded_files", FILES)
    fact = store.read("songplays_by_day")
    new = materialize(log.select("log_file").distinct().join(store.read("loaded_files"), "log_file", "left_anti"), "songplays_backfill")
    if new.isEmpty():
        return fact
    arrived = materialize(dated_plays(log.join(new, "log_file", "left_semi"), catalog), "songplays_backfill")
    # One row per day: the list prunes the partitions that are read.
    days = [r["play_date"] for r in arrived.select("play_date").distinct().collect()]
    stored = fact.where(F.col("play_date").isin(days))
    values = [c for c in FACT.fieldNames() if c not in PLAY]
    merged = last_write_wins(stored.unionByName(arrived), PLAY, WRITTEN, values)
    user = F.coalesce("userid", F.raise_error(F.lit("load rejected: null songplays.userid")).cast("int"))
    fact = store.replace_partitions("songplays_by_day", merged.withColumn("userid", user).select(*FACT.fieldNames()), FACT, ["play_date"])
    store.append("loaded_files", new, FILES)
    return fact


def songplays_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the day-partitioned fact up to date with the log files of ``folder`` and return it.

    Each input folder has a fact of its own.
    """
    store = TableStore(spark, f"{job_dir(spark, 'songplays_backfill')}/{hashlib.sha1(folder.encode()).hexdigest()[:12]}")
    return load_files(store, inputs.listen_log(spark, folder), inputs.song_catalog(spark, folder)).drop(*WRITTEN)
