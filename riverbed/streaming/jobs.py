"""Incremental versions of the lake, staging, keyed-table and listening jobs.

Each job brings its zone or table up to date with everything that has arrived and returns it. The
listening aggregates keep, per (time bucket, user), a running count in the stream's state, so late rows
-- however late -- still land in their own hour or day; no watermark is set because no late row may be
dropped (the state grows with distinct (bucket, user) pairs, not with rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import schemas
from riverbed.functions.time import epoch_ms_to_utc_date, from_epoch
from riverbed.operators.relational import semi_join, song_plays
from riverbed.plans import keyed, lake
from riverbed.plans.landing import folder_lines, stage_events_by_key
from riverbed.plans.listening import PLAY_KEY, listener
from riverbed.streaming.incremental import latest_by, run_append, run_upsert, table_stream

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def customer_trusted_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append newly landed customers with research consent to the trusted zone (JSON)."""
    customers = table_stream(spark, folder, "customer_landing")
    return run_append(spark, "customer_trusted", folder, lake.customer_trusted(customers), fmt="json")


def accelerometer_trusted_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append newly landed readings of trusted customers, joined to the trusted zone as it stands."""
    trusted = customer_trusted_incremental_job(spark, folder)
    readings = table_stream(spark, folder, "accelerometer_landing")
    return run_append(spark, "accelerometer_trusted", folder, lake.accelerometer_trusted(trusted, readings))


def step_trainer_trusted_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append newly landed trainer readings of devices that belong to curated customers as they stand."""
    curated = accelerometer_trusted_incremental_job(spark, folder)
    trainer = table_stream(spark, folder, "step_trainer_landing")
    return run_append(spark, "step_trainer_trusted", folder,
                      semi_join(trainer.select(*lake.TRAINER_COLS), curated, "serialNumber"))


def staged_events_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage listening-log JSON files as their lines land, each file once; cut-off files never staged.

    A malformed line fails its micro-batch, which then stays unprocessed until the input is fixed.
    """
    lines = folder_lines(table_stream(spark, folder, "landing_lines"), "log_json")
    return run_append(spark, "staged_events", folder, stage_events_by_key(lines))


def music_library_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly logged plays into the session-position keyed table; the last write wins."""
    events = keyed.events_from_log(table_stream(spark, folder, "listen_log"))
    changes = latest_by(events, keyed.LIBRARY_KEY, keyed.ORDER, ["artist", "length_of_the_song", "song_title"])
    # Sessions are numbered in order of their start, so new plays fall into few blocks.
    table = run_upsert(spark, "music_library", folder, changes, keyed.LIBRARY_KEY, F.floor(F.col("session_id") / 1_000_000))
    return table.select(*schemas.MUSIC_LIBRARY.fieldNames())


def dedup_plays_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first-written row of every play as the log streams in; later copies are dropped."""
    plays = song_plays(table_stream(spark, folder, "listen_log"))
    values = ["log_file", "line_no", "userId", "artist", "song", "length"]
    changes = latest_by(plays, PLAY_KEY, ["log_file", "line_no"], values, newest=False)
    table = run_upsert(spark, "dedup_plays", folder, changes, PLAY_KEY, F.floor(F.col("ts") / DAY_MS))
    return table.select("log_file", "line_no", *PLAY_KEY, "userId", "artist", "song", "length")


def _bucket_user_counts(spark: SparkSession, folder: str, job: str, bucket_ms: int, extra=None) -> DataFrame:
    plays = song_plays(table_stream(spark, folder, "listen_log"))
    aggs = [F.count(F.lit(1)).alias("plays")]
    if extra is not None:
        aggs.append(extra)
    changes = plays.groupBy(F.floor(F.col("ts") / bucket_ms).alias("bucket"), "userId").agg(*aggs)
    return run_upsert(spark, job, folder, changes, ["bucket", "userId"], F.floor(F.col("bucket") * bucket_ms / DAY_MS))


def hourly_plays_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Song plays and distinct listeners per event-time hour as the log streams in, late rows included."""
    counts = _bucket_user_counts(spark, folder, "hourly_plays", HOUR_MS)
    return (counts.groupBy("bucket")
            .agg(F.sum("plays").alias("plays"), F.count(listener()).alias("listeners"))
            .select(from_epoch("HOUR", F.col("bucket")).alias("window_start"),
                    from_epoch("HOUR", F.col("bucket") + 1).alias("window_end"),
                    "plays", "listeners"))


def daily_listeners_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, distinct listeners and distinct paying listeners per UTC day as the log streams in."""
    paid = F.max((F.col("level") == "paid").cast("int")).alias("paid")
    counts = _bucket_user_counts(spark, folder, "daily_listeners", DAY_MS, paid)
    return (counts.groupBy("bucket")
            .agg(F.sum("plays").alias("plays"), F.count(listener()).alias("listeners"),
                 F.count_if(F.col("paid") == 1).alias("paid_listeners"))
            .select(epoch_ms_to_utc_date(F.col("bucket") * F.lit(DAY_MS)).alias("day"),
                    "plays", "listeners", "paid_listeners"))
