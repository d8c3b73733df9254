"""Royalties: how a month's paid listening divides among the artists.

Two ways of dividing stand side by side. By plays, an artist gets the share of all paid plays of the month. By
listener, each listener's month is divided first and every listener weighs the same, so heavy listeners don't
decide where the money of others goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.numbers import round_half_up
from riverbed.functions.time import epoch_ms_to_utc_date
from riverbed.plans.backfill import songs_by_play
from riverbed.plans.listening import latest_plays


def royalty_statement(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per month and artist with its paid plays, listeners and both shares; a null artist holds unmatched plays."""
    plays = (latest_plays(log, ["song", "artist", "length", "userId", "level"])
             .where((F.col("userId") != "") & (F.col("level") == "paid"))
             .withColumn("month", F.trunc(epoch_ms_to_utc_date("ts"), "month")))
    # Plays of a song are counted before they meet the catalog: a hit is one row per listener and month.
    songs = plays.groupBy("month", "userId", "song", "artist", round_half_up("length").alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    per_listener = (songs.join(songs_by_play(catalog), ["song", "artist", "seconds"], "left")
                    .groupBy("month", "userId", F.col("match.artist_id").alias("artistid")).agg(F.sum("n").alias("n")))
    shares = per_listener.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("month", "userId")))
    per_artist = shares.groupBy("month", "artistid").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("share").alias("share"))
    months = per_listener.groupBy("month").agg(F.sum("n").alias("all_plays"), F.count_distinct("userId").alias("all_listeners"))
    names = catalog.groupBy(F.col("artist_id").alias("artistid")).agg(F.min("artist_name").alias("artist_name"))
    return (per_artist.join(months, "month").join(names, "artistid", "left")
            .select("month", "artistid", "artist_name", "plays", "listeners", (F.col("plays") / F.col("all_plays")).alias("pool_share"),
                    (F.col("share") / F.col("all_listeners")).alias("listener_share")))


def royalty_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paid plays, listeners and royalty shares per month and artist."""
    return royalty_statement(inputs.listen_log(spark, folder), inputs.song_catalog(spark, folder))
