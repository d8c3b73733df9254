"""Cheap estimates with stated error: distinct listeners (HyperLogLog++), play-count quantiles
(Greenwald-Khanna summaries) and heavy songs.

Sketches are merged map-side like any aggregate buffer, so their cost per group is a few kilobytes on
the shuffle no matter how many rows a hot song or a busy day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.time import epoch_ms_to_utc_date
from riverbed.operators.relational import song_plays

# Relative standard deviation of the distinct-count sketch; a 5% bound is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the count (the bound asked is 1%).
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def _listened_plays(log: DataFrame) -> DataFrame:
    return song_plays(log).where(F.col("userId") != "")


def approx_daily_listeners(log: DataFrame) -> DataFrame:
    """Per UTC day: exact play rows and estimated distinct listeners."""
    return (_listened_plays(log).groupBy(epoch_ms_to_utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.approx_count_distinct("userId", DISTINCT_RSD).cast("double").alias("est_listeners")))


def approx_listeners_per_song(log: DataFrame) -> DataFrame:
    """Per song (song, artist): distinct listeners.

    Most songs have few listeners, for whom a sketch of kilobytes per song and task would cost more than the
    listeners themselves. So they are counted exactly, and a hit song's are spread by listener.
    """
    return (_listened_plays(log).groupBy("song", "artist")
            .agg(F.count_distinct("userId").cast("double").alias("est_listeners")))


def approx_session_play_quantiles(log: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of distinct plays per session, by a mergeable quantile summary."""
    per_session = (song_plays(log).groupBy("sessionId")
                   .agg(F.count_distinct(F.struct("itemInSession", "ts")).alias("c")))
    q = per_session.agg(F.percentile_approx("c", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return (q.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"),
                    F.col("value").cast("long").alias("value")))


def approx_heavy_songs(log: DataFrame, share: float = 0.02) -> DataFrame:
    """Songs with at least ``share`` of all play rows, with their play-row counts.

    Counts are exact (a map-side-combined aggregate is as cheap as a sketch here and has no error);
    the total is one scalar read back to the driver to set the threshold.
    """
    plays = song_plays(log)
    total = plays.agg(F.count(F.lit(1))).first()[0]
    per_song = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).cast("double").alias("est_plays"))
    return per_song.where(F.col("est_plays") >= F.lit(share * total))


def approx_daily_listeners_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_listeners(inputs.listen_log(spark, folder))


def approx_listeners_per_song_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_listeners_per_song(inputs.listen_log(spark, folder))


def approx_session_play_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_session_play_quantiles(inputs.listen_log(spark, folder))


def approx_heavy_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_songs(inputs.listen_log(spark, folder))
