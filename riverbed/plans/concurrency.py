"""Who listens at the same moment: shared accounts and peak audiences.

A play runs from its time for its length. Running times are cut at hours (and audiences counted within
minutes), so a listener or an hour with very many plays is swept by many tasks, and what is still running
when an hour starts counts from its start. Within an hour a sweep adds one where something starts and takes
one where it ends; ends and starts at the same moment cancel out, so what only touches never overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.time import from_epoch
from riverbed.plans.listening import latest_plays

HOUR, MINUTE = 3_600_000_000, 60_000_000


def whole(c: Column | str, unit: int) -> Column:
    """Whole units in a number of microseconds."""
    return F.floor((F.col(c) if isinstance(c, str) else c) / F.lit(unit))


def running_plays(log: DataFrame) -> DataFrame:
    """``(userId, sessionId, hour, start, end)``: running times of logged-in plays, cut at UTC hours, in microseconds.

    A play without a positive length never runs.
    """
    plays = latest_plays(log, ["userId", "length"]).where("userId != '' and length > 0 and not isnan(length)")
    start = F.col("ts") * 1000
    runs = plays.select("userId", "sessionId", start.alias("start"), (start + F.round(F.col("length") * 1_000_000).cast("long")).alias("end")).where("end > start")
    hours = runs.withColumn("hour", F.explode(F.sequence(whole("start", HOUR), whole(F.col("end") - 1, HOUR))))
    return hours.select("userId", "sessionId", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"),
                        F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))


def joined_up(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, start, end)``: the times covered by at least one span, overlapping and touching ones joined."""
    in_order = Window.partitionBy(*by).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("fresh", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (fresh.withColumn("part", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "part").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("part"))


def changes(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, at, change)``: by how much the number of running spans changes at a moment."""
    steps = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    return spans.select(*by, steps.alias("s")).groupBy(*by, F.col("s.at").alias("at")).agg(F.sum("s.step").alias("change"))


def account_sharing(log: DataFrame) -> DataFrame:
    """Listeners with a moment at which two or more of their sessions play.

    ``peak_sessions`` play at one moment at most; ``first_overlap`` is the first moment with two or more and
    ``overlap_seconds`` the time with two or more.
    """
    sessions = joined_up(running_plays(log), ["userId", "hour", "sessionId"])
    in_order = Window.partitionBy("userId", "hour").orderBy("at")
    swept = (changes(sessions, ["userId", "hour"])
             .withColumn("playing", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("until", F.lead("at").over(in_order)))
    return (swept.where("playing >= 2").groupBy("userId")
            .agg(F.max("playing").alias("peak_sessions"), from_epoch("MICROSECOND", F.min("at")).alias("first_overlap"),
                 (F.sum(F.col("until") - F.col("at")) / 1_000_000).alias("overlap_seconds")))


def peak_concurrent_listeners(log: DataFrame) -> DataFrame:
    """Per UTC hour with listening: the most listeners at one moment, the first such moment, and the average.

    A listener counts once, however many of their plays run. Each minute is swept on its own from the number
    of listeners at its start, which is the sum of all changes in earlier minutes of the hour.
    """
    listening = joined_up(running_plays(log), ["userId", "hour"])
    average = listening.groupBy("hour").agg((F.sum(F.col("end") - F.col("start")) / HOUR).alias("average_listeners"))
    # The ends at the turn of an hour change nothing within it.
    moments = changes(listening, ["hour"]).where(F.col("at") < (F.col("hour") + 1) * HOUR).withColumn("minute", whole("at", MINUTE))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("hour", "minute").agg(F.sum("change").alias("change"))
              .select("hour", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    in_minute = Window.partitionBy("hour", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    swept = moments.withColumn("running", F.sum("change").over(in_minute)).join(before, ["hour", "minute"])
    peak = swept.groupBy("hour").agg(F.min(F.struct((-F.col("running") - F.col("before")).alias("less"), "at")).alias("peak"))
    return (peak.join(average, "hour")
            .select(from_epoch("HOUR", F.col("hour")).alias("hour"), (-F.col("peak.less")).alias("peak_listeners"),
                    from_epoch("MICROSECOND", F.col("peak.at")).alias("peak_at"), "average_listeners"))


def account_sharing_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_sharing(inputs.listen_log(spark, folder))


def peak_concurrent_listeners_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_concurrent_listeners(inputs.listen_log(spark, folder))
