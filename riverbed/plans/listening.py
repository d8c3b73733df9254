"""Listening analytics over the typed log: rankings, time profiles, sessions, levels and churn.

A *play* is a ``NextSong`` row identified by ``(sessionId, itemInSession, ts)``. Re-delivered and
restated lines describe the same play, so most reports first keep one row per play -- the one written
last in ``(log_file, line_no)`` order -- with ``latest_plays``. That dedup is a map-side-combined
aggregate; hot songs and users are then only grouping keys of partial aggregates, and distinct counts
(listeners per song) are expanded by Spark into two aggregation levels keyed by (song, user), so one
hit song does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.text import state_code
from riverbed.functions.time import (epoch_ms_to_ts, epoch_ms_to_utc_date, epoch_ms_to_whole_second_ts,
                                     weekday_sunday_zero)
from riverbed.operators.keyed import last_write_wins
from riverbed.operators.sequence import counted_before, running_last, with_next, with_previous
from riverbed.operators.relational import song_plays

PLAY_KEY = ["sessionId", "itemInSession", "ts"]
WRITE_ORDER = ["log_file", "line_no"]
FUNNEL_PAGES = ["Upgrade", "Submit Upgrade", "Downgrade", "Submit Downgrade", "Cancel",
                "Cancellation Confirmation"]


def listener(user: Column | str = "userId") -> Column:
    """The user id when the row has one ('' means logged out or guest), else null."""
    u = F.col(user) if isinstance(user, str) else user
    return F.when(u != "", u)


def latest_plays(log: DataFrame, values: list[str]) -> DataFrame:
    """One row per play with ``values`` (and its write position) from the play's last-written row."""
    keep = [v for v in values if v not in PLAY_KEY and v not in WRITE_ORDER]
    return last_write_wins(song_plays(log), PLAY_KEY, WRITE_ORDER, [*keep, *WRITE_ORDER])


def _top(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    # orderBy + limit plans as a per-partition top-n merged on one task: only n rows per task move.
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_songs(log: DataFrame, n: int = 10) -> DataFrame:
    """The n most played songs (song, artist) with distinct plays and listeners."""
    plays = latest_plays(log, ["song", "artist", "userId"])
    per_song = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"),
                                                   F.count_distinct(listener()).alias("listeners"))
    return _top(per_song, [F.desc("plays"), F.asc("song"), F.asc("artist")], n,
                ["song", "artist", "plays", "listeners"])


def top_artists(log: DataFrame, n: int = 10) -> DataFrame:
    """The n most played artists with distinct plays, distinct song texts and listeners."""
    plays = latest_plays(log, ["song", "artist", "userId"]).where(F.col("artist").isNotNull())
    per_artist = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"),
                                             F.count_distinct("song").alias("songs"),
                                             F.count_distinct(listener()).alias("listeners"))
    return _top(per_artist, [F.desc("plays"), F.asc("artist")], n, ["artist", "plays", "songs", "listeners"])


def plays_by_hour_weekday(log: DataFrame) -> DataFrame:
    """Distinct plays and listeners per (weekday with Sunday 0, hour of day)."""
    plays = latest_plays(log, ["userId"])
    t = epoch_ms_to_whole_second_ts("ts")
    return (plays.groupBy(weekday_sunday_zero(t).alias("weekday"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")))


def session_summary(log: DataFrame) -> DataFrame:
    """Per app session: its user, distinct actions, distinct plays and time span."""
    is_play = F.col("page") == "NextSong"
    return (log.groupBy("sessionId")
            .agg(F.max(listener()).alias("user_id"),
                 F.count_distinct("itemInSession").alias("actions"),
                 F.count_distinct(F.when(is_play, F.struct("itemInSession", "ts"))).alias("plays"),
                 F.min("ts").alias("__min"), F.max("ts").alias("__max"))
            .select("sessionId", "user_id", "actions", "plays",
                    epoch_ms_to_ts("__min").alias("first_ts"), epoch_ms_to_ts("__max").alias("last_ts"),
                    ((F.col("__max") - F.col("__min")) / F.lit(1000.0)).alias("span_seconds")))


def user_listening_summary(log: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs, listening seconds, active period, sessions, latest level."""
    plays = latest_plays(log, ["song", "artist", "userId", "length", "level"]).where(F.col("userId") != "")
    return (plays.groupBy("userId")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(F.struct("song", "artist")).alias("songs"),
                 F.sum("length").alias("listen_seconds"),
                 F.min("ts").alias("__first"), F.max("ts").alias("__last"),
                 F.count_distinct("sessionId").alias("sessions"),
                 F.max_by("level", F.struct("ts", "log_file", "line_no")).alias("latest_level"))
            .select("userId", "plays", "songs", "listen_seconds", epoch_ms_to_ts("__first").alias("first_play"),
                    epoch_ms_to_ts("__last").alias("last_play"), "sessions", "latest_level"))


def user_level_history(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each user's level as validity intervals: one row per unbroken run of the same level.

    A run starts where a row's level differs from the previous row's (per user, by time then write
    position). Previous and next rows are found per (user, hour) and stitched across hours (see
    ``operators.sequence``), so one very active user is not ordered in a single task.
    """
    order = ["ts", "log_file", "line_no"]
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    rows = log.where(F.col("userId") != "").select("userId", "level", "ts", "log_file", "line_no")
    rows = with_previous(rows, ["userId"], order, bucket, ["level"])
    starts = rows.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    runs = with_next(starts, ["userId"], order, bucket, ["ts"])
    return runs.select("userId", "level", epoch_ms_to_ts("ts").alias("valid_from"),
                       epoch_ms_to_ts("next_ts").alias("valid_to"))


def subscription_funnel(log: DataFrame) -> DataFrame:
    """Visits and distinct visitors of the six subscription pages; every page is listed."""
    spark = log.sparkSession
    pages = spark.createDataFrame([(p,) for p in FUNNEL_PAGES], "page string")
    counts = (log.where(F.col("page").isin(FUNNEL_PAGES)).groupBy("page")
              .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct(listener()).alias("users")))
    return (pages.join(counts, "page", "left")
            .select("page", F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def churned_users(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, their level then, and distinct plays before it."""
    cancels = (log.where((F.col("page") == "Cancellation Confirmation") & (F.col("userId") != ""))
               .groupBy("userId")
               .agg(F.min("ts").alias("__t"),
                    F.max_by("level", F.struct(F.negative("ts"), "log_file", "line_no")).alias("level_at_churn")))
    plays = song_plays(log).select("userId", *PLAY_KEY).distinct()
    before = counted_before(plays, cancels.select("userId", "__t"), "userId", "ts", "__t").select("userId", F.col("before").alias("plays_before"))
    return (cancels.join(before, "userId", "left")
            .select("userId", epoch_ms_to_ts("__t").alias("churn_time"), "level_at_churn",
                    F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before")))


def plays_by_state(log: DataFrame) -> DataFrame:
    """Distinct plays and listeners per state code of the listener's location (null included)."""
    plays = latest_plays(log, ["location", "userId"])
    return (plays.groupBy(state_code("location").alias("state"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")))


def late_rows_per_file_day(log: DataFrame) -> DataFrame:
    """Per log file day: rows, rows that happened on an earlier UTC day, and the largest delay in days."""
    file_day = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    delay = F.datediff(F.col("file_day"), epoch_ms_to_utc_date("ts"))
    return (log.select(file_day.alias("file_day"), "ts")
            .groupBy("file_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > 0).alias("late_rows"),
                 F.max(F.greatest(delay, F.lit(0))).cast("int").alias("max_delay_days")))


def listener_sessions_gap(log: DataFrame, gap_ms: int = 1_800_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each user's plays grouped into activity sessions split by more than ``gap_ms`` of inactivity.

    On the distinct play instants of each user, an instant starts a session when it is the user's first
    or follows the previous instant by more than ``gap_ms``; every instant then belongs to the last
    session start at or before it. Both steps work per (user, hour) and stitch hours together, so a
    very active user is spread over many tasks; sessions are then plain aggregates.
    """
    instants = song_plays(log).where(F.col("userId") != "").select("userId", "ts").distinct()
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    instants = with_previous(instants, ["userId"], ["ts"], bucket, ["ts"])
    starts = instants.withColumn("__start", F.when(
        F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > F.lit(gap_ms)), F.col("ts")))
    sessions = running_last(starts, ["userId"], ["ts"], bucket, "__start", "__session")
    return (sessions.groupBy("userId", "__session")
            .agg(F.max("ts").alias("__e"), F.count(F.lit(1)).alias("plays"))
            .select("userId", epoch_ms_to_ts("__session").alias("session_start"),
                    epoch_ms_to_ts("__e").alias("session_end"), "plays"))


def sample_plays_by_page(log: DataFrame, seed: int = 7, play_fraction: float = 0.01,
                         other_fraction: float = 0.1) -> DataFrame:
    """A stratified Bernoulli sample: each row kept with probability by page type.

    The draw is a hash of the seed and the row's place in the log, so it doesn't depend on how files are read.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "log_file", "line_no"), F.lit(2**31)) / F.lit(2**31)
    p = F.when(F.col("page") == "NextSong", F.lit(play_fraction)).otherwise(F.lit(other_fraction))
    return (log.where(draw < p)
            .select("log_file", "line_no", "page", "sessionId", "itemInSession", "ts", "userId"))


# ---- jobs ------------------------------------------------------------------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.listen_log(spark, folder)


def top_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_songs(_log(spark, folder))


def top_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_artists(_log(spark, folder))


def plays_by_hour_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_hour_weekday(_log(spark, folder))


def session_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary(_log(spark, folder))


def user_listening_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_listening_summary(_log(spark, folder))


def user_level_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_level_history(_log(spark, folder))


def subscription_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return subscription_funnel(_log(spark, folder))


def churned_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return churned_users(_log(spark, folder))


def plays_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_state(_log(spark, folder))


def late_rows_per_file_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows_per_file_day(_log(spark, folder))


def listener_sessions_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return listener_sessions_gap(_log(spark, folder))


def sample_plays_by_page_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_plays_by_page(_log(spark, folder))


def plays_by_level_daily(log: DataFrame) -> DataFrame:
    """Distinct plays and listeners per UTC day and subscription level, to follow conversions over time."""
    plays = latest_plays(log, ["userId", "level"])
    return (plays.groupBy(epoch_ms_to_utc_date("ts").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners")))


def plays_by_level_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_level_daily(_log(spark, folder))


DURATION_BUCKETS = [(600, "<10m"), (1800, "10-30m"), (3600, "30-60m"), (7200, "1-2h")]
LONGEST_BUCKET = "2h+"


def session_length_distribution(log: DataFrame) -> DataFrame:
    """Sessions per (level, duration bucket) with their mean number of distinct plays.

    A session's duration runs from its first to its last action; its level is the level of its last
    action (by time, then write position), so a session that upgraded counts as paid. Buckets: under 10
    minutes, 10-30 minutes, 30-60 minutes, 1-2 hours and longer.
    """
    is_play = F.col("page") == "NextSong"
    sessions = (log.groupBy("sessionId")
                .agg(((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("__secs"),
                     F.count_distinct(F.when(is_play, F.struct("itemInSession", "ts"))).alias("__plays"),
                     F.max_by("level", F.struct("ts", "log_file", "line_no")).alias("level")))
    bucket = F.lit(LONGEST_BUCKET)
    for limit, label in reversed(DURATION_BUCKETS):
        bucket = F.when(F.col("__secs") < F.lit(limit), F.lit(label)).otherwise(bucket)
    return (sessions.groupBy("level", bucket.alias("duration_bucket"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("__plays").alias("mean_plays")))


def session_length_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_length_distribution(_log(spark, folder))


def level_conversion_funnel(log: DataFrame, horizons: tuple[int, ...] = (7, 14, 28)) -> DataFrame:
    """Per weekly cohort of first-seen listeners: listeners and how many reach a paid level in time.

    A listener's cohort is the week (starting Monday, UTC) of their first action; they count as reaching
    paid within ``d`` days when some action of theirs on a paid level happens at most ``d`` days after
    the first action (already paid at the start counts at once).
    """
    per_user = (log.where(F.col("userId") != "").groupBy("userId")
                .agg(F.min("ts").alias("__first"),
                     F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("__paid")))
    cohort = F.date_trunc("week", epoch_ms_to_utc_date("__first").cast("timestamp_ntz")).cast("date")
    delay = F.col("__paid") - F.col("__first")
    return (per_user.groupBy(cohort.alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("listeners"),
                 *[F.count_if(delay <= F.lit(d * 86_400_000)).alias(f"paid_within_{d}d") for d in horizons]))


def level_conversion_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return level_conversion_funnel(_log(spark, folder))


def listener_retention(log: DataFrame) -> DataFrame:
    """Per weekly cohort of new listeners: how many play songs in each later week.

    A listener's cohort is the week (starting Monday, UTC) of their earliest play. Each listener is
    reduced to the set of weeks they played in, which the calendar bounds.
    """
    week = F.date_trunc("week", epoch_ms_to_utc_date("ts").cast("timestamp_ntz")).cast("date")
    per_user = (song_plays(log).where(F.col("userId") != "").select("userId", week.alias("week"))
                .groupBy("userId").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (per_user.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active")))
    # One row per cohort and week: the window runs over a small, bounded table.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")))


def listener_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return listener_retention(_log(spark, folder))
