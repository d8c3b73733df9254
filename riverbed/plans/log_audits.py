"""Audits of the raw log and catalog: catalog match rate, why plays miss the catalog, re-delivered lines,
restated plays and conflicting artist locations.

Catalog lookups join play rows to *distinct* catalog keys, so a play row is never multiplied and the
catalog side shrinks map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.numbers import round_half_up
from riverbed.functions.text import loose_text
from riverbed.functions.time import epoch_ms_to_utc_date
from riverbed.operators.relational import song_plays


def _flag(df: DataFrame, keys: DataFrame, on: list[tuple[str, str]], flag: str) -> DataFrame:
    """Add a boolean ``flag``: does some row of ``keys`` match on the column pairs ``on``."""
    k = keys.select(*[F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(on)]).distinct() \
            .withColumn(flag, F.lit(True))
    cond = None
    for i, (left, _) in enumerate(on):
        c = df[left] == k[f"__k{i}"]
        cond = c if cond is None else cond & c
    out = df.join(k, cond, "left")
    return out.drop(*[f"__k{i}" for i in range(len(on))]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("title", "artist_name", round_half_up("duration").alias("__dur"))


def matched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play rows (every row) with ``matched``: some catalog song has the title, artist and whole-second length."""
    return _matched(song_plays(log), catalog)


def _matched(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    plays = plays.withColumn("__len", round_half_up("length"))
    return _flag(plays, _catalog_keys(catalog), [("song", "title"), ("artist", "artist_name"), ("__len", "__dur")],
                 "matched")


def song_match_rate(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: play rows, rows the catalog identifies, and the share identified."""
    return (matched_plays(log, catalog)
            .groupBy(epoch_ms_to_utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if("matched").alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("plays")))


def _unmatched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (song, artist, length) without a catalog song and their play rows.

    Plays are counted before the joins, so a hit song the catalog lacks is a few rows there.
    """
    plays = song_plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    return _matched(plays, catalog).where(~F.col("matched"))


def unmatched_plays_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched play rows per (song, artist, reason): no such title, other artist, or length."""
    keys = _catalog_keys(catalog)
    rows = _unmatched(log, catalog)
    rows = _flag(rows, keys, [("song", "title")], "__title")
    rows = _flag(rows, keys, [("song", "title"), ("artist", "artist_name")], "__pair")
    reason = (F.when(~F.col("__title"), F.lit("no_title"))
              .when(~F.col("__pair"), F.lit("other_artist")).otherwise(F.lit("length")))
    return rows.groupBy("song", "artist", reason.alias("reason")).agg(F.sum("plays").alias("unmatched_rows"))


def play_match_repair(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The most likely catalog song for each distinct (song, artist, length) that matched none.

    Title and artist must agree but for letter case and white space; of several such songs the one
    closest in length is taken, then the smallest (song_id, artist_id). ``plays`` counts log rows.
    """
    songs = catalog.select(loose_text("title").alias("__title"), loose_text("artist_name").alias("__artist"),
                           "song_id", "artist_id", "duration")
    plays = _unmatched(log, catalog).withColumns({"__title": loose_text("song"), "__artist": loose_text("artist")})
    gap = F.abs(F.col("duration") - F.col("length")).alias("length_gap")
    return (plays.join(songs, ["__title", "__artist"]).groupBy("song", "artist", "length", "plays")
            .agg(F.min(F.struct(gap, "song_id", "artist_id")).alias("__best"))
            .select("song", "artist", "length", F.col("__best.song_id").alias("songid"),
                    F.col("__best.artist_id").alias("artistid"), "__best.length_gap", "plays"))


def duplicate_log_lines(log: DataFrame) -> DataFrame:
    """Log lines delivered more than once: equal in all columns (nulls equal), with their copy count.

    Lines of the same place are compared by a digest of their content, so that grouping holds no whole lines.
    """
    # Adding zero makes -0.0 and 0.0 one value, as grouping does.
    content = [(F.col(c) + F.lit(0.0)).alias(c) if t == "double" else F.col(c) for c, t in log.dtypes if c not in ("log_file", "line_no")]
    digest = F.unhex(F.md5(F.to_json(F.struct(*content)).cast("binary"))).alias("__content")
    return (log.groupBy("log_file", "line_no", digest).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("log_file", "line_no", "copies"))


def restated_plays(log: DataFrame) -> DataFrame:
    """Plays written more than once with differing content, with the first and last length.

    Contents are compared by a digest taken where the row is read, so that only it and the length are shuffled.
    """
    content = [c for c in log.columns if c not in ("log_file", "line_no")]
    pos = F.struct("log_file", "line_no")
    plays = song_plays(log).withColumn("__content", F.md5(F.to_json(F.struct(*content)).cast("binary")))
    return (plays.groupBy("sessionId", "itemInSession", "ts")
            .agg(F.count_distinct(pos).alias("versions"),
                 F.min("__content").alias("__least"), F.max("__content").alias("__most"),
                 F.min_by(F.struct("log_file", "length"), pos).alias("__first"),
                 F.max_by(F.struct("log_file", "length"), pos).alias("__last"))
            .where(F.col("__least") != F.col("__most"))
            .select("sessionId", "itemInSession", "ts", "versions",
                    F.col("__first.log_file").alias("first_file"), F.col("__first.length").alias("first_length"),
                    F.col("__last.log_file").alias("last_file"), F.col("__last.length").alias("last_length")))


def artist_location_conflicts(catalog: DataFrame) -> DataFrame:
    """Artists whose catalog rows disagree on location text ('' is a value, null is not)."""
    return (catalog.groupBy("artist_id")
            .agg(F.count_distinct("artist_location").alias("locations"),
                 F.count_distinct("song_id").alias("songs"))
            .where(F.col("locations") >= 2))


def song_match_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return song_match_rate(inputs.listen_log(spark, folder), inputs.song_catalog(spark, folder))


def unmatched_plays_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_plays_report(inputs.listen_log(spark, folder), inputs.song_catalog(spark, folder))


def play_match_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    return play_match_repair(inputs.listen_log(spark, folder), inputs.song_catalog(spark, folder))


def duplicate_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_log_lines(inputs.listen_log(spark, folder))


def restated_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    return restated_plays(inputs.listen_log(spark, folder))


def artist_location_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return artist_location_conflicts(inputs.song_catalog(spark, folder))
