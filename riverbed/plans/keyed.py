"""Keyed lookup tables: one table per question, one row per primary key, the last write winning.

Three tables answer three lookups:

* ``music_library``       keyed (session_id, item_number_in_session): what was played at a position;
* ``music_artist``        keyed ((session_id, user_id), item_number_in_session): a user's session in order;
* ``music_artist_detail`` keyed (song_title, user_id): who played a title.

Rows come either from the typed listening log (write order ``log_file, line_no``) or from the merged
event CSV extract (write order: file path, then record position). The dedup is an aggregate that Spark
combines map-side (see ``operators.keyed``); each table is written range-partitioned and sorted on its
key so that a lookup reads only the files and row groups whose min/max statistics cover the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs, schemas
from riverbed.functions.numbers import blank_to_null, text_to_int
from riverbed.operators.keyed import clustered, last_write_wins, split_null_keys
from riverbed.operators.quality import row_count_report
from riverbed.plans.landing import folder_lines
from riverbed.session import fresh_path, job_dir, materialize
from riverbed.sinks.tables import TableStore
from riverbed.sinks.files import read_csv_text, write_csv_quoted
from riverbed.sources.csv_text import csv_from_lines

LIBRARY_KEY = ["session_id", "item_number_in_session"]
ARTIST_KEY = ["session_id", "user_id", "item_number_in_session"]
DETAIL_KEY = ["song_title", "user_id"]
ORDER = ["__o1", "__o2"]


# ---- event rows ------------------------------------------------------------------------------------------

def events_from_log(log: DataFrame) -> DataFrame:
    """Song events of the typed log in keyed-table names, with the write order ``(log_file, line_no)``."""
    return (log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
            .select(F.col("artist"), F.col("firstName").alias("first_name_of_user"),
                    F.col("itemInSession").cast("int").alias("item_number_in_session"),
                    F.col("lastName").alias("last_name_of_user"),
                    F.col("length").cast("double").alias("length_of_the_song"),
                    F.col("sessionId").cast("int").alias("session_id"),
                    F.col("song").alias("song_title"),
                    text_to_int(blank_to_null(F.col("userId")), "userId").alias("user_id"),
                    F.col("log_file").alias("__o1"), F.col("line_no").alias("__o2")))


def _strict_number(text: str, kind: str) -> F.Column:
    c = F.col(text)
    bad_space = c.rlike(r"^\s|\s$")
    parsed = c.try_cast(kind)
    return F.when(bad_space | (parsed.isNull()),
                  F.raise_error(F.concat(F.lit(f"{text} is not a valid {kind}: '"), c, F.lit("'")))
                  ).otherwise(parsed)


def events_from_extract(extract: DataFrame) -> DataFrame:
    """Song events of the text extract; numbers parsed strictly (edge spaces or junk fail the job).

    ``extract`` carries ``path`` and ``record_no`` as the write order. An empty ``userId`` is null.
    """
    user = F.col("userId")
    user_id = F.when(user == "", F.lit(None).cast("int")).otherwise(_strict_number("userId", "int"))
    return extract.select(
        "artist", F.col("firstName").alias("first_name_of_user"),
        _strict_number("itemInSession", "int").alias("item_number_in_session"),
        F.col("lastName").alias("last_name_of_user"),
        _strict_number("length", "double").alias("length_of_the_song"),
        _strict_number("sessionId", "int").alias("session_id"),
        F.col("song").alias("song_title"), user_id.alias("user_id"),
        F.col("path").alias("__o1"), F.col("record_no").alias("__o2"))


# ---- keyed tables ----------------------------------------------------------------------------------------

def music_library(events: DataFrame) -> DataFrame:
    """What was played at each (session, position): the last-written row per key."""
    out = last_write_wins(events, LIBRARY_KEY, ORDER, ["artist", "length_of_the_song", "song_title"])
    return out.select(*schemas.MUSIC_LIBRARY.fieldNames())


def music_artist(events: DataFrame) -> DataFrame:
    """Each user's sessions in play order: the last-written row per (session, user, position)."""
    out = last_write_wins(events, ARTIST_KEY, ORDER,
                          ["artist", "first_name_of_user", "last_name_of_user", "song_title"])
    return out.select(*schemas.MUSIC_ARTIST.fieldNames())


def music_artist_detail(events: DataFrame) -> DataFrame:
    """Who played each title: the last-written names per (title, user)."""
    out = last_write_wins(events, DETAIL_KEY, ORDER, ["first_name_of_user", "last_name_of_user"])
    return out.select(*schemas.MUSIC_ARTIST_DETAIL.fieldNames())


TABLE_LAYOUT = {
    "music_library": (["session_id"], ["item_number_in_session"]),
    "music_artist": (["session_id", "user_id"], ["item_number_in_session"]),
    "music_artist_detail": (["song_title"], ["user_id"]),
}


def keyed_store(spark: SparkSession, group: str = "keyed") -> TableStore:
    """Keyed tables of one job as named tables; each load publishes a new version."""
    return TableStore(spark, job_dir(spark, group))


def write_keyed_table(spark: SparkSession, name: str, df: DataFrame, group: str = "keyed") -> DataFrame:
    """Write a keyed table clustered by its partition key and sorted by its clustering key."""
    cluster, order = TABLE_LAYOUT[name]
    return keyed_store(spark, group).replace(name, clustered(df, cluster, order))


# ---- lookups ---------------------------------------------------------------------------------------------

def song_in_session(library: DataFrame, session_id: int, item: int) -> DataFrame:
    """What was played at one position of one session: at most one row."""
    return (library.where((F.col("session_id") == session_id) & (F.col("item_number_in_session") == item))
            .select("artist", "song_title", "length_of_the_song"))


def session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One user's songs in one session, in play order, with the user's name."""
    return (table.where((F.col("session_id") == session_id) & (F.col("user_id") == user_id))
            .orderBy("item_number_in_session")
            .select("artist", "song_title", "first_name_of_user", "last_name_of_user"))


def song_listeners(detail: DataFrame, song_title: str) -> DataFrame:
    """Every user who played a title (exact text), one row per user, by user id."""
    return (detail.where(F.col("song_title") == song_title).orderBy("user_id")
            .select("first_name_of_user", "last_name_of_user"))


def sample_artists(library: DataFrame, n: int = 2) -> DataFrame:
    """Any ``n`` artists of the keyed table, as a load check."""
    return library.select("artist").limit(n)


# ---- extract ---------------------------------------------------------------------------------------------

def event_extract(lines: DataFrame) -> DataFrame:
    """Records of the event CSV files with an artist, as eleven text fields plus their write order.

    Lines of files under ``landing/event_csv/`` (any depth) are reassembled into records; each file's
    header record is skipped, and records whose artist is exactly '' are dropped.
    """
    records = csv_from_lines(folder_lines(lines, "event_csv", suffix=None), schemas.EVENT_CSV_FIELDS)
    return (records.where(F.col("artist") != "")
            .select(*schemas.EXTRACT_FIELDS, "path", "record_no"))


def write_extract(spark: SparkSession, extract: DataFrame, path: str | None = None) -> DataFrame:
    """Write the extract as CSV (header, every field quoted) and read it back as text fields."""
    path = path or fresh_path(f"{job_dir(spark, 'keyed')}/event_extract")
    write_csv_quoted(extract.select(*schemas.EXTRACT_FIELDS), path)
    return read_csv_text(spark, path, schemas.EXTRACT_FIELDS)


# ---- jobs ------------------------------------------------------------------------------------------------

SESSION_ITEM = (338, 4)
PLAYLIST_USER_SESSION = (10, 182)
LISTENED_TITLE = "Lanterns Over Velmora"


def _log_events(spark: SparkSession, folder: str) -> DataFrame:
    return events_from_log(inputs.listen_log(spark, folder))


def music_library_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_keyed_table(spark, "music_library", music_library(_log_events(spark, folder)))


def music_artist_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_keyed_table(spark, "music_artist", music_artist(_log_events(spark, folder)))


def music_artist_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_keyed_table(spark, "music_artist_detail", music_artist_detail(_log_events(spark, folder)))


def song_in_session_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``music_library`` and answer what was played at session 338, position 4."""
    return song_in_session(music_library_job(spark, folder), *SESSION_ITEM)


def session_playlist_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``music_artist`` and list user 10's songs of session 182 in play order."""
    return session_playlist(music_artist_job(spark, folder), *PLAYLIST_USER_SESSION)


def song_listeners_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``music_artist_detail`` and list the listeners of one title."""
    return song_listeners(music_artist_detail_job(spark, folder), LISTENED_TITLE)


def keyed_table_sample_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``music_library`` and return any two of its artists."""
    return sample_artists(music_library_job(spark, folder))


def event_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the event CSV files into the quoted CSV extract and return it as read back."""
    return write_extract(spark, event_extract(inputs.landing_lines(spark, folder)))


def extract_record_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of records (not physical lines) of the merged event extract."""
    return event_extract(inputs.landing_lines(spark, folder)).agg(F.count(F.lit(1)).alias("record_count"))


def music_library_from_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``music_library`` from the text extract (numbers parsed from text) and write it."""
    events = events_from_extract(event_extract(inputs.landing_lines(spark, folder)))
    return write_keyed_table(spark, "music_library", music_library(events), "keyed_from_extract")


def keyed_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole keyed-table job: extract, three keyed tables, three lookups, and a count of each.

    Event CSV records can lack the user id that two of the keyed tables need in their key; such records
    are quarantined per table (under ``refresh/quarantine/<table>``) and the rest is loaded. Numbers that
    do not parse fail the job.
    """
    extract = materialize(event_extract(inputs.landing_lines(spark, folder)), "keyed_refresh/records")
    root = job_dir(spark, "keyed_refresh")
    written = write_extract(spark, extract, fresh_path(f"{root}/event_extract"))
    events = events_from_extract(extract)
    rejects = {}

    def load(name: str, build, key: list[str]) -> DataFrame:
        ok, rejected = split_null_keys(events, key)
        rejected.write.parquet(fresh_path(f"{root}/quarantine/{name}"))
        rejects[name] = rejected.count()
        return write_keyed_table(spark, name, build(ok), "keyed_refresh")

    library = load("music_library", music_library, LIBRARY_KEY)
    artist = load("music_artist", music_artist, ARTIST_KEY)
    detail = load("music_artist_detail", music_artist_detail, DETAIL_KEY)
    report = row_count_report([
        ("extract", written), ("music_library", library), ("music_artist", artist),
        ("music_artist_detail", detail), ("song_in_session", song_in_session(library, *SESSION_ITEM)),
        ("session_playlist", session_playlist(artist, *PLAYLIST_USER_SESSION)),
        ("song_listeners", song_listeners(detail, LISTENED_TITLE))])
    rejected_rows = F.lit(0)
    for name, n in rejects.items():
        rejected_rows = F.when(F.col("table_name") == name, n).otherwise(rejected_rows)
    return report.select(F.col("table_name").alias("name"), "row_count", rejected_rows.cast("long").alias("rejected_rows"))
