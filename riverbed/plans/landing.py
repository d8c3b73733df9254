"""Landing zone: typed views over raw JSON files, staging loads, and checks of the raw lines.

Raw files arrive as lines. Here they come from the ``landing_lines`` table (``path, line_no, landed_at,
line``); in production the same functions take ``sources.files.text_lines(spark, folder)``. A folder is
chosen by path prefix, and only files ending ``.json`` are staged -- ``.json.partial`` files were cut
off in transfer and are held back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from riverbed import inputs, schemas
from riverbed.functions.text import is_blank
from riverbed.functions.time import epoch_ms_to_utc_date
from riverbed.sources.json_lines import infer_json, is_single_object, malformed, parse_by_key, parse_by_paths
from riverbed.plans.warehouse import load_star, warehouse_store
from riverbed.session import fresh_path, job_dir


def folder_lines(lines: DataFrame, folder: str, suffix: str | None = ".json") -> DataFrame:
    """Lines of files under ``landing/<folder>/`` (at any depth) whose name ends with ``suffix``."""
    cond = F.col("path").startswith(f"landing/{folder}/")
    if suffix:
        cond = cond & F.col("path").endswith(suffix)
    return lines.where(cond)


def _landing(spark: SparkSession, folder: str, sub: str) -> DataFrame:
    return folder_lines(inputs.landing_lines(spark, folder), sub)


# ---- typed views -----------------------------------------------------------------------------------------

def customer_landing_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer JSON files as a typed table ``customer_landing`` with fixed lower-case columns."""
    df = parse_by_key(_landing(spark, folder, "customer"), schemas.CUSTOMER_LANDING_VIEW)
    df.createOrReplaceTempView("customer_landing")
    return df


def accelerometer_landing_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw accelerometer JSON files as a typed table ``accelerometer_landing``."""
    df = parse_by_key(_landing(spark, folder, "accelerometer"), schemas.ACCELEROMETER_LANDING_VIEW)
    df.createOrReplaceTempView("accelerometer_landing")
    return df


def step_trainer_landing_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw step-trainer JSON files as a typed table ``step_trainer_landing``."""
    df = parse_by_key(_landing(spark, folder, "step_trainer"), schemas.STEP_TRAINER_LANDING_VIEW)
    df.createOrReplaceTempView("step_trainer_landing")
    return df


def json_folder_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON-lines file of the customer landing folder, with the schema inferred from the data."""
    return infer_json(_landing(spark, folder, "customer"))


# ---- staging ---------------------------------------------------------------------------------------------

def stage_events_by_key(lines: DataFrame) -> DataFrame:
    """Listening-log lines as typed staging events, keys matched to column names in any case."""
    return parse_by_key(lines, schemas.STAGING_EVENTS)


def stage_events_by_paths(lines: DataFrame, mapping: DataFrame, target: str = "staging_events") -> DataFrame:
    """Listening-log lines as typed staging events, column k taken from the k-th mapped JSON path.

    The mapping (one row per column, a few dozen at most) is read on the driver: it decides the
    projection, not the data.
    """
    rows = (mapping.where(F.col("target_table") == target)
            .select("position", "column_name", "json_path").distinct().orderBy("position").collect())
    types = {f.name: f for f in schemas.STAGING_EVENTS.fields}
    cols = [(types.get(r["column_name"], StructField(r["column_name"], StringType())), r["json_path"])
            for r in rows]
    return parse_by_paths(lines, cols)


def stage_songs_by_key(lines: DataFrame) -> DataFrame:
    """Song-file lines as typed staging songs, keys matched in any case."""
    return parse_by_key(lines, schemas.STAGING_SONGS)


def stage_events_auto_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw JSON listening log by key matching, replacing ``staging_events``."""
    staged = stage_events_by_key(_landing(spark, folder, "log_json"))
    return warehouse_store(spark).replace("staging_events", staged, schemas.STAGING_EVENTS)


def stage_events_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw JSON listening log by the mapped JSON paths, replacing ``staging_events``."""
    staged = stage_events_by_paths(_landing(spark, folder, "log_json"), inputs.json_path_map(spark, folder))
    return warehouse_store(spark).replace("staging_events", staged, schemas.STAGING_EVENTS)


def stage_songs_auto_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw JSON song files by key matching, replacing ``staging_songs``."""
    staged = stage_songs_by_key(_landing(spark, folder, "song_json"))
    return warehouse_store(spark).replace("staging_songs", staged, schemas.STAGING_SONGS)


def star_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse refresh: stage events (mapped paths) and songs, load the star, check it.

    Raw log lines can lack keys, so staged plays can lack the user id that the fact and the users table
    require; such rows are quarantined next to the tables and the rest is loaded. Returns the quality
    report (``songplays, users, songs, artists, time``) and raises naming the first empty table. Every
    load replaces its table, so a rerun on the same input gives identical tables.
    """
    store = warehouse_store(spark)
    lines = inputs.landing_lines(spark, folder)
    events = store.replace("staging_events",
                           stage_events_by_paths(folder_lines(lines, "log_json"), inputs.json_path_map(spark, folder)),
                           schemas.STAGING_EVENTS)
    songs = store.replace("staging_songs", stage_songs_by_key(folder_lines(lines, "song_json")),
                          schemas.STAGING_SONGS)
    return load_star(store, events, songs)


# ---- checks of the raw lines -----------------------------------------------------------------------------

def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines of JSON files (``.json`` or ``.json.partial``) that are neither blank nor one JSON object."""
    json_files = F.col("path").endswith(".json") | F.col("path").endswith(".json.partial")
    return (lines.where(json_files).where(malformed(F.col("line")))
            .select("path", "line_no", F.char_length("line").cast("int").alias("line_length")))


def malformed_landing_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landing JSON lines; the files holding them are listed under ``landing/quarantine``."""
    bad = malformed_lines(inputs.landing_lines(spark, folder))
    bad.select("path").distinct().write.parquet(fresh_path(f"{job_dir(spark, 'landing')}/quarantine"))
    return bad


def landing_schema_report(lines: DataFrame) -> DataFrame:
    """Per feed and top-level key of its JSON files: spellings, files, objects with and without it, kinds of value, and first and last day.

    Blank and malformed lines are skipped. A key that an object spells in two ways counts once, by the later value.
    """
    objects = (lines.where(F.col("path").rlike(r"^landing/[^/]+/") & F.col("path").endswith(".json"))
               .where(~is_blank(F.col("line")) & is_single_object(F.col("line")))
               .select(F.split("path", "/")[1].alias("feed"), "path", epoch_ms_to_utc_date(F.unix_millis("landed_at")).alias("day"),
                       F.json_object_keys("line").alias("keys"), F.try_variant_get(F.try_parse_json("line"), "$", "map<string,variant>").alias("values")))
    cells = (objects.select("feed", "path", "day", "keys", "values", F.posexplode("keys").alias("place", "key"))
             .select("feed", "path", "day", "key", F.lower("key").alias("key_name"), F.schema_of_variant(F.col("values")[F.col("key")]).alias("type"),
                     F.exists(F.slice("keys", F.col("place") + 2, F.size("keys")), lambda later: F.lower(later) == F.lower("key")).alias("repeated")))
    kind = (F.when(F.col("type") == "VOID", "null").when(F.col("type") == "STRING", "text")
            .when(F.col("type").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), "number").otherwise("other"))
    # Counted per file and spelling first, so that the distinct counts see few rows.
    count = lambda *kinds: F.count_if(~F.col("repeated") & kind.isin(*kinds))
    per_file = cells.groupBy("feed", "key_name", "path", "key").agg(
        F.count_if(~F.col("repeated")).alias("objects"), count("null").alias("null_values"), count("text").alias("text_values"),
        count("number").alias("number_values"), count("other").alias("other_values"), F.min("day").alias("first_landed"), F.max("day").alias("last_landed"))
    per_key = per_file.groupBy("feed", "key_name").agg(
        F.count_distinct("key").alias("spellings"), F.count_distinct("path").alias("files"),
        *[F.sum(c).alias(c) for c in ["objects", "null_values", "text_values", "number_values", "other_values"]],
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"))
    feeds = objects.groupBy("feed").agg(F.count(F.lit(1)).alias("all_objects"))
    return per_key.join(feeds, "feed").select(
        "feed", "key_name", "spellings", "files", "objects", (F.col("all_objects") - F.col("objects")).alias("missing"), "null_values",
        "text_values", "number_values", "other_values", "first_landed", "last_landed")


def landing_schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that each raw JSON feed carries, with their spellings, kinds of value and days."""
    return landing_schema_report(inputs.landing_lines(spark, folder))


def landing_files_by_arrival(lines: DataFrame) -> DataFrame:
    """Per landing folder and UTC arrival day: files, lines, blank lines and cut-off files."""
    return (lines
            .select(F.regexp_extract("path", r"^landing/([^/]+)/", 1).alias("folder"),
                    epoch_ms_to_utc_date(F.unix_millis("landed_at")).alias("arrival_day"),
                    "path", "line")
            .groupBy("folder", "arrival_day")
            .agg(F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"),
                 F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
                 F.count_distinct(F.when(F.col("path").endswith(".json.partial"), F.col("path")))
                  .alias("partial_files")))


def landing_files_by_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the landing files by folder and arrival day."""
    return landing_files_by_arrival(inputs.landing_lines(spark, folder))
