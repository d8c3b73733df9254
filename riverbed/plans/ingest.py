"""From raw landing files to typed tables that other jobs read by name.

Five feeds of JSON lines become five tables, partitioned by the day on which a file arrived. A file that was
cut off or holds a line that is not one JSON object is held back whole: nothing of it is loaded, and the
table ``quarantined_files`` names it. Every run replaces the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from riverbed import inputs, schemas
from riverbed.functions.time import epoch_ms_to_utc_date
from riverbed.session import job_dir, materialize
from riverbed.sinks.tables import TableStore
from riverbed.sources.json_lines import malformed, parse_by_key

#: Feed (folder) to the columns of its table and the column that tells when something happened.
FEEDS: dict[str, tuple[StructType, str | None]] = {
    "log_json": (schemas.STAGING_EVENTS, "ts"),
    "song_json": (schemas.STAGING_SONGS, None),
    "customer": (schemas.CUSTOMER_LANDING_VIEW, "lastupdatedate"),
    "accelerometer": (schemas.ACCELEROMETER_LANDING_VIEW, "timestamp"),
    "step_trainer": (schemas.STEP_TRAINER_LANDING_VIEW, "sensorReadingTime"),
}
CUT_OFF = ".json.partial"


def ingest(store: TableStore, lines: DataFrame) -> DataFrame:
    """Load ``lines(path, landed_at, line)`` into a table per feed; returns one row per feed and day of arrival.

    Lines come from a table, or from real files with ``sources.files.landing_files``. Repeated lines stay. Files
    of other feeds or endings are left alone.
    """
    feed = F.regexp_extract("path", r"^landing/([^/]+)/", 1)
    lines = (lines.where(F.col("path").endswith(".json") | F.col("path").endswith(CUT_OFF)).where(feed.isin(*FEEDS))
             .select("path", feed.alias("feed"), epoch_ms_to_utc_date(F.unix_millis("landed_at")).alias("landed_date"), "line"))
    damaged = F.max(F.col("path").endswith(CUT_OFF) | malformed(F.col("line"))).alias("damaged")
    files = materialize(lines.groupBy("feed", "landed_date", "path").agg(damaged), "landing_ingest")
    bad = store.replace("quarantined_files", files.where("damaged").select("feed", "landed_date", "path"))
    sound = lines.join(bad.select("path"), "path", "left_anti")
    loaded = []
    for name, (schema, event) in FEEDS.items():
        typed = parse_by_key(sound.where(F.col("feed") == name), schema, keep=["landed_date"], checked=False)
        dated = StructType([*schema.fields, StructField("landed_date", DateType())])
        table = store.replace(name, typed.select(*dated.fieldNames()), dated, partition_by=["landed_date"])
        moment = F.col(event) if event else F.lit(None).cast("long")
        loaded.append(table.groupBy("landed_date").agg(F.count(F.lit(1)).alias("loaded_rows"), F.min(moment).alias("first_event"), F.max(moment).alias("last_event"))
                      .select(F.lit(name).alias("feed"), "*"))
    arrived = files.groupBy("feed", "landed_date").agg(F.count(F.lit(1)).alias("files"), F.count_if("damaged").alias("quarantined_files"))
    return (arrived.join(reduce(DataFrame.union, loaded), ["feed", "landed_date"], "left")
            .select("feed", "landed_date", "files", "quarantined_files", F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"), "first_event", "last_event"))


def landing_store(spark: SparkSession) -> TableStore:
    """The typed tables of the raw feeds."""
    return TableStore(spark, job_dir(spark, "landing"))


def landing_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed lines of all five feeds and report files and rows per feed and day."""
    return ingest(landing_store(spark), inputs.landing_lines(spark, folder))
