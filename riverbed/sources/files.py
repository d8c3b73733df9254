"""File scans of landing folders: JSON lines, typed JSON tables and raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.sources.json_lines import parse_by_key


def scan_json(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """Read one JSON object per line from all files under the paths, at any depth.

    Without a schema Spark infers one from the data (an extra pass); with one, keys must match the
    column names in case -- use ``scan_json_any_case`` when key spelling varies.
    """
    r = spark.read.option("recursiveFileLookup", "true").option("multiLine", "false")
    if schema is not None:
        r = r.schema(schema).option("mode", "FAILFAST")
    return r.json(list(paths))


def text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Physical lines of every file under the paths: ``(path, line)``."""
    return (spark.read.option("recursiveFileLookup", "true").text(list(paths))
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the files under a landing folder, as ``(path, landed_at, line)``.

    ``path`` is ``landing/`` and the place within the folder, whatever the folder is called; ``landed_at`` is
    when the file was last changed.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select("value", "_metadata.file_path", "_metadata.file_modification_time")
    root = folder.rstrip("/") + "/"
    within = F.substr("file_path", F.instr("file_path", root) + len(root))
    return lines.select(F.concat(F.lit("landing/"), within).alias("path"),
                        F.col("file_modification_time").alias("landed_at"), F.col("value").alias("line"))


def scan_json_any_case(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """A typed table over JSON-lines files whose keys match the column names in any letter case.

    Blank lines give no row and a malformed line fails the read.
    """
    return parse_by_key(text_lines(spark, *paths), schema)


def register_json_table(spark: SparkSession, name: str, schema: StructType, *paths: str) -> DataFrame:
    """Declare a named table (temporary view) over JSON-lines files, keys matched in any case."""
    df = scan_json_any_case(spark, schema, *paths)
    df.createOrReplaceTempView(name)
    return spark.table(name)
