"""File writers for zone datasets and text extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.csv_text import CSV_OPTIONS, text_schema


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write JSON lines to a new folder (``mode`` may allow appending; nothing is overwritten by default)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a folder, optionally split into ``key=value`` folders for partition pruning."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header and every field quoted; edge spaces and line breaks survive.

    Spark trims fields on write by default, so both trimming options are switched off. The output is a
    folder of part files, one per task.
    """
    (df.write.mode(mode).options(**CSV_OPTIONS)
       .option("header", "true").option("quoteAll", "true").csv(path))


def read_csv_text(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read back a quoted CSV folder written by ``write_csv_quoted``; fields are text, '' never null."""
    df = (spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", "true")
          .option("mode", "FAILFAST").schema(text_schema(names)).csv(path))
    return df.select([F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])
