"""Audit of the warehouse's declared keys: which of them several rows hold, and where those rows differ.

Joining a fact to a table whose key repeats multiplies the fact's rows, so readers need to know these keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.plans.warehouse import build_star, events_from_log, songs_from_catalog

#: Declared primary keys; artists has none.
PRIMARY_KEYS = {"songplays": "playid", "users": "userid", "songs": "songid", "time": "start_time"}


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """Keys that more than one row of ``table`` holds: rows, distinct rows, and the columns whose values differ.

    Rows with a null key are left out. Equal rows are counted first, so a key with very many copies of a row
    reaches the second step as one row.
    """
    rows = table.where(F.col(key).isNotNull()).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__copies"))
    others = [c for c in table.columns if c != key]
    differs = [F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))), F.lit(c)) for c in others]
    return (rows.groupBy(key)
            .agg(F.sum("__copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"), F.concat_ws(",", *differs).alias("differing_columns"))
            .where("row_count > 1")
            .select(F.col(key).cast("string").alias("key_value"), "row_count", "distinct_rows", "differing_columns"))


def warehouse_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared keys that repeat in the warehouse tables built from the inputs."""
    tables = build_star(events_from_log(inputs.listen_log(spark, folder)), songs_from_catalog(inputs.song_catalog(spark, folder)))
    return reduce(DataFrame.unionByName, [
        repeated_keys(tables[name], key).select(F.lit(name).alias("table_name"), "*") for name, key in PRIMARY_KEYS.items()])
