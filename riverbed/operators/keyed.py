"""Keyed tables: one row per primary key, the last write winning.

A write order column (or columns) decides which row is "last". The dedup is a hash aggregate with
``max_by`` over a struct, so Spark combines map-side before the shuffle: a hot key costs one row per map
task on the wire, not all of its rows, and no task ever sorts a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import cut_lineage, materialize


def fail_on_null_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raise when any key part is null; a keyed table cannot store such a row.

    The check replaces each key column in the projection (``coalesce(key, raise_error)``), so derived
    keys are computed once.
    """
    types = dict(df.dtypes)
    message = F.lit(f"null in key {list(keys)}")
    return df.select(*[
        F.coalesce(F.col(c), F.raise_error(message).cast(types[c])).alias(c) if c in keys else F.col(c)
        for c in df.columns])


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows a keyed table can store, and the rows with a null key part (for quarantine)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.where(~any_null), df.where(any_null)


def last_write_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` from the row greatest in ``order``.

    Rows tied in ``order`` must be copies of each other (then any of them is the answer).
    """
    checked = fail_on_null_key(df, keys)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]),
                      F.struct(*[F.col(o) for o in order])).alias("__latest")
    out = checked.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col("__latest")[v].alias(v) for v in values])


def upsert(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str],
           values: Sequence[str], batch_seq: int) -> DataFrame:
    """Merge a batch into a keyed table: a batch row replaces the stored row of the same key.

    ``batch_seq`` grows with every batch, so rows of later batches win over earlier ones and, within a
    batch, ``order`` decides. The stored table keeps its winning ``(__batch, order...)`` columns so that
    later merges can keep comparing.
    """
    b = batch.withColumn("__batch", F.lit(batch_seq).cast("long"))
    cols = [*keys, "__batch", *order, *values]
    merged = b.select(*cols) if current is None else current.select(*cols).unionByName(b.select(*cols))
    return last_write_wins(merged, keys, ["__batch", *order], ["__batch", *order, *values])


def clustered(df: DataFrame, cluster_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Arrange a keyed table for writing: range-partitioned on its key, sorted within each file."""
    return df.repartitionByRange(*cluster_by, *order_by).sortWithinPartitions(*cluster_by, *order_by)


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str], order_by: Sequence[str],
                    mode: str = "errorifexists") -> None:
    """Write a keyed table so that a lookup by its partition key is a pruned scan.

    Range partitioning on the partition key (then the clustering key, so that one huge partition key
    can still be split across files) and sorting within files give tight Parquet min/max statistics;
    a filter on the key skips every other file and row group. No folder per key is made.
    """
    clustered(df, cluster_by, order_by).write.mode(mode).parquet(path)


def dense_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 without sending them to one task.

    Row numbers are taken within each partition, and each partition's offset is the row count of the
    partitions before it -- a table with one row per partition. The numbering depends on where rows
    sit, so the rows are written with their partition first, and the result is checkpointed: every pass over
    them, and any recomputation, sees the same ids.
    """
    part = materialize(df.withColumn("__p", F.spark_partition_id()), "dense_ids")
    within = part.withColumn("__r", F.row_number().over(Window.partitionBy("__p").orderBy(F.monotonically_increasing_id())) - 1)
    counts = part.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__p", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__off"))
    return cut_lineage(within.join(F.broadcast(offsets), "__p").select(
        *df.columns, (F.col("__off") + F.col("__r")).cast("int").alias(id_col)))
