"""Ordered neighbours and running values within a key, without sorting a whole key in one task.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one task; a key holding a third of
the data then sorts a third of the data alone. Here rows are ordered only within ``(key, bucket)``, where
the bucket is a coarse function of the order (an hour of time, a block of positions) that grows with the
order. Each bucket's boundary value is a small per-bucket summary; neighbours across bucket edges come
from the previous (or next) non-empty bucket of the same key, found by ordering the summaries, which
have one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("__bk", bucket)


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>``: the values of the row just before each row within ``by``, in ``order``.

    ``bucket`` must not decrease along ``order`` within a key. The first row of a key gets nulls.
    """
    return _neighbour(df, by, order, bucket, values, prefix, previous=True)


def with_next(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
              values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``next_<v>``: the values of the row just after each row within ``by``, in ``order``."""
    return _neighbour(df, by, order, bucket, values, prefix, previous=False)


def _neighbour(df: DataFrame, by, order, bucket, values, prefix, previous: bool) -> DataFrame:
    rows = _bucketed(df, bucket)
    order_cols = [F.col(o) for o in order]
    in_bucket = Window.partitionBy(*by, "__bk").orderBy(*order_cols)
    shift = F.lag if previous else F.lead
    # The row at the bucket edge whose neighbour lies in another bucket: first row for "previous",
    # last row for "next".
    edge_order = in_bucket if previous else Window.partitionBy(*by, "__bk").orderBy(*[c.desc() for c in order_cols])
    rows = rows.withColumn("__edge", F.row_number().over(edge_order) == 1)
    for v in values:
        rows = rows.withColumn(prefix + v, shift(v).over(in_bucket))
    # Each bucket's row at the opposite edge, handed to the neighbouring bucket.
    pick = F.max_by if previous else F.min_by
    summary = (rows.groupBy(*by, "__bk")
               .agg(pick(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("__bv")))
    across = Window.partitionBy(*by).orderBy("__bk")
    summary = summary.withColumn("__nb", shift("__bv").over(across)).select(*by, "__bk", "__nb")
    shifted = [prefix + v for v in values]
    base = [c for c in rows.columns if c not in shifted]
    edges = (rows.where("__edge").select(*base).join(summary, [*by, "__bk"])
             .select(*base, *[F.col("__nb")[v].alias(prefix + v) for v in values]))
    out = rows.where(~F.col("__edge")).unionByName(edges)
    return out.drop("__bk", "__edge")


def running_last(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column, value: str,
                 name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row within ``by``, in ``order``.

    Within a bucket it is a running window; rows before the bucket's first non-null value take the last
    non-null value of the earlier buckets, carried across the per-bucket summaries.
    """
    rows = _bucketed(df, bucket)
    order_cols = [F.col(o) for o in order]
    upto = Window.partitionBy(*by, "__bk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__in", F.last(value, ignorenulls=True).over(upto))
    last_in_bucket = (rows.groupBy(*by, "__bk")
                      .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order_cols)))
                           .alias("__bl")))
    before = Window.partitionBy(*by).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (last_in_bucket.withColumn("__carry", F.last("__bl", ignorenulls=True).over(before))
             .select(*by, "__bk", "__carry"))
    return (rows.join(carry, [*by, "__bk"])
            .withColumn(name, F.coalesce(F.col("__in"), F.col("__carry")))
            .drop("__in", "__carry", "__bk"))


def counted_before(events: DataFrame, moments: DataFrame, key: str, at: str, moment: str, block_ms: int = 86_400_000) -> DataFrame:
    """Per distinct (``key``, ``moment``) of ``moments`` with events: ``events`` of the key, those ``before`` the moment, and the ``first``.

    Events are counted per key and block of time. Only those of the block that holds the moment are compared
    one by one, so a key with very many events is spread over its blocks.
    """
    block = lambda c: F.floor(F.col(c) / F.lit(block_ms)).alias("__block")
    per_block = events.groupBy(key, block(at)).agg(F.count(F.lit(1)).alias("__n"), F.min(at).alias("__first"))
    whole = moments.join(per_block, key).groupBy(key, moment).agg(
        F.sum("__n").alias("events"), F.sum(F.when(F.col("__block") < block(moment), F.col("__n"))).alias("__earlier"), F.min("__first").alias("first"))
    same_block = moments.select(key, moment, block(moment)).join(events.select(key, at, block(at)), [key, "__block"])
    within = same_block.where(F.col(at) < F.col(moment)).groupBy(key, moment).agg(F.count(F.lit(1)).alias("__within"))
    before = F.coalesce("__earlier", F.lit(0)) + F.coalesce("__within", F.lit(0))
    return whole.join(within, [key, moment], "left").select(key, moment, "events", before.alias("before"), "first")
