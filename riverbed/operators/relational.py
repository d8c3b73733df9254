"""Relational building blocks: filters, joins and projections that the jobs compose.

Everything is a plain DataFrame transformation, so Catalyst pushes filters into scans and prunes
columns. No join forces a broadcast: customers, songs and readings all grow with the data, and AQE
switches a join to broadcast at run time only when a side turns out small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SONG_PLAY_PAGE = "NextSong"


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early when a column is missing.

    Without this check, a reference to a missing column named like a SQL function (``user``) would
    resolve to that function instead of raising.
    """
    have = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in have]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def song_plays(log: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows of a listening log that are song plays. The page comparison is case-sensitive."""
    return log.where(F.col(page_col) == F.lit(SONG_PLAY_PAGE))


def research_consented(df: DataFrame, consent_col: str = "shareWithResearchAsOfDate") -> DataFrame:
    """Rows whose research consent time is above zero; null, zero and negative consent drop the row."""
    require_columns(df, consent_col)
    return df.where(F.col(consent_col) > F.lit(0))


def filter_with_function(df: DataFrame, keep: Callable[[object], bool]) -> DataFrame:
    """Keep the rows for which ``keep(row)`` is true, calling it with the whole record.

    This is the slow path: every row crosses into Python (in Arrow batches). Errors raised by ``keep``
    fail the job, so ``keep`` must handle nulls itself. Prefer a Column predicate when one exists.
    """
    fields = df.columns
    predicate = F.udf(lambda row: bool(keep(row)), "boolean", useArrow=True)
    return df.where(predicate(F.struct(*[F.col(f"`{c}`") for c in fields])))


def inner_join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on differently named keys, keeping every column of both sides.

    Many-to-many: each matching pair is one row. Null keys never match.
    """
    require_columns(left, left_key)
    require_columns(right, right_key)
    return left.join(right, left[left_key] == right[right_key], "inner")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


def inner_join_prefixed(left: DataFrame, right: DataFrame, key: str, prefix: str = "right_") -> DataFrame:
    """Inner join of two inputs sharing the key and other column names.

    The right side's columns are renamed with ``prefix`` first, so the result can be written.
    """
    require_columns(left, key)
    require_columns(right, key)
    r = prefix_columns(right, prefix)
    return left.join(r, left[key] == r[prefix + key], "inner")


def semi_join(df: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys``; no key list ever reaches the driver.

    Repeated right-hand keys add no rows, null keys never match, and an empty right side gives none.
    The key set is deduplicated first; Spark does that map-side, so a key repeated millions of times
    (readings sharing an instant) crosses the shuffle once per task.
    """
    keys_col = keys_col or key
    require_columns(df, key)
    require_columns(keys, keys_col)
    k = keys.select(F.col(keys_col).alias("__semi_key")).distinct()
    return df.join(k, df[key] == k["__semi_key"], "left_semi")


def select_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep columns by position and name them."""
    cols = df.columns
    return df.select([F.col(f"`{cols[i]}`").alias(n) for i, n in zip(positions, names)])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate inputs by position, keeping duplicates."""
    return reduce(DataFrame.union, frames)


def null_safe_distinct(df: DataFrame, cols: Sequence[str | Column] | None = None) -> DataFrame:
    """Distinct rows over all (selected) columns; nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()
