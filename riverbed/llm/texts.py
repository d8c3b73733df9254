"""Words and shingles of texts, hashed for whole Arrow batches at a time.

A word is a run of characters other than the ASCII white space ``\\x20\\x09-\\x0D``; only ``A-Z`` are
lower-cased. Both rules are exactly those of ``bytes.lower`` and ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the membership bitmap (64 bits each), so 4 MB when broadcast, whatever the input's size.
BITMAP_WORDS = 1 << 18
#: Characters whose words are held as objects at once; an Arrow batch may have many times more.
SLICE = 1 << 21


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the non-negative 63-bit range, so that they order like a hash."""
    x = x.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(1)).astype(np.int64)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on hands rows to Python a few million bytes at a time.

    Batches are otherwise cut by rows alone, so long texts would fill much of an executor's memory, both
    outside the JVM's heap and in Python.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE)
    return df


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, in order, with at most a few million bytes of ``text`` at a time.

    A batch is cut by rows, so it may hold many times more; only a single longer text exceeds the size.
    """
    for batch in batches:
        portion = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(batch)]
        for first, end in zip(cuts, cuts[1:]):
            yield batch.slice(first, end - first)


def slices(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a few million characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(words(text))
        size += len(text or "")
        if size >= SLICE:
            yield held
            held, size = [], 0
    yield held


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """One array of 64-bit word hashes per text, in word order."""
    for split in slices(texts):
        flat = np.empty(sum(map(len, split)), dtype=object)
        flat[:] = list(chain.from_iterable(split))
        hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
        ends = np.cumsum([len(w) for w in split])
        for w, end in zip(split, ends):
            yield hashes[end - len(w):end]


def shingles(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by position; a shorter text counts as one run."""
    n = len(h)
    if n == 0:
        return np.empty(0, np.int64)
    out = np.full(max(1, n - size + 1), min(n, size), np.uint64)
    for k in range(min(n, size)):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[k:k + len(out)]
    return mixed(out)


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, also those whose names hold dots or quotes."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def flagged(df: DataFrame, key: Column, members: DataFrame, member_key: Column) -> DataFrame:
    """``df`` with ``__maybe``: false only if ``key`` is surely not among the ``member_key`` values.

    Keys are hashed into a bitmap of fixed size that is broadcast, so ``df`` is not shuffled. A null key
    is no member.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(BITMAP_WORDS * 64))
    bitmap = (members.select(place(member_key).alias("b")).groupBy(F.shiftright("b", 6).alias("__word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(b & 63 as int))")).alias("__bits")))
    bit = F.expr("shiftright(__bits, cast(__place & 63 as int)) & 1")
    return (df.withColumn("__place", F.when(key.isNotNull(), place(key)))
            .join(F.broadcast(bitmap), F.shiftright("__place", 6) == F.col("__word"), "left")
            .withColumn("__maybe", F.coalesce(bit == 1, F.lit(False))).drop("__place", "__word", "__bits"))


def only_members(df: DataFrame, key: Column, members: DataFrame, member_key: Column) -> DataFrame:
    """Drop most rows of ``df`` whose ``key`` is not among the ``member_key`` values, without a shuffle.

    Every member's row stays, and some others may, so an exact join must follow; it then shuffles little
    beyond the members' rows.
    """
    return flagged(df, key, members, member_key).where("__maybe").drop("__maybe")


def without_members(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``members``; rows with a null key stay.

    Only rows that may be members take part in the exact join.
    """
    marked = flagged(df, F.col(key), members, F.col(key))
    rest = marked.where("__maybe").join(members.select(key), key, "left_anti")
    return marked.where("not __maybe").select(columns_of(df)).union(rest.select(columns_of(df)))
