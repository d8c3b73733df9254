"""Passages that repeat across documents, wherever they stand inside other text.

Repeated text seldom fills a paragraph of its own, so passages are cut where the words themselves say:
one starts at the least trigram hash of every stretch of ``STRETCH`` words. Two documents that share a run
of ``PASSAGE + STRETCH - 1`` words then share a whole passage, whatever surrounds it. Equal passages are one case;
others are brought together by MinHash bands over their five-word shingles and checked by exact Jaccard
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.similar import similar_groups
from riverbed.llm.texts import mixed, only_members, portions, shingles, small_batches, word_hashes
from riverbed.session import materialize

SHINGLE = 5
#: Words of a passage, and of the stretch in which one must start: together a run of 51 words.
PASSAGE, STRETCH = 25, 27
#: Passages that agree in all hashes of one band are compared. At a similarity of 0.8 a pair is found
#: with 95 %, and a longer run holds several passages.
BANDS, ROWS = 3, 2


def starts(h: np.ndarray) -> np.ndarray:
    """First words of the passages of a text, given its shingles' hashes by position."""
    free = h[:max(0, len(h) - (PASSAGE - SHINGLE))]
    if len(free) == 0:
        return np.empty(0, np.int64)
    if len(free) <= STRETCH:
        return np.array([free.argmin()])
    least = np.lib.stride_tricks.sliding_window_view(free, STRETCH).argmin(1)
    return np.unique(least + np.arange(len(least)))


def cut_passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc_id, start, items)`` of all passages: where they start and the shingles they hold, sorted."""
    docs, sets = [np.empty(0, np.int64)], [np.empty((0, PASSAGE - SHINGLE + 1), np.int64)]
    firsts = [np.empty(0, np.int32)]
    for doc_id, h in zip(batch["doc_id"].to_numpy(), word_hashes(batch["text"].to_pylist())):
        s = shingles(h, SHINGLE) if len(h) >= PASSAGE else np.empty(0, np.int64)
        at = starts(s)
        docs.append(np.full(len(at), doc_id))
        firsts.append(at.astype(np.int32))
        sets.append(s[at[:, None] + np.arange(PASSAGE - SHINGLE + 1)])
    return np.concatenate(docs), np.concatenate(firsts), np.sort(np.concatenate(sets), axis=1)


def names(items: np.ndarray) -> np.ndarray:
    """One value per row that stands for the set of its items."""
    name = np.zeros(len(items), np.uint64)
    for k in range(items.shape[1]):
        name = name * np.uint64(0x9E3779B97F4A7C15) + items[:, k].astype(np.uint64)
    return mixed(name)


def lists_of(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def passage_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(doc_id, start, passage, keys)``: one key per band."""
    for batch in portions(batches):
        docs, firsts, items = cut_passages(batch)
        values = items.astype(np.uint64)
        keys = np.empty((len(items), BANDS), np.int64)
        for b in range(BANDS):
            key = np.full(len(items), b + 1, np.uint64)
            for r in range(ROWS):
                least = mixed(values ^ np.uint64(0x632BE59BD9B4E019 * (b * ROWS + r + 1) % 2**64)).min(1)
                key = key * np.uint64(0x9E3779B97F4A7C15) + least.astype(np.uint64)
            keys[:, b] = mixed(key)
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(firsts), pa.array(names(items)), lists_of(keys)], ["doc_id", "start", "passage", "keys"])


def passage_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(passage, items)``."""
    for batch in portions(batches):
        _, _, items = cut_passages(batch)
        yield pa.RecordBatch.from_arrays([pa.array(names(items)), lists_of(items)], ["passage", "items"])


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, start_word, n_words, first_doc_id)``: what to remove so that each repeated passage stays once.

    A passage of ``docs(doc_id, text)`` repeats if another document holds one of at least
    ``percent`` / 100 similarity, directly or through others. It stays in the document with the smallest id
    (``first_doc_id``); overlapping passages of a document are reported as one run of words. Texts of
    fewer than 25 words, null texts and rows without an id hold none. What repeats only inside one
    document, or in repeated rows of one id, is left alone.
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    cut = materialize(docs.mapInArrow(passage_keys, "doc_id long, start int, passage long, keys array<long>"), "passages")

    # Passages of one document overlap and so often share a key; only keys of several documents count.
    keyed = cut.select("doc_id", "passage", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b").select("key")
    shared = materialize(shared, "passages")
    # A passage of many documents is one row before keys are joined.
    near = only_members(keyed.select("key", "passage"), F.col("key"), shared, F.col("key")).distinct().join(shared, "key")
    near = materialize(near, "passages")
    several = near.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    lists = materialize(near.join(several, "key").select("key", F.col("passage").alias("id"), F.lit(0).alias("rank")), "passages")
    listed = lists.select("id").distinct()
    holders = only_members(cut, F.col("passage"), listed, F.col("id")).select("doc_id").distinct()
    sets = only_members(docs, F.col("doc_id"), holders, F.col("doc_id")).mapInArrow(passage_items, "passage long, items array<long>")
    sets = only_members(sets, F.col("passage"), listed, F.col("id")).select(F.col("passage").alias("id"), F.array_distinct("items").alias("items"))
    sets = materialize(sets.join(listed, "id", "left_semi").dropDuplicates(["id"]), "passages")
    groups = materialize(similar_groups(lists, sets, percent, "passages"), "passages")

    named = (cut.select("doc_id", "start", "passage").join(groups.withColumnRenamed("node", "passage"), "passage", "left")
             .select("doc_id", "start", F.coalesce("component", "passage").alias("group")))
    spread = (named.groupBy("group").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("first_doc_id < last").select("group", "first_doc_id"))
    again = named.join(spread, "group").where("doc_id != first_doc_id").select("doc_id", "start", "first_doc_id").distinct()
    in_order = Window.partitionBy("doc_id", "first_doc_id").orderBy("start")
    fresh = F.coalesce((F.col("start") > F.lag("start").over(in_order) + PASSAGE).cast("int"), F.lit(1))
    return (again.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(in_order))
            .groupBy("doc_id", "first_doc_id", "run").agg(F.min("start").alias("start_word"), (F.max("start") + PASSAGE - F.min("start")).alias("n_words"))
            .select("doc_id", "start_word", "n_words", "first_doc_id"))


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that another document already holds."""
    return repeated_passages(read_table(spark, folder, "documents"))
