"""Benchmark items inside training documents, also edited or paraphrased in places.

Word pairs of the items are the seeds; even where every third word was changed, pairs are left. A copy shares
many of an item's seeds, so the item is listed under all but its commonest ones and a copy is still met. A
document that meets an item in a few words of a common phrase only is ruled out before any text is fetched.
For the others, Smith-Waterman alignment tells how much of the item is there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.texts import only_members, portions, shingles, small_batches, without_members, word_hashes
from riverbed.session import materialize

SEED = 2
#: Share of the best possible alignment score from which an item counts as contained ...
CONTAINED = 0.5
#: ... if that is worth so many matching words. Shorter items must be there word for word, ...
LEAST_MATCH = 8
#: ... and still shorter ones say too little to be recognised: they are never found.
LEAST_WORDS = 5
MATCH, MISMATCH, GAP = 2, -1, -1
#: A copy shares at least one seed for so many words of an item, and two if it is long enough for that.
WORDS_PER_SEED = 6
#: Seeds are looked up in a bit table of fixed size before they leave a task, and counted in a smaller one.
SLOTS, COUNTED = 1 << 24, 1 << 18
ITEMS_AT_ONCE = 100


def slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many seeds of the texts fall into each slot."""
    counts = np.zeros(COUNTED, np.int64)
    for batch in portions(batches):
        slots = [shingles(h, SEED) % COUNTED for h in word_hashes(batch["text"].to_pylist())]
        counts += np.bincount(np.concatenate([*slots, np.empty(0, np.int64)]), minlength=COUNTED)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": at.astype(np.int32), "n": counts[at]})


def item_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of the items' seeds."""
    for batch in portions(batches):
        yield pa.RecordBatch.from_pydict({"slot": np.unique(np.concatenate([shingles(h, SEED) % COUNTED for h in word_hashes(batch["text"].to_pylist())])).astype(np.int32)})


def item_seeds(counts: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The seeds each item is listed under, from rare to common by ``counts``, and how many a copy shares at least."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, h in zip(batch["item_id"], word_hashes(batch["text"])):
                if len(h) >= LEAST_WORDS:
                    seeds = np.unique(shingles(h, SEED))
                    shared = max(1, len(h) // WORDS_PER_SEED)
                    least = min(2, shared)
                    seeds = seeds[np.argsort(counts[seeds % COUNTED], kind="stable")][:max(least, len(seeds) - shared + least)]
                    rows += [(i, s, least) for s in seeds]
            yield pd.DataFrame(rows, columns=["item_id", "seed", "least"])
    return run


def seed_hits(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where texts hold a seed whose slot is taken; ``slots`` has one bit for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            docs, seeds, spots = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for doc_id, h in zip(batch["doc_id"].to_numpy(), word_hashes(batch["text"].to_pylist())):
                s = shingles(h, SEED)
                slot = s % SLOTS
                at = np.flatnonzero(slots[slot >> 3] >> (slot & 7) & 1)
                docs.append(np.full(len(at), doc_id))
                seeds.append(s[at])
                spots.append(at.astype(np.int32))
            yield pa.RecordBatch.from_pydict({"doc_id": np.concatenate(docs), "seed": np.concatenate(seeds), "at": np.concatenate(spots)})
    return run


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its share of a full match, and the word it ends before."""
    best, end = 0, 0
    steps = GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        across = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], across)
        row = np.maximum.accumulate(new - steps) + steps  # gaps in the item: each costs GAP from where it opens
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best / (MATCH * max(1, len(item))), end


def windows(spots: Iterable[int], reach: int) -> Iterator[tuple[int, int]]:
    """The stretches of a text within ``reach`` words of a spot; those that overlap are one."""
    low, high = 0, None
    for at in sorted(spots):
        if high is not None and at - reach > high:
            yield low, high
            high = None
        if high is None:
            low = max(0, at - reach)
        high = at + reach
    if high is not None:
        yield low, high


def enough(n_words: int, contained: float) -> float:
    """The score from which an item of so many words counts as contained."""
    return max(contained, min(1.0, LEAST_MATCH / n_words))


def align(contained: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How much of its candidate items each text holds, for those of which it holds enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            out = []
            for doc_id, found, text in zip(batch["doc_id"].to_pylist(), batch["found"], word_hashes(batch["text"].to_pylist())):
                found = found.as_py()
                for f, item in zip(found, word_hashes(f["item_text"] for f in found)):
                    best, least = (0.0, 0), enough(len(item), contained)
                    # With more inserted words than its own, an item scores less than half.
                    for low, high in windows(f["spots"], 2 * len(item)):
                        near = text[low:high]
                        if np.isin(item, near).mean() >= least:  # no alignment scores more than this share
                            score, end = alignment(item, near)
                            best = max(best, (score, low + end))
                    if best[0] >= least:
                        out.append((doc_id, f["item_id"], *best))
            found = pd.DataFrame(out, columns=["doc_id", "item_id", "score", "end_word"])
            yield pa.RecordBatch.from_pandas(found.astype({"doc_id": "int64", "item_id": "int64", "score": "float64", "end_word": "int64"}))
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """``(doc_id, item_id, score, end_word)``: items of ``benchmark(item_id, text)`` found in ``docs(doc_id, text)``.

    ``score`` is the share of the item that the document aligns with, 1 for an exact copy; ``end_word``
    is where the copy ends. Items and documents without words or without an id match nothing, nor do items of
    fewer than ``LEAST_WORDS`` words. Repeated rows give one result. Without items or documents there is none.
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item_text")).where("item_id is not null and item_text is not null")
    items = items.groupBy("item_id").agg(F.max("item_text").alias("item_text"))
    texts = items.withColumnRenamed("item_text", "text")
    counted = docs.select("text").mapInArrow(slot_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counted = counted.join(texts.select("text").mapInArrow(item_slots, "slot int").distinct(), "slot", "left_semi").toPandas()
    counts = np.zeros(COUNTED, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    seeds = materialize(texts.mapInPandas(item_seeds(counts), "item_id long, seed long, least int"), "decontamination")
    slots = np.zeros(SLOTS, bool)
    taken = seeds.select(F.pmod("seed", F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    slots[taken.toPandas()["slot"].to_numpy()] = True
    slots = np.packbits(slots, bitorder="little")

    hits = docs.mapInArrow(seed_hits(slots), "doc_id long, seed long, at int")
    found = (hits.join(seeds, "seed").groupBy("doc_id", "item_id", "least").agg(F.collect_set("at").alias("spots"), F.collect_set("seed").alias("shared"))
             .where(F.size("shared") >= F.col("least")))
    # A text travels with up to about ITEMS_AT_ONCE of its candidate items at a time.
    lists = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("doc_id")) / ITEMS_AT_ONCE)
    found = found.withColumn("part", F.pmod(F.xxhash64("item_id"), lists)).join(items, "item_id")
    found = materialize(found.groupBy("doc_id", "part").agg(F.collect_list(F.struct("item_id", "item_text", "spots")).alias("found")), "decontamination")
    texts = only_members(docs, F.col("doc_id"), found, F.col("doc_id"))
    aligned = found.join(texts, "doc_id").mapInArrow(align(contained), "doc_id long, item_id long, score double, end_word long")
    return aligned.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max_by("end_word", "score").alias("end_word"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = materialize(contaminated(docs, benchmark).select("doc_id").distinct(), "decontamination")
    return without_members(docs, "doc_id", leaks)
