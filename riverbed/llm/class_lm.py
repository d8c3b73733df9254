"""A class-based bigram language model after Brown et al., trained by exchange clustering.

``P(text) = product of P(class | previous class) * P(word | class)``. The most frequent words trade places between
classes one by one, until no exchange makes the training text likelier; rarer words that end alike take part as
one bundle. Then every other frequent word leaves its bundle for the class that gains most by it, judged by the
classes that stand before and after it in the whole training text. Only words too rare to judge keep
the class of their ending. Word counts stay in a table: scoring takes the most frequent words from a
dictionary of bounded size and joins the others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.texts import portions, small_batches, words
from riverbed.session import materialize

CLASSES = 64
#: Units that trade places: so many single words, and bundles of all other words by their ending.
SINGLE_WORDS, BUNDLES = 768, 256
UNITS = 1 + SINGLE_WORDS + BUNDLES
#: Words whose counts each task keeps in memory; rarer ones are looked up by a join.
FREQUENT = 1 << 18
#: Words seen less often keep the class of their ending.
LEAST_SEEN = 5
#: Weight of an unseen event, for words; for class transitions the class frequencies weigh as much as TRANSITION events.
WORD, TRANSITION = 0.1, 10.0
SWEEPS = 12
#: Word counts a task gathers before it passes them on.
HELD_WORDS = 200_000
#: Neighbours of words a task gathers before it adds up equal ones.
HELD_NEIGHBOURS = 4_000_000


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def emit() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())}).astype({"n": "int64"})

    for batch in batches:
        for text in batch["text"]:
            counts.update(words(text))
        if len(counts) > HELD_WORDS:
            yield emit()
            counts.clear()
    if counts:
        yield emit()


class Units:
    """Numbers of words: 0 is the end of a text, then the single words, the bundles, and other frequent words."""

    def __init__(self, frequent: list[bytes]):
        self.known = {w: k + 1 if k < SINGLE_WORDS else UNITS + k - SINGLE_WORDS for k, w in enumerate(frequent)}
        #: The single word or bundle that stands for each number while units trade places.
        self.coarse = np.array([*range(UNITS), *map(self.bundle, frequent[SINGLE_WORDS:])])

    @staticmethod
    def bundle(word: bytes) -> int:
        return 1 + SINGLE_WORDS + int.from_bytes(word[-3:], "big") % 65521 % BUNDLES

    def of(self, words: list[bytes]) -> np.ndarray:
        numbers = np.fromiter(map(self.known.get, words, repeat(0)), np.int32, len(words))
        for k in np.flatnonzero(numbers == 0):
            numbers[k] = self.bundle(words[k])
        return numbers


def number_words(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text as the numbers of its words and its end, so that later passes need not take it apart again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            paths = [np.append(units.of(words(text)), np.int32(0)) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, paths)])
            numbers = np.concatenate([np.empty(0, np.int32), *paths])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32()))], ["path"])
    return run


def path_of(batch: pa.RecordBatch) -> np.ndarray:
    """The numbers of all words of a batch of texts, with the end of a text before, between and after them."""
    return np.concatenate([[0], batch["path"].flatten().to_numpy()])


def count_pairs(class_of: np.ndarray, classes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often one class follows another, as ``first * classes + second``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(classes * classes, np.int64)
        for batch in batches:
            p = class_of[path_of(batch)]
            pairs += np.bincount(p[:-1] * classes + p[1:], minlength=len(pairs))
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_pydict({"pair": at, "n": pairs[at]})
    return run


def follow_counts(paths: DataFrame, class_of: np.ndarray, classes: int) -> np.ndarray:
    """``[first, second]``: how often classes follow each other in the whole training text."""
    pairs = paths.mapInArrow(count_pairs(class_of, classes), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    follows = np.zeros(classes * classes)
    follows[pairs["pair"].to_numpy(int)] = pairs["n"].to_numpy(float)
    return follows.reshape(classes, classes)


def count_neighbours(class_of: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``(unit, beside, n)`` for frequent words in bundles: the class before, or ``CLASSES`` plus the class after."""
    def total(held: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"unit": seen // (2 * CLASSES), "beside": seen % (2 * CLASSES), "n": n})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            path = path_of(batch)
            at = np.flatnonzero(path >= UNITS)
            beside = np.concatenate([class_of[path[at - 1]], CLASSES + class_of[path[at + 1]]])
            held.append(np.tile(path[at].astype(np.int64), 2) * 2 * CLASSES + beside)
            if sum(map(len, held)) > HELD_NEIGHBOURS:
                yield total(held)
                held = []
        if held:
            yield total(held)
    return run


def best_classes(table: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The class that makes the training text likeliest if a word joins it, given its neighbours and ``table[class, next class]``.

    A single word changes the counts of a class so little that its gain is the sum of their logarithms.
    """
    seen = np.maximum(table.sum(0), 1)
    gain = np.log(np.concatenate([table, table.T]) + 0.5) - np.log(seen)
    gain[:, 0] = -np.inf

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [int((np.array([b["n"] for b in beside]) @ gain[[b["beside"] for b in beside]]).argmax()) for beside in batch["beside"]]
            yield pd.DataFrame({"unit": batch["unit"], "class": best})
    return run


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(follows: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit, given how often one follows another: ``follows[unit, next unit]``.

    Every unit in turn leaves its class and joins the one that makes the training text likeliest, until
    a sweep moves nothing. Unit 0 keeps class 0 to itself.
    """
    n = len(follows)
    order = np.argsort(-follows.sum(0), kind="stable")
    order = order[order != 0]
    at = np.zeros(n, np.int64)
    at[order] = 1 + np.arange(n - 1) % (classes - 1)
    table = np.zeros((classes, classes))
    np.add.at(table, (at[:, None], at[None, :]), follows)
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own = follows[u, u]
            after = np.bincount(at, weights=follows[u], minlength=classes)
            before = np.bincount(at, weights=follows[:, u], minlength=classes)
            old = at[u]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, cols = table.sum(1), table.sum(0)
            grown = xlogx(table + after) - xlogx(table)
            entered = xlogx(table + before[:, None]) - xlogx(table)
            k = np.arange(classes)
            corner = table[k, k]
            gain = (grown.sum(1) - grown[k, k] + entered.sum(0) - entered[k, k]
                    + xlogx(corner + after + before + own) - xlogx(corner)
                    - xlogx(rows + after.sum() + own) + xlogx(rows) - xlogx(cols + before.sum() + own) + xlogx(cols))
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            at[u] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
        if not moved:
            break
    return at


@dataclass
class Model:
    """What scoring needs besides the vocabulary table; its size does not grow with the corpus."""
    #: Places of the frequent words in ``classes`` and ``log_counts``.
    frequent: dict[bytes, int]
    classes: np.ndarray
    log_counts: np.ndarray
    #: Classes of the bundles, for all other words.
    class_of: np.ndarray
    transition: np.ndarray
    emission_total: np.ndarray
    end_count: int


def score_texts(m: Model) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per text: what follows from classes and frequent words, and the words still to be looked up."""
    step = m.transition - m.emission_total
    end = np.log10(m.end_count + WORD)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                split = words(text)
                at = np.fromiter(map(m.frequent.get, split, repeat(-1)), np.int64, len(split))
                known = at >= 0
                rare = [split[k] for k in np.flatnonzero(~known)]
                path = np.zeros(len(split) + 2, np.int64)
                path[1:-1][known] = m.classes[at[known]]
                path[1:-1][~known] = m.class_of[[Units.bundle(w) for w in rare]] if rare else 0
                out.append((len(split) + 1, len(split) - len(rare) + (m.end_count > 0), float(m.log_counts[at[known]].sum() + end),
                            float(step[path[:-1], path[1:]].sum()), rare))
            scored = pd.DataFrame(out, columns=["n_tokens", "n_frequent", "log_counts", "log_classes", "rare"])
            yield pd.concat([batch[["row", "doc_id", "held_out"]].reset_index(drop=True), scored], axis=1)
    return run


def scored(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    The model learns from rows whose ``held_out`` is false. ``base_score`` is the text's log10 probability
    by smoothed word frequencies, ``score`` by the class model. Each text ends with an end token. A null
    or empty text holds nothing else. Repeated rows are learnt from and scored as often as they occur.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "held_out", "text")
    train = docs.where(~F.col("held_out")).select("text")
    vocabulary = materialize(train.mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "class_lm")
    texts = train.count()
    frequent = {bytes(r["word"]): r["n"] for r in vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toLocalIterator()}
    units = Units([w for k, (w, n) in enumerate(frequent.items()) if k < SINGLE_WORDS or n >= LEAST_SEEN])
    paths = materialize(small_batches(train).mapInArrow(number_words(units), "path array<int>"), "class_lm")
    follows = follow_counts(paths, units.coarse, UNITS)
    clusters = exchange_clusters(follows, CLASSES)
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (clusters[:, None], clusters[None, :]), follows)
    class_of = clusters[units.coarse]
    neighbours = paths.mapInArrow(count_neighbours(class_of), "unit long, beside long, n long").groupBy("unit", "beside").agg(F.sum("n").alias("n"))
    neighbours = neighbours.groupBy("unit").agg(F.collect_list(F.struct("beside", "n")).alias("beside"))
    moved = neighbours.mapInPandas(best_classes(table), "unit long, class int").toPandas()
    class_of[moved["unit"].to_numpy(int)] = moved["class"].to_numpy(int)
    table = follow_counts(paths, class_of, CLASSES)

    def class_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = class_of[units.of([bytes(w) for w in batch["word"]])]
            yield batch.groupby(own)["n"].agg(["size", "sum"]).reset_index(names="class")

    sizes = vocabulary.mapInPandas(class_sizes, "class long, size long, sum long").groupBy("class").agg(F.sum("size").alias("size"), F.sum("sum").alias("sum")).toPandas()
    distinct, tokens = np.zeros(CLASSES), np.zeros(CLASSES)
    distinct[0], tokens[0] = texts > 0, texts
    distinct[sizes["class"].to_numpy(int)] = sizes["size"].to_numpy(float)
    tokens[sizes["class"].to_numpy(int)] = sizes["sum"].to_numpy(float)
    share = (table.sum(0) + 1 / CLASSES) / (table.sum() + 1)
    transition = np.log10((table + TRANSITION * share) / (table.sum(1, keepdims=True) + TRANSITION))
    model = Model({w: k for k, w in enumerate(frequent)}, class_of[units.of(list(frequent))], np.log10(np.array([*frequent.values()], float) + WORD),
                  class_of[:UNITS], transition, np.log10(tokens + WORD * (distinct + 1)), texts)

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    parts = materialize(numbered.mapInPandas(score_texts(model), "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, "
                                             "log_counts double, log_classes double, rare array<binary>"), "class_lm")
    found = (parts.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left").groupBy("row")
             .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(WORD))).alias("log_rare")))
    total, kinds = float(tokens.sum()), float(distinct.sum())
    counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return (parts.drop("rare").join(found, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(int(total)).cast("long").alias("train_tokens"),
                    (counts - F.col("n_tokens") * F.lit(float(np.log10(total + WORD * (kinds + 1))))).alias("base_score"),
                    (counts + F.col("log_classes")).alias("score")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a tenth of them, by a checksum of their id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return scored(docs.select("doc_id", held_out.alias("held_out"), "text"))
