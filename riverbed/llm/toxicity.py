"""Toxic passages as maximum-scoring segments of word log-odds.

A word's weight is how much likelier it is in toxic than in other documents: a log-odds ratio with a
Dirichlet prior taken from both, less two standard errors, so that chance words weigh nothing. Each other
word costs a little. One scan of a text then finds every maximal segment, as Ruzzo and Tompa describe.
Long texts hold strong segments by chance, in the way of extreme values: a Gumbel distribution fitted to
the clean documents tells how surprising a text's evidence is for its length, and a logistic curve turns
surprise into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table

#: Labelled documents that the model learns from, at most (about); chosen by a hash of their id.
LABELLED = 200_000
#: Words the model keeps, the weightiest first.
WORDS = 20_000
#: What a word without weight takes from a segment that spans it.
COST = 0.05
#: Strength of the prior, in documents.
PRIOR = 10.0
#: Words that weigh less are no evidence.
LEAST_WEIGHT = 0.5
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Word weights, mean and deviation of the evidence in clean texts, slope and offset of the logistic curve."""
    weights: dict[str, float]
    mean: float = 0.0
    deviation: float = 1.0
    slope: float = 0.0
    offset: float = 0.0


def count_documents_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(set(LETTERS.findall((text or "").lower())))
    words = list(counts[0].keys() | counts[1].keys())
    yield pd.DataFrame({"word": pd.Series(words, dtype=object), "clean": [counts[0][w] for w in words], "bad": [counts[1][w] for w in words]})


def segments(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a sequence that is given by its positive
    scores and their positions; every position between them scores ``-COST``. Linear in their number, since
    each segment knows the last one before it with a lower sum before, and no search passes it twice.
    """
    found: list[list[float]] = []  # first, last, sum before, sum up to the end, last segment with a lower sum before
    total, at = 0.0, -1
    for position, score in scores:
        total -= COST * (position - at - 1)
        new = [position, position, total, total + score, -1]
        total, at = new[3], position
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                break
            new, j, gone = [found[j][0], new[1], found[j][2], new[3], -1], found[j][4], j
            del found[gone:]
        new[4] = j
        found.append(new)
    return [(int(a), int(b), high - low) for a, b, low, high, _ in found]


def evidence(text: str | None, weights: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """Summed scores of a text's toxic passages less the logarithm of its length, and the passages."""
    split = LETTERS.findall((text or "").lower())
    passages = segments([(k, weights[w]) for k, w in enumerate(split) if w in weights])
    return sum(s for _, _, s in passages) - math.log(len(split) + 1), passages


def surprise(x: float, mean: float, deviation: float) -> float:
    """``-log10`` of the chance that a clean text has evidence ``x`` or more, by a Gumbel distribution."""
    scale = max(deviation, 0.1) * math.sqrt(6) / math.pi
    z = (x - mean) / scale + 0.5772156649
    return -math.log10(-math.expm1(-math.exp(-z))) if z < 30 else z / math.log(10)


def probability(x: float, has_passage: bool, m: Model) -> float:
    """That a text is toxic. One without a toxic passage is no surprise, however short it is."""
    if math.isinf(m.offset):
        return float(m.offset > 0)
    surprising = surprise(x, m.mean, m.deviation) if has_passage else 0.0
    return 1 / (1 + math.exp(min(max(-m.offset - m.slope * surprising, -700.0), 700.0)))


def logistic_curve(x: np.ndarray, hits: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve through ``hits`` of ``n`` at each ``x``, by Newton steps."""
    points, beta = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ points, -30, 30)))
        slope = points @ (hits - n * p) - 1e-2 * beta
        beta = beta + np.linalg.solve((points * n * p * (1 - p)) @ points.T + 1e-2 * np.eye(2), slope)
    return max(float(beta[0]), 0.0), float(beta[1])


def learn(train: DataFrame) -> Model:
    """Word weights and class distributions from ``train(text, toxic)``."""
    counts = train.mapInPandas(count_documents_with, "word string, clean long, bad long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    clean, bad = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not bad:
        return Model({}, offset=math.inf if bad else -math.inf)
    prior = PRIOR * (F.col("clean") + F.col("bad")) / (clean + bad) + 0.01
    a, b = F.col("bad") + prior, F.col("clean") + prior
    ratio = F.log(a / (bad + PRIOR - a)) - F.log(b / (clean + PRIOR - b))
    weight = ratio - 2 * F.sqrt(1 / a + 1 / b)
    kept = counts.where("bad > 1").select("word", weight.alias("weight")).where(F.col("weight") > LEAST_WEIGHT).orderBy(F.desc("weight"), "word").limit(WORDS)
    weights = {r["word"]: r["weight"] for r in kept.collect()}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [evidence(t, weights) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [x for x, _ in found], "has_passage": [bool(p) for _, p in found]})

    measured = train.mapInPandas(measure, "toxic int, x double, has_passage boolean")
    # Rounded evidence has few distinct values, however many documents there are.
    steps = measured.groupBy("toxic", "has_passage", F.round("x", 1).alias("x")).count().toPandas()
    clean_steps = steps[steps["toxic"] == 0]
    mean = float(np.average(clean_steps["x"], weights=clean_steps["count"]))
    deviation = float(np.average((clean_steps["x"] - mean) ** 2, weights=clean_steps["count"]) ** 0.5)
    x = np.array([surprise(v, mean, deviation) if p else 0.0 for v, p in zip(steps["x"], steps["has_passage"])])
    return Model(weights, mean, deviation, *logistic_curve(x, (steps["count"] * steps["toxic"]).to_numpy(float), steps["count"].to_numpy(float)))


def score_with(model: Model) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [evidence(t, model.weights) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "score": [probability(x, bool(p), model) for x, p in found],
                                "passages": [[{"first_word": a, "last_word": b, "weight": s} for a, b, s in p] for _, p in found]})
    return run


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, passages)`` for each row of ``docs(doc_id, held_out, text)``.

    ``labels(doc_id, toxic)`` teach the model, except those of held-out documents; a document with
    several labels is toxic if one says so. ``passages`` are the toxic segments, counted in words. A null
    text is scored as an empty one. Without labels of both kinds every score is that of the only kind,
    or 0.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("__id")).agg(F.max("toxic").alias("toxic"))
    share = max(1, -(-marks.count() // LABELLED))
    marks = marks.where(F.pmod(F.xxhash64("__id"), F.lit(share)) == 0)
    train = docs.where(~F.col("held_out")).join(F.broadcast(marks), F.col("doc_id") == F.col("__id")).select("text", "toxic")
    scored = docs.select("doc_id", "held_out", "text").mapInPandas(
        score_with(learn(train)), "doc_id long, held_out boolean, score double, passages array<struct<first_word: int, last_word: int, weight: double>>")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a checksum of their id, lend no labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), read_table(spark, folder, "labels"))
