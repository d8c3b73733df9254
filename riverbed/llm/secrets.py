"""Passwords, keys and tokens in texts: known patterns, and strings that look drawn at random.

A long string without spaces is tested against the hypothesis that its letters were drawn evenly from the
alphabet of its likely encoding: by how often each letter occurs (chi-squared), by how often the string
crosses the middle of the alphabet (runs) and by how a letter depends on the one before it (serial
correlation). Short ordinary strings often pass such tests, so words of the same text take them too, written
together to the same length and in the same style. They tell how likely an ordinary string would pass by
chance, and the Benjamini-Hochberg procedure then bounds the share of false discoveries over the whole corpus.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import cycle

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.texts import portions, small_batches
from riverbed.session import materialize

#: Kinds of secrets that have a pattern of their own. ``assign`` needs a value of 12 characters or more.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LEAST_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "random"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z]+")
LOWER, UPPER = string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase
#: Encodings, of which a string has the first that holds all its characters. Numbers are no secrets. Two and two
#: are written in the same style: small letters, capitals, or both.
ALPHABETS = [LOWER[:16], LOWER, UPPER[:16], UPPER, UPPER + string.ascii_lowercase, UPPER + string.ascii_lowercase + "+/-_"]
PLACES = [{c: k for k, c in enumerate(a)} for a in ALPHABETS]
#: How people write words together so that the result has such an encoding.
TOGETHER = [lambda w: "".join(w).lower()] * 2 + [lambda w: "".join(w).upper()] * 2 + [lambda w: "".join(x.title() for x in w), "-".join]
#: Strings are compared with words of the same length band: from each of these lengths to the next.
BANDS = [16, 20, 24, 32, 40, 48, 64, 96]
#: Quarter decades of the tests' joint probability that are told apart; the least probable ones share the first.
STEPS = 49
#: Share of the strings reported as random that may be ordinary.
FALSE_DISCOVERIES = 0.05


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(text: str, place: dict[str, int]) -> float:
    """Probability of test results as bad as these, or worse, if ``text`` were drawn evenly from the alphabet."""
    n, letters = len(text), len(place)
    counts = Counter(text)
    chi2, free = sum(c * c for c in counts.values()) * letters / n - n, letters - 1
    # The cube root of a chi-squared value is nearly normal.
    uneven = normal_tail(((chi2 / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) if chi2 > 0 else -9.0)
    x = [place[c] - (letters - 1) / 2 for c in text]
    crossings = sum((a > 0) != (b > 0) for a, b in zip(x, x[1:]))
    runs = 2 * normal_tail(abs(crossings - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    spread = (letters ** 2 - 1) / 12
    serial = 2 * normal_tail(abs(sum(a * b for a, b in zip(x, x[1:]))) / (spread * math.sqrt(n - 1)))
    # Fisher's method for three tests.
    half = -sum(math.log(max(p, 1e-300)) for p in (uneven, runs, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def cell(text: str) -> int | None:
    """One number for a string's length band, encoding and test result; None for numbers and unknown encodings."""
    text = text.rstrip("=")
    letters = set(text)
    if letters <= set(string.digits):
        return None
    encoding = next((k for k, place in enumerate(PLACES) if letters <= place.keys()), None)
    if encoding is None:
        return None
    band = sum(len(text) >= b for b in BANDS[1:])
    step = max(0, STEPS - 1 + math.floor(4 * math.log10(max(randomness(text, PLACES[encoding]), 1e-300))))
    return (band * len(ALPHABETS) + encoding) * STEPS + min(step, STEPS - 1)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the strings that match a pattern, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    return sorted(found + [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def stretches(joined: str, sizes: list[int]) -> Iterator[str]:
    """``joined`` from start to end in pieces of these sizes, taken in turn; an end too short for its turn is left."""
    at = 0
    for size in cycle(sizes):
        if at + size > len(joined):
            return
        yield joined[at:at + size]
        at += size


def scan_text(text: str) -> tuple[list[dict], list[dict], list[int]]:
    """Known secrets, other candidates with their cells, and the cells of ordinary words written like those.

    All words of a text with candidates are compared, once for each length band and encoding among these.
    """
    known = known_secrets(text)
    reach, at, candidates = 0, 0, []
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][2]), at + 1
        if reach <= m.start() and (c := cell(m[0])) is not None:
            candidates.append({"start": m.start(), "end": m.end(), "cell": c})
    ordinary = []
    if candidates:
        words = WORD.findall(CANDIDATE.sub(" ", text))
        sizes = defaultdict(list)
        for c in candidates:
            sizes[c["cell"] // STEPS].append(c["end"] - c["start"])
        for group, of in sizes.items():
            ordinary += [c for piece in stretches(TOGETHER[group % len(ALPHABETS)](words), of) if (c := cell(piece)) is not None]
    return [{"kind": k, "start": a, "end": b} for a, k, b in known], candidates, ordinary


SCANNED = "doc_id long, known array<struct<kind:int,start:int,end:int>>, candidates array<struct<start:int,end:int,cell:int>>, ordinary array<int>"


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("start", pa.int32()), ("end", pa.int32())]
    types = [pa.list_(pa.struct([("kind", pa.int32()), *span])), pa.list_(pa.struct([*span, ("cell", pa.int32())])), pa.list_(pa.int32())]
    for batch in portions(batches):
        found = [scan_text(t or "") for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array([f[k] for f in found], t) for k, t in enumerate(types)]],
                                         ["doc_id", "known", "candidates", "ordinary"])


def discoveries(counts: pd.DataFrame, share: float = FALSE_DISCOVERIES) -> list[int]:
    """The cells whose strings count as random, given how many candidates and ordinary stretches fell into each.

    A string's chance is the share of ordinary stretches of its length band and style that have its encoding
    and do at least as well, times the two encodings of a style.
    """
    counts = counts.sort_values("cell", ascending=False)
    group = counts["cell"] // STEPS
    as_good = counts.groupby(group)["ordinary"].cumsum()
    total = counts.groupby(group // 2)["ordinary"].transform("sum")
    chance = 2 * (1 + as_good) / (1 + total)
    ranked = pd.DataFrame({"cell": counts["cell"], "chance": chance, "n": counts["candidates"]}).groupby("chance")["n"].sum().cumsum()
    chances, found = ranked.index.to_numpy(), ranked.to_numpy()
    passed = chances[chances * found.max(initial=1) <= share * found]
    return counts["cell"][chance <= passed.max(initial=-1)].tolist()


def secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs(doc_id, text)``: the secrets that its text holds.

    ``spans`` is an array of ``(start, kind, end)`` in order, counted in characters, where ``kind`` is a place
    in ``KINDS``. A random string that overlaps a known secret is not reported again. In a corpus with few
    candidates no string can be told from chance, and only known patterns are reported. Null and empty texts
    hold none; repeated rows stay. Other columns of ``docs`` are ignored.
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(docs.mapInArrow(scan, SCANNED), "secrets")
    cells = found.select(F.explode("candidates.cell").alias("cell"), F.lit(1).alias("candidates"), F.lit(0).alias("ordinary")).union(
        found.select(F.explode("ordinary"), F.lit(0), F.lit(1)))
    random = discoveries(cells.groupBy("cell").agg(F.sum("candidates").alias("candidates"), F.sum("ordinary").alias("ordinary")).toPandas())
    span = lambda x, kind: F.struct(x["start"].alias("start"), kind.cast("int").alias("kind"), x["end"].alias("end"))
    known = F.transform("known", lambda x: span(x, x["kind"]))
    more = F.transform(F.filter("candidates", lambda x: x["cell"].isin(random)), lambda x: span(x, F.lit(KINDS.index("random"))))
    return found.select("doc_id", F.array_sort(F.concat(known, more)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kind, x["kind"]), x["start"], x["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many match each pattern, a digest of those, and all places."""
    found = secrets(read_table(spark, folder, "documents"))
    of = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    known = F.filter("spans", lambda x: x["kind"] < KINDS.index("random"))
    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
