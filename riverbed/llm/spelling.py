"""Spelling variants: the words of a corpus that differ by one letter, grouped under their commonest form.

Two words that are one edit apart agree in their first or in their last half, so words meet in lists of one
half. In a list every (position, letter) has a bitset of the words that hold the letter there. Reading a
word letter by letter, a few operations on whole bitsets keep track of all words that agree so far, and of
those that agree but for one replaced, inserted or deleted letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.texts import portions, small_batches
from riverbed.session import materialize

#: Shorter words have too many chance neighbours, rarer ones are too uncertain.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A near word is a word's form if it is so many times as frequent.
DOMINANCE = 5
#: Letters of Latin text after A-Z were lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Words of a list that one bitset covers; longer lists are compared block by block.
BLOCK = 4096
#: Word counts a task gathers before it passes them on.
HELD_WORDS = 200_000


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(least_letters: int):
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def emit() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return rows

        for batch in portions(batches):
            for text in batch["text"].to_pylist():
                counts.update(word.findall(lower_ascii(text or "")))
            if len(counts) > HELD_WORDS:
                yield emit()
        yield emit()
    return run


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters occurs in ``docs.text``; only ``A-Z`` are lower-cased."""
    counts = small_batches(docs).select("text").where("text is not null").mapInArrow(count_words(least_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bitsets over a list of words: those with a certain letter at a position, and those of a length."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.of_length[len(word)] |= 1 << k
            for place in enumerate(word):
                self.at[place] |= 1 << k

    def near(self, word: str) -> Iterator[int]:
        """Numbers of the words that differ from ``word`` by one replaced, inserted or deleted letter."""
        has = lambda position, letter: self.at.get((position, letter), 0)
        same, replaced, longer, shorter = self.all, 0, 0, 0
        for p, letter in enumerate(word):
            here = has(p, letter)
            longer = (longer | same) & has(p + 1, letter)
            shorter = shorter & has(p - 1, letter) | same
            replaced = replaced & here | same & ~here
            same &= here
        size = lambda n: self.of_length.get(n, 0)
        found = replaced & size(len(word)) | (longer | same) & size(len(word) + 1) | shorter & size(len(word) - 1)
        while found:
            low = found & -found
            yield low.bit_length() - 1
            found ^= low


def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of near words within lists; in a cell of two blocks, those between the blocks."""
    for batch in batches:
        rows = []
        for x, y, members in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), batch["members"]):
            members = members.as_py()
            indexed = [m for m in members if m["block"] == x]
            index = PositionIndex([m["word"] for m in indexed])
            for m in indexed if x == y else [m for m in members if m["block"] == y]:
                for k in index.near(m["word"]):
                    other = indexed[k]
                    if x != y or m["word"] < other["word"]:
                        low, high = sorted([m, other], key=lambda w: w["word"])
                        rows.append((low["word"], low["n"], high["word"], high["n"]))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.string()), pa.array(columns[3], pa.int64())], ["a", "n_a", "b", "n_b"])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(a, n_a, b, n_b)``: every pair of ``words(word, n)`` that are one edit apart, once, with ``a < b``."""
    # The shorter word of a pair has as many letters as this word, or one fewer.
    keyed = words.withColumn("shorter", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    half = F.floor(F.col("shorter") / 2).cast("int")
    first, last = F.substring("word", F.lit(1), half), F.right("word", F.col("shorter") - half)
    keyed = keyed.select("word", "n", F.explode(F.array(F.concat_ws("<", "shorter", first), F.concat_ws(">", "shorter", last))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size")).where("size > 1")
    spread = (keyed.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    lists = (spread.groupBy("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
             .agg(F.collect_list(F.struct("word", "n", "block")).alias("members")))
    return lists.select("x", "y", "members").mapInArrow(near_pairs, "a string, n_a long, b string, n_b long").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` with ``root``, where following forms ends. Every round doubles the steps taken.

    Counts grow along a chain of forms, so it has no loop and its length stays in the order of their logarithm.
    """
    reached = materialize(forms.withColumn("root", F.col("form")), "spelling")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            return reached
        reached = materialize(further.select("word", "form", F.coalesce("next", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``docs.text`` that is long and frequent enough.

    ``form`` is the near word with the largest count (of several the first in code-point order), if that is
    at least ``dominance`` times the word's own; ``root`` is where following forms ends, or the word itself.
    Null and empty texts hold no words; repeated rows count as often as they occur; without a word there
    is no row. Other columns of ``docs`` are ignored.
    """
    words = materialize(word_counts(docs, least_letters, least_count), "spelling")
    pairs = materialize(near_words(words), "spelling")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "n", "near", "near_n")
    found = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = materialize(found.select("word", "n_near", F.when(-F.col("best.less") >= dominance * F.col("n"), F.struct(
        F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("best")), "spelling")
    roots = with_roots(found.where("best is not null").select("word", F.col("best.form").alias("form")))
    return (words.join(found, "word", "left").join(roots.select("word", "root"), "word", "left")
            .select("word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.form_n").alias("form_n")))
