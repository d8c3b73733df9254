"""Packing tokenized documents into sequences of fixed length, best fit first.

Best-fit decreasing depends only on how many pieces there are of each length. That histogram has at most
one row per length, so one small program plans the packing of any corpus: it takes the lengths from long
to short and puts each into the tightest open sequence, found with a segment tree over remaining
capacities. The plan comes out as ranges of equal moves. Spark numbers the pieces of each length and
looks up the range that holds each number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.texts import portions, small_batches
from riverbed.session import materialize

SEQUENCE = 2048
#: A Python worker remembers the ids of words from task to task: of so many met last, and of as many
#: before those, together about 100 MB.
CACHED_WORDS = 1 << 18
#: Words tokenized as one text.
WORDS_PER_TEXT = 200
#: Punctuation that ends a word. No ``>``, so that special tokens such as ``<|endoftext|>`` stay whole.
TAIL = r"([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([!-/:-=?@\[-`{-~]+)(\s|$)"
PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
#: Pieces numbered together; longer runs of equal lengths are split over more tasks.
PIECES_PER_TASK = 100_000


class WordIds:
    """The ids of words, as little-endian 32-bit numbers; those met lately are remembered."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.array([bool(suffix) and self.tokenizer.id_to_token(i).endswith(suffix)
                                   for i in range(self.tokenizer.get_vocab_size())])
        self.known, self.earlier = {}, {}

    def of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.earlier = {}, self.known
        new = [w for w in words if w not in self.known]
        self.known.update({w: self.earlier[w] for w in new if w in self.earlier})
        self.known.update(self.tokenized([w for w in new if w not in self.known]))
        return [self.known[w] for w in words]

    def tokenized(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.

        Words of letters alone are tokenized many at once, which takes half the time. Each has one id that
        ends a word; where the tokenizer found more ends than words, they are tokenized one by one.
        """
        plain, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        for k in range(0, len(plain), WORDS_PER_TEXT):
            part = plain[k:k + WORDS_PER_TEXT]
            ids = np.array(self.encoded([" ".join(part)])[0], "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(part):
                ids = ids.tobytes()
                yield from ((w, ids[start:end]) for w, start, end in zip(part, [0, *ends], ends))
            else:
                others += part
        for k in range(0, len(others), WORDS_PER_TEXT):
            part = others[k:k + WORDS_PER_TEXT]
            yield from ((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(part, self.encoded(part)))

    def encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One per Python worker. Spark's tasks reach it by name; what they hold themselves ends with them."""
    return WordIds(tokenizer_file)


def ids_of_texts(texts: pa.Array, vocabulary: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, each closed by id 0, and where each text ends."""
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.fill_null(texts, ""), TAIL, r"\1 \2 "))
    coded = split.flatten().dictionary_encode()
    entries = [*vocabulary.of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), bytes(4)]
    sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
    last_words = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
    order = np.insert(coded.indices.to_numpy(), last_words, len(entries) - 1)
    ends = np.cumsum(sizes[order])
    shift = np.cumsum(sizes)[order] - ends
    ids = np.frombuffer(b"".join(entries), "<u4")[np.arange(sizes[order].sum()) + np.repeat(shift, sizes[order])]
    return ids, ends[last_words + np.arange(len(texts))]


def token_pieces(tokenizer_file: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of at most ``size`` ids of each text, with a checksum of their ids.

    This vocabulary drops white space and never joins characters across it, nor letters and the
    punctuation behind them. So a text's ids are those of its words and their last punctuation one after
    the other, and each distinct one is tokenized once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(tokenizer_file)
        for batch in portions(batches):
            ids, ends = ids_of_texts(batch["text"], vocabulary)
            out, start = [], 0
            for doc_id, end in zip(batch["doc_id"].to_pylist(), ends.tolist()):
                out += [(doc_id, k // size, k, min(size, end - start - k), zlib.crc32(ids[start + k:min(start + k + size, end)]))
                        for k in range(0, end - start, size)]
                start = end
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=PIECE.names, dtype=object), PIECE, preserve_index=False)
    return run


class TightestRoom:
    """Segment tree over remaining capacities: which smallest one, of at least some size, has an open bin."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.width)

    def set(self, room: int, is_open: bool) -> None:
        k = room + self.width
        self.open[k] = is_open
        while k := k // 2:
            self.open[k] = self.open[2 * k] or self.open[2 * k + 1]

    def at_least(self, room: int) -> int | None:
        k = room + self.width
        if self.open[k]:
            return room
        while k > 1:
            if k % 2 == 0 and self.open[k + 1]:
                k += 1
                while k < self.width:
                    k = 2 * k if self.open[2 * k] else 2 * k + 1
                return k - self.width
            k //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length, as ranges.

    A range ``(length, first, last, sequence, per_sequence, offset)`` says: the pieces ``first`` to
    ``last`` of this length go to consecutive sequences from ``sequence``, ``per_sequence`` into each,
    from ``offset`` on. Equal pieces that follow each other fill a sequence before they open the next
    tightest one, as they would one by one.
    """
    tree, bins, plan, sequences = TightestRoom(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.at_least(length)
            if room is None:
                room, first, free = capacity, sequences, -(-(total - placed) // (capacity // length))
                sequences += free
            else:
                first, free = bins[room].pop()
                if not bins[room]:
                    tree.set(room, False)
            each = room // length
            used = min(free, (total - placed) // each)
            moves = [(first, used, each)] if used else []
            if used < free and (rest := min(total - placed - used * each, each)):
                moves.append((first + used, 1, rest))
            for at, n, per in moves:
                plan.append((length, placed, placed + n * per - 1, at, per, capacity - room))
                placed += n * per
                left = room - per * length
                bins.setdefault(left, []).append((at, n))
                tree.set(left, True)
            done = sum(n for _, n, _ in moves)
            if done < free:
                bins.setdefault(room, []).append((first + done, free - done))
                tree.set(room, True)
    return plan


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id, piece, length`` of 1 to ``capacity``."""
    pieces = materialize(pieces, "packing")
    tasks = 1 + pieces.count() // PIECES_PER_TASK
    dealt = pieces.withColumn("__task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))
    sizes = dealt.groupBy("length", "__task").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.withColumn("__before", F.sum("n").over(Window.partitionBy("length").orderBy("__task")) - F.col("n")).drop("n")
    number = F.row_number().over(Window.partitionBy("length", "__task").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = (dealt.withColumn("__number", number).join(before, ["length", "__task"])
                .withColumn("__number", F.col("__number") + F.col("__before")).drop("__task", "__before"))

    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_plan(counts, capacity),
                                               "size long, first long, last long, sequence long, per long, at long")
    nth = F.col("__number") - F.col("first")
    return (numbered.join(plan, (F.col("length") == F.col("size")) & F.col("__number").between(F.col("first"), F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("per")))
            .withColumn("offset", F.col("at") + nth % F.col("per") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` packed into as few sequences of ``capacity`` tokens as best fit needs.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A document's ids
    end with id 0, so an empty or null text is one piece of one id. Only documents longer than a
    sequence are cut. Repeated rows are packed as often as they occur.
    """
    pieces = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        token_pieces(tokenizer_file, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
    return packed(pieces, capacity)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens. ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return packed_documents(read_table(spark, folder, "documents"), tokenizer_path())
