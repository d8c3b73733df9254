"""Which tokens of two tokenizers stand for the same text, and how often across a corpus.

Both tokenizers say where in the text a token ends: one in characters, the other in bytes. These ends are
coarse cuts, since several tokens can lie within one character; the ends of those come from the bytes
that the tokens stand for. Where a token of either tokenizer ends, the text falls into groups, and the
tokens of a group are linked. Tokens never reach across the space before a word, so each distinct word is
aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.texts import portions, small_batches
from riverbed.session import materialize

#: A space before which a text may be cut: it follows a word and does not end the text.
CUT = re.compile(r" (?<=\S )(?=.)", re.S)
#: Words that a Python worker remembers from task to task: of so many met last, and of as many before those.
CACHED_WORDS = 1 << 18
LONGEST_CACHED = 64
#: Linked pairs of ids that scoring takes from memory, at most; rarer ones are looked up by a join.
FREQUENT = 1 << 18


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_ends(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes, given where their spans of whole characters end and how many bytes they stand for.

    If several tokens lie within one character, some spans end where their neighbour's does. Those tokens end
    where the bytes of all tokens so far do.
    """
    alike = np.diff(ends, prepend=0, append=ends[-1] + 1) == 0
    return np.where(alike[1:] | alike[:-1], np.cumsum(lengths), ends)


class Aligner:
    """Aligns a byte-level BPE vocabulary (``tokenizers``) with a ``sentencepiece`` model."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True  # what looks like a special token in a text is plain text
        self.b = SentencePieceProcessor(model_file=piece_file)
        value = byte_level_values()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(map(value.__getitem__, token))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.length_a, self.length_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        #: Ids as text, followed by what separates them from the next one: within a side of a group, and after it.
        self.names_a, self.names_b = (np.array([[f"{i},", f"{i}{end}"] for i in range(len(known))], dtype=object)
                                      for known, end in [(self.bytes_a, "|"), (self.bytes_b, ";")])
        #: Whether a token of either vocabulary reaches across a cut, so that texts must stay whole.
        self.whole = any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in [*self.bytes_a, *self.bytes_b])
        self.known: dict[str, tuple | None] = {}
        self.earlier: dict[str, tuple | None] = {}

    def learn(self, words: set[str]) -> None:
        """Align the words that are not known yet: counts of tokens and groups, linked pairs, and groups as text."""
        if len(self.known) >= CACHED_WORDS:
            self.known, self.earlier = {}, self.known
        words = words - self.known.keys()
        self.known.update({w: self.earlier[w] for w in words & self.earlier.keys()})
        new = list(words - self.known.keys())
        for k in range(0, len(new), 5000):
            part = new[k:k + 5000]
            first = self.a.encode_batch([f" {w}" for w in part], add_special_tokens=False)
            second = [[(p.id, p.end) for p in x.pieces] for x in self.b.encode(part, return_type="proto", num_threads=1)]
            raw = [f" {w}".encode("utf-8", "surrogatepass") for w in part]
            exact = [b"".join([self.bytes_a[i] for i in x.ids]) == r == b"".join([self.bytes_b[p[0]] for p in y]) for x, y, r in zip(first, second, raw)]
            self.known.update(dict.fromkeys(part))
            kept = list(compress(part, exact))
            if kept:
                self.known.update(zip(kept, self.entries(list(compress(first, exact)), list(compress(second, exact)), list(compress(raw, exact)))))

    def entries(self, first: list, second: list, raw: list[bytes]) -> Iterator[tuple[bytes, bytes, str]]:
        """What is known of each word, from its tokens and bytes. All words are treated as one text."""
        text = np.frombuffer(b"".join(raw), np.uint8)
        characters = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))  # where each one starts
        sizes = np.array([*map(len, raw)])
        start = np.cumsum(sizes) - sizes
        n_a, n_b = np.array([len(x.ids) for x in first]), np.array([*map(len, second)])
        a = np.array([*chain.from_iterable(x.ids for x in first)])
        ends = np.array([end for x in first for _, end in x.offsets])
        ends_a = token_ends(characters[ends + np.repeat(np.searchsorted(characters, start), n_a)], self.length_a[a])
        b, ends = np.array([*chain.from_iterable(second)]).T
        ends_b = token_ends(ends + np.repeat(start + 1, n_b), self.length_b[b])  # the second tokenizer adds the space itself

        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        held = np.bincount(group_b, minlength=len(cuts))
        links = held[group_a]
        upto = np.cumsum(links)
        partner = np.arange(upto[-1]) + np.repeat((np.cumsum(held) - held)[group_a] - upto + links, links)
        pairs = (np.repeat(a, links) * len(self.bytes_b) + b[partner]).astype(np.int64).tobytes()
        last = lambda group: np.append(group[1:] != group[:-1], True).astype(int)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = np.concatenate([self.names_a[a, last(group_a)], self.names_b[b, last(group_b)]])[order].tolist()

        counts = np.stack([n_a, n_b, np.diff(np.searchsorted(cuts, start + sizes, "right"), prepend=0)], axis=1).astype(np.int64).tobytes()
        from_pair = from_name = 0
        for k, (to_pair, to_name) in enumerate(zip((8 * upto[np.cumsum(n_a) - 1]).tolist(), np.cumsum(n_a + n_b).tolist())):
            yield counts[24 * k:24 * k + 24], pairs[from_pair:to_pair], "".join(names[from_name:to_name])
            from_pair, from_name = to_pair, to_name

    def texts(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, str]]:
        """The same for whole texts; all empty for one that holds bytes that a tokenizer does not give back."""
        split = [([t] if self.whole else CUT.split(t)) if t else [] for t in texts]
        distinct = set().union(*split)
        self.learn(distinct)
        out = []
        for words in split:
            found = [self.known[w] for w in words]
            if not found or None in found:
                out.append((np.zeros(3, np.int64), np.empty(0, np.int64), ""))
            else:
                counts, pairs, groups = zip(*found)
                out.append((np.frombuffer(b"".join(counts), np.int64).reshape(-1, 3).sum(0), np.frombuffer(b"".join(pairs), np.int64), "".join(groups)[:-1]))
        for word in distinct:
            if len(word) > LONGEST_CACHED:
                del self.known[word]
        return out


ALIGNERS: dict[tuple[str, str], Aligner] = {}


def align(byte_level_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        files = byte_level_file, piece_file
        aligner = ALIGNERS[files] = ALIGNERS.get(files) or Aligner(*files)
        for batch in portions(batches):
            found = aligner.texts(batch["text"].to_pylist())
            counts = np.array([c for c, _, _ in found], np.int64).reshape(-1, 3)
            links = [np.unique(p, return_counts=True) for _, p, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *[pa.array(counts[:, k]) for k in range(3)], pa.array([g for _, _, g in found], pa.string()),
                 pa.array([p for p, _ in links], pa.list_(pa.int64())), pa.array([n.astype(np.int32) for _, n in links], pa.list_(pa.int32()))],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
    return run


def aligned(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The tokens of each row of ``docs(doc_id, text)``, aligned: ``row, doc_id, n_a, n_b, n_groups, groups, pairs, times``.

    ``groups`` is text such as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair once, as the first id times
    the second vocabulary's size plus the second id, and ``times`` how often it is linked. ``row`` tells
    repeated rows apart. A null or empty text, and one that a tokenizer does not give back byte for byte,
    has no tokens. Other columns of ``docs`` are ignored.
    """
    docs = small_batches(docs).select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(align(byte_level_file, piece_file),
                           "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>")


def pair_counts(texts: DataFrame, second_size: int) -> DataFrame:
    """``(pair, n, best)``: in how many of the ``aligned`` texts a pair is linked, and whether no pair of its first id is in more."""
    counts = materialize(texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("a", F.floor(F.col("pair") / second_size)), "token_alignment")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return materialize(counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token_alignment")


def frequent_pairs(counts: DataFrame, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``room`` of the most frequent pairs, sorted: the pairs, their counts, and whether they are best."""
    magnitude = F.floor(F.log2("n") * 8).cast("int")
    sizes = counts.groupBy(magnitude.alias("m")).count().toPandas().sort_values("m", ascending=False)
    kept = sizes["m"][sizes["count"].cumsum() <= room]
    top = counts.where(magnitude >= (int(kept.min()) if len(kept) else 1 << 30)).toPandas().sort_values("pair")
    return top["pair"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["best"].to_numpy(bool)


def weigh(pairs: np.ndarray, n: np.ndarray, best: np.ndarray):
    """Per text: links that are best and the sum of their counts over frequent pairs, and the other pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, times in zip(batch["pairs"], batch["times"]):
                own, times = own.values.to_numpy(), times.values.to_numpy()
                at = np.searchsorted(pairs, own)
                hit = at < len(pairs)
                hit[hit] = pairs[at[hit]] == own[hit]
                near = at[hit]
                out.append((int(times[hit] @ best[near]), int(times[hit] @ n[near]), own[~hit], times[~hit]))
            n_best, total, rare, rare_times = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(n_best, pa.int64()), pa.array(total, pa.int64()),
                                              pa.array(rare, pa.list_(pa.int64())), pa.array(rare_times, pa.list_(pa.int32()))],
                                             ["row", "n_best", "count_sum", "rare", "rare_times"])
    return run


def link_strength(texts: DataFrame, counts: DataFrame, room: int = FREQUENT) -> DataFrame:
    """``(row, n_best, count_sum)`` of ``aligned`` texts: how many links are best, and the sum of all links' counts."""
    parts = materialize(texts.select("row", "pairs", "times").mapInArrow(
        weigh(*frequent_pairs(counts, room)), "row long, n_best long, count_sum long, rare array<long>, rare_times array<int>"), "token_alignment")
    rare = parts.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("r")).select("row", F.col("r.rare").alias("pair"), F.col("r.rare_times").alias("times"))
    rare = rare.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("b"), F.sum(F.col("times") * F.col("n")).alias("s"))
    more = lambda c, extra: (F.col(c) + F.coalesce(extra, F.lit(0))).alias(c)
    return parts.join(rare, "row", "left").select("row", more("n_best", "b"), more("count_sum", "s"))


def vocabulary_files() -> tuple[str, str]:
    """The two vocabularies in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document, with a digest of the groups."""
    from sentencepiece import SentencePieceProcessor
    files = vocabulary_files()
    second_size = SentencePieceProcessor(model_file=files[1]).vocab_size()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    texts = materialize(aligned(read_table(spark, folder, "documents"), *files).withColumn("groups", digest), "token_alignment")
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda s, t: s + t)
    return (texts.select("row", "doc_id", "n_a", "n_b", "n_groups", n_links.alias("n_links"), F.col("groups").alias("groups_sha256"))
            .join(link_strength(texts, pair_counts(texts, second_size)), "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
