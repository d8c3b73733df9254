"""Alignment of two tokenizers, against whole texts encoded at once and joined byte by byte."""

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riverbed.llm import token_alignment

TEXTS = [None, "", " ", "  ", "word", "word ", " word  two   three ", "a\n b\n\n  c \t d \n", "naïve café 中文字龘龘 😀👩‍👩‍👧 x", "<|endoftext|> <s> </s> <unk> <0x41>",
         "under▁score", "nul\x00 \x1c control\x85   nbsp 　wide", "it's they'll don't 1234567 $%^&*()", "word", "x" * 3000, "龘" * 500,
         "Ça été Ünïcödé ﬁ ligature Å", "​ zero ﻿ width"]


@pytest.fixture(scope="module")
def files():
    return token_alignment.vocabulary_files()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = "ab é中\n 😀' ,1龘\t"
    return TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(150)]


def expected_groups(texts, files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    value = token_alignment.byte_level_values()
    out = []
    for text in texts:
        raw = f" {text}".encode()
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(p) != raw for p in parts):
            out.append([])
            continue
        ends = [[sum(map(len, p[:k + 1])) for k in range(len(p))] for p in parts]
        groups, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(ids[k], ends[k]) if low < e <= cut] for k in (0, 1)))
            low = cut
        out.append(groups)
    return out


def test_every_column_equals_brute_force(spark, texts, files):
    groups = expected_groups(texts, files)
    assert sum(map(bool, groups)) > 100
    size = SentencePieceProcessor(model_file=files[1]).vocab_size()
    links = [Counter((i, j) for a, b in g for i in a for j in b) for g in groups]
    held = Counter(p for own in links for p in own)
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    found = token_alignment.aligned(docs, *files).cache()
    counts = token_alignment.pair_counts(found, size)
    assert {r["pair"]: r["n"] for r in counts.collect()} == {i * size + j: n for (i, j), n in held.items()}
    for room in (0, 50, 1 << 18):
        strength = {r["row"]: r for r in token_alignment.link_strength(found, counts, room).collect()}
        for r in found.collect():
            own, g = links[r["doc_id"]], groups[r["doc_id"]]
            assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
            assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
            assert strength[r["row"]]["count_sum"] == sum(n * held[p] for p, n in own.items())
            assert strength[r["row"]]["n_best"] == sum(n for p, n in own.items() if held[p] == most[p[0]])


def test_empty_table(spark, files):
    found = token_alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.link_strength(found, token_alignment.pair_counts(found, 10)).count() == 0


def test_ends_inside_a_character_come_from_the_bytes():
    """One character of three bytes in two tokens, whose spans both cover it or are empty but for the last, then a single byte."""
    for ends in ([3, 3, 4], [0, 3, 4]):
        assert token_alignment.token_ends(np.array(ends), np.array([2, 1, 1])).tolist() == [2, 3, 4]
