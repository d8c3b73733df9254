"""Spelling variants on words made up for the tests, against plain Python."""

import random
from collections import Counter

import pytest

from riverbed.llm import spelling


def one_edit(a, b):
    """Whether one letter was replaced, inserted or deleted between two different words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def expected(texts):
    counts = Counter(w for t in texts for w in split(t))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def split(text):
    out, run = [], ""
    for c in (text or "") + " ":
        c = c.lower() if "A" <= c <= "Z" else c
        if "a" <= c <= "z" or "À" <= c <= "ÿ":
            run += c
        elif run:
            out.append(run)
            run = ""
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = set()
    for _ in range(25):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 9)))
        vocabulary.add(word)
        for _ in range(8):
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice("abcÉ×") + word[k:], word[:k] + "b" + word[k + 1:]])
            vocabulary.add(word)
    bag = [w for w in sorted(vocabulary) for _ in range(rng.choice([3, 5, 6, 25, 40, 130, 700]))]
    rng.shuffle(bag)
    return [" ".join(bag[k:k + 200]) for k in range(0, len(bag), 200)] + [
        None, "", " \n", "12 3", "Letters1LETTERS,letters\nletters-LeTTeRs Kelvins İstanbul " * 3, "x" * 5000]


def test_variants_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, `a.b` string")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected(texts)


def test_blocks_of_long_lists_find_the_same_pairs(spark, texts):
    words = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).cache()
    whole, split_up = spelling.near_words(words).collect(), spelling.near_words(words, block=7).collect()
    assert len(whole) > 100 and set(whole) == set(split_up)


def test_forms_are_followed_to_the_end(spark):
    chain = [("ballon", 5), ("balloon", 30), ("balloons", 160), ("balloonst", 900)]
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in chain], "text string")
    assert {r["word"]: r["root"] for r in spelling.spelling_variants(docs).collect()} == {w: "balloonst" for w, _ in chain}


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
