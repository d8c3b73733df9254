"""Secret scans of texts made up for the tests; no credential in them is real."""

import random
import re
import string

import pandas as pd

from riverbed.llm import secrets

WORDS = "the quick river bends around Stony hills where Many travellers rest and tell each other about their long way home".split()


def spans(spark, texts):
    found = secrets.secrets(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, `x.y` int"))
    return {r["doc_id"]: [(secrets.KINDS[s["kind"]], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in found.collect()}


def test_known_patterns(spark):
    key, long_hex = "AKIA" + "Q7" * 8, "0123456789abcdef"
    texts = [None, "", f'é PassWord = "hunter2hunter2" {key} {long_hex}', "password: short token=abcdefghijkl", f"api_key:{long_hex}",
             "AKIAshort AKIA" + "A" * 13, "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop"]
    assert spans(spark, texts) == {
        0: [], 1: [], 2: [("assign", 'PassWord = "hunter2hunter2'), ("access", key), ("hex", long_hex)], 3: [("assign", "token=abcdefghijkl")],
        4: [("assign", f"api_key:{long_hex}"), ("hex", long_hex)], 5: [], 6: []}


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    planted, ordinary, texts = {}, set(), []
    for i in range(300):
        if i % 3 == 0:
            word = planted[i] = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(rng.choice([24, 32, 40])))
        else:
            word = "".join(w.title() for w in rng.choices(WORDS, k=8)) if i % 3 == 1 else "-".join(rng.choices(WORDS, k=5))
            ordinary.add(i)
        texts.append(f"{prose(60)} {word} {prose(60)}")
    found = spans(spark, texts)
    assert sum(("random", w) in found[i] for i, w in planted.items()) >= 65
    assert sum(bool(found[i]) for i in ordinary) <= 6


def test_random_letters_pass_the_tests_as_often_as_stated():
    rng = random.Random(1)
    place = secrets.PLACES[4]
    p = [secrets.randomness("".join(rng.choices(list(place), k=32)), place) for _ in range(2000)]
    assert 0.03 < sum(x < 0.05 for x in p) / len(p) < 0.09
    assert secrets.randomness("WhereTheRiverBendsThereTheRestIsBetterThanEver", place) < 0.01


def test_no_discoveries_without_evidence():
    assert secrets.discoveries(pd.DataFrame({"cell": [], "candidates": [], "ordinary": []})) == []
    assert secrets.discoveries(pd.DataFrame({"cell": [48, 40], "candidates": [3, 0], "ordinary": [5, 40]})) == []


def test_empty_table(spark):
    assert secrets.secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_scanned_to_its_end(spark):
    text = "ab " * 400_000 + "secret=abcdefghijklmnop"
    assert spans(spark, [text])[0] == [("assign", "secret=abcdefghijklmnop")]
    assert not re.search("random", str(spans(spark, ["4521940886194967 " * 50])))


def test_candidates_are_compared_with_all_words_of_their_text():
    # A made-up random string in prose: every word counts, also those after the first few hundred.
    prose = " ".join(WORDS * 40)
    _, candidates, ordinary = secrets.scan_text(f"{prose} q7Zk2LmX9vRt4BnY8wPc {prose}")
    assert len(candidates) == 1
    assert len(ordinary) == 2 * len(prose.replace(" ", "")) // 20
