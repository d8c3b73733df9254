"""Corpus operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from riverbed.llm import (chat, class_lm, decontamination, html_text, line_dedup, near_dedup, packing, passages,
                          quality_rules, toxicity)

random.seed(7)
WORDS = ["w%d" % i for i in range(400)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def table(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], schema)


ODD = [None, "", " \n\t ", "one", "one two", "x " * 3000, "Éa éA", "and and and and and and and and and and and"]


def test_near_duplicates_equal_brute_force(spark):
    base = prose(60).split()
    texts = list(ODD) + ["one", " ".join(base)] + [prose(40) for _ in range(10)]
    for _ in range(40):  # a group in which many pairs lie near the threshold
        copy = list(base)
        for k in random.sample(range(60), random.randint(0, 4)):
            copy[k] = random.choice(WORDS)
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                n = len(sets[a] & sets[b])
                if n and 100 * n >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


@pytest.mark.parametrize("shingle, percent", [(5, 80), (3, 85)])
def test_a_text_and_its_beginning_are_linked_at_the_limit(spark, shingle, percent):
    """Pairs at or just above the limit, with sets below and above the size of a sketch."""
    texts = []
    for n in [*range(5, 80, 5), *[74, 75] * 15]:
        part = -(-n * percent // 100)
        text = [f"{len(texts)}x{k}" for k in range(n + shingle - 1)]
        texts += [" ".join(text), " ".join(text[:part + shingle - 1])]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table(spark, texts), shingle, percent).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_one_of_each_group_stays(spark):
    text = prose(50)
    docs = table(spark, [text, text, prose(50), None]).union(spark.createDataFrame([(0, text, "en", "s", 1), (None, text, "en", "s", 1)], DOCS))
    assert sorted((r.doc_id is None, r.doc_id) for r in near_dedup.keep_one_of_each_group(docs).collect() if r.doc_id is not None) == [(False, 0), (False, 2), (False, 3)]
    assert near_dedup.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_packing_is_gapless_and_reversible(spark):
    from tokenizers import Tokenizer
    path = packing.tokenizer_path()
    texts = list(ODD) + [prose(random.randint(1, 900)) for _ in range(30)]
    rows = packing.packed_documents(table(spark, texts), path).collect()
    tokenizer, places = Tokenizer.from_file(path), {}
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        piece = ids[r.start:r.start + r.length]
        assert len(piece) == r.length and zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


def text_batch(texts):
    return pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})


def test_pieces_hold_the_ids_of_whole_texts():
    """Marks, letters and special tokens side by side, made up to stand where a text is cut into words."""
    from tokenizers import Tokenizer
    path = packing.tokenizer_path()
    texts = [*ODD, "end. 'Tis I'LL, rock'n'roll' \"x\". 5,5. 12a3!! é, ß?! é».", "a<|endoftext|>. b|> <|ENDOFTEXT|>, <|startoftext|>x", "İstanbul İ ΣΑΣ ª, ×., H̱ Å, e\u0301. \u0301x",
             "a\x1cb, \x85c.\x0bd\u3000e, \x00, f.\x0c", " lead, trail. ", " ".join(WORDS * 3)]
    tokenizer = Tokenizer.from_file(path)
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    for size in (3, packing.SEQUENCE):
        got = [tuple(r.values()) for b in packing.token_pieces(path, size)(iter([text_batch(texts)])) for r in b.to_pylist()]
        assert got == [(i, k // size, k, len(ids[k:k + size]), zlib.crc32(np.array(ids[k:k + size], "<u4").tobytes()))
                       for i, ids in enumerate(wanted) for k in range(0, len(ids), size)]


def test_new_words_are_tokenized_together_and_known_ones_not_again(monkeypatch):
    """Each task unpickles the function, as here, and a worker runs many tasks."""
    import tokenizers
    real, given = tokenizers.Tokenizer, []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        @staticmethod
        def from_file(path):
            return Counting(real.from_file(path))

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    folder, name = os.path.split(packing.tokenizer_path())
    task = cloudpickle.dumps(packing.token_pieces(f"{folder}/./{name}", packing.SEQUENCE))
    batch = text_batch([" ".join(a + b + c for b in "abcdefghij" for c in "klmnopqrst") + "." for a in "uvwxyz"])
    first = list(cloudpickle.loads(task)(iter([batch])))
    assert 0 < len(given) <= 10
    given.clear()
    assert list(cloudpickle.loads(task)(iter([batch]))) == first and not given


def test_best_fit_plan_uses_as_many_sequences_as_one_by_one():
    for _ in range(50):
        lengths = sorted((random.randint(1, 30) for _ in range(random.randint(1, 80))), reverse=True)
        rooms = []
        for n in lengths:
            fit = [r for r in rooms if r >= n]
            rooms.remove(min(fit)) if fit else None
            rooms.append((min(fit) if fit else 30) - n)
        plan = packing.best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 30)
        used = {at + k for _, first, last, at, per, _ in plan for k in range(-(-(last - first + 1) // per))}
        assert len(used) == len(rooms)


def test_quality_counts_equal_plain_python(spark):
    line = prose(12)
    texts = list(ODD) + [f"{line}\n{line}\n\n a# |b ", prose(30) + " " + line + " x " + line, prose(300)]
    for r in quality_rules.word_facts(table(spark, texts)).collect():
        text = r.text or ""
        w = [x.decode() for x in text.encode().split()]
        grams = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)} if len(w) < 1000 else set(range(len(w)))
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), len("".join(w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(c in quality_rules.SYMBOLS for c in text)
    kept = {r.text for r in quality_rules.keep_good(table(spark, texts + [prose(50).replace("w", "LOUD")])).collect()}
    assert texts[-1] in kept and None not in kept and not any("LOUD" in t for t in kept)
    assert quality_rules.keep_good(table(spark, [])).count() == 0


def test_documents_stay_exactly_if_they_are_judged_good(spark, scratch):
    passage = prose(12)
    texts = list(ODD) + [prose(9), prose(10), f"{prose(30)} {passage} {prose(5)} {passage}", f"{prose(200)} {passage} {passage}", "LOUD " * 20]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    judged = {r.doc_id for r in quality_rules.judged_documents(spark, scratch).collect() if r.kept}
    assert {r.doc_id for r in quality_rules.keep_good(table(spark, texts)).collect()} == judged == {9, 11}


def test_boilerplate_lines_go_and_copies_stay(spark):
    copy = f"{prose(10)}\n{prose(12)}"
    texts = [f"Menu of the site\n{prose(30)}\n{prose(20)}" for _ in range(20)] + [copy] * 20 + [None, ""]
    got = [r.text for r in line_dedup.cut_boilerplate(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [t.removeprefix("Menu of the site\n") if t else t for t in texts]


def test_leaks_are_found_in_edited_copies(spark):
    item = [prose(30), prose(25), None, ""]
    edited = item[0].split()
    edited[7], edited[20] = "changed", "words"
    texts = list(ODD) + [f"{prose(80)} {item[1]} {prose(30)}", f"{prose(20)} {' '.join(edited)} {prose(9)}", prose(200)]
    benchmark = spark.createDataFrame(list(enumerate(item)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(spark, texts), benchmark).collect()} == {(8, 1), (9, 0)}
    assert decontamination.without_leaks(table(spark, texts), benchmark).count() == len(texts) - 2


def test_a_leak_with_every_fifth_word_changed_is_found_alone_and_beside_exact_copies(spark):
    item = prose(38)
    edited = " ".join("changed" if k % 5 == 2 else w for k, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    texts = [f"{prose(50)} {edited} {prose(50)}", prose(200)] + [f"{prose(20)} {item} {prose(20)}" for _ in range(5)]
    for n, leaks in ((2, {0}), (7, {0, 2, 3, 4, 5, 6})):
        assert {r.doc_id for r in decontamination.contaminated(table(spark, texts[:n]), benchmark).collect()} == leaks


def test_repeated_passages_are_reported_in_all_but_the_first_document(spark):
    passage = prose(60)
    texts = list(ODD) + [f"{prose(40)} {passage} {prose(33)}", prose(150), f"{prose(11)} {passage}", f"{passage} {prose(90)}"]
    got = passages.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in got} == {(10, 8), (11, 8)}
    assert passages.repeated_passages(table(spark, [])).count() == 0


def test_class_model_beats_word_frequencies_on_held_out_text(spark):
    # Two made-up languages: knowing the last word's language halves the choice of the next.
    texts = [" ".join(random.choice(WORDS[:200] if i % 2 else WORDS[200:]) for _ in range(60)) for i in range(200)] + [None]
    docs = table(spark, texts).selectExpr("doc_id", "text", "doc_id % 10 = 0 as held_out")
    rows = [r for r in class_lm.scored(docs).collect() if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.n_tokens == 61 for r in rows)


def test_toxicity_on_held_out_documents(spark):
    texts = [prose(60) + (" idiot " + prose(3) + " idiot" if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    docs = table(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, labels).collect()}
    assert sum(got[i] == (i % 4 == 0) for i in range(200)) >= 198 and got[200] == got[201] == 0
    assert {r.score for r in toxicity.toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_event_log_folds_into_messages_and_reads_back(spark):
    rows = [(1, 0, 0, "message", "user", "Hi </turn> &lt; <turn x>"), (1, 1, 1, "message", "assistant", ""), (1, 1, 2, "delta", None, "He"),
            (1, 1, 3, "delta", None, "llo"), (1, 1, 3, "delta", None, "llo"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "Yes"), (2, 0, 0, "edit", "user", None)]
    events = spark.createDataFrame(rows, "conv_id long, message int, seq int, kind string, role string, text string")
    messages = chat.final_messages(events)
    assert {(r.conv_id, r.message): r.text for r in messages.collect()} == {(1, 0): rows[0][5], (1, 1): "Yes", (2, 0): ""}
    got = {r.conv_id: r for r in chat.transcript_digests(chat.formatted(messages)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n{rows[0][5]}\nassistant\nYes\n".encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"Yes").hexdigest() and (got[1].n_turns, got[2].loss_chars) == (2, 0)


def test_article_text_without_template(spark):
    page = ("<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><div class='c1'>Always the same line</div><nav><a>menu</a></nav>"
            "<div class=body><h1>Head %d &amp; more</h1><p>Some  <b>bold</b>\ntext %d<p>x &lt; y</div><div id=comments><p>nice %d</p></div><footer>f</footer>")
    pages = spark.createDataFrame([(i, "http://a.example/x", page % (i, i, i)) for i in range(12)] + [(12, None, None), (13, "bad", "plain <p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got[3].startswith("Head 3 & more\nSome bold text 3") and "same" not in got[3] and "nice" not in got[3]
    assert got[12] == "" and got[13] == "plain <p"


STORY = "<h2>Ingredients</h2><p>First part number %d of the story.</p><ul><li>yes</li><li>item %d</li></ul><p>Last part %d.</p>"
STORY_TEXT = "Ingredients\nFirst part number %d of the story.\nyes\nitem %d\nLast part %d."


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "post comments-open", "article-content share-enabled", "sidebar"])
def test_wrappers_with_misleading_names_keep_their_article(name):
    page = f"<body><nav>menu</nav><div class='{name}'><h1>Title</h1>{STORY % (1, 1, 1)}<div class='site-footer'>foot</div><div id=comments-list>so nice</div></div></body>"
    assert html_text.article_text(page, set()) == "Title\n" + STORY_TEXT % (1, 1, 1)


def test_a_teaser_does_not_replace_the_story():
    page = f"<body><div class=story>{STORY % (1, 1, 1) * 3}</div><article>Read this too</article></body>"
    assert STORY_TEXT % (1, 1, 1) in html_text.article_text(page, set())
    assert html_text.article_text("<body><nav>menu</nav><div class=cookies>We use cookies</div></body>", set()) == ""


@pytest.mark.parametrize("marked", ["article", "div class=text"])
def test_repeated_headings_and_cells_stay_on_hosts_of_any_size(spark, marked):
    """An unnamed notice goes; subheadings and list items that all articles share stay."""
    page = f"<body><div class=x><p>Always the same notice</p></div><{marked}>{STORY}</{marked.split()[0]}></body>"
    rows = [(i, f"http://{host}.example/{i}", page % (i, i, i)) for host, n in [("small", 40), ("large", 1000)] for i in range(n)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 1040 and all(r["text"] == STORY_TEXT % ((r["page_id"],) * 3) for r in got)


def test_no_pages(spark):
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def boilerplate_by_hand(texts, ratio=0.01, least=5):
    """Lines to cut from the pages of one site, by the same rule in plain Python."""
    pages = {t for t in texts if t}
    split = {p: {x.strip(" ") for x in p.split("\n")} - {""} for p in pages}
    enough = lambda n: n >= least and n > ratio * len(pages)
    words = lambda x: (" ".join(x.split(" ")[:3]), " ".join(x.split(" ")[-3:]))
    frequent = {x for own in split.values() for x in own if enough(sum(x in other for other in split.values()))}
    heads, tails = {words(x)[0] for x in frequent}, {words(x)[1] for x in frequent}
    rest = {p: frozenset(x for x in own if x not in frequent and words(x)[0] not in heads and words(x)[1] not in tails) for p, own in split.items()}
    return {x for x in frequent if enough(len({rest[p] for p in pages if x in split[p]}))}


def test_lines_above_the_ratio_go_from_every_page(spark):
    """Short pages under a long menu, a text with exact and edited copies, and ordinary pages, against plain Python."""
    menu = [f"menu entry {k}" for k in range(10)]
    story = [prose(12) for _ in range(8)]
    copies = []
    for k in range(30):
        lines = [x.split() for x in story]
        for _ in range(2):
            lines[random.randrange(8)][random.randrange(3, 9)] = f"edit{k}"
        copies.append("\n".join(" ".join(x) for x in lines))
    texts = ["\n".join([*menu, prose(4)]) for _ in range(40)] + ["\n".join(story)] * 20 + copies + [prose(20) + "\n \n" + menu[0] for _ in range(100)] + ["", None]
    gone = boilerplate_by_hand(texts)
    assert gone == set(menu)
    docs = spark.createDataFrame([(i, t, "s", i, "kept") for i, t in enumerate(texts)], "doc_id long, text string, source string, removed_lines int, `meta.url` string")
    expected = {i: t and "\n".join(x for x in t.split("\n") if x.strip(" ") not in gone) for i, t in enumerate(texts)}
    got = line_dedup.without_boilerplate(docs).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert all(r["removed_lines"] == (10 if r["doc_id"] < 40 else r["doc_id"] in range(90, 190)) for r in got)
    kept = line_dedup.cut_boilerplate(docs.withColumn("n_chars", F.lit(0).cast("long"))).collect()
    assert all(r["removed_lines"] == r["doc_id"] and r["meta.url"] == "kept" and r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept)
    assert near_dedup.keep_one_of_each_group(docs).columns == docs.columns
    assert line_dedup.without_boilerplate(docs.limit(0)).count() == 0


def test_edited_copies_are_found_as_by_aligning_everything(spark):
    """Words changed, inserted and deleted at several rates, against the alignment of every document with every item."""
    rng = random.Random(11)
    items = [prose(rng.randint(9, 50)) for _ in range(25)]
    texts = []
    for item in items:
        for rate in (0, 0.1, 0.2, 0.33, 0.5):
            for edit in ("change", "insert", "delete"):
                out = []
                for w in item.split():
                    hit = rng.random() < rate
                    out += [w] if not hit else {"change": ["new%d" % rng.randrange(99)], "insert": ["more", w], "delete": []}[edit]
                texts.append(f"{prose(20)} {' '.join(out)} {prose(20)}")
    third = " ".join("new" if k % 3 == 2 else w for k, w in enumerate(items[0].split()))
    texts.append(f"{prose(30)} {third} {prose(30)}")
    hashed = lambda some: list(decontamination.word_hashes(some))
    expected = {(d, i) for i, item in enumerate(hashed(items)) for d, text in enumerate(hashed(texts))
                if decontamination.alignment(item, text)[0] >= decontamination.enough(len(item), 0.5)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(spark, texts), benchmark).collect()}
    assert len(expected) > 250 and got <= expected and len(got) >= 0.97 * len(expected)


def test_a_shared_phrase_is_no_leak(spark, monkeypatch):
    """Documents that share a phrase with items are not fetched; short items must be there word for word."""
    phrase = "one of the most"
    items = [f"{prose(12)} {phrase} {prose(12)}" for _ in range(100)] + ["what is the capital of france", "Paris", "yes it is"]
    texts = [f"{prose(30)} {phrase} {prose(30)}" for _ in range(100)] + [
        "A travel book says what is the capital of a country", "They asked what is the capital of France today", "Paris", "yes it is"]
    texts = [t.replace("w", "v") if k < 100 else t for k, t in enumerate(texts)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    seen = []
    monkeypatch.setattr(decontamination, "only_members", lambda docs, key, found, k: seen.append(found.count()) or docs)
    got = decontamination.contaminated(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(101, 100)} and seen[0] <= 5
    assert decontamination.contaminated(table(spark, []), benchmark.limit(0)).count() == 0


def test_segments_equal_the_definition_and_take_linear_time():
    """Every maximal segment outscores all its parts and lies in no longer segment that does."""
    rng = random.Random(8)

    def by_hand(x, shift=0):
        """The best segment (shortest, then first), then the same on both sides of it."""
        best = max(((sum(x[a:b]), a - b, -a) for a in range(len(x)) for b in range(a + 1, len(x) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return by_hand(x[:a], shift) + [(shift + a, shift + b - 1)] + by_hand(x[b:], shift + b)

    for _ in range(60):
        x = [rng.choice([-toxicity.COST] * 3 + [0.07 + 0.001 * rng.random(), 0.02 + 0.001 * rng.random()]) for _ in range(30)]
        got = toxicity.segments([(k, v) for k, v in enumerate(x) if v > 0])
        assert [(a, b) for a, b, _ in got] == by_hand(x)
    steps = [(3 * k, 0.1 - 1e-7 * k) for k in range(200_000)]
    assert len(toxicity.segments(steps)) >= 1


def test_rarer_words_join_the_class_of_words_used_alike(spark):
    """Two kinds of made-up words take turns. Too many to trade places one by one, they still end in classes of one kind."""
    kinds = [["%s%d%s" % (k, i, "abcdefgh"[i % 8]) for i in range(700)] for k in "xy"]
    texts = [" ".join(random.choice(kinds[(k + i) % 2]) for k in range(80)) for i in range(400)]
    docs = table(spark, texts).selectExpr("doc_id", "text", "doc_id % 10 = 0 as held_out")
    rows = [r for r in class_lm.scored(docs).collect() if r.held_out]
    # Knowing the kind of the next word saves up to log10(2) a word, 0.3.
    assert (sum(r.score for r in rows) - sum(r.base_score for r in rows)) / sum(r.n_tokens for r in rows) > 0.17
    assert class_lm.scored(docs.limit(0)).count() == 0
