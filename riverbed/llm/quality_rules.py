"""Quality rules as a short-circuit cascade of column expressions.

A document stays if no rule rejects it. The answer does not depend on the order of the rules, the work
does: rules are timed and counted on a bounded sample of rows, then ordered by rejections per second, so
that a cheap rule that rejects much spares the documents that it rejects the expensive ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table

#: ASCII white space; everything else belongs to words.
SPACE = " \t\n\x0b\f\r"
#: Characters of markup and tables that prose seldom uses.
SYMBOLS = "#*$%&|<>"
#: Texts of fewer words are no documents.
LEAST_WORDS = 10
#: Percentage of a text's words that may lie in repeated passages.
MOST_REPEATED = 20
#: Rows that the order of the rules is estimated on.
SAMPLE_ROWS = 1000


def word_list(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))


def symbol_count(text: Column) -> Column:
    rest = text
    for s in SYMBOLS:
        rest = F.replace(rest, F.lit(s), F.lit(""))
    return F.length(text) - F.length(rest)


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    return F.size(lines) - F.size(F.array_distinct(lines))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(w: Column) -> Column:
    """How many of the words ``w`` lie inside five-word windows that occur twice or more."""
    windows = F.when(F.size(w) >= 5, F.transform(F.sequence(F.lit(0), F.size(w) - 5),
                                                 lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(5)])))

    def covered(s: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(s, a)["h"] == F.get(s, b)["h"], F.lit(False))
        again = F.array_sort(F.transform(F.filter(s, lambda x, k: same(k, k - 1) | same(k, k + 1)), lambda x: x["i"]))
        return F.aggregate(again, F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(5), i - a["last"])).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    # Only texts with a repeated window pay for finding where it lies: equal hashes become neighbours
    # when sorted, and each window found adds the words that the window before it did not cover.
    spots = lambda v: F.array_sort(F.transform(v, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = lambda v: F.when(F.size(F.array_distinct(v)) < F.size(v), with_value(spots(v), covered))
    return F.coalesce(with_value(windows, count), F.lit(0))


def limits(n_words: Column, n_repeat_words: Column) -> dict[str, Column]:
    """The rules on counts of words, by name."""
    return {"few_words": n_words < LEAST_WORDS, "repeated_passages": 100 * n_repeat_words > MOST_REPEATED * n_words}


def default_rules(text: Column) -> dict[str, Column]:
    """Rule name to the condition on ``text`` under which it rejects. Blank texts have no words to judge."""
    words = word_list(text)
    return style_rules(text) | {
        "few_words": limits(F.size(words), F.lit(0))["few_words"],
        "repeated_passages": with_value(words, lambda w: limits(F.size(w), repeated_words(w))["repeated_passages"]),
    }


def style_rules(text: Column) -> dict[str, Column]:
    """The rules on characters, lines and neighbouring words."""
    length = F.length(text)
    return {
        "symbols": symbol_count(text) > 0.02 * length,
        "duplicate_lines": duplicate_lines(text) > 0.3 * F.size(F.split(text, "\n")),
        "capitals": F.regexp_count(text, F.lit("\\p{Lu}")) > 0.35 * length,
        "exclamations": length - F.length(F.replace(text, F.lit("!"), F.lit(""))) > 0.05 * length,
        "stuttering": F.regexp_count(text, F.lit("(?<!\\S)(\\S++)\\s\\1(?!\\S)")) > 0.03 * length,
    }


def ordered_rules(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on a sample of ``docs``, best first."""
    taken = docs.select("text").take(SAMPLE_ROWS)
    sample, rows = docs.sparkSession.createDataFrame(taken, "text string"), len(taken)

    def seconds(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    idle = min(seconds(F.lit(False))[0] for _ in range(2)) if rows else 0.0
    worth = {}
    for name, condition in rules.items():
        took, hits = seconds(condition)
        worth[name] = (hits + 1) / (rows + 2) / max(took - idle, 1e-3)
    return sorted(rules, key=lambda r: (-worth[r], r))


def rejected_by(docs: DataFrame, rules_of: Callable[[Column], dict[str, Column]] = default_rules) -> Column:
    """The first rule of the cascade that rejects ``docs.text``, else null. Later rules are then not computed."""
    text = F.coalesce("text", F.lit(""))
    rules = rules_of(text)
    first = F.when(F.length(F.btrim(text, F.lit(SPACE))) == 0, F.lit("blank"))
    for name in ordered_rules(docs, rules):
        first = first.when(rules[name], F.lit(name))
    return first


def word_facts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines and repeated passages.

    ``n_repeat_words`` counts the words inside five-word windows that occur twice or more in the text,
    the first occurrence included. A null text has no words: all counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("__text", text).withColumn("__words", word_list(F.col("__text")))
    w = F.col("__words")
    return (split.withColumn("n_words", F.size(w).cast("long"))
            .withColumn("word_chars", F.length(F.array_join(w, "")).cast("long"))
            .withColumn("n_symbols", symbol_count(F.col("__text")).cast("long"))
            .withColumn("n_dup_lines", duplicate_lines(F.col("__text")).cast("long"))
            .withColumn("n_repeat_words", repeated_words(w).cast("long"))
            .drop("__text", "__words"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, whether they fail the basic limits, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # The counts are at hand here, so the limits on them need no place in the cascade.
    verdict = rejected_by(docs, style_rules)
    few_or_repeated = limits(F.col("n_words"), F.col("n_repeat_words"))
    return (word_facts(docs).withColumn("base_failed", few_or_repeated["few_words"] | few_or_repeated["repeated_passages"])
            .withColumn("rejected_by", F.when(~F.col("base_failed"), verdict))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns."""
    return docs.where(rejected_by(docs).isNull())
