"""Boilerplate lines by their frequency within a site.

A line that many of a site's pages carry is a menu, a footer or a notice, however rare it is elsewhere.
Pages count as different only if they have lines of their own: many copies of one text, also edited in
places, are not mistaken for boilerplate and are left to near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.texts import columns_of
from riverbed.session import materialize

#: A line goes if more than this share of its site's pages carry it ...
RATIO = 0.01
#: ... and at least so many pages: on a small site one chance repeat is already a high share.
LEAST_PAGES = 5


def line_key(line: Column) -> Column:
    """Lines count as equal if they differ only in spaces around them."""
    return F.xxhash64(F.trim(line))


def line_ends(line: Column) -> tuple[Column, Column]:
    """The first and the last three words of a line: an edited copy of a line mostly keeps one of them."""
    return F.xxhash64(F.substring_index(F.trim(line), " ", 3)), F.xxhash64(F.substring_index(F.trim(line), " ", -3))


def per_site(lines: DataFrame, totals: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """Lines ``(site, line, head, tail)`` of which there is a row per page, if enough pages carry them, as arrays per site."""
    carried = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"), F.first("head").alias("head"), F.first("tail").alias("tail"))
    frequent = (carried.where(F.col("n") >= least_pages).join(totals.withColumnRenamed("site", "s"), F.col("site").eqNullSafe(F.col("s")))
                .where(F.col("n") > ratio * F.col("pages")))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"), F.collect_set("head").alias("heads"), F.collect_set("tail").alias("tails"))


def boilerplate(docs: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``(site, lines)``: the keys of each site's boilerplate lines.

    A site has at most ``lines per page / ratio`` of them, whatever its number of pages. Frequent lines are
    found first. Then each is counted again by what is left of its pages without frequent lines and edited
    copies of them: pages that have nothing of their own left count as one.
    """
    pages = docs.where(F.length("text") > 0).select(F.col("source").alias("site"), "text", F.xxhash64("text").alias("page"))
    totals = materialize(pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages")), "line_dedup")

    def described(x: Column) -> Column:
        head, tail = line_ends(x)
        return F.struct(line_key(x).alias("line"), head.alias("head"), tail.alias("tail"))

    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), described))).alias("x"))
    lines = lines.select("site", "page", "x.*").where(F.col("line") != line_key(F.lit("")))
    frequent = materialize(per_site(lines.dropDuplicates(["site", "page", "line"]), totals, ratio, least_pages), "line_dedup")

    known = frequent.withColumnRenamed("site", "s")
    held = pages.join(known, F.col("site").eqNullSafe(F.col("s"))).withColumn("x", F.transform(F.split("text", "\n"), described))
    own = F.filter("x", lambda x: ~(F.array_contains("lines", x["line"]) | F.array_contains("heads", x["head"]) | F.array_contains("tails", x["tail"])))
    common = F.filter("x", lambda x: F.array_contains("lines", x["line"]))
    held = held.select("site", F.xxhash64(F.array_sort(F.array_distinct(own["line"]))).alias("rest"), F.explode(F.array_distinct(common)).alias("x"))
    again = held.select("site", "rest", "x.*").dropDuplicates(["site", "rest", "line"])
    return per_site(again, totals, ratio, least_pages).select("site", "lines")


def cut_lines(docs: DataFrame, ratio: float, least_pages: int, removed: str) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text`` and their number in the column ``removed``."""
    known = materialize(boilerplate(docs, ratio, least_pages), "line_dedup")
    joined = docs.join(known.select(F.col("site").alias("__site"), F.col("lines").alias("__lines")),
                       F.col("source").eqNullSafe(F.col("__site")), "left")
    cut = joined.withColumn("__rest", F.when(F.col("__lines").isNotNull() & F.col("text").isNotNull(), F.filter(
        F.split("text", "\n"), lambda x: ~F.array_contains("__lines", line_key(x)))))
    gone = F.size(F.split("text", "\n")) - F.size("__rest")
    return (cut.withColumn(removed, F.when(F.col("__rest").isNotNull(), gone).otherwise(0))
            .withColumn("text", F.when(F.col("__rest").isNotNull(), F.array_join("__rest", "\n")).otherwise(F.col("text")))
            .drop("__site", "__lines", "__rest"))


def without_boilerplate(docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``removed_lines``, how many were cut.

    ``docs`` needs ``source``, the site, and ``text``; a column ``removed_lines`` is replaced, others stay.
    Rows without a source form one site. Lines on fewer than ``least_pages`` pages stay on any site. Null texts stay
    null, and a page of nothing but boilerplate becomes empty. Repeated rows stay.
    """
    return cut_lines(docs, ratio, least_pages, "removed_lines")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after boilerplate lines of its source were cut, and their number."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "source", "removed_lines", "text")


def cut_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate cut; ``n_chars`` follows the text, other columns stay."""
    return cut_lines(docs, RATIO, LEAST_PAGES, "__removed").withColumn("n_chars", F.length("text").cast("long")).select(columns_of(docs))
