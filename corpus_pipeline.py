"""From raw documents to packed training sequences, in stages that each write a table.

Documents that break quality rules go, boilerplate lines are cut, one document of each group of
near-duplicates stays, documents that hold benchmark items go, and the rest is packed into sequences.
A stage reads what its predecessor wrote, so a lost executor never sets a run back by more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riverbed.inputs import read_table
from riverbed.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from riverbed.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.cut_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed_documents(docs, packing.tokenizer_path())


#: Each stage takes the session, the table so far and the folder of the input tables.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` in ``folder``, one row per piece of a document."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus_pipeline/{name}")
    return docs
