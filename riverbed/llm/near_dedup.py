"""Near-duplicate documents by bottom-k sketches from a single hash function.

A document's sketch holds the k smallest hashes of its word shingles. Documents whose sets are equal are
one case. Inverted lists of the retained values bring similar documents together: a value that no other
document retains cannot help, and a document with too many of those can have no partner. The rest are
listed under their rarest shared values only, which keeps common phrases from forming long lists. The
overlap within the union of two sketches estimates similarity, and the full shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.llm.similar import similar_groups
from riverbed.llm.texts import columns_of, only_members, portions, shingles, small_batches, without_members, word_hashes
from riverbed.session import materialize

SKETCH = 64


def shingle_sets(size: int, full: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text its set of shingles: the sketch and what identifies the set, and all items if ``full``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for batch in portions(batches):
            sets = [np.unique(shingles(h, size)) for h in word_hashes(batch["text"].to_pylist())]
            out = {"doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                   "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                   "sketch": pa.array([s[:SKETCH] for s in sets], lists)}
            yield pa.RecordBatch.from_pydict(out | {"items": pa.array(sets, lists)} if full else out)
    return run


def most_unshared(n: Column, percent: int) -> Column:
    """How many values of a sketch of ``n`` the sketch of a similar document may lack.

    Fewer than ``SKETCH`` values are the whole set, so this is exact: the partner's set lacks at most
    ``100 - percent`` hundredths of them, and if it is larger than a sketch, its sketch may have cut off
    shared ones too, most for the largest possible partner. A full sketch is a sample: five standard
    deviations are added for its error.
    """
    largest = F.floor(F.lit(100) * n / F.lit(percent))
    least_shared = F.ceil(F.lit(percent) * (n + largest) / F.lit(100 + percent))
    lacking = F.floor(F.lit(100 - percent) * n / F.lit(100))
    whole = F.greatest(lacking, n - least_shared + largest - SKETCH)
    sampled = int((100 - percent) * SKETCH / 100 + 5 * (SKETCH * percent * (100 - percent)) ** 0.5 / 100)
    return F.when(n < SKETCH, F.when(largest > SKETCH, whole).otherwise(lacking)).otherwise(sampled).cast("int")


def rare_value_lists(sketches: DataFrame, percent: int) -> DataFrame:
    """``(key, id, rank)``: each document under the rarest values that it shares with others.

    One value more than a partner's sketch may lack, taken in one global order from rare to common, is
    sure to hold a shared one.
    """
    values = sketches.select("id", F.size("sketch").alias("n"), F.explode("sketch").alias("key"))
    shared = values.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    room = most_unshared(F.col("n"), percent) + 1
    return (values.join(shared, "key").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "key"))).alias("v"))
            .withColumn("alone", F.col("n") - F.size("v")).where(F.col("alone") < room)
            .select("id", F.col("alone").alias("rank"), F.explode(F.slice("v", F.lit(1), room - F.col("alone"))).alias("v"))
            .select(F.col("v.key").alias("key"), "id", "rank"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, and components are taken transitively; one is named by its smallest
    ``doc_id``, whose row is kept. A text of fewer words is one shingle; a text without words has none
    and is linked with nothing. Repeated rows stay and get equal values. Rows with a null ``doc_id``
    are kept, each as its own component (null).
    """
    docs = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = materialize(docs.mapInArrow(shingle_sets(shingle, False), "doc_id long, n_shingles long, set_id binary, sketch array<long>"), "near_dedup")
    filled = features.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    # If one doc_id comes with several texts, the one with the least set_id is compared with others.
    chosen = copies.groupBy("id").agg(F.min("set_id").alias("set_id"))
    ids = features.select(F.col("doc_id").alias("id"), "set_id", "sketch").join(chosen, ["id", "set_id"], "left_semi")
    lists = materialize(rare_value_lists(ids.dropDuplicates(["id"]), percent), "near_dedup")
    listed = lists.select("id").distinct().join(chosen, "id")
    sets = only_members(docs, F.col("doc_id"), listed, F.col("id"))
    sets = (sets.mapInArrow(shingle_sets(shingle, True), "doc_id long, n_shingles long, set_id binary, sketch array<long>, items array<long>")
            .withColumnRenamed("doc_id", "id"))
    sets = materialize(sets.join(listed, ["id", "set_id"], "left_semi").dropDuplicates(["id"]), "near_dedup")

    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    overlap = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    slack = 5 * (percent / 100 * (1 - percent / 100) / SKETCH) ** 0.5
    groups = similar_groups(lists, sets, percent, "near_dedup", overlap >= F.size(union) * (percent / 100 - slack))

    named = (copies.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_id", F.coalesce("component", "id").alias("component")))
    return (features.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    If that row is repeated, one of its copies stays.
    """
    found = materialize(near_duplicates(docs), "near_dedup")
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    gone = materialize(found.where(~F.col("kept")).select("doc_id").distinct(), "near_dedup")
    rest = without_members(docs, "doc_id", gone.union(repeated).distinct())
    first = only_members(docs, F.col("doc_id"), repeated, F.col("doc_id")).join(repeated.join(gone, "doc_id", "left_anti"), "doc_id", "left_semi")
    return rest.union(first.select(columns_of(docs)).dropDuplicates(["doc_id"]))
