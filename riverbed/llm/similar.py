"""Groups of similar sets, found from lists of sets that share a key.

Pairing a list with itself would cost the square of its length, so only short lists are. A longer one
elects a few hubs and every member is compared with those; verified links are merged into components.
Only members that this leaves outside the main component of a list are compared with the whole list, in
blocks of bounded size, so every link between two sets of one list still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.graph import connected_components
from riverbed.session import materialize

#: Lists of at most so many members are compared in full.
SHORT = 16
#: Hubs of a longer list, each compared with all members.
HUBS = 4
#: Members per block when a rest is compared with a whole list.
BLOCK = 512


def jaccard_at_least(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``shared / (a + b - shared)`` reaches ``percent`` hundredths, in whole numbers."""
    return F.lit(100) * shared >= F.lit(percent) * (a + b - shared)


def verified(pairs: DataFrame, sets: DataFrame, percent: int, may_match: Column | None) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the Jaccard similarity.

    ``may_match`` is a cheap test on ``sketch_a`` and ``sketch_b`` that comes first, so that full sets
    are fetched only for pairs that pass it.
    """
    if may_match is not None:
        small = sets.select("id", "sketch")
        pairs = (pairs.join(small.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                 .join(small.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
                 .where(may_match).select("a", "b"))
    full = sets.select("id", "items")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(full.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
            .where(jaccard_at_least(shared, F.size("items_a"), F.size("items_b"), percent)).select("a", "b"))


def block_links(percent: int):
    """For one block: links from its rest to members of other components, one per component found."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        members = block[~block["rest"]].reset_index(drop=True)
        out: list[tuple[int, int]] = []
        if len(members):
            sizes = members["items"].map(len).to_numpy()
            items = np.concatenate(members["items"].to_numpy())
            order = np.argsort(items, kind="stable")
            items, owner = items[order], np.repeat(np.arange(len(members)), sizes)[order]
            ids, groups = members["id"].to_numpy(), members["component"].to_numpy()
            for r in block[block["rest"]].itertuples():
                own = np.asarray(r.items)
                low, high = np.searchsorted(items, own, "left"), np.searchsorted(items, own, "right")
                hit = [owner[x:y] for x, y in zip(low, high) if y > x]
                if not hit:
                    continue
                shared = np.bincount(np.concatenate(hit), minlength=len(members))
                linked = (100 * shared >= percent * (sizes + len(own) - shared)) & (groups != r.component)
                out += [(r.id, b) for b in pd.Series(ids[linked]).groupby(groups[linked]).min()]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    return run


def similar_groups(lists: DataFrame, sets: DataFrame, percent: int, job: str,
                   may_match: Column | None = None) -> DataFrame:
    """``(node, component)`` for the ids linked to another, directly or through others.

    ``lists(key, id, rank)``: ids that may be similar share a key; low ranks make good hubs.
    ``sets(id, items, sketch)``: distinct items per id; ``sketch`` only if ``may_match`` is given. Ids
    are longs. Two ids are linked if they share a key and their sets reach ``percent`` / 100.
    """
    sizes = lists.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    short = lists.join(sizes.where(F.col("n") <= SHORT), "key").select("key", "id")
    long = lists.join(sizes.where(F.col("n") > SHORT), "key")
    hubs = (long.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(HUBS)).alias("h"))
            .agg(F.min(F.struct("rank", "id")).alias("hub")).select("key", F.col("hub.id").alias("b")))
    pairs = (short.join(short.withColumnRenamed("id", "b"), "key").where("id < b").select(F.col("id").alias("a"), "b")
             .union(long.join(hubs, "key").where("id != b").select(F.least("id", "b"), F.greatest("id", "b"))).distinct())
    links = materialize(verified(pairs, sets, percent, may_match), job)
    found = connected_components(links, "a", "b")

    placed = (lists.select("key", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    open_lists = (parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                           F.sum("n").alias("total"), F.max("n").alias("most"), F.count(F.lit(1)).alias("groups"))
                  .where(F.col("groups") > 1).where(F.col("total") > SHORT)
                  .select("key", "main", F.ceil(F.col("total") / BLOCK).cast("int").alias("wide"),
                          F.ceil((F.col("total") - F.col("most")) / BLOCK).cast("int").alias("deep")))
    placed = placed.join(open_lists, "key").withColumn("rest", F.col("component") != F.col("main"))
    spot = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    # A grid per list: members fill its columns, the rest its rows; each cell holds one block of either.
    members = placed.select("key", "id", "component", F.lit(False).alias("rest"), spot("wide", 1).alias("x"), F.explode(every("deep")).alias("y"))
    rest = placed.where("rest").select("key", "id", "component", "rest", F.explode(every("wide")).alias("x"), spot("deep", 2).alias("y"))
    more = (members.union(rest).join(sets.select("id", "items"), "id")
            .groupBy("key", "x", "y").applyInPandas(block_links(percent), "a long, b long"))
    return connected_components(links.union(more.distinct()), "a", "b")
