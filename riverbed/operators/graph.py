"""Iterative graph algorithms as DataFrame loops: connected components and weighted PageRank.

Each round is a join plus an aggregate that Spark combines map-side, so a hub vertex (a serial number
shared by many customers, an artist everyone plays next) costs one partial row per task rather than
all of its edges in one task. Only a scalar per round -- how many labels changed, how far the ranks
moved -- reaches the driver. Every few rounds the state is checkpointed into the shared checkpoint
folder, which cuts the growing lineage and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.keyed import dense_ids
from riverbed.session import cut_lineage, materialize

CHECKPOINT_EVERY = 4
#: Edges of a PageRank that one task holds, about.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node on an edge; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to the least
    node it knows, then links its smaller neighbours and itself to the least of them. Each component
    ends as a star around its smallest node. The number of rounds grows with the logarithm of the
    longest chain, and a hub's edges are spread over tasks: only a minimum is taken per node. Edges
    with a null end are ignored; an empty input gives no rows.
    """
    given = cut_lineage(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links, state = given.where("u != v"), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.union(low.select("u", F.col("m").alias("v"))).distinct())
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def bipartite_components(links: DataFrame, item: str, group_by: str) -> DataFrame:
    """Label each ``item`` with the smallest ``item`` connected to it through shared ``group_by`` values.

    ``links`` holds ``(item, group_by)`` pairs: items are linked when they share a ``group_by`` value,
    and components are taken transitively. Items with no partner keep their own label. Linking each
    item to the least item of its groups gives the same components as linking all pairs.
    """
    links = links.select(F.col(item).alias("i"), F.col(group_by).alias("g")).distinct()
    least = links.groupBy("g").agg(F.min("i").alias("m"))
    return (connected_components(links.join(least, "g"), "i", "m")
            .select(F.col("node").alias(item), F.col("component").alias("label")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 300) -> DataFrame:
    """Weighted PageRank of the nodes on any edge of ``edges(src, dst, weight)``; ranks sum to 1.

    Each node passes ``damping`` of its rank along its out-edges in proportion to weight; the rank of
    nodes without out-edges is spread evenly over all nodes, and ``1 - damping`` is spread evenly.
    Iterates until the L1 change falls below ``tol``; each round is one Spark job. No edges give no
    ranks. Raises if ``max_rounds`` do not suffice, rather than return unfinished ranks.

    Nodes are numbered, and edges are dealt out by their source once. Each round brings the ranks to them by
    a shuffle: a broadcast would take all ranks through the driver, round after round.
    """
    edges = materialize(edges.select("src", "dst", "weight"), "pagerank")
    names = dense_ids(edges.select(F.col("src").alias("name")).union(edges.select("dst")).distinct(), "node")
    number = lambda end: names.select(F.col("name").alias(end), F.col("node").alias(f"{end}_node"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    share = materialize(edges.join(out_w.join(number("src"), "src"), "src").join(number("dst"), "dst")
                        .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), (F.col("weight") / F.col("out")).alias("p")), "pagerank")
    # With as many shuffle partitions as the edges have, ranks stay in place from round to round.
    conf, partitions = edges.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    conf.set(partitions, str(1 + share.count() // EDGES_PER_TASK))
    try:
        ranks = _ranks(share, names.select("node"), damping, tol, max_rounds)
    finally:
        conf.set(partitions, before)
    return ranks.join(names, "node").select(F.col("name").alias("node"), "rank")


def _ranks(share: DataFrame, nodes: DataFrame, damping: float, tol: float, max_rounds: int) -> DataFrame:
    """``(node, rank)`` where ``share(src, dst, p)`` says which part of its rank a node passes along each edge."""
    share = share.repartition("src").persist()
    nodes = cut_lineage(nodes.join(share.select(F.col("src").alias("node"), F.lit(True).alias("has_out")).distinct(), "node", "left")
                        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n, dangling_nodes = nodes.agg(F.count(F.lit(1)), F.count_if(~F.col("has_out"))).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    held = None
    dangling = dangling_nodes / n
    for r in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (share.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        # The previous rank rides along in the same row, so the change needs no extra join.
        new = (ranks.join(contrib.hint("shuffle_hash"), "node", "left")
               .select("node", "has_out", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = cut_lineage(new) if (r + 1) % CHECKPOINT_EVERY == 0 else new.cache()
        delta, dangling = (new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))),
                                   F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)))
                           .first())
        if held is not None:
            held.unpersist()
        held = new
        ranks = new.select("node", "has_out", "rank")
        if delta < tol:
            return cut_lineage(ranks.select("node", "rank"))
    raise RuntimeError(f"PageRank changed by {delta:.3g} in round {max_rounds}; the tolerance is {tol:.3g}")
