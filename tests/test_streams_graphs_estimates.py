import math
import os

import duckdb
import numpy as np

from oracle import data_dir
from riverbed import schemas
import pytest

from riverbed.operators import graph
from riverbed.operators.graph import bipartite_components, pagerank
from riverbed.plans import estimates, graphs, listening
from riverbed.plans.lake import customer_trusted
from riverbed.streaming.incremental import run_append, run_upsert, latest_by


def customer_rows(spark, emails, consent):
    return spark.createDataFrame([("N", e, "555", "2000-01-01", "S", 1, 2, consent, None) for e in emails],
                                 schemas.CUSTOMER)


def test_incremental_append_processes_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    customer_rows(spark, ["a", "b"], 5).write.parquet(f"{landing}/f1")

    def run():
        stream = (spark.readStream.schema(schemas.CUSTOMER).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        return run_append(spark, "test_trusted", landing, customer_trusted(stream))

    assert run().count() == 2
    assert run().count() == 2
    customer_rows(spark, ["c"], 5).write.parquet(f"{landing}/f2")
    customer_rows(spark, ["d"], 0).write.parquet(f"{landing}/f3")
    assert sorted(r["email"] for r in run().collect()) == ["a", "b", "c"]


def test_incremental_upsert_last_write_wins_across_batches(spark, scratch):
    landing = f"{scratch}/log"
    schema = "k int, o int, v string"
    spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], schema).write.parquet(f"{landing}/f1")

    def run():
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        return run_upsert(spark, "test_upsert", landing, latest_by(stream, ["k"], ["o"], ["v"]), ["k"])

    assert {r["k"]: r["v"] for r in run().collect()} == {1: "a", 2: "b"}
    spark.createDataFrame([(1, 2, "c")], schema).write.parquet(f"{landing}/f2")
    spark.createDataFrame([(3, 1, "d")], schema).write.parquet(f"{landing}/f3")
    assert {r["k"]: r["v"] for r in run().collect()} == {1: "c", 2: "b", 3: "d"}
    assert {r["k"]: r["v"] for r in run().collect()} == {1: "c", 2: "b", 3: "d"}


def test_components_equal_union_find(spark):
    # Made-up links: a-b share S1, b-c share S2, d alone, e-f share S3.
    links = spark.createDataFrame([("a", "S1"), ("b", "S1"), ("b", "S2"), ("c", "S2"), ("d", "S4"),
                                   ("e", "S3"), ("f", "S3")], "item string, g string")
    got = {r["item"]: r["label"] for r in bipartite_components(links, "item", "g").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e"}


def test_device_groups_on_odd_tables(spark):
    folder = data_dir("odd")
    out = graphs.device_sharing_groups_job(spark, folder).collect()
    sizes = {}
    for r in out:
        sizes.setdefault(r["group_id"], set()).add(r["email_key"])
    assert all(len(v) == next(r["group_size"] for r in out if r["group_id"] == g) for g, v in sizes.items())
    assert all(r["group_id"] <= r["email_key"] for r in out)


def test_pagerank_equals_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0)]
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        r = (0.15 / n) + 0.85 * dangling / n + 0.85 * (m / np.where(out == 0, 1, out)) @ r
    for k, i in idx.items():
        assert math.isclose(got[k], r[i], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def exact(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_log AS SELECT * FROM read_parquet('{os.path.join(folder, 'listen_log.parquet')}')")
    return con.execute(sql).fetchall()


def test_estimates_within_stated_error(spark):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    want = dict(exact(folder, "SELECT CAST(make_timestamp(ts*1000) AS DATE), count(DISTINCT userId) FROM listen_log "
                              "WHERE page='NextSong' AND userId<>'' GROUP BY 1"))
    got = {r["day"]: r["est_listeners"] for r in estimates.approx_daily_listeners(log).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)
    per_song = dict(((s, a), c) for s, a, c in exact(folder, "SELECT song, artist, count(DISTINCT userId) FROM listen_log "
                                                             "WHERE page='NextSong' AND userId<>'' GROUP BY 1, 2"))
    est = {(r["song"], r["artist"]): r["est_listeners"] for r in estimates.approx_listeners_per_song(log).collect()}
    assert set(est) == set(per_song)
    assert all(abs(est[k] - v) <= max(0.05 * v, 2) for k, v in per_song.items())
    counts = sorted(c for (c,) in exact(folder, "SELECT count(DISTINCT (itemInSession, ts)) FROM listen_log "
                                                "WHERE page='NextSong' GROUP BY sessionId"))
    n = len(counts)
    for r in estimates.approx_session_play_quantiles(log).collect():
        at_most = sum(c <= r["value"] for c in counts)
        below = sum(c < r["value"] for c in counts)
        assert at_most >= r["q"] * n - 0.01 * n and below <= r["q"] * n + 0.01 * n


def test_sample_fractions_within_bound(spark):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    sample = listening.sample_plays_by_page(log)
    totals = {r["page"]: r["count"] for r in log.groupBy("page").count().collect()}
    kept = {r["page"]: r["count"] for r in sample.groupBy("page").count().collect()}
    for page, n in totals.items():
        f = 0.01 if page == "NextSong" else 0.1
        assert abs(kept.get(page, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, listening.sample_plays_by_page(log).collect()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + d, i) for i in range(1500) for d in (0, 1)], "item long, g long")
    got = bipartite_components(links, "item", "g")
    assert got.count() == 1501 and got.where("label != 0").count() == 0


def test_pagerank_without_edges_and_unfinished(spark):
    edges = spark.createDataFrame([], "src string, dst string, weight double")
    assert pagerank(edges).count() == 0
    with pytest.raises(RuntimeError):
        pagerank(spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0), ("b", "c", 1.0)], edges.schema), max_rounds=1)


def test_stream_reads_a_table_stored_as_part_files(spark, scratch):
    from riverbed.streaming.incremental import run_append, table_stream
    spark.range(10).repartition(3).write.parquet(f"{scratch}/numbers.parquet")
    run = lambda: run_append(spark, "part_files", scratch, table_stream(spark, scratch, "numbers")).count()
    assert run() == 10
    spark.range(10, 15).write.mode("append").parquet(f"{scratch}/numbers.parquet")
    assert (run(), run()) == (15, 15)


def test_pagerank_rounds_send_no_ranks_through_the_driver(spark, monkeypatch):
    plans, cut = [], graph.cut_lineage

    def kept(df):
        out = cut(df)
        if "old" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "cut_lineage", kept)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    edges = spark.range(300).selectExpr("string(id) as src", "string((id * id + 1) % 300) as dst", "1D + id % 3 as weight")
    assert abs(pagerank(edges, tol=0.05).agg({"rank": "sum"}).first()[0] - 1) < 1e-9
    assert plans and not any("Broadcast" in p for p in plans)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_co_listened_songs_are_paired_as_numbers(spark):
    # Made-up sessions: 40 hold the same 30 songs, some of them with one title by two artists; one holds 300 songs.
    log = (spark.range(40 * 30).selectExpr("id div 30 as sessionId", "string(id % 30 div 2) as song", "string(id % 2) as artist")
           .union(spark.range(300).selectExpr("99L", "string(id div 2)", "string(id % 2)")).selectExpr("*", "'NextSong' as page"))
    out = graphs.song_co_listen_pairs(log, min_sessions=3, chunk=16)
    rows = out.collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows) == 30 * 29 // 2
    assert all(r["sessions"] == 41 and (r["song_a"], r["artist_a"]) < (r["song_b"], r["artist_b"]) for r in rows)
    assert "hashpartitioning(song_a" not in out._jdf.queryExecution().executedPlan().toString()
