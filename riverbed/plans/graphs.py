"""Graph jobs: customer households linked by shared devices, artist PageRank over next-play
transitions, and songs often played in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.text import email_key
from riverbed.operators.graph import bipartite_components, pagerank
from riverbed.operators.keyed import dense_ids
from riverbed.operators.sequence import with_next
from riverbed.plans.listening import latest_plays
from riverbed.session import materialize

#: Pairs of songs counted by one task, at most about.
PAIRS_PER_TASK = 4_000_000


def device_sharing_groups(customers: DataFrame) -> DataFrame:
    """Households: customers (by email key) connected, directly or through others, by shared serials.

    One row per customer: the group's smallest email key, the group's size and its distinct serials.
    """
    links = customers.select(email_key("email").alias("email_key"), "serialNumber")
    labels = bipartite_components(links.where(F.col("serialNumber").isNotNull()), "email_key", "serialNumber")
    everyone = links.select("email_key").distinct()
    labelled = (everyone.join(labels, "email_key", "left")
                .select("email_key", F.coalesce("label", "email_key").alias("group_id")))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    serials = (links.join(labelled, "email_key").groupBy("group_id")
               .agg(F.count_distinct("serialNumber").alias("serials")))
    return (labelled.join(sizes, "group_id").join(serials, "group_id", "left")
            .select("email_key", "group_id", "group_size", F.coalesce("serials", F.lit(0)).alias("serials")))


def artist_transitions(log: DataFrame) -> DataFrame:
    """Weighted edges a -> b: how often, within a session, a play of artist b follows one of artist a."""
    plays = (latest_plays(log, ["artist"])
             .where(F.col("artist").isNotNull() & (F.col("artist") != "")))
    # Next play per session, ordered within blocks of 256 positions and stitched across blocks.
    nxt = with_next(plays.select("sessionId", "itemInSession", "ts", "artist"), ["sessionId"],
                    ["itemInSession", "ts"], F.floor(F.col("itemInSession") / F.lit(256)), ["artist"])
    pairs = nxt.select(F.col("artist").alias("src"), F.col("next_artist").alias("dst"))
    return (pairs.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def artist_transition_rank(log: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of artists over the next-play transition graph."""
    return pagerank(artist_transitions(log)).select(F.col("node").alias("artist"), "rank")


def song_co_listen_pairs(log: DataFrame, min_sessions: int = 3, chunk: int = 256) -> DataFrame:
    """Pairs of different songs found together in at least ``min_sessions`` sessions.

    Support can only reach ``min_sessions`` for songs that are themselves in that many sessions, so
    other songs are dropped before pairing (the a-priori rule). The remaining ones are numbered from rare to
    frequent. Each song of a session is sent, once, to where its pairs are counted, with a list of the
    session's more frequent songs: a pair costs one number, and a hit song has few lists of its own. A
    session with more than ``chunk`` songs is hashed into several lists, so that no task makes all its pairs.
    """
    songs = (log.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select("sessionId", "song", "artist").distinct())
    frequent = (songs.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_sessions))
    numbers = dense_ids(frequent.orderBy("n").select("song", "artist"), "id")
    kept = materialize(songs.join(numbers, ["song", "artist"]).select("sessionId", "id"), "session_songs")
    sizes = kept.groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    dealt = kept.join(sizes.select("sessionId", F.ceil(F.col("n") / F.lit(chunk)).cast("int").alias("__chunks")), "sessionId")
    lists = (dealt.groupBy("sessionId", F.pmod(F.xxhash64("id"), F.col("__chunks")).cast("int").alias("__c"))
             .agg(F.collect_list("id").alias("others")))
    together = (dealt.select("sessionId", F.col("id").alias("a"), F.explode(F.sequence(F.lit(0), F.col("__chunks") - 1)).alias("__c"))
                .join(lists, ["sessionId", "__c"])
                .select("a", F.filter("others", lambda other: other > F.col("a")).alias("others")).where(F.size("others") > 0))
    counted = (together.repartition(1 + int(pairs) // PAIRS_PER_TASK, "a").select("a", F.explode("others").alias("b"))
               .groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_sessions))
    named = lambda number: numbers.select(F.col("id").alias(number), F.struct("song", "artist").alias(f"song_{number}"))
    first, second = F.least("song_a", "song_b"), F.greatest("song_a", "song_b")
    return (counted.join(named("a"), "a").join(named("b"), "b")
            .select(first["song"].alias("song_a"), first["artist"].alias("artist_a"),
                    second["song"].alias("song_b"), second["artist"].alias("artist_b"), "sessions"))


def device_sharing_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_sharing_groups(inputs.customer_landing(spark, folder))


def artist_transition_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return artist_transition_rank(inputs.listen_log(spark, folder))


def song_co_listen_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return song_co_listen_pairs(inputs.listen_log(spark, folder))
