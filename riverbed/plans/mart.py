"""The daily listening mart, loaded by SQL from the warehouse tables as they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.plans.warehouse import dim_artists_job, dim_songs_job, fact_songplays_job, warehouse_store
from riverbed.sinks.tables import TableStore

#: Plays, songs and listeners per day, artist and subscription level. A play that matches several catalog
#: songs has several fact rows with one ``playid``, and an artist or song several dimension rows.
LISTENING_MART = """
WITH dated AS (SELECT CAST(start_time AS DATE) AS play_date, artistid, level, playid, songid, userid FROM songplays),
totals AS (
  SELECT play_date, artistid, level, count(DISTINCT playid) AS plays, count(DISTINCT songid) AS songs, count(DISTINCT userid) AS listeners
  FROM dated GROUP BY ALL
), song_plays AS (
  SELECT play_date, artistid, level, songid, count(DISTINCT playid) AS n FROM dated WHERE songid IS NOT NULL GROUP BY ALL
), top_songs AS (
  SELECT play_date, artistid, level, min(struct(-n AS less, songid)).songid AS songid FROM song_plays GROUP BY ALL
), titles AS (SELECT songid, min(title) AS title FROM songs GROUP BY songid),
names AS (SELECT artistid, min(name) AS name FROM artists GROUP BY artistid)
SELECT t.play_date, t.artistid, t.level, a.name AS artist_name, t.plays, t.songs, t.listeners, s.title AS top_song
FROM totals t
LEFT JOIN names a ON t.artistid = a.artistid
LEFT JOIN top_songs p ON t.play_date = p.play_date AND t.artistid <=> p.artistid AND t.level <=> p.level
LEFT JOIN titles s ON p.songid = s.songid
"""


def load_mart(store: TableStore, text: str = LISTENING_MART, name: str = "listening_mart", append: bool = False) -> DataFrame:
    """Load a mart by day from a SQL text over the store's tables, replacing or adding to what it holds."""
    return (store.append if append else store.replace)(name, text, partition_by=["play_date"])


def listening_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact and the dimensions that the mart needs, then the mart."""
    for load in (fact_songplays_job, dim_songs_job, dim_artists_job):
        load(spark, folder)
    return load_mart(warehouse_store(spark))
