"""Concurrent plays on rows made up for the tests, against a plain sweep in Python."""

import random
from collections import defaultdict

from riverbed.plans.concurrency import account_sharing, peak_concurrent_listeners
from pyspark.sql import functions as F

HOUR = 3600
LOG = "sessionId long, itemInSession int, ts long, userId string, length double, page string, log_file string, line_no int"


def log(spark, plays):
    rows = [(s, k, t * 1000, u, length, "NextSong", "f", k) for k, (u, s, t, length) in enumerate(plays)]
    return spark.createDataFrame(rows, LOG)


def counts_by_second(plays, who):
    """How many different ``who(user, session)`` play in each second; all times here are whole seconds."""
    playing = defaultdict(set)
    for u, s, t, length in plays:
        if u and length and length > 0:
            for second in range(t, t + int(length)):
                playing[second].add(who(u, s))
    return {t: len(x) for t, x in playing.items()}


def test_equal_a_plain_sweep_with_one_user_holding_most_rows(spark):
    rng = random.Random(4)
    plays = [(rng.choice(["heavy"] * 6 + ["a", "b", "c"]), rng.randrange(5), rng.randrange(5 * HOUR), rng.choice([0.0, 7.0, 60.0, 250.0, 4000.0])) for _ in range(400)]
    plays += [("touch", 1, 100, 50.0), ("touch", 2, 150, 50.0), ("", 1, 100, 50.0), ("", 2, 100, 50.0), ("none", 1, 100, None),
              ("nan", 1, 100, float("nan")), ("nan", 2, 100, float("nan")), ("long", 1, HOUR - 10, 3.0 * HOUR), ("long", 2, 3 * HOUR, 5.0)]
    ms = lambda name: F.unix_millis(F.col(name).cast("timestamp"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared = account_sharing(log(spark, plays)).withColumn("first_overlap", ms("first_overlap")).collect()
    expected = {}
    for user in {p[0] for p in plays}:
        counts = counts_by_second([p for p in plays if p[0] == user and p[3] == p[3]], lambda u, s: s)
        over = [t for t, n in counts.items() if n >= 2]
        if over:
            expected[user] = (max(counts.values()), min(over) * 1000, float(len(over)))
    assert {r["userId"]: (r["peak_sessions"], r["first_overlap"], r["overlap_seconds"]) for r in shared} == expected
    assert "touch" not in expected and expected["long"][2] == 5

    counts = counts_by_second([p for p in plays if p[3] == p[3]], lambda u, s: u)
    peaks = {}
    for hour in {t // HOUR for t in counts}:
        own = {t: n for t, n in counts.items() if t // HOUR == hour}
        most = max(own.values())
        peaks[hour * HOUR * 1000] = (most, min(t for t, n in own.items() if n == most) * 1000, round(sum(own.values()) / HOUR, 9))
    got = peak_concurrent_listeners(log(spark, plays)).select(ms("hour"), "peak_listeners", ms("peak_at"), F.round("average_listeners", 9)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == peaks
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
