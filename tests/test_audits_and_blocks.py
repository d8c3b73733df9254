"""Schema report, data held per customer, counts before a moment, and keyed tables rewritten by block."""

import json
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from riverbed.operators.sequence import counted_before
from riverbed.plans import landing, log_audits, subject_access
from riverbed.plans.key_audit import repeated_keys
from riverbed.sinks.tables import TableStore
from riverbed.streaming.incremental import latest_by, run_upsert, state_root


def kind(value):
    if value is None:
        return "null"
    return "text" if isinstance(value, str) else "number" if isinstance(value, (int, float)) and not isinstance(value, bool) else "other"


def schema_report(rows):
    """The report by Python's own JSON reader: (feed, key) to its counts."""
    out, totals = {}, defaultdict(int)
    for path, day, line in rows:
        if not path.endswith(".json"):
            continue
        try:
            pairs = json.loads(line, object_pairs_hook=lambda p: ("object", p))
        except ValueError:
            continue
        if not isinstance(pairs, tuple):
            continue
        feed = path.split("/")[1]
        totals[feed] += 1
        for key, value in {k.lower(): v for k, v in pairs[1]}.items():
            e = out.setdefault((feed, key), {"spellings": set(), "files": set(), "days": set(), "kinds": []})
            e["spellings"] |= {k for k, _ in pairs[1] if k.lower() == key}
            e["files"].add(path)
            e["days"].add(day)
            e["kinds"].append("other" if isinstance(value, tuple) else kind(value))
    return {k: (len(e["spellings"]), len(e["files"]), len(e["kinds"]), totals[k[0]] - len(e["kinds"]),
                *[e["kinds"].count(x) for x in ["null", "text", "number", "other"]], min(e["days"]), max(e["days"])) for k, e in out.items()}


def reported(df):
    return {(r[0], r[1]): tuple(r[2:-2]) + (str(r[-2]), str(r[-1])) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_report_equals_python_json(spark, folder):
    rows = duckdb.execute(f"SET TimeZone='UTC'; SELECT path, strftime(landed_at, '%Y-%m-%d'), line FROM read_parquet('{data_dir(folder)}/landing_lines.parquet') "
                          "WHERE path LIKE 'landing/%/%' AND line IS NOT NULL").fetchall()
    want = schema_report(rows)
    assert want and reported(landing.landing_schema_report_job(spark, data_dir(folder))) == want


def test_schema_report_takes_the_last_of_two_spellings(spark):
    # Made-up lines: a key spelled twice, values of every kind, a cut-off line, a blank one and a list.
    lines = ['{"userId": 1, "USERID": "x", "a b": null}', '{"userid": [1], "n": -2.5e3, "t": true, "o": {"k": 1}}', '{"n": ', " ", "[1]", "{}"]
    rows = [("landing/f/x.json", "2020-01-01", line) for line in lines] + [("landing/f/y.json", "2020-01-02", '{"n": ""}'), ("landing/f/y.txt", "2020-01-03", '{"n": 1}')]
    df = spark.createDataFrame(rows, "path string, day string, line string").withColumn("landed_at", F.to_utc_timestamp(
        F.from_utc_timestamp(F.timestamp_seconds(F.unix_date(F.to_date("day")) * 86400), "UTC"), "UTC"))
    got = reported(landing.landing_schema_report(df))
    assert got == schema_report(rows)
    assert got["f", "userid"][:8] == (3, 1, 2, 2, 0, 1, 0, 1)


def test_one_customers_data_can_be_read_alone(spark, scratch):
    customers = spark.createDataFrame([("A@x ", "S1", 1), ("a@x", "S2", 2), ("b@x", "S1", 3), (None, "S9", 4)], "email string, serialNumber string, lastUpdateDate long")
    readings = spark.createDataFrame([("a@X", 10), ("a@X", 10), ("nobody", 11)], "user string, timeStamp long")
    trainer = spark.createDataFrame([("S1", 20), ("S2", 21), ("S9", 22)], "serialNumber string, sensorReadingTime long")
    store = TableStore(spark, scratch)
    for _ in range(2):
        found = subject_access.export_held_rows(store, subject_access.held_rows(customers, readings, trainer))
        assert sorted(map(tuple, found.collect())) == [
            ("a@x", "accelerometer_landing", 2, 10, 10), ("a@x", "customer_landing", 2, 1, 2), ("a@x", "step_trainer_landing", 2, 20, 21),
            ("b@x", "customer_landing", 1, 3, 3), ("b@x", "step_trainer_landing", 1, 20, 20)]
    mine = store.read("step_trainer_landing").where("email_key = 'b@x'").collect()
    assert [(r["serialNumber"], r["sensorReadingTime"]) for r in mine] == [("S1", 20)]


def test_repeated_keys_name_the_columns_that_differ(spark):
    rows = [(1, "a", None), (1, "a", "x"), (1, "a", "x"), (2, "b", "y"), (3, "c", None), (3, "c", None), (None, "d", "z"), (None, "e", "z")]
    got = repeated_keys(spark.createDataFrame(rows, "k int, v string, w string"), "k").collect()
    assert sorted(map(tuple, got)) == [("1", 3, 2, "w"), ("3", 2, 1, "")]


def test_counted_before_equals_a_plain_count(spark):
    rng = random.Random(3)
    events = [("hot" if rng.random() < 0.8 else rng.choice("abc"), rng.randrange(-500, 2000)) for _ in range(3000)]
    moments = {(k, t) for k in ["hot", "a", "b", "none"] for t in [-501, -100, 0, 99, 100, 777, 5000]}
    got = counted_before(spark.createDataFrame(events, "k string, at long"), spark.createDataFrame(sorted(moments), "k string, m long"), "k", "at", "m", 100)
    want = []
    for k, m in moments:
        times = [t for key, t in events if key == k]
        if times:
            want.append((k, m, len(times), sum(t < m for t in times), min(times)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_batch_rewrites_only_blocks_with_changes(spark, scratch):
    log, schema = f"{scratch}/log", "k int, o int, v string"
    spark.createDataFrame([(1, 1, "a"), (12, 1, "b"), (None, 1, "n")], schema).write.parquet(f"{log}/f1")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(log)
        table = run_upsert(spark, "test_blocks", log, latest_by(stream, ["k"], ["o"], ["v"]), ["k"], F.floor(F.col("k") / 10))
        files = TableStore(spark, f"{state_root(spark, 'test_blocks', log)}/table").read("rows").inputFiles()
        return {r["k"]: r["v"] for r in table.collect()}, table.count(), {f for f in files if "__block=1/" in f}, set(files)

    rows, count, second_block, files = run()
    assert (rows, count) == ({1: "a", 12: "b", None: "n"}, 3)
    spark.createDataFrame([(2, 1, "c"), (1, 2, "d"), (None, 2, "m")], schema).write.parquet(f"{log}/f2")
    rows, count, after, files_after = run()
    assert (rows, count) == ({1: "d", 2: "c", 12: "b", None: "m"}, 4)
    assert second_block and after == second_block and files & files_after == second_block


def test_copies_of_log_lines_are_grouped_by_place_and_digest(spark):
    # Made-up lines: copies of one, with both signs of zero, and lines of one place that differ by null and blank.
    log = spark.createDataFrame([("f", 1, 0.0, "a"), ("f", 1, -0.0, "a"), ("f", 2, 1.0, None), ("f", 2, 1.0, ""), ("f", 3, None, None),
                                 ("f", 3, None, None), ("f", 3, None, None), (None, None, 1.0, "a"), (None, None, 1.0, "a")],
                                "log_file string, line_no int, length double, userAgent string")
    out = log_audits.duplicate_log_lines(log)
    assert {tuple(r) for r in out.collect()} == {("f", 1, 2), ("f", 3, 3), (None, None, 2)}
    grouped = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert grouped and not any("userAgent" in line for line in grouped)
