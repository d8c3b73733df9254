"""Jobs that keep tables current: day-wise backfill, ingest of raw files, erasure, mart loads and the distance model."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, normalize
from riverbed import inputs
from riverbed.plans import backfill, customers, erasure, ingest, keyed, lake, landing, mart, training
from riverbed.sinks.tables import TableStore
from riverbed.sources.files import landing_files

FOLDER = "sf0.001"


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_backfill_does_not_depend_on_the_order_of_files(spark, scratch):
    log, catalog = inputs.listen_log(spark, data_dir(FOLDER)), inputs.song_catalog(spark, data_dir(FOLDER))
    files = sorted(r[0] for r in log.select("log_file").distinct().collect())
    cut = [files[20:], files[:8], files[8:20], files]
    store = TableStore(spark, f"{scratch}/parts")
    for part in cut:
        fact = backfill.load_files(store, log.where(F.col("log_file").isin(part)), catalog)
    assert rows(fact) == rows(backfill.load_files(TableStore(spark, f"{scratch}/whole"), log, catalog))
    late = spark.createDataFrame([("late", 1, "NextSong", 5, 0, 1762000000000, "", "free", None, None, None, None, 1.0)],
                                 "log_file string, line_no int, page string, sessionId long, itemInSession int, ts long, userId string, level string, "
                                 "location string, userAgent string, song string, artist string, length double")
    with pytest.raises(Exception, match="null songplays.userid"):
        backfill.load_files(store, late, catalog)
    assert store.read("loaded_files").where("log_file = 'late'").isEmpty() and store.read("songplays_by_day").count() == fact.count()


def test_raw_files_and_landed_lines_give_the_same_tables(spark, scratch):
    lines = inputs.landing_lines(spark, data_dir("sf0.01")).where("path not like '%/event_csv/%'").select("path", "line_no", "landed_at", "line")
    # Two damaged files made up for the test.
    damaged = [("landing/customer/cut.json.partial", 1, '{"email": "a"}'), ("landing/customer/x/two.json", 1, '{"email": "b"}'),
               ("landing/customer/x/two.json", 2, '{"email": "c"} {}')]
    made_up = spark.createDataFrame(damaged, "path string, line_no int, line string")
    lines = lines.union(made_up.select("path", "line_no", F.lit("2025-11-02 01:00:00").cast("timestamp"), "line")).cache()
    for path, text in lines.groupBy("path").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")).collect():
        target = os.path.join(scratch, "raw", path.removeprefix("landing/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(text + "\n")
    store, raw = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    report = ingest.ingest(store, lines).collect()
    ingest.ingest(raw, landing_files(spark, f"{scratch}/raw"))
    bad = landing.malformed_lines(lines).select("path").union(lines.where("path like '%.partial'").select("path")).distinct()
    assert rows(store.read("quarantined_files").select("path")) == rows(bad) and bad.count() >= 2
    sound = lines.join(bad, "path", "left_anti")
    staged = landing.stage_events_by_key(spark.createDataFrame(landing.folder_lines(sound, "log_json").collect(), lines.schema))
    for name in ingest.FEEDS:
        assert rows(store.read(name).drop("landed_date")) == rows(raw.read(name).drop("landed_date"))
    assert rows(store.read("log_json").drop("landed_date")) == rows(staged)
    assert sum(r["loaded_rows"] for r in report) == sum(store.read(n).count() for n in ingest.FEEDS)
    assert sum(r["quarantined_files"] for r in report) == bad.count()
    assert sum(r["files"] for r in report) == lines.select("path").distinct().count()


def test_a_second_purge_removes_nothing(spark, scratch):
    folder = data_dir("odd")
    erasure.consent_erasure_job(spark, folder)
    again = erasure.erase_withdrawn(lake.zone_store(spark), inputs.customer_landing(spark, folder)).collect()
    assert len(again) == 5 and all(r["rows_removed"] == 0 and r["rows_before"] == r["rows_after"] for r in again)
    revoked = {r["email_key"] for r in customers.consent_revocations(inputs.customer_landing(spark, folder), inputs.accelerometer_landing(spark, folder)).collect()}
    assert {r["email_key"] for r in erasure.withdrawn_customers(inputs.customer_landing(spark, folder)).collect()} == revoked


def test_mart_is_replaced_or_added_to(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("plays", spark.sql("select date'2025-11-01' play_date, 3 plays"))
    text = "select play_date, sum(plays) plays from plays group by play_date"
    assert [mart.load_mart(store, text, "m", append).count() for append in (False, False, True)] == [1, 1, 2]


def test_distance_model_is_saved_and_ignores_held_out_distances(spark):
    every = [(f"{k * 2654435761 % 2**32:08x}", "s", t, 3.0 * x + t % 5, x, 0.0, 1.0, x) for k in range(60) for t in range(20) for x in [(k * 7 + t * 3) % 11 / 10]]
    table = lambda r: spark.createDataFrame(r, "user_key string, serialNumber string, reading_time long, distance double, x double, y double, z double, motion_5s double")
    marked = training.with_held_out(table(every))
    held = {r[0] for r in marked.where("held_out").select("user_key").distinct().collect()}
    assert 6 <= len(held) <= 18
    changed = table([(r[0], r[1], r[2], r[3] + 500 * (r[0] in held), *r[4:]) for r in every])
    guesses = []
    for data in (marked, training.with_held_out(changed)):
        model = training.fit_distance(data.where("not held_out"))
        guesses.append(rows(training.predicted(model, data).select("user_key", "reading_time", "predicted_distance")))
    assert guesses[0] == guesses[1]
    error = sum((g[2] - r[3]) ** 2 for g, r in zip(sorted(guesses[0]), sorted(every, key=lambda r: (r[0], r[2])))) / len(every)
    assert error < 3


def test_step_distance_job_saves_its_model(spark):
    out = training.step_distance_model_job(spark, data_dir("sf0.01"))
    zone = lake.zone_store(spark).read("sensor_training_set")
    assert out.count() == zone.count() > 0 and out.where("predicted_distance is null or isnan(predicted_distance)").isEmpty()
    again = training.predicted(training.saved_distance_model(spark), zone)
    assert rows(again.select("user_key", "reading_time", "predicted_distance")) == rows(out.select("user_key", "reading_time", "predicted_distance"))


# ---- the CSV extract and jobs over raw landing files --------------------------------------------------------

def extract_by_csv_module(spark, folder):
    lines = inputs.landing_lines(spark, folder).where("path like 'landing/event_csv/%'").orderBy("path", "line_no").collect()
    out, files = [], {}
    for r in lines:
        files.setdefault(r["path"], []).append(r["line"])
    for text in files.values():
        out += [r for r in csv.DictReader(line + "\n" for line in text) if r["artist"]]
    return out


def test_extract_and_its_keyed_table_equal_the_csv_module(spark):
    folder = data_dir(FOLDER)
    records = extract_by_csv_module(spark, folder)
    fields = keyed.schemas.EXTRACT_FIELDS
    assert rows(keyed.event_extract_job(spark, folder)) == normalize([tuple(r[f] for f in fields) for r in records])
    assert keyed.extract_record_count_job(spark, folder).first()[0] == len(records)
    last = {(int(r["sessionId"]), int(r["itemInSession"])): (r["artist"], float(r["length"]), r["song"]) for r in records}
    got = keyed.music_library_from_extract_job(spark, folder).collect()
    assert {(r["session_id"], r["item_number_in_session"]): (r["artist"], r["length_of_the_song"], r["song_title"]) for r in got} == last


def test_bad_number_text_in_an_extract_fails(spark):
    good = {f: "1" for f in keyed.schemas.EXTRACT_FIELDS} | {"path": "p", "record_no": 1}
    for field in ("length", "sessionId", "itemInSession", "userId"):
        bad = spark.createDataFrame([good | {field: "12x"}])
        with pytest.raises(Exception, match=f"(?i){field}|cast"):
            keyed.events_from_extract(bad).collect()


def test_folder_scan_and_sample_rows(spark):
    folder = data_dir("sf0.01")
    assert rows(landing.json_folder_scan_job(spark, folder).select("email", "serialnumber")) == rows(
        landing.customer_landing_view_job(spark, folder).select("email", "serialnumber"))
    sample = keyed.keyed_table_sample_rows_job(spark, folder)
    artists = {r["artist"] for r in keyed.music_library_job(spark, folder).collect()}
    assert sample.count() == 2 and {r["artist"] for r in sample.collect()} <= artists
