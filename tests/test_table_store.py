"""Named tables on disk: other applications, changed layouts, SQL loads and partition-wise replacement."""

import os
import subprocess
import sys

import pytest

from riverbed.schemas import flat_schema
from riverbed.sinks.tables import TableStore

DAYS = flat_schema("day date, k int, v string")

OTHER_APPLICATION = """
import sys
from riverbed.session import build_session
from riverbed.sinks.tables import TableStore
spark = build_session("other", "local[1]", 1)
store = TableStore(spark, sys.argv[1])
assert store.names() == ["counts", "days"], store.names()
store.append("days", "select date'2025-11-02' d, n, 'other' from counts")
store.replace("counts", "select count(*) rows, max(v) last from days")
"""


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def days(spark, *values):
    return spark.sql("select cast(col1 as date) d, col2, col3 from values " + ", ".join(map(str, values)))


def test_another_application_reads_appends_and_replaces_by_name(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("days", days(spark, ("2025-11-01", 1, "a"), ("2025-11-02", 2, "b")), DAYS, partition_by=["day"])
    store.replace("counts", spark.sql("select 7 n"))
    path = os.pathsep.join(p for p in [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")] if p)
    subprocess.run([sys.executable, "-c", OTHER_APPLICATION, scratch], check=True, env=os.environ | {"PYTHONPATH": path}, timeout=300)
    store = TableStore(spark, scratch)
    assert rows(store.read("days")) == [("2025-11-01", "1", "a"), ("2025-11-02", "2", "b"), ("2025-11-02", "7", "other")]
    assert store.read("counts").columns == ["rows", "last"] and rows(store.read("counts")) == [("3", "other")]


def test_only_partitions_with_new_rows_are_rewritten(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace_partitions("days", days(spark, ("2025-11-01", 1, "a"), ("2025-11-02", 2, "b"), ("2025-11-02", 3, "c")), DAYS, ["day"])
    before = {f for f in store.read("days").inputFiles() if "2025-11-01" in f}
    out = store.replace_partitions("days", days(spark, ("2025-11-02", 4, "d"), ("2025-11-03", 5, "e")), DAYS, ["day"])
    assert rows(out) == [("2025-11-01", "1", "a"), ("2025-11-02", "4", "d"), ("2025-11-03", "5", "e")]
    assert before <= set(out.inputFiles()) and len(out.where("day = '2025-11-01'").inputFiles()) >= 1
    with pytest.raises(ValueError, match="another layout"):
        store.replace_partitions("days", days(spark, ("2025-11-02", 4, "d")), DAYS, ["k"])


def test_partition_values_with_special_characters_survive(spark, scratch):
    schema = flat_schema("name string, n int")
    store = TableStore(spark, scratch)
    values = [("a b", 1), ("x/y:z%", 2), ("é=1", 3), (None, 4)]
    store.append("t", spark.createDataFrame(values, schema), schema, partition_by=["name"])
    store.replace_partitions("t", spark.createDataFrame([("x/y:z%", 5)], schema), schema, ["name"])
    assert rows(store.read("t")) == sorted([("a b", "1"), ("x/y:z%", "5"), ("é=1", "3"), ("None", "4")])


def test_a_failed_load_leaves_the_old_contents(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("days", days(spark, ("2025-11-01", 1, "a")), DAYS)
    for load in (store.replace, store.append):
        with pytest.raises(Exception, match="made to fail"):
            load("days", "select day, k, raise_error('made to fail') from days", DAYS)
    assert rows(store.read("days")) == [("2025-11-01", "1", "a")]
    with pytest.raises(ValueError, match="columns"):
        store.append("days", days(spark, ("2025-11-01", 1, "a")), flat_schema("day date, k bigint, v string"))


def test_empty_and_dropped_tables(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.names() == [] and not store.exists("days")
    store.create("days", DAYS, ["day"])
    assert store.read("days").schema == DAYS and store.read("days").count() == 0
    store.append("days", days(spark, ("2025-11-01", 1, "a")))
    store.create("days", DAYS)
    assert store.read("days").count() == 1
    assert store.replace("days", store.read("days").limit(0), partition_by=["day"]).count() == 0
    store.drop("days")
    assert store.names() == [] and not store.exists("days")
    with pytest.raises(ValueError, match="no table"):
        store.read("days")
