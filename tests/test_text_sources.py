import csv
import io
import json
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverbed import schemas
from riverbed.sinks.files import read_csv_text, write_csv_quoted
from riverbed.sources.csv_text import csv_from_lines, scan_csv_folder


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i}", i + 1, s) for i, s in enumerate(lines)], "path string, line_no int, line string")


keys = st.sampled_from(["userId", "artist", "ts"])


def python_csv_records(files):
    out = []
    for path in sorted(files):
        recs = list(csv.reader(io.StringIO("\n".join(files[path]))))
        for i, r in enumerate(recs[1:], start=2):
            out.append((path, i, tuple((r + [""] * 3)[:3])))
    return out


# Made-up CSV fields for the test: commas, doubled quotes, line breaks, edge spaces and non-ASCII text.
field = st.text(alphabet=st.sampled_from(list('ab ,"\nÅß') ), max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(field, field, field), min_size=1, max_size=6))
def test_csv_records_from_lines_equal_python_csv(spark, rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(["c0", "c1", "c2"])
    for r in rows:
        w.writerow(r)
    text = buf.getvalue().rstrip("\n")
    files = {"landing/x.csv": text.split("\n")}
    lines = spark.createDataFrame([(p, i + 1, s) for p, ls in files.items() for i, s in enumerate(ls)],
                                  "path string, line_no int, line string")
    got = sorted((r["path"], r["record_no"], (r["c0"], r["c1"], r["c2"]))
                 for r in csv_from_lines(lines, ["c0", "c1", "c2"]).collect())
    want = [(p, n, tuple(f if f is not None else "" for f in r)) for p, n, r in python_csv_records(files)]
    # Blank physical records (a lone empty line) parse as one empty field in both readers.
    assert [g[2] for g in got] == [w_[2] for w_ in sorted(want)]


def test_quoted_csv_round_trip(spark, scratch):
    names = schemas.EXTRACT_FIELDS
    # Made-up text values for the round trip.
    values = [" edge ", 'say "hi"', "a,b", "line\nbreak", "Ünïcode", "", "x", "1", "2", "3", "4"]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"`{n}` string" for n in names))
    path = f"{scratch}/extract"
    write_csv_quoted(df, path)
    back = read_csv_text(spark, path, names).first()
    assert tuple(back) == tuple(values)
    parts = [f"{path}/{p}" for p in os.listdir(path) if p.endswith(".csv")]
    lines = [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
    assert any(line.startswith('" edge ","say ""hi""","a,b","line') for line in lines)
    assert tuple(scan_csv_folder(spark, path, names).first()) == tuple(values)
