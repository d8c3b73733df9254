"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = ["listen_log", "song_catalog", "customer_landing", "accelerometer_landing",
          "step_trainer_landing", "landing_lines", "json_path_map"]


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plan_sql(name: str, package: str = "riverbed.plans") -> str:
    """The SQL file ``<name>.sql`` kept beside the plan modules."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), float(f"{x:.4g}") if isinstance(x, float) else x if x is not None else 0)
                 for x in r)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(g: list[tuple], w: list[tuple]) -> bool:
    return len(g) == len(w) and all(len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
                                    for x, y in zip(g, w))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, got = spark_rows(df)
    ocols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols], (cols, ocols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
    if not rows_match(g, w):
        gs, ws = set(g), set(w)
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; only ours: {list(gs - ws)[:3]}; "
                             f"only expected: {list(ws - gs)[:3]}")
