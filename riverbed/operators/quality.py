"""Data-quality checks: row-count reports and load conformance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.schemas import DEFAULT_TEXT_LIMIT, REQUIRED_COLUMNS, TEXT_LIMITS


class EmptyTableError(ValueError):
    """A checked table has no rows."""


def row_count_report(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table, in the given order: ``table_name, row_count, passed``.

    The counts run as one Spark job (a union of global aggregates), each a partial count per task.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), F.lit(i).alias("__pos"), "row_count")
             for i, (name, df) in enumerate(tables)]
    report = reduce(DataFrame.unionByName, parts)
    return (report.select("table_name", "row_count", (F.col("row_count") > 0).alias("passed"), "__pos")
                  .orderBy("__pos").drop("__pos"))


def raise_on_empty(report: DataFrame) -> DataFrame:
    """Collect the (one row per table) report and raise naming the first empty table in list order.

    All counts are taken before the check. Returns the report, materialized, when every table passed.
    """
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            raise EmptyTableError(f"data quality check failed: table {r['table_name']} has no rows")
    spark = report.sparkSession
    return spark.createDataFrame(rows, report.schema)


def text_limit(table: str, column: str) -> int:
    return TEXT_LIMITS.get((table, column), DEFAULT_TEXT_LIMIT)


def broken_rules(table: str, df: DataFrame) -> Column:
    """All rules of ``table`` that a row breaks, as an array of ``(column_name, reason)``.

    Reasons are ``null`` in a required column and ``too_long`` text (counted in characters).
    """
    rule = lambda column, reason, broken: F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason")))
    rules = [rule(c, "null", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, [])]
    rules += [rule(f.name, "too_long", F.char_length(F.col(f.name)) > F.lit(text_limit(table, f.name)))
              for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def violation(table: str, df: DataFrame, text_limits: bool = False) -> Column:
    """The first rule of ``table`` that a row breaks, as text, or null: a null required column and,
    with ``text_limits``, text longer than its column allows."""
    bad = F.lit(None).cast("string")
    for c in REQUIRED_COLUMNS.get(table, []):
        bad = F.coalesce(bad, F.when(F.col(c).isNull(), F.lit(f"null {table}.{c}")))
    if text_limits:
        for f in df.schema.fields:
            if isinstance(f.dataType, StringType):
                limit = text_limit(table, f.name)
                bad = F.coalesce(bad, F.when(F.char_length(F.col(f.name)) > F.lit(limit),
                                             F.lit(f"{table}.{f.name} longer than {limit} characters")))
    return bad


def conform(table: str, df: DataFrame, text_limits: bool = False) -> DataFrame:
    """Fail the load when a row breaks a rule of ``table`` (see ``violation``).

    Each required column becomes ``coalesce(column, raise_error(...))`` in the projection that feeds the
    write: no extra pass, no filter for Catalyst to push below the projection (which would compute
    derived columns such as the hashed key twice).
    """
    required = set(REQUIRED_COLUMNS.get(table, []))
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in required:
            c = F.coalesce(c, F.raise_error(F.lit(f"load rejected: null {table}.{f.name}")).cast(f.dataType))
        if text_limits and isinstance(f.dataType, StringType):
            limit = text_limit(table, f.name)
            c = F.when(F.char_length(c) > F.lit(limit), F.raise_error(
                F.lit(f"load rejected: {table}.{f.name} longer than {limit} characters")).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
