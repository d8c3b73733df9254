"""CSV text to rows of text fields.

Two entry points read the same dialect (comma separated, double-quote quoting, ``""`` for a literal
quote, quoted fields may hold commas, line breaks and edge spaces, all kept):

* ``scan_csv_folder`` reads real files with Spark's CSV source in ``multiLine`` mode.
* ``csv_records_from_lines`` rebuilds records from a table of physical lines ``(path, line_no, line)``:
  a line continues the previous record when the quotes before it in its file are odd in number (a
  ``""`` escape adds two, so it never flips the parity). Running sums over blocks of lines, offset by
  per-block totals, find the record boundaries without reading a whole file in one task; multi-line
  records are then glued back together and parsed with ``from_csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Dialect options of the event CSV files, for reading and writing.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def scan_csv_folder(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Every CSV file under ``path`` at any depth, headers skipped, fields as text ('' never null).

    ``multiLine`` lets quoted fields span lines; each file is then read by one task, so land the data as
    many moderate files rather than one huge one.
    """
    df = (spark.read.options(**CSV_OPTIONS)
          .option("header", "true").option("multiLine", "true").option("recursiveFileLookup", "true")
          .option("mode", "FAILFAST")
          .schema(text_schema(names)).csv(path))
    return df.select([F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])


def _prefix_sum(rows: DataFrame, path_col: str, line_no_col: str, value: str, name: str,
                inclusive: bool) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier lines of the file (and this line if inclusive).

    Sums run within blocks of lines; each block's total is a per-block summary whose running sum over the
    file's blocks gives the block's offset. A huge file is thus summed by many tasks.
    """
    end = 0 if inclusive else -1
    in_block = (Window.partitionBy(path_col, "__blk").orderBy(line_no_col)
                .rowsBetween(Window.unboundedPreceding, end))
    blocks = rows.groupBy(path_col, "__blk").agg(F.sum(value).alias("__tot"))
    offsets = blocks.select(path_col, "__blk", F.coalesce(F.sum("__tot").over(
        Window.partitionBy(path_col).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__off"))
    return (rows.withColumn("__in", F.coalesce(F.sum(value).over(in_block), F.lit(0)))
            .join(offsets, [path_col, "__blk"])
            .withColumn(name, F.col("__off") + F.col("__in")).drop("__in", "__off"))


def csv_records_from_lines(lines: DataFrame, path_col: str = "path", line_no_col: str = "line_no",
                           line_col: str = "line", block_lines: int = 8192) -> DataFrame:
    """Group physical lines into CSV records: ``(path, record_no, record)``, record_no from 1 per file."""
    quotes = F.length(F.col(line_col)) - F.length(F.regexp_replace(F.col(line_col), '"', ""))
    rows = lines.select(path_col, line_no_col, line_col, quotes.alias("__q"),
                        F.floor((F.col(line_no_col) - 1) / F.lit(block_lines)).alias("__blk"))
    rows = _prefix_sum(rows, path_col, line_no_col, "__q", "__before", inclusive=False)
    rows = rows.withColumn("__start", (F.col("__before") % 2 == 0).cast("int"))
    rows = _prefix_sum(rows, path_col, line_no_col, "__start", "record_no", inclusive=True)
    parts = F.sort_array(F.collect_list(F.struct(F.col(line_no_col), F.col(line_col))))
    return (rows.groupBy(path_col, "record_no")
            .agg(F.array_join(F.transform(parts, lambda p: p[line_col]), "\n").alias("record"))
            .withColumnRenamed(path_col, "path"))


def parse_records(records: DataFrame, names: Sequence[str], record_col: str = "record",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Split CSV record text into named text fields; missing and empty fields are ''."""
    parsed = F.from_csv(F.col(record_col), text_schema(names).simpleString(),
                        {k: v for k, v in CSV_OPTIONS.items()})
    return (records.select(*keep, parsed.alias("__r"))
            .select(*keep, *[F.coalesce(F.col("__r")[n], F.lit("")).alias(n) for n in names]))


def csv_from_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records of CSV files given as physical lines, header record skipped, with their write order.

    Output: the ``names`` text fields plus ``path`` and ``record_no`` (the record's position in its file).
    """
    records = csv_records_from_lines(lines).where(F.col("record_no") > 1)
    return parse_records(records, names, keep=["path", "record_no"])
