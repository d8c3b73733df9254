"""Named tables with replace, append and partition-wise loads, kept on disk so that any application finds them.

The files of a table lie under ``<root>/data/<table>``, one folder per load. What the table consists of is
written to ``<root>/log/<table>``, one entry per load: the schema, the format and the folders. A load
writes its files first and its log entry last, so one that fails -- a bad value, a rejected row, a lost
job -- leaves the previous contents in place, and readers never see a half-written table. A load that
concerns some partitions writes only those; the entry takes the others over from the one before. Loads bind
columns by position, as ``INSERT INTO t SELECT ...`` does.

Load one table from one application at a time. Folders that no entry names any more, and old entries, are
kept; expiring them is a retention decision for the operator.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: One log entry. A dropped table has no schema.
ENTRY = "table string, version long, schema string, format string, partition_by array<string>, folders array<string>"


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind the result's columns to the target by position and cast them to its types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"load has {len(df.columns)} columns, target has {len(schema.fields)}")
    return df.select([F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                      for c, f in zip(df.columns, schema.fields)])


def _layout(schema: StructType) -> list[tuple[str, DataType]]:
    return [(f.name, f.dataType) for f in schema]


class TableStore:
    """The tables whose files and log lie under ``root``, a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, name: str) -> bool:
        entry = self._entry(name)
        return entry is not None and entry["schema"] is not None

    def names(self) -> list[str]:
        """The tables of this store, by name."""
        log = self._log("*")
        latest = log and log.groupBy("table").agg(F.max_by("schema", "version").alias("schema")).where("schema is not null").collect()
        return sorted(r["table"] for r in latest or [])

    def create(self, name: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist yet."""
        if not self.exists(name):
            self._publish(name, self._entry(name), schema, "parquet", partition_by, [])

    def drop(self, name: str) -> None:
        """Take the table out of the store; its files stay."""
        if self.exists(name):
            self._publish(name, self._entry(name), None, "parquet", (), [])

    def read(self, name: str) -> DataFrame:
        """The table as last loaded, by whichever application."""
        entry = self._entry(name)
        if entry is None or entry["schema"] is None:
            raise ValueError(f"no table {name} under {self.root}")
        return self._contents(entry)

    def sql(self, text: str) -> DataFrame:
        """The result of a SQL query in which this store's tables go by their names.

        They become temporary views of the session, which replace views of the same names.
        """
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(text)

    def replace(self, name: str, df: DataFrame | str, schema: StructType | None = None, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents and layout with ``df``, or the result of a SQL text; returns the table.

        Without ``schema`` the result's own columns are kept; ``fmt`` is ``parquet`` or ``json``.
        """
        out = self._bound(df, schema)
        before = self._entry(name)
        return self._publish(name, before, out.schema, fmt, partition_by, self._write(name, out, fmt, partition_by))

    def append(self, name: str, df: DataFrame | str, schema: StructType | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add the rows of ``df``, or of a SQL text's result, keeping existing ones; a rerun adds them again.

        A new table gets ``schema`` and ``partition_by``; an existing one keeps its own, and a different
        ``schema`` fails the load.
        """
        before = self._entry(name)
        if before is None or before["schema"] is None:
            return self.replace(name, df, schema, partition_by=partition_by)
        own = StructType.fromJson(json.loads(before["schema"]))
        if schema is not None and _layout(schema) != _layout(own):
            raise ValueError(f"table {name} has columns {own.simpleString()}, the load has {schema.simpleString()}")
        added = self._write(name, self._bound(df, own), before["format"], before["partition_by"])
        return self._publish(name, before, own, before["format"], before["partition_by"], [*before["folders"], *added])

    def replace_partitions(self, name: str, df: DataFrame, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
        """Replace those partitions of the table that ``df`` has rows for, and leave all others as they are."""
        before = self._entry(name)
        if before is None or before["schema"] is None:
            return self.replace(name, df, schema, partition_by=partition_by)
        if _layout(StructType.fromJson(json.loads(before["schema"]))) != _layout(schema) or before["partition_by"] != list(partition_by):
            raise ValueError(f"table {name} has another layout; replace it as a whole")
        added = self._write(name, self._bound(df, schema), before["format"], partition_by)
        partition = lambda folder: folder.partition("/")[2]
        renewed = {partition(f) for f in added}
        kept = [f for f in before["folders"] if partition(f) not in renewed]
        return self._publish(name, before, schema, before["format"], partition_by, kept + added)

    def _bound(self, df: DataFrame | str, schema: StructType | None) -> DataFrame:
        df = self.sql(df) if isinstance(df, str) else df
        return df if schema is None else conform_to(df, schema)

    def _write(self, name: str, df: DataFrame, fmt: str, partition_by: Sequence[str]) -> list[str]:
        """Write the files of a load; returns their folders, one per partition."""
        load = f"load_id={uuid.uuid4().hex}"
        path = f"{self.root}/data/{name}/{load}"
        if not partition_by:
            df.write.format(fmt).save(path)
            return [load]
        # Few files per partition, and several for one that holds much of the data.
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).format(fmt).save(path)
        files = self.spark.read.format(fmt).schema(df.schema).load(path).inputFiles()
        return sorted({f"{load}/{unquote(f.partition(f'/{load}/')[2].rpartition('/')[0])}" for f in files})

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(ENTRY).json(f"{self.root}/log/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _entry(self, name: str) -> Row | None:
        log = self._log(name)
        return log and log.orderBy(F.desc("version")).first()

    def _publish(self, name: str, before: Row | None, schema: StructType | None, fmt: str, partition_by: Sequence[str],
                 folders: list[str]) -> DataFrame | None:
        entry = Row(table=name, version=before["version"] + 1 if before else 1, schema=schema.json() if schema else None, format=fmt,
                    partition_by=list(partition_by), folders=folders)
        self.spark.createDataFrame([entry], ENTRY).coalesce(1).write.mode("append").json(f"{self.root}/log/{name}")
        return self._contents(entry) if schema else None

    def _contents(self, entry: Row) -> DataFrame:
        schema = StructType.fromJson(json.loads(entry["schema"]))
        if not entry["folders"]:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/data/{entry['table']}"
        files = self.spark.read.format(entry["format"]).schema(schema).option("basePath", base)
        return files.load([f"{base}/{f}" for f in entry["folders"]]).select([F.col(f"`{f.name}`") for f in schema])
