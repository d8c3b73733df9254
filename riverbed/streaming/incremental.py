"""Incremental jobs on Structured Streaming.

Two shapes cover every incremental job:

* **Append**: a file-source stream, a stateless transform (a filter, or a join against the current
  zone as a static table), and the file sink. The checkpoint records which input files were taken and
  the sink's metadata log records which output files were committed, so a rerun adds nothing, a restart
  neither loses nor repeats rows, and readers only ever see committed files.
* **Upsert**: a streaming aggregation keyed by the table key keeps, in the checkpointed state store, the
  winning row per key (for example the last-written row). Each micro-batch emits only the keys it
  changed (update mode); ``foreachBatch`` merges them into a stored table that is split into blocks, such
  as days, and rewrites only the blocks with changed keys. A micro-batch retried after a failure merges the
  same rows again, which changes nothing, and no earlier output is ever deleted.

Streams run with ``availableNow`` triggers: each run processes everything that has arrived, in
micro-batches of bounded size, and stops. State lives under the shared folder in a location
derived from the job name and the input location, so different inputs never share progress.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverbed.session import job_dir, materialize
from riverbed.sinks.tables import TableStore


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Where a stream keeps its checkpoint and output, unique per job and input location."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{job_dir(spark, 'streams')}/{job}/{tag}"


def table_stream(spark: SparkSession, folder: str, name: str, max_bytes: int = 10 * 2**30) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they arrive, ``max_bytes`` per micro-batch.

    A table is a folder of part files or, if small, a single file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    stream = spark.readStream.schema(table.schema).option("maxBytesPerTrigger", max_bytes)
    if any(f"/{name}.parquet/" in f for f in table.inputFiles()):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def append_available(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append everything available to the file sink at ``out`` and stop."""
    q = (stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()


def run_append(spark: SparkSession, job: str, source: str, stream: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Run an append job to completion and return the zone as committed so far."""
    root = state_root(spark, job, source)
    append_available(stream, f"{root}/out", f"{root}/checkpoint", fmt)
    reader = spark.read.schema(stream.schema)
    return reader.json(f"{root}/out") if fmt == "json" else reader.parquet(f"{root}/out")


def merge_changes(store: TableStore, changed: DataFrame, keys: Sequence[str]) -> None:
    """Replace the rows of changed keys in the table ``rows``, adding new keys; only blocks with changes are written.

    ``changed`` is read more than once and holds the table's columns, ``__block`` included.
    """
    # One row per block: the list prunes the partitions that are read.
    blocks = [r["__block"] for r in changed.select("__block").distinct().collect()]
    if not blocks:
        return
    stored = store.read("rows").where(F.col("__block").isin(blocks))
    same_key = reduce(Column.__and__, [stored[k].eqNullSafe(F.col(f"__new_{k}")) for k in keys])
    kept = stored.join(changed.select([F.col(k).alias(f"__new_{k}") for k in keys]), same_key, "left_anti")
    store.replace_partitions("rows", kept.unionByName(changed), changed.schema, ["__block"])


def run_upsert(spark: SparkSession, job: str, source: str, changes: DataFrame, keys: Sequence[str], block: Column | None = None) -> DataFrame:
    """Run a keyed streaming aggregation to completion, merging each batch's changed keys into a table.

    ``block`` is a whole number computed from the keys, such as the day, that puts keys which change together
    side by side. It splits the table into the parts that a batch rewrites; without it, the table is one part.
    """
    root = state_root(spark, job, source)
    store = TableStore(spark, f"{root}/table")
    block = F.coalesce(F.lit(0) if block is None else block, F.lit(-1)).cast("long")
    store.create("rows", StructType([*changes.schema, StructField("__block", LongType())]), ["__block"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_changes(store, materialize(batch.withColumn("__block", block), f"streams/{job}"), keys)

    q = (changes.writeStream.outputMode("update").foreachBatch(merge_batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return store.read("rows").drop("__block")


def latest_by(stream: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              newest: bool = True) -> DataFrame:
    """Streaming aggregation holding, per key, the values of the row last (or first) in ``order``."""
    pick: Callable[[Column, Column], Column] = F.max_by if newest else F.min_by
    agg = pick(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("__v")
    return stream.groupBy(*keys).agg(agg).select(*keys, *[F.col("__v")[v].alias(v) for v in values])
