"""Session settings and the shared folder that jobs write their datasets to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "riverbed", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset so that the submitter decides. ``shuffle_partitions`` is the
    starting point that AQE coalesces; size it so that one partition of the largest shuffle fits an
    executor core's memory (about 128-256 MB per partition).
    """
    b = (SparkSession.builder.appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
         .config("spark.sql.session.timeZone", "UTC"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs keep their zones, keyed tables, stream checkpoints and lineage cuts under it, so that every
    executor sees them and a lost executor loses nothing.

    The folder itself is used, not the per-application subfolder that Spark makes in it for lineage
    cuts, so a later application finds what an earlier one wrote. If only ``setCheckpointDir`` was
    called, that is the parent of the subfolder. In local mode (one machine) an unset folder is
    replaced by a fresh temporary one; on a cluster an unset folder is an error, since a machine-local
    folder is invisible to other executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job outputs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return (d or sc.getCheckpointDir().rstrip("/").rpartition("/")[0]).rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder for one job's outputs under the shared folder. Reruns of the job reuse it."""
    return f"{shared_dir(spark)}/riverbed/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, for state that must not mix with earlier runs."""
    return f"{shared_dir(spark)}/riverbed/{job}/run-{uuid.uuid4().hex[:12]}"


def fresh_path(parent: str) -> str:
    """A new folder name under ``parent``: outputs never overwrite (and so never delete) earlier ones."""
    return f"{parent.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize into the shared checkpoint folder so that later steps do not replay the lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table under the shared folder and return a reader of it.

    Unlike a checkpoint the copy is compressed and column-pruned on later reads, and Spark knows its
    size, so that a join broadcasts it only when it is small.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
