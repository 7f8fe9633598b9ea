"""Spark session settings for the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Joins are broadcast only when AQE has measured the small side below this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # File decoding hands whole uploads to Python in Arrow batches; a small batch keeps
    # a task's memory to a few files however many files a partition holds.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Whether a query's shuffle files are removed when it ends, not when its plan is garbage collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Local runs hold driver and executors in one JVM.
LOCAL_CONF = {"spark.driver.memory": "16g"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "taxlens",
                  checkpoint: str | None = None) -> SparkSession:
    """Create or reuse a session with the job settings.

    ``checkpoint`` names the shared checkpoint folder when the launcher has not
    set ``spark.checkpoint.dir`` already (a setting fixed at start-up).
    """
    builder = SparkSession.builder.master(master).appName(app)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if master.startswith("local"):
        for key, value in LOCAL_CONF.items():
            builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the launcher names a folder every executor can reach, and it is
    used as it is. Only a local session that names none (a test or a laptop run)
    gets a fresh folder of its own, registered with the context.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="taxlens-ckpt-")
    sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan only once
    (an eager ``checkpoint()`` of an unpersisted plan runs it twice), stores it columnar
    and compressed, and gives the optimizer real file sizes for its join choices. A lost
    executor costs a re-read of the written files, not a recomputation. The shuffle files
    of the write are removed as soon as it ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
