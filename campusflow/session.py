"""Spark session settings used by the jobs, the tests and the timing script."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "campusflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    AQE re-plans at runtime: it coalesces small shuffle partitions toward
    128 MB each, splits skewed join partitions and turns sort-merge joins
    into broadcast joins when a side turns out small.  ``shuffle_partitions``
    is the starting count that AQE coalesces from: about the local cores for
    a local session; on a cluster, enough that the largest shuffle (student
    days) gives partitions of at most a few hundred MB, e.g. its bytes / 128 MB.
    Joins may reuse a partitioning on a subset of their keys (membership
    partitioned by student serves the join on student and date).  Checkpoint
    files of this application's own checkpointed data are cleaned once no
    longer referenced.  The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always used as is;
    a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.  Only a local-mode session
    (tests, a laptop) with the setting unset takes a fresh local folder and
    records it in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    local = tempfile.mkdtemp(prefix="campusflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For a small intermediate result that several branches of a job read
    (say, a school-day calendar aggregated from millions of student days):
    the branches then read the checkpointed files instead of each
    recomputing the aggregation.  The files go to ``spark.checkpoint.dir``,
    shared storage on a cluster, so a lost executor does not lose them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
