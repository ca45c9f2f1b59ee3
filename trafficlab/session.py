"""Spark session set-up and the shared work folder.

Jobs that must write intermediate data (checkpoints, streaming progress, result
tables of the standalone jobs) put it under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting names shared, reliable
storage.  Only when it is unset and Spark runs in local mode do we create a
private folder for it, which is the situation of a test or a laptop run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "trafficlab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for this library: AQE on, UTC time, no web UI.

    On a cluster pass ``master=None`` so that the launcher decides, and size
    ``spark.sql.shuffle.partitions`` to the data (about 128-256 MB per
    partition) in the launcher's configuration; adaptive execution coalesces
    partitions that turn out small and splits skewed ones.  A local session
    gets 8 shuffle partitions unless ``shuffle_partitions`` says otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    local = bool(master) and master.startswith("local")
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions or local:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Spark registers ``spark.checkpoint.dir`` as the context's checkpoint
    directory at start-up (under a unique sub-folder), and that folder is used
    as it is.  Only when no directory is set and the master is local is a
    fresh private folder created and registered, which is the situation of a
    test or a laptop run.  On a cluster an unset value is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a shared folder (HDFS, S3, ...) before running this job")
            configured = tempfile.mkdtemp(prefix="trafficlab-checkpoints-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the work folder and read it back: steps after it never repeat those before."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
