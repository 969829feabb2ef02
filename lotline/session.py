"""Session settings and the shared folder that jobs use for checkpoints and models."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job relies on: ANSI arithmetic guarded by try_ functions, adaptive
# execution for skewed joins and partition coalescing, UTC for timestamps.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lotline") -> SparkSession:
    """A local session for development and tests (the UI stays off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("LOTLINE_DRIVER_MEMORY", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, saved models and job outputs.

    It is ``spark.checkpoint.dir`` as configured for the session (Spark itself
    checkpoints into a per-application subfolder of it; saved models live beside
    those, so later applications find them). Without that setting, a checkpoint
    folder set on the context is used. A cluster job with neither stops; only a
    local session falls back to a folder under the system temp directory. The
    context is given a checkpoint folder if it has none.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if configured:
        base = configured
    elif current.isDefined():
        base = current.get()
    elif sc.master.startswith("local"):
        # Local runs only: a fixed folder on this machine, so that a model trained
        # by one local process is found by the next.
        base = os.path.join(tempfile.gettempdir(), "lotline-shared")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not current.isDefined():
        sc.setCheckpointDir(base)
    return base.rstrip("/")
