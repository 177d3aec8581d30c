"""Session settings the jobs are designed for, and the shared work folder.

Jobs never set cluster-wide options on their own; ``build_session`` is a
convenience for scripts and tests.  On a cluster, pass the same options to
``spark-submit`` and point ``spark.checkpoint.dir`` at shared storage.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (seen report rows, report days) lives in RocksDB on local disk, not the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "absentia", shuffle_partitions: int = 8, **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a fresh local folder, which is
    registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="absentia-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``; never reused."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
