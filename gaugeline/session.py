"""Session construction and the shared work folder.

Jobs that write tables (the meter loads, the click store, streaming state)
write under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared by all executors (HDFS, S3, ...); it is read from the
session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every gaugeline job relies on.  UTC keeps broker times and the
#: 15-minute grid aligned with what producers wrote; AQE re-plans joins and
#: coalesces shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (dedup keys, slice aggregates) spills to local disk
    # instead of living on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "gaugeline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state and work tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set,
    otherwise a folder inside the cluster's ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors "
                "before running jobs that write tables")
        root = f"{warehouse.rstrip('/')}/_gaugeline_work"
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
