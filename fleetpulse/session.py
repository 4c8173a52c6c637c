"""Spark session settings and shared scratch folders.

Jobs that write (ETL, anomaly logs, stream checkpoints) need a folder every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; this
module reads it from the session and hands out fresh sub-folders of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# Settings every fleetpulse job relies on: UTC calendar dates, runtime
# re-planning with skew handling, and exact (non-legacy) semantics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None,
    app_name: str = "fleetpulse",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all dates in the data are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    In local mode without a setting, a temporary folder is created and made
    the checkpoint folder. On a cluster without a setting ``RuntimeError``
    is raised: a machine-local folder would not be visible to other
    executors.
    """
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        try:
            conf_value = spark.conf.get("spark.checkpoint.dir")
        except Exception:  # the key is simply unset
            conf_value = None
    if not conf_value:
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value and spark.sparkContext.master.startswith("local"):
        # In local mode this machine is the whole cluster, so a temporary
        # folder is shared by every executor; it becomes the checkpoint folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; fleetpulse writes its scratch "
            "tables under that shared folder"
        )
    return conf_value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared scratch folder."""
    return f"{shared_dir(spark)}/fleetpulse/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def run_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs at the same time and return their results in order.

    Small jobs then share the cluster instead of waiting for each other.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [r.result() for r in running]
