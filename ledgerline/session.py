"""Spark session settings and the shared output location.

Jobs that change a table never overwrite their input: they write the next
state to a fresh directory under the shared folder named by
``spark.checkpoint.dir`` and return it read back from there, which also cuts
the lineage of long change chains.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry.  Adaptive execution re-plans
# joins and shuffle sizes at run time, splits skewed join partitions and turns
# a sort-merge join into a broadcast join only after measuring the real size.
# RocksDB keeps streaming state on disk, so it may outgrow the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders made for local-mode sessions that name no shared folder.
_LOCAL_FOLDERS: dict[str, str] = {}


def _master(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.master
    except Exception:
        return spark.conf.get("spark.master", "") or ""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private folder, because there
    every task runs on this machine; a cluster session without one is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _master(spark).startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    key = _master(spark)
    if key not in _LOCAL_FOLDERS:
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        try:
            spark.sparkContext.setCheckpointDir(folder)
        except Exception:
            pass
        _LOCAL_FOLDERS[key] = folder
    return _LOCAL_FOLDERS[key].rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never used directory for one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
