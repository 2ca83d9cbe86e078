"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep streaming checkpoints need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented.  Only
a ``local[...]`` session (one machine, as in tests) without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants and adaptive execution.  Checkpoint
# files are removed once no result can need them.
ESSENTIAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Local runs (one machine, tests): few shuffle partitions and no web UI.
DEFAULT_CONF = {
    **ESSENTIAL_CONF,
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for a large cluster reading tens of terabytes: many initial shuffle
# partitions that adaptive execution coalesces to ~256 MB each, skew splitting,
# a broadcast limit that still fits every executor, large scan splits, and the
# RocksDB state store so streaming state lives off the JVM heap.
CLUSTER_CONF = {
    **ESSENTIAL_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(app_name: str = "curbwatch", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    All timestamps are UTC instants, so the session time zone is UTC; labels in
    other zones convert explicitly.  A ``local[...]`` master also gets small
    local settings; otherwise only the essentials are set, so settings given
    to ``spark-submit`` (for example ``CLUSTER_CONF`` and
    ``spark.checkpoint.dir``) stay in force.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = master is not None and master.startswith("local")
    base = DEFAULT_CONF if local else ESSENTIAL_CONF
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, registering it for checkpoint().

    Uses the context's checkpoint folder when one is set, else
    ``spark.checkpoint.dir``.  A local session with neither gets a new folder;
    any other session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder all executors share")
        configured = tempfile.mkdtemp(prefix="curbwatch-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/curbwatch-runs/{purpose}-{uuid.uuid4().hex}"
