"""Session settings and shared output locations.

All jobs work in UTC: period boundaries, run dates and text renderings of
timestamps are defined in UTC, so :func:`use_utc` pins the session time zone.

Jobs that write datasets or streaming checkpoints put them under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage; it is read from the session and only filled in (with a fresh
local folder) when it is unset, as in a single-machine session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (open periods, de-duplication keys, running peaks) lives
        # in RocksDB off the JVM heap, with changelog checkpoints.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job's semantics assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written datasets and checkpoints.

    This is the application's checkpoint folder: the one Spark made under
    ``spark.checkpoint.dir``, or one made under that setting now. Only when
    the setting is absent (a single-machine session) is a fresh local folder
    used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get(CHECKPOINT_CONF, None)
        if not configured:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="fleetlens-")
            log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, configured)
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"
