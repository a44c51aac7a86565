"""Session helpers: a tuned local session for tests and tools, and the shared
locations (published tables, checkpoints, stream state) read from the session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.caregrid.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "caregrid",
                  extra: dict | None = None) -> SparkSession:
    """A session with AQE, UTC time and Arrow on; the web UI stays off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for published tables: ``spark.caregrid.warehouse.dir`` when set,
    else Spark's own ``spark.sql.warehouse.dir``."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return _join(warehouse_root(spark), name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session leaves it unset (tests, a laptop) do we place one
    under the warehouse root, which is the configured shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def stream_state_path(spark: SparkSession, name: str) -> str:
    """Checkpoint location for a named streaming query (offsets + state)."""
    return _join(checkpoint_root(spark), "streams", name)


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's scratch tables."""
    return _join(checkpoint_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-file helpers can use the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
