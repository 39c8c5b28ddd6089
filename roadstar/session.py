"""Session helpers shared by every job.

All time arithmetic in this library is UTC wall clock, so jobs pin the session
time zone to UTC before they build a plan.  Lineage is cut with reliable
checkpoints in the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Files that a task writes at once before it sorts the rest of its rows by partition.
OPEN_FILES = 16


def new_session(app_name: str = "roadstar", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure a reliable checkpoint folder is configured.

    Writes into partitions keep a few files open at once, so a task that has rows of a few
    months needn't sort them by month first.
    """
    if spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0":
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Jobs that run within this block use ``value`` for the session setting ``key``."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session (``spark.checkpoint.dir``).  Only when the session
    names none and runs on one machine is a folder under the warehouse location
    used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint root, unique per call."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/roadstar/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the result.

    A reliable checkpoint survives the loss of executors, unlike a local one,
    and freezes partitioning so that later plans see identical partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
