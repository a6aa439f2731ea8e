"""Spark session settings for warehouse builds, and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # A long-running build submits thousands of small jobs; keep the driver's
    # in-memory job and query history bounded.
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.ui.retainedTasks": "5000",
    "spark.sql.ui.retainedExecutions": "50",
}

_LOCAL_DIRS: dict[str, str] = {}


def get_session(app: str = "tierwise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and ANSI arithmetic."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Warehouse tables, stream progress and checkpoints live under it, so they
    survive the loss of any executor.  A session in local mode without the
    setting gets a folder of its own; on a cluster the setting is required.
    Also makes sure ``DataFrame.checkpoint`` writes below that folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value and sc.getCheckpointDir():
        value = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        value = _LOCAL_DIRS.get(sc.applicationId)
        if value is None:
            value = _LOCAL_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="tierwise-")
    value = value.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{value}/checkpoints")
    return value
