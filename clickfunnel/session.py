"""Session helpers: a local session for tests and the shared work folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clickfunnel") -> SparkSession:
    """A local session with settings suited to small runs (tests, examples)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and staging written by jobs.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared
    storage. Only a local-mode session without that setting gets a fresh
    temporary folder, which is then recorded as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickfunnel-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
