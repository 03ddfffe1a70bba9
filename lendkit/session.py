"""Session and working-folder helpers.

Jobs that write tables or models put them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "lendkit", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``.  A local
    session with neither gets a new temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendkit-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lendkit jobs on a cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lendkit/{name}-{uuid.uuid4().hex[:12]}"
