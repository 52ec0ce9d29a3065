"""Session helpers: building a local session and finding shared folders for written intermediates.

Jobs that write files (exports, archives, iterative checkpoints, stream sinks) need a folder every
executor can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; when a
session has none (a laptop, a unit test) the SQL warehouse folder is used instead. Neither is ever
a machine-local temporary folder chosen by this package.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "quarry", **conf: str) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, adaptive execution, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as configured on the session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        # getCheckpointDir() returns the per-application subfolder; its parent is the shared folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_root(spark: SparkSession) -> str:
    """Folder for written intermediates: the checkpoint folder, else the SQL warehouse folder.

    On a cluster a ``file:`` warehouse is another folder on each machine, so there it is an error.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    return warehouse


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, one per call, for a job's outputs."""
    return f"{shared_root(spark)}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep a configured folder, set one only when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    root = checkpoint_root(spark) or f"{shared_root(spark)}/quarry-checkpoints"
    sc.setCheckpointDir(root)
