"""Session helpers: where jobs write intermediate tables and checkpoints.

Jobs that cut lineage or hand a table to a later job write it below the shared folder
that the cluster names in ``spark.checkpoint.dir``. Every call gets a fresh sub-folder,
so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set, a local-mode session (a test or a laptop run) gets a fresh temporary folder as
    its checkpoint folder; a cluster session must configure one, because a machine-local
    folder is not visible to other executors.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
        root = context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one output called ``name``."""
    return f"{shared_root(spark)}/roadlens/{name}-{uuid.uuid4().hex}"


def local_session(app: str = "roadlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
