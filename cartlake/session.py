"""Session settings the jobs rely on, and where jobs keep their tables.

The jobs read and write UTC timestamps and calendar dates, so the session
time zone must be UTC.  Adaptive execution lets Spark re-plan joins at run
time: it broadcasts a side only after measuring it below the broadcast
threshold, splits skewed shuffle partitions (one buyer holds a large share of
all orders) and coalesces small ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings every job expects (idempotent)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one for local sessions.

    On a cluster ``spark.checkpoint.dir`` must name shared storage: a folder
    local to one machine would not survive the loss of that machine.  Only a
    ``local[...]`` session without the setting (tests, a laptop) gets a new
    temporary folder.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="cartlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder.

    Jobs that store tables or streaming checkpoints without an explicit path
    use this, so everything lands on the storage the cluster shares.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "cartlake", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Checkpoint ``df`` into the session's checkpoint folder (reliable storage).

    Used where a result is read several times or feeds an iteration, so a
    lost executor recomputes from the checkpoint rather than from the start.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
