"""Session-level helpers: where jobs keep checkpoints and scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    On a cluster this must be a shared folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); jobs cut lineage and keep streaming
    state there so that a lost executor never loses data.  A local session
    without one gets a fresh folder of its own; a cluster session without
    one is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseload-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
