"""Where jobs keep their own files: under the cluster's shared checkpoint folder.

Jobs that write (stored tables, stream checkpoints, incremental state) put
their files under the folder named by the session's checkpoint setting
(`spark.checkpoint.dir`, or the directory set with
`SparkContext.setCheckpointDir`), which a cluster points at shared storage.
A local session without one gets a fresh temporary folder; a cluster session
without one is an error, because a machine-local folder is not visible to
other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up locally if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="scorestar-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's files under the checkpoint folder.

    fresh=True gives a new folder for this run; fresh=False a stable one that
    later runs of the same job reuse (for restartable jobs).
    """
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(root, "scorestar", leaf)
