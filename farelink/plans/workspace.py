"""Where a job keeps its working files: the shared folder the cluster names in ``spark.checkpoint.dir``.

On a cluster that setting must be present (executors can be lost, so staged data must live on shared
storage). Only a local-mode session without it gets a scratch folder of its own, created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="farelink-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the working folder for one run of ``name``."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
