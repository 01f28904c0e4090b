"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that need scratch or working tables place them under the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor can reach.  Only a local session without that setting
gets a folder of its own, created here and registered on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for an unset local session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedload-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, one per job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}"
