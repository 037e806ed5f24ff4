"""Where jobs keep checkpoints, state and published versions.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``. Only when a session has none (a local session, as
in tests) is a fresh folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """The ``spark.checkpoint.dir`` setting of this session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return the root.

    The root is ``spark.checkpoint.dir`` when the session names one. Otherwise
    it is the folder already given to the context or, in a local session, a
    fresh one created now. A cluster without either is an error, as its
    executors could not see a folder of the driver's machine.
    """
    sc = spark.sparkContext
    root = configured_checkpoint_root(spark)
    existing = sc.getCheckpointDir()
    if root is not None:
        if not existing:
            sc.setCheckpointDir(root)
        return root
    if existing:
        # The context keeps its checkpoints in <root>/<application folder>.
        return existing.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def shared_root(spark: SparkSession) -> str:
    """Root folder for this library's state and published tables."""
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tidemark"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/{label}/{uuid.uuid4().hex}"
