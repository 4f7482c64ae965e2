"""Where jobs keep what they write: a shared folder named by the session.

On a cluster every output and lineage cut goes under ``spark.checkpoint.dir``, which must be a
folder all executors share. Only a local session without that setting gets a private folder of
its own, and the session's checkpoint folder is then pointed at it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder, which becomes its checkpoint
    folder too; a cluster session without it is an error, since a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_SETTING, None) or sc.getConf().get(_SETTING, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cardsentry-")
    spark.conf.set(_SETTING, folder)
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared work folder."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared work folder."""
    shared_dir(spark)
