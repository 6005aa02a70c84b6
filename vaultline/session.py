"""Session settings and the shared working folder.

Jobs that land files (streams, staged tables, vault loads) write under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a local
session without that setting a fresh folder is created and registered, as in
tests; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Session options the jobs rely on.

    * UTC session time zone, so every date derived from a timestamp is a UTC date;
    * last-key-wins for repeated JSON keys, so a message with a repeated key
      decodes the way a JSON library would instead of failing the task.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder, from ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="vaultline-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint_ready(spark: SparkSession) -> SparkSession:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return spark
