"""Where jobs put what they write, and the size limits they check.

Jobs write under the folder that the cluster names in ``spark.checkpoint.dir``,
which every executor can reach, so nothing depends on one machine's disk.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Largest table that a join may broadcast, in bytes of its values.  The table is
# stored and measured before the decision, so the bound is checked, never assumed.
BROADCAST_BYTES_CONF = "spark.redeemkit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Optional root for job outputs; defaults to a folder under the checkpoint dir.
OUTPUT_DIR_CONF = "spark.redeemkit.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="redeemkit-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or shared_dir(spark) + "/redeemkit"
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
