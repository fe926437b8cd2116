"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder that the cluster names in ``spark.checkpoint.dir``: every executor can
reach it, so the tables survive the loss of any executor.  A local session
without that setting gets a fresh folder of its own, which suits tests and
one-machine runs; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and days are computed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder, set if missing."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder that every executor can reach; "
                "a folder on the driver's machine is not shared"
            )
        configured = tempfile.mkdtemp(prefix="stancemeter-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder, with that folder's scheme."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A one-machine session with the recommended settings (tests, trials)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stancemeter")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
