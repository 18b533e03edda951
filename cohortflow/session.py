"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.errors import AnalysisException

# Settings the jobs are written for. AQE re-plans joins from measured sizes, converts a
# sort-merge join whose measured side is small into a broadcast, and splits skewed partitions
# (one patient may own a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session names in ``spark.checkpoint.dir`` (or one already set on the
    context). Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="cohortflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for a job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data, on whatever file system the cluster names it (HDFS,
    object stores or local disk): listing it as text fails when it does not exist. Other failures,
    such as a folder that can't be read, are raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def checkpointed(df):
    """``df`` written as a Parquet table under the shared checkpoint folder and read back.

    Loops (hydration rounds, page walks, graph closures) call this once per round: the plan
    stays short, a lost executor recomputes at most one round, and the table read back
    carries its real size. (``Dataset.checkpoint`` keeps the size estimate of the plan it
    replaces, and join estimates multiply, so a loop over checkpoints plans ever more slowly.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, "round")
    df.write.parquet(path)
    return spark.read.parquet(path)
