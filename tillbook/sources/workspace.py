"""Shared scratch space for written tables, taken from the session."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` of the session.

    On a cluster this must name storage every executor reaches, and a
    cluster session without it is refused. Only a local session without it
    gets a fresh local folder, which is then set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage shared by all executors")
        root = tempfile.mkdtemp(prefix="tillbook-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # a session may refuse to change this setting at runtime
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/tillbook/{label}-{uuid.uuid4().hex}"


TASK_ROWS = 1 << 19  # rows that one task should sort or group at most


def partitions_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as the session's shuffles have, or more if each would hold over ``TASK_ROWS`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def widen_shuffles(spark: SparkSession, rows: int) -> None:
    """Lets the session's shuffles start with enough partitions for a table of ``rows`` rows.

    A fixed number of partitions would have each task hold, and then spill, a share that
    grows with the tables. Spark merges partitions again where a shuffle is small.
    A larger number that is already set stays."""
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    needed = partitions_for(spark, rows)
    if needed > int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(setting, needed)
