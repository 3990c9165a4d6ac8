"""Session-level helpers: the shared work folder and the layout of fit inputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local
    session without the setting gets a fresh temporary folder, which then
    serves as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="draftscope-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def sorted_ids(catalog: DataFrame, column: str = "id") -> list[int]:
    """Distinct non-null ids of a catalogue, ascending.

    For hero and item catalogues, which list a few hundred names and do not
    grow with the matches.
    """
    ids = catalog.select(column).where(F.col(column).isNotNull()).distinct()
    return sorted(int(r[0]) for r in ids.collect())


# Rows of a fit's input in one partition, and the fewest partitions it gets.
ROWS_PER_PARTITION, LEAST_PARTITIONS = 1_000_000, 16


def settled(df: DataFrame, *order: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` dealt out by its first ``order`` column and sorted by all of them.

    Random starts and row samples of a fit follow the layout of its input.
    Here the layout follows from the rows alone, so that neither the files
    they came from nor the session's cores change a fitted model.
    """
    partitions = max(LEAST_PARTITIONS, -(-df.count() // rows_per_partition))
    return df.repartition(partitions, order[0]).sortWithinPartitions(*order)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's cores when it has fewer partitions.

    For costly work on each row of a table that may lie in a single file.
    Inputs with enough partitions are returned unchanged, so no shuffle is
    added at scale.  The result does not depend on it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, then cached.

    For the input of an iterative fit: the checkpoint cuts the lineage, so
    losing an executor mid-fit reloads the lost blocks from the checkpoint
    files instead of re-running the scan and shuffles that built them; the
    cache keeps the iterations in memory.
    """
    checkpoint_root(df.sparkSession)  # names the shared folder before the first checkpoint
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
