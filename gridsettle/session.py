"""Session-level helpers: shared storage and checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows that a join side may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from `spark.checkpoint.dir`.

    Stored tables, stream checkpoints and lineage cuts live below it, so they
    survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/gridsettle/{label}-{uuid.uuid4().hex[:12]}"


def broadcast_if_bounded(df: DataFrame, bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` when a known upper bound of its row count is within `limit`."""
    return F.broadcast(df) if bound <= limit else df
