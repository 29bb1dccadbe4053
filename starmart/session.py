"""Session helpers: the shared staging folder and durable materialization.

Intermediate results that later steps read several times (cleaned trips,
numbered dimensions) are written once as Parquet under the folder the session
names in ``spark.checkpoint.dir``. That cuts lineage, survives lost executors
and fixes any sampled partition boundaries, so every reader sees the same rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"

#: Rows that one task sorts or joins, about.
ROWS_PER_TASK = 250_000


def staging_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from the session.

    Only a local-mode session without a configured folder gets a fresh
    temporary one; a cluster session must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="starmart-staging-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A new folder under the staging root, unique to this call."""
    return f"{staging_root(spark)}/starmart/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the staging folder and read it back; zstd keeps these files small."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_for(rows: DataFrame) -> Iterator[None]:
    """Inside, shuffles have a partition for every ``ROWS_PER_TASK`` of ``rows``, or the session's number if that is larger.

    With a fixed number, a task's memory grows with the table, and at some size its sorts spill to disk.
    Only steps that run inside gain from it, so write their results there.
    """
    conf = rows.sparkSession.conf
    before = conf.get(PARTITIONS_CONF)
    conf.set(PARTITIONS_CONF, str(max(int(before), ceil(rows.count() / ROWS_PER_TASK))))
    try:
        yield
    finally:
        conf.set(PARTITIONS_CONF, before)
