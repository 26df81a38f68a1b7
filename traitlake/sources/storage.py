"""Where jobs write their tables when the caller names no path.

Outputs go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``
or the one set on the context), in a fresh folder per run, so concurrent runs
never touch each other's files. When the session names no checkpoint folder,
one is registered under the session's warehouse folder, the shared location
Spark itself uses for managed tables; on a cluster that folder must not be on
a machine's own disk.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: What a load does when its target exists, and Spark's name for it.
SAVE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_traitlake_checkpoints")
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "traitlake", f"{job}-{uuid.uuid4().hex[:12]}")


def save(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result into a folder of its own and read it back, so that later steps don't compute it again."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as stored in a folder of its own, which is deleted at the end, whatever happens."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def partition_size(spark: SparkSession, size: str) -> Iterator[None]:
    """Aim at tasks that read ``size`` from files or from a shuffle, until the end of the block.

    Spark's own sizes suit large tables: a small load, or many small files, would be left to one or two tasks.
    """
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
