"""Helpers the corpus operators share: intermediate tables, words and connected groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.sources import storage

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"


def save(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then neither recompute it nor lose it with an executor, and
    the planner knows its true size when it picks a join.
    """
    path = storage.run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one run that go when it needs them no more."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.tables = spark, storage.run_folder(spark, job), 0

    def save(self, df: DataFrame) -> DataFrame:
        """As :func:`save`, until :meth:`close`."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path, compression="zstd")
        # Spark deletes a step's shuffle files once the driver has collected its plan.
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the tables."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def words_of(text: Column) -> Column:
    """The words of a text, separated by white space; none for an empty or NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def computed_once(value: Column) -> Column:
    """``value`` as a generated column of a ``select``.

    Spark moves filters below plain projections by copying the column's whole
    expression into them; a generated column is computed once and only read.
    """
    return F.explode(F.array(value))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node it is connected to.

    Each round takes the smallest root among a node's neighbours and then
    follows that root's own root, so long chains shrink by halves. Every
    round is checkpointed, and only a count returns to the driver.
    """
    storage.shared_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        moved = lower.join(above, "root").select("node", "old", F.least("root", "top").alias("root")).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("root < old").isEmpty():
            return roots
