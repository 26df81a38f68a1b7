"""The Bronze layout: Snappy Parquet with one folder per ``year_month``, and a
JSON manifest ``_bronze_meta.json`` beside the data.

Writes rebalance rows by month first, so each month gets a few large files
and a month holding most rows is split across tasks instead of one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COL = "year_month"
MANIFEST_NAME = "_bronze_meta.json"
COMPRESSION = "snappy"


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write ``df`` partitioned by month. ``dynamic`` replaces only the months present in ``df``."""
    writer = (
        df.hint("rebalance", PARTITION_COL)
        .write.mode(mode)
        .option("compression", COMPRESSION)
        .partitionBy(PARTITION_COL)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the table back; the month column is recovered from the folder names as text."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty one with the same columns when nothing has been written yet."""
    return read_partitioned(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)


def read_months(
    spark: SparkSession, path: str, lo: str | None, hi: str | None, schema: StructType | None = None
) -> DataFrame:
    """Rows with ``lo <= year_month < hi`` as text; only those month folders are listed and read."""
    df = read_partitioned(spark, path, schema)
    cond = F.col(PARTITION_COL).isNotNull()
    if lo is not None:
        cond = cond & (F.col(PARTITION_COL) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(PARTITION_COL) < F.lit(hi))
    return df.filter(cond)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_manifest(spark: SparkSession, table_path: str, manifest: dict) -> str:
    path = table_path.rstrip("/") + "/" + MANIFEST_NAME
    write_text_file(spark, path, json.dumps(manifest, indent=2, default=str))
    return path


def read_manifest(spark: SparkSession, table_path: str) -> dict:
    return json.loads(read_text_file(spark, table_path.rstrip("/") + "/" + MANIFEST_NAME))
