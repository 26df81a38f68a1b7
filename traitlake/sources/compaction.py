"""Merging the small files of a table with month folders, safe against interruptions.

Merged files are first written aside and compared with those they replace.
Then a journal of all moves is stored, and the moves are carried out: replaced
files leave the month folders, merged ones take their place. A run that stops
before the journal is written changes nothing; one that stops later is finished
from the journal, by the next compaction or by :func:`finish_moves`. Until then
rows can be missing from the folders, so read and load the table after that.

Everything lies in folders named ``_compaction-...`` inside the table, which
Spark's readers skip. Replaced files stay there; nothing is deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traitlake.operators import audit
from traitlake.sources import bronze, storage

SMALL_FILE = 64 * 1024 * 1024
#: What a task reads at once, so that small files are shared out evenly.
TASK_SIZE = "8m"
WORK, MOVES, DONE = "_compaction-", "moves.json", "finished.json"


class ContentChanged(RuntimeError):
    """The merged files don't hold what the small ones held."""


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """(year_month, file, bytes) for every data file of the table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.select(F.col(bronze.PARTITION_COL).cast("string").alias(bronze.PARTITION_COL), F.col("path").alias("file"), F.col("length").alias("bytes"))


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the constructor of its paths."""
    jvm = spark.sparkContext._jvm
    as_path = jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), as_path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename one file, unless that was done before."""
    files, as_path = _file_system(spark, source)
    if files.exists(as_path(source)):
        files.mkdirs(as_path(target).getParent())
        if not files.rename(as_path(source), as_path(target)):
            raise OSError(f"could not move {source} to {target}")
    elif not files.exists(as_path(target)):
        raise FileNotFoundError(source)


def finish_moves(spark: SparkSession, path: str) -> int:
    """Carry out what the journals of interrupted compactions still list; returns how many there were."""
    files, as_path = _file_system(spark, path)
    journals = [str(f.getPath()) for f in files.globStatus(as_path(f"{path}/{WORK}*/{MOVES}")) or []]
    for journal in journals:
        for source, target in json.loads(bronze.read_text_file(spark, journal)):
            move(spark, source, target)
        move(spark, journal, journal.removesuffix(MOVES) + DONE)
    return len(journals)


def compact(spark: SparkSession, path: str, schema: StructType, small: int = SMALL_FILE) -> int:
    """Merge files until each month folder has at most one smaller than ``small`` bytes.

    Folders that have no more than one such file are left alone, and so are
    all larger files. Raises :class:`ContentChanged`, with the table as it was,
    when a month's merged files differ from the small ones in rows or checksum.
    No load may run at the same time. Returns the number of replaced files.
    """
    finish_moves(spark, path)
    few = data_files(spark, path).where(F.col("bytes") < small)
    crowded = few.groupBy(bronze.PARTITION_COL).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).where("files > 1")
    old = few.join(crowded.select(bronze.PARTITION_COL), few[bronze.PARTITION_COL].eqNullSafe(crowded[bronze.PARTITION_COL]), "left_semi")
    replaced = [row.file for row in old.select("file").collect()]
    if not replaced:
        return 0
    # Merged files are aimed at twice the limit, as the same rows can take less space together.
    parts = {row[0]: max(row.bytes // (2 * small), 1) for row in crowded.collect()}
    parts = spark.createDataFrame(list(parts.items()), "month string, parts long")
    rows = spark.read.schema(schema).option("basePath", path).parquet(*replaced)
    work = f"{path.rstrip('/')}/{WORK}{uuid.uuid4().hex[:12]}"
    columns = tuple(c for c in schema.names if c != bronze.PARTITION_COL)
    content = lambda df: {tuple(row) for row in audit.content_checksum(df, columns, (bronze.PARTITION_COL,)).collect()}
    with storage.partition_size(spark, TASK_SIZE):
        same_month = F.col("month").eqNullSafe(F.col(bronze.PARTITION_COL))
        dealt = rows.withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(parts), same_month)
        dealt = dealt.repartition(bronze.PARTITION_COL, F.pmod("row", "parts")).select(*schema.names)
        dealt.write.option("compression", bronze.COMPRESSION).partitionBy(bronze.PARTITION_COL).parquet(f"{work}/merged")
        merged = spark.read.schema(schema).parquet(f"{work}/merged")
        if content(rows) != content(merged):
            raise ContentChanged(f"merged files under {work} differ from those they were made of")

    folder = lambda file: "/".join(file.split("/")[-2:])
    moves = [(file, f"{work}/replaced/{folder(file)}") for file in replaced]
    moves += [(row.file, f"{path.rstrip('/')}/{folder(row.file)}") for row in data_files(spark, f"{work}/merged").collect()]
    # The journal appears under its name only when it is complete.
    bronze.write_text_file(spark, f"{work}/moves.part", json.dumps(moves))
    move(spark, f"{work}/moves.part", f"{work}/{MOVES}")
    finish_moves(spark, path)
    return len(replaced)
