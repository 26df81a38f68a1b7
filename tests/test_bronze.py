"""Bronze writes: round trip, month pruning, blocked writes, manifest, replays."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.rows import frame, valid_row
from traitlake.plans import bronze_jobs
from traitlake.sources import bronze

TS = "2024-01-01T00:00:00Z"


def rows_over_months(n_months: int = 4):
    out = []
    for i in range(n_months * 3):
        d = datetime.datetime(2016, 3 + i % n_months, 10, 12, 0, 0)
        out.append(valid_row(i, dateload=d, EXT1=float(1 + i % 5),
                             source_file=f"export_2016{(3 + i % n_months):02d}11_n000.tsv",
                             loaded_at=d + datetime.timedelta(days=1)))
    return out


def test_month_range_reads_only_months_in_range(spark, tmp_path):
    path = str(tmp_path / "bronze")
    bronze_jobs.write_bronze(frame(spark, rows_over_months()), path, TS)
    df = bronze.read_months(spark, path, "2016-04", "2016-06")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan
    assert sorted(r[0] for r in df.select("year_month").distinct().collect()) == ["2016-04", "2016-05"]


def test_incremental_append_replay_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "bronze")
    rows = rows_over_months()
    copy = dict(rows[0], source_file="reexport_20170101_n000.tsv", loaded_at=datetime.datetime(2017, 1, 1))
    raw = frame(spark, rows + [copy])
    first = raw.filter(F.col("loaded_at") < "2017-01-01")
    assert bronze_jobs.append_unseen(first, path) == 12
    assert bronze_jobs.append_unseen(first, path) == 0
    assert bronze_jobs.append_unseen(raw, path) == 0
    stored = bronze.read_partitioned(spark, path)
    assert stored.count() == 12
    assert stored.filter(F.col("source_file").startswith("reexport")).count() == 0


def test_month_overwrite_rewrites_only_touched_months(spark, tmp_path):
    path = str(tmp_path / "bronze")
    rows = rows_over_months()
    late = valid_row(50, dateload=datetime.datetime(2016, 3, 20), source_file="export_20170301_n000.tsv",
                     loaded_at=datetime.datetime(2017, 3, 1))
    raw = frame(spark, rows + [late])
    early = F.col("loaded_at") < "2017-01-01"
    bronze_jobs.overwrite_touched_months(raw.where(early), path)
    april = [f for f in os.listdir(os.path.join(path, "year_month=2016-04")) if f.endswith(".parquet")]
    for _ in range(2):  # loading the same files again changes nothing
        bronze_jobs.overwrite_touched_months(raw.where(~early), path)
    assert [f for f in os.listdir(os.path.join(path, "year_month=2016-04")) if f.endswith(".parquet")] == april
    got = {r.year_month: (r.rows, r.last) for r in bronze.read_partitioned(spark, path).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last")).collect()}
    assert got["2016-03"] == (4, datetime.datetime(2017, 3, 1))
    assert got["2016-04"][0] == 3


def test_checksum_ignores_row_order_and_counts_repeats(spark):
    from traitlake.operators import audit, clean

    rows = rows_over_months()
    a = clean.clean(frame(spark, rows))
    b = clean.clean(frame(spark, list(reversed(rows))))
    cols = clean.clean_columns()
    ca, cb = audit.content_checksum(a, cols).first(), audit.content_checksum(b, cols).first()
    assert ca == cb
    doubled = audit.content_checksum(a.union(a), cols).first()
    assert doubled.rows == 2 * ca.rows and doubled.checksum == 2 * ca.checksum


def test_load_windows_equal_a_file_by_file_replay(spark, tmp_path):
    """Five files over two years, with content that repeats within a file and across files."""
    files = [("a", 2017, 1), ("b", 2017, 2), ("c", 2017, 3), ("d", 2018, 1), ("e", 2018, 2)]
    rows = [
        valid_row(10 * i + n, testelapse=100.0 + (i + n) % 4, source_file=name, loaded_at=datetime.datetime(year, month, 1))
        for i, (name, year, month) in enumerate(files) for n in (0, 1, 1)
    ]
    raw = frame(spark, rows)
    windows = bronze_jobs.incremental_append(raw, str(tmp_path / "windows"))
    for name, _, _ in files:
        bronze_jobs.append_unseen(raw.where(F.col("source_file") == name), str(tmp_path / "files"))
    one_by_one = spark.read.parquet(str(tmp_path / "files"))
    stored = lambda df: sorted((r.content_key, r.source_file) for r in df.select("content_key", "source_file").collect())
    assert len(stored(windows)) == 4
    assert stored(windows) == stored(one_by_one)


def test_a_load_batch_reads_its_own_folder(spark):
    batches = bronze_jobs.load_batches(frame(spark, [
        valid_row(i, loaded_at=loaded) for i, loaded in enumerate((datetime.datetime(2018, 1, 1), None, datetime.datetime(2017, 5, 1)))
    ]))
    assert [[r.respondent_id for r in b.collect()] for b in batches] == [[1], [2], [0]]
    plan = batches[1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(load_window" in plan and "2017-01-01" in plan.split("PartitionFilters")[1].split("]")[0]
