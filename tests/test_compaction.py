"""Compaction of month folders: whole results, untouched folders, and interruptions at every step."""

from __future__ import annotations

import os

import pytest

from tests.oracle import duck, rows_of_duck, rows_of_spark
from traitlake.plans import bronze_jobs
from traitlake.sources import bronze, compaction


def loads(spark, path, n=4, months=("2016-03", "2016-04", None)):
    """``n`` loads with one row in each month; returns the table's schema."""
    for load in range(n):
        rows = spark.createDataFrame([(float(load), "US", m) for m in months], "testelapse double, country string, year_month string")
        rows.coalesce(1).write.mode("append").partitionBy("year_month").parquet(path)
    return rows.schema


def files(path):
    """The data files of each month folder."""
    return {f: sorted(x for x in os.listdir(os.path.join(path, f)) if x.endswith(".parquet")) for f in os.listdir(path) if "=" in f}


def stored(spark, path, schema):
    return sorted(tuple(map(str, row)) for row in bronze.read_partitioned(spark, path, schema).collect())


def test_compaction_merges_files_and_leaves_compact_folders(spark, tmp_path):
    path = str(tmp_path / "bronze")
    schema = loads(spark, path)
    before = stored(spark, path, schema)
    assert compaction.compact(spark, path, schema) == 12
    merged = files(path)
    assert {len(f) for f in merged.values()} == {1} and stored(spark, path, schema) == before
    assert compaction.compact(spark, path, schema) == 0 and files(path) == merged
    # A new load touches one month; the other folders keep their files.
    loads(spark, path, 1, ["2016-03"])
    assert compaction.compact(spark, path, schema) == 2
    again = files(path)
    assert len(stored(spark, path, schema)) == 13
    assert {f for f in merged if merged[f] != again[f]} == {"year_month=2016-03"}
    # Files of the least size stay as they are.
    loads(spark, path, 2)
    assert compaction.compact(spark, path, schema, small=1) == 0


def test_an_interrupted_compaction_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    move = compaction.move
    for last in range(100):
        path = str(tmp_path / f"bronze{last}")
        schema = loads(spark, path, 2, [None])
        before, done = stored(spark, path, schema), []

        def stop(spark, source, target):
            if len(done) == last:
                raise KeyboardInterrupt
            done.append(source)
            move(spark, source, target)

        monkeypatch.setattr(compaction, "move", stop)
        try:
            compaction.compact(spark, path, schema)
            break
        except KeyboardInterrupt:
            monkeypatch.setattr(compaction, "move", move)
            # Without a journal nothing has changed yet; with one, the moves are finished.
            assert compaction.finish_moves(spark, path) == (last > 0)
            assert stored(spark, path, schema) == before
            assert {len(f) for f in files(path).values()} == {1 if last else 2}
    # Journal, two small files, a merged one, and the journal's end.
    assert last == 5


def test_changed_content_stops_the_swap(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "bronze")
    schema = loads(spark, path, 2)
    before = files(path)
    checksum, seen = compaction.audit.content_checksum, []

    def lossy(df, *args):
        seen.append(df)
        return checksum(df if len(seen) == 1 else df.limit(5), *args)

    monkeypatch.setattr(compaction.audit, "content_checksum", lossy)
    with pytest.raises(compaction.ContentChanged):
        compaction.compact(spark, path, schema)
    assert files(path) == before


def test_small_files_are_shared_out_over_many_tasks(spark, tmp_path, monkeypatch):
    path, tasks = str(tmp_path / "bronze"), []
    schema = loads(spark, path, 40, [None])
    checksum, size = compaction.audit.content_checksum, spark.conf.get("spark.sql.files.maxPartitionBytes")

    def counted(df, *args):
        tasks.append(df.rdd.getNumPartitions())
        return checksum(df, *args)

    monkeypatch.setattr(compaction.audit, "content_checksum", counted)
    assert compaction.compact(spark, path, schema) == 40
    assert tasks[0] >= 20
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_bronze_holds_the_clean_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = bronze_jobs.bronze_compaction(spark, data_dir)
    assert rows_of_spark(found.select("year_month", "rows", "checksum")) == rows_of_duck(duck(data_dir), bronze_jobs.BRONZE_MONTH_CHECKSUMS_SQL)
    assert all(r.files_after == 1 <= r.files_before for r in found.collect())
