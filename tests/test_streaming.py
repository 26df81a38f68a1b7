"""Streaming jobs over files that arrive one after another, with a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from traitlake.plans import bronze_jobs
from traitlake.sources import tables
from traitlake.streaming import arrivals


def load_years(raw):
    return [r.w for r in raw.select(F.date_trunc("year", "loaded_at").alias("w")).distinct().orderBy("w").collect()]


def stage(spark, raw, folder, windows):
    """Write one Parquet file per load window, oldest first."""
    for i, w in enumerate(windows):
        part = raw.filter(F.date_trunc("year", "loaded_at") == F.lit(w))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"staging-{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"staging-{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"staging-{i}", src), os.path.join(folder, "arrived", f"{i:03d}.parquet"))


def test_stream_ingest_equals_batch_appends_and_resumes(spark, small_dir, tmp_path):
    raw = tables.responses(spark, small_dir)
    windows = load_years(raw)
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "arrived"))
    stage(spark, raw, folder, windows[:2])
    out, ckpt = os.path.join(folder, "bronze"), os.path.join(folder, "_ckpt")
    arrivals.ingest_bronze(spark, os.path.join(folder, "arrived"), out, ckpt, max_files=1)
    first = spark.read.parquet(out).count()
    # A restart with nothing new adds nothing.
    arrivals.ingest_bronze(spark, os.path.join(folder, "arrived"), out, ckpt, max_files=1)
    assert spark.read.parquet(out).count() == first
    # Later files are picked up from where the stream stopped.
    os.makedirs(os.path.join(folder, "more"))
    for i, w in enumerate(windows[2:], start=2):
        part = raw.filter(F.date_trunc("year", "loaded_at") == F.lit(w))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "more", str(i)))
        src = [f for f in os.listdir(os.path.join(folder, "more", str(i))) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, "more", str(i), src), os.path.join(folder, "arrived", f"{i:03d}.parquet"))
    streamed = arrivals.ingest_bronze(spark, os.path.join(folder, "arrived"), out, ckpt, max_files=1)
    batch = bronze_jobs.incremental_append(raw, os.path.join(folder, "batch"))
    cols = [c for c in batch.columns if c != "content_key"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_file_monitor_counts_earlier_files(spark, small_dir, tmp_path):
    raw = tables.responses(spark, small_dir)
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "arrived"))
    stage(spark, raw, folder, load_years(raw))
    got = arrivals.file_quality(spark, os.path.join(folder, "arrived"), os.path.join(folder, "w"),
                                os.path.join(folder, "_ckpt"), max_files=1)
    assert got.agg(F.sum("rows")).first()[0] == raw.count()
    first_ids = raw.groupBy("respondent_id").agg(F.min(F.struct("loaded_at", "source_file")).alias("f"))
    seen = raw.join(first_ids, "respondent_id").filter(F.col("f") < F.struct("loaded_at", "source_file")).count()
    assert got.agg(F.sum("seen_before")).first()[0] == seen


def test_file_split_over_micro_batches_is_reported_once(spark, odd_dir, tmp_path):
    """Half of every file's rows arrive later, after a restart; the reports equal those of a single arrival."""
    raw = tables.responses(spark, odd_dir).withColumn("half", F.pmod(F.xxhash64("respondent_id", "dateload"), F.lit(2)))
    landing = str(tmp_path / "landing")
    for half in (0, 1):
        raw.where(F.col("half") == half).drop("half").write.mode("append").parquet(landing)
        files = arrivals.file_quality(spark, landing, str(tmp_path / "q"), str(tmp_path / "q_ckpt"))
        days = arrivals.arrivals_by_load_day(spark, landing, str(tmp_path / "d"), str(tmp_path / "d_ckpt"))
    whole = arrivals.file_quality(spark, landing, str(tmp_path / "q1"), str(tmp_path / "q1_ckpt"))
    whole_days = arrivals.arrivals_by_load_day(spark, landing, str(tmp_path / "d1"), str(tmp_path / "d1_ckpt"))
    assert files.count() == files.select("source_file").distinct().count()
    # Whether a respondent was seen before depends on the order of arrival, so it isn't compared.
    counts = ("source_file", "loaded_at", "rows", "valid_rows", "repeated_rows")
    assert sorted(map(str, files.select(*counts).collect())) == sorted(map(str, whole.select(*counts).collect()))
    assert sorted(map(str, days.collect())) == sorted(map(str, whole_days.collect()))
