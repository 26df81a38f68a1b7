"""Continuous ingestion of arriving raw export files.

Every job reads the raw files as a file stream and keeps its progress in a
checkpoint folder, so a restart resumes after the last completed micro-batch.
Stateful work is done in ``foreachBatch`` against stored tables, and each
handler is idempotent: re-running a micro-batch after a failure adds nothing
twice. Within a micro-batch, rows are ordered by arrival (``loaded_at``, then
``source_file``), so the result does not depend on how files are grouped into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.functions import dates, predicates
from traitlake.operators import audit, summaries
from traitlake.operators.dedup import first_copy
from traitlake.plans.bronze_jobs import append_unseen, appended_schema
from traitlake.plans.silver_gold import merge_new_respondents
from traitlake.sources import bronze, storage
from traitlake.spec import BIG_FIVE, Questionnaire

LATE_DAYS = 7


def file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``source``, oldest first.

    ``source`` is a folder that files arrive in, or one Parquet file, which is
    then watched as the only matching name in its folder.
    """
    import os

    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if not bronze.is_dir(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def ingest_bronze(spark: SparkSession, source: str, bronze_path: str, checkpoint: str, max_files: int | None = None,
                  spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Append each micro-batch's unseen clean content to the month-partitioned Bronze table."""
    storage.shared_root(spark)
    stream = file_stream(spark, source, max_files)
    run_to_end(stream, lambda df, _id: append_unseen(df, bronze_path, spec), checkpoint)
    return bronze.read_or_empty(spark, bronze_path, appended_schema(stream, spec))


def arrivals_by_load_day(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         late_days: int = LATE_DAYS, max_files: int | None = None,
                         spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per load day: rows, valid rows, late rows and files, updated as files arrive.

    Spark's state store keeps one row of counts per day and file; each trigger
    adds them up to days and rewrites the small per-day table.
    """
    s = file_stream(spark, source, max_files)
    late = F.datediff(F.to_date("loaded_at"), F.to_date("dateload")) > late_days
    agg = s.groupBy(F.to_date("loaded_at").alias("load_date"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(predicates.passes(predicates.valid(spec))).alias("valid_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )

    def write(df, _id):
        counts = [F.sum(c).alias(c) for c in ("rows", "valid_rows", "late_rows")]
        days = df.groupBy("load_date").agg(*counts, F.count("source_file").alias("files"))
        days.write.mode("overwrite").parquet(out_path)

    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_path)


def monthly_trait_means(spark: SparkSession, source: str, work: str, checkpoint: str, max_files: int | None = None,
                        spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per test month trait means over first valid copies, kept current as files arrive.

    New respondents are merged into a stored score table; the months they
    touch are then recomputed from it and replaced, so late rows update old
    months and no month is ever closed.
    """
    scores_path, means_path = f"{work}/scores", f"{work}/means"
    storage.shared_root(spark)

    def handle(df, _id):
        merge_new_respondents(df, scores_path, spec)
        months = [r[0] for r in df.filter(predicates.valid(spec)).select(dates.year_month(F.to_date("dateload"))).distinct().collect()]
        if not months:
            return
        known = [m for m in months if m is not None]
        cond = F.col("year_month").isin(known) if known else F.lit(False)
        if None in months:
            cond = cond | F.col("year_month").isNull()
        touched = spark.read.parquet(scores_path).filter(cond)
        means = summaries.trait_means(touched, spec, ("year_month",))
        means.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(means_path)

    run_to_end(file_stream(spark, source, max_files), handle, checkpoint)
    cols = ["year_month", "respondents"] + [f"{t.key}_mean_score" for t in spec.traits]
    return spark.read.parquet(means_path).select(*cols)


def file_quality(spark: SparkSession, source: str, work: str, checkpoint: str, max_files: int | None = None,
                 spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per arriving file: rows, valid rows, exact repeats inside it, and rows whose
    respondent_id was already seen in an earlier file.

    First arrivals per respondent are kept in a stored table. Every micro-batch
    stores its counts per file and distinct row under its own id, so a re-run
    batch replaces its own counts, and a file whose rows arrive in several
    micro-batches is still reported once.
    """
    first_path, out_path = f"{work}/first_seen", f"{work}/row_counts"
    storage.shared_root(spark)

    def handle(df, batch_id):
        batch = df.checkpoint(eager=True)
        firsts = first_copy(batch.select("respondent_id", "loaded_at", "source_file"), "respondent_id",
                            ("loaded_at", "source_file"), ())
        if bronze.exists(spark, first_path):
            firsts = firsts.join(spark.read.parquet(first_path).select("respondent_id"), "respondent_id", "left_anti")
        firsts.checkpoint(eager=True).write.mode("append").parquet(first_path)
        seen = spark.read.parquet(first_path).select(
            "respondent_id", F.struct("loaded_at", "source_file").alias("_first")
        )
        rows = batch.where("source_file IS NOT NULL").select(
            "respondent_id", "source_file", "loaded_at", predicates.passes(predicates.valid(spec)).alias("_valid"),
            audit.content_key(batch, tuple(batch.columns)).alias("row_key"),
        )
        counted = rows.join(seen, "respondent_id", "left").groupBy("source_file", "row_key").agg(
            F.min("loaded_at").alias("loaded_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if("_valid").alias("valid_rows"),
            F.count_if(F.col("_first") < F.struct("loaded_at", "source_file")).alias("seen_before"),
        )
        counted.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path)

    run_to_end(file_stream(spark, source, max_files), handle, checkpoint)
    totals = [F.min("loaded_at").alias("loaded_at")] + [F.sum(c).alias(c) for c in ("rows", "valid_rows", "seen_before")]
    per_row = spark.read.parquet(out_path).groupBy("source_file", "row_key").agg(*totals)
    per_file = per_row.groupBy("source_file").agg(*totals, F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.select(
        "source_file", "loaded_at", "rows", "valid_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "seen_before"
    )
