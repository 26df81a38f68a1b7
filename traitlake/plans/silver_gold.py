"""Silver maintenance by merge, and the Gold refresh.

Silver holds one scored row per respondent. A load merges into it by
``respondent_id``: unknown ids are inserted, known ids keep their stored row,
so merging the same load twice changes nothing and the table is appended to,
never rewritten. Gold tables are rebuilt from one stored Silver snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.functions import predicates
from traitlake.operators import scores, summaries
from traitlake.plans.bronze_jobs import load_batches
from traitlake.plans.scoring import TRAIT_SCORES_SQL
from traitlake.sources import bronze, storage, tables
from traitlake.spec import BIG_FIVE, Questionnaire


def merge_new_respondents(batch: DataFrame, silver_path: str, spec: Questionnaire = BIG_FIVE) -> None:
    """Insert the batch's respondents that Silver does not hold yet."""
    spark = batch.sparkSession
    scored = scores.trait_scores(batch, spec)
    known = bronze.read_or_empty(spark, silver_path, scored.schema).select("respondent_id")
    scored = scored.join(known, "respondent_id", "left_anti")
    storage.shared_root(spark)
    new = scored.checkpoint(eager=True)
    new.hint("rebalance", "year_month").write.mode("append").partitionBy("year_month").parquet(silver_path)


def read_silver(spark: SparkSession, silver_path: str, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    schema = scores.silver_schema(spec)
    return bronze.read_or_empty(spark, silver_path, schema).select(*schema.names)


def upsert_by_window(raw: DataFrame, silver_path: str, unit: str = "year", spec: Questionnaire = BIG_FIVE) -> DataFrame:
    for batch in load_batches(raw.where(predicates.valid(spec)), unit):
        merge_new_respondents(batch, silver_path, spec)
    return read_silver(raw.sparkSession, silver_path, spec)


def silver_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept by merging each load window into it by respondent_id."""
    spec = tables.questionnaire(spark, data_dir)
    return upsert_by_window(tables.responses(spark, data_dir), storage.run_folder(spark, "silver_merge"), "year", spec)


# Merging every load in arrival order ends with exactly the Silver scores.
SILVER_SCORES_UPSERT_SQL = TRAIT_SCORES_SQL


def refresh_gold(silver: DataFrame, gold_path: str, min_n: int = 30, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Write every Gold table from one Silver snapshot; return (table, rows)."""
    spark = silver.sparkSession
    gold = {
        "trait_summary": summaries.trait_summary(silver, spec),
        "trait_summary_by_month": summaries.trait_summary(silver, spec, ("year_month",)),
        "traits_by_country": summaries.trait_summary(silver, spec, ("country",)).filter(F.col("respondents") >= min_n),
        "trait_correlations": summaries.trait_correlations(silver, spec),
        "speed_score_correlation": summaries.speed_score_correlation(silver, spec),
    }
    out = []
    for name, df in gold.items():
        path = f"{gold_path}/{name}"
        df.repartition(1).write.mode("overwrite").parquet(path)
        out.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "table string, rows bigint")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver once, store it, and rebuild all Gold tables from the stored copy."""
    spec = tables.questionnaire(spark, data_dir)
    base = storage.run_folder(spark, "gold_refresh")
    silver = scores.trait_scores(tables.responses(spark, data_dir), spec)
    silver.hint("rebalance", "year_month").write.mode("overwrite").partitionBy("year_month").parquet(f"{base}/silver")
    return refresh_gold(read_silver(spark, f"{base}/silver", spec), f"{base}/gold", 30, spec)
