"""Streaming jobs over the raw store's export files, each run until the files
present have been processed. State and output live in the folder ``work``: a
later run with the same one goes on from there. By default it is a new folder
under the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traitlake.operators.clean import clean_columns
from traitlake.plans import sqltext as S
from traitlake.plans.bronze_jobs import BRONZE_INCREMENTAL_APPEND_SQL, with_answer_list
from traitlake.sources import storage, tables
from traitlake.spec import BIG_FIVE
from traitlake.streaming import arrivals


def bronze_stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Bronze built continuously from the arriving raw files, duplicates dropped."""
    work = work or storage.run_folder(spark, "bronze_stream")
    out = arrivals.ingest_bronze(spark, tables.table_path(data_dir, "responses"), f"{work}/bronze", f"{work}/_checkpoint")
    return with_answer_list(out.select(*clean_columns(BIG_FIVE), "year_month", "source_file"))


BRONZE_STREAM_INGEST_SQL = BRONZE_INCREMENTAL_APPEND_SQL


def stream_arrivals_by_load_day(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or storage.run_folder(spark, "arrivals")
    return arrivals.arrivals_by_load_day(
        spark, tables.table_path(data_dir, "responses"), f"{work}/by_day", f"{work}/_checkpoint"
    )


STREAM_ARRIVALS_BY_LOAD_DAY_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows, count_if(coalesce({S.valid()}, false)) AS valid_rows,
       count_if(coalesce(date_diff('day', CAST(dateload AS DATE), CAST(loaded_at AS DATE)) > 7, false)) AS late_rows,
       count(DISTINCT source_file) AS files
FROM responses GROUP BY 1"""


def stream_monthly_trait_means(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or storage.run_folder(spark, "monthly_means")
    return arrivals.monthly_trait_means(spark, tables.table_path(data_dir, "responses"), work, f"{work}/_checkpoint")


STREAM_MONTHLY_TRAIT_MEANS_SQL = (
    f"WITH {S.scores_cte()} SELECT year_month, count(*) AS respondents, "
    + ", ".join(f"avg({t.key}_sum) AS {t.key}_mean_score" for t in BIG_FIVE.traits)
    + " FROM scores GROUP BY year_month"
)


def file_quality_monitor(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or storage.run_folder(spark, "file_quality")
    return arrivals.file_quality(spark, tables.table_path(data_dir, "responses"), work, f"{work}/_checkpoint")


FILE_QUALITY_MONITOR_SQL = f"""
WITH f AS (SELECT respondent_id, min({{'l': loaded_at, 's': source_file}}) AS first FROM responses GROUP BY respondent_id),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM responses) GROUP BY source_file)
SELECT r.source_file, min(r.loaded_at) AS loaded_at, count(*) AS rows,
       count_if(coalesce({S.valid().replace('country', 'r.country')}, false)) AS valid_rows,
       count(*) - any_value(d.n) AS repeated_rows,
       count_if(f.first < {{'l': r.loaded_at, 's': r.source_file}}) AS seen_before
FROM responses r JOIN f USING (respondent_id) JOIN d USING (source_file) GROUP BY r.source_file"""
