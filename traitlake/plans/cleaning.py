"""Cleaning and raw-store jobs: the clean view, rejection monitoring, the
quarantine, and profiles of raw and clean submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traitlake.functions import dates
from traitlake.operators import audit, clean, profile
from traitlake.plans import sqltext as S
from traitlake.sources import storage, tables
from traitlake.spec import BIG_FIVE

CLEAN_VIEW = "clean_responses"


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean(tables.responses(spark, data_dir), BIG_FIVE)


def clean_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).select("test_date", dates.year_month())


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions in the 60 clean columns, also registered as a SQL view."""
    df = clean_rows(spark, data_dir)
    df.createOrReplaceTempView(CLEAN_VIEW)
    return df


CLEAN_RESPONSES_SQL = f"SELECT {S.clean_select()} FROM responses WHERE {S.valid()}"


def cleaning_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test month: rows, failures of each rule and rows kept."""
    return clean.rejection_counts(tables.responses(spark, data_dir), BIG_FIVE)


_FLAGS_SQL = (
    f"{S.flag(S.items_valid())} AS bad_items, {S.flag(S.DURATION_VALID)} AS bad_duration, "
    f"{S.flag(S.COUNTRY_VALID)} AS bad_country, {S.flag(S.IPC_VALID)} AS bad_ipc"
)

CLEANING_REJECTIONS_SQL = f"""
WITH f AS (SELECT strftime(CAST(dateload AS DATE), '%Y-%m') AS year_month, {_FLAGS_SQL} FROM responses)
SELECT year_month, count(*) AS rows, count_if(bad_items) AS bad_items, count_if(bad_duration) AS bad_duration,
       count_if(bad_country) AS bad_country, count_if(bad_ipc) AS bad_ipc,
       count_if(NOT (bad_items OR bad_duration OR bad_country OR bad_ipc)) AS kept
FROM f GROUP BY year_month"""


def write_quarantine(raw: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write every rejected submission with its failed rules; return the stored table."""
    clean.rejected(raw, BIG_FIVE).write.mode(mode).parquet(path)
    return raw.sparkSession.read.parquet(path)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected submissions written to a quarantine table, read back."""
    return write_quarantine(tables.responses(spark, data_dir), storage.run_folder(spark, "quarantine"))


QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT * FROM (SELECT respondent_id, source_file, {_FLAGS_SQL} FROM responses)
WHERE bad_items OR bad_duration OR bad_country OR bad_ipc"""


def key_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the Bronze key columns among clean rows."""
    return profile.null_counts(clean_rows(spark, data_dir))


KEY_NULL_COUNTS_SQL = f"""
WITH {S.clean_cte()}
SELECT count_if(country IS NULL) AS country_nulls, count_if(test_date IS NULL) AS test_date_nulls,
       count_if(testelapse IS NULL) AS testelapse_nulls,
       count_if(country IS NULL) + count_if(test_date IS NULL) + count_if(testelapse IS NULL) AS total_nulls
FROM clean"""


def item_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest stored answer over all raw rows and items."""
    return profile.value_range(tables.responses(spark, data_dir), BIG_FIVE.items)


ITEM_VALUE_RANGE_SQL = (
    f"SELECT min(least({', '.join(BIG_FIVE.items)})) AS global_min, "
    f"max(greatest({', '.join(BIG_FIVE.items)})) AS global_max FROM responses"
)


def test_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_range(clean_rows(spark, data_dir))


TEST_DATE_RANGE_SQL = f"WITH {S.clean_cte()} SELECT min(test_date) AS min_date, max(test_date) AS max_date FROM clean"


def month_partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_count(clean_with_month(spark, data_dir), "year_month", "months")


MONTH_PARTITION_COUNT_SQL = (
    f"WITH {S.clean_cte()} SELECT count(*) AS months FROM "
    "(SELECT DISTINCT strftime(test_date, '%Y-%m') AS ym FROM clean)"
)


def rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rows_per(clean_with_month(spark, data_dir))


ROWS_PER_MONTH_SQL = (
    f"WITH {S.clean_cte()} SELECT strftime(test_date, '%Y-%m') AS year_month, count(*) AS rows "
    "FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def period_share(spark: SparkSession, data_dir: str, cutoff: str = "2017-01") -> DataFrame:
    return profile.period_share(clean_with_month(spark, data_dir), cutoff)


PERIOD_SHARE_SQL = f"""
WITH {S.clean_cte()}, m AS (SELECT strftime(test_date, '%Y-%m') AS ym FROM clean)
SELECT count_if(ym < '2017-01') AS rows_before,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(ym < '2017-01') / count(*) END AS pct_before FROM m"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A quick look: ``n`` clean rows, whichever the scan meets first."""
    return clean_rows(spark, data_dir).limit(n)


def first_partitions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest test months with their clean row counts."""
    return profile.rows_per(clean_with_month(spark, data_dir)).limit(n)


FIRST_PARTITIONS_SQL = ROWS_PER_MONTH_SQL + " LIMIT 10"


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(tables.responses(spark, data_dir), profile.raw_numeric_columns(BIG_FIVE))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, count_if({c} = 0) AS zeros, "
    f"count_if({c} < 0) AS negatives, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"avg(CAST({c} AS DOUBLE)) AS mean_value FROM responses"
    for c in profile.raw_numeric_columns(BIG_FIVE)
)


def item_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.item_missingness(tables.responses(spark, data_dir), BIG_FIVE)


ITEM_MISSINGNESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS item, count_if({c} IS NULL) AS null_answers, count_if({c} = 0) AS zero_answers, "
    f"count_if({c} <> 0 AND NOT ({c} BETWEEN 1 AND 5)) AS out_of_scale, "
    f"count_if({c} > 1 AND {c} < 5 AND {c} <> floor({c})) AS fractional, "
    f"count_if({c} BETWEEN 1 AND 5) AS valid_answers FROM responses"
    for c in BIG_FIVE.items
)


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per item and stored answer, repeats counted, before keying."""
    return profile.answer_counts(clean_rows(spark, data_dir), BIG_FIVE)


ITEM_PROFILE_SQL = f"WITH {S.clean_cte()} " + " UNION ALL ".join(
    f"SELECT '{c}' AS item, {c} AS response, count(*) AS rows FROM clean GROUP BY {c}" for c in BIG_FIVE.items
)


def response_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.timing_anomalies(tables.responses(spark, data_dir), BIG_FIVE)


RESPONSE_TIME_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT '{i}' AS item, count_if({i}_E IS NULL) AS null_timings, count_if({i}_E < 0) AS negative_timings, "
    f"count_if({i}_E > 3600000) AS over_hour, quantile_disc({i}_E, 0.5) AS median_ms FROM responses"
    for i in BIG_FIVE.items
)


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_audit(tables.responses(spark, data_dir))


COUNTRY_CODE_AUDIT_SQL = """
SELECT country, count(*) AS rows,
       CASE WHEN country IS NULL THEN 'missing' WHEN trim(country) = '' THEN 'blank'
            WHEN regexp_full_match(country, '[A-Z]{2}') THEN 'code' ELSE 'other' END AS kind
FROM responses GROUP BY country"""


def late_arrivals(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    return profile.late_arrivals(tables.responses(spark, data_dir), late_days)


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT strftime(CAST(dateload AS DATE), '%Y-%m') AS year_month,
                  date_diff('day', CAST(dateload AS DATE), CAST(loaded_at AS DATE)) AS dd
           FROM responses WHERE dateload IS NOT NULL)
SELECT year_month, count(*) AS rows, count_if(dd > 7) AS late_rows, CAST(max(dd) AS INTEGER) AS max_delay_days
FROM d GROUP BY year_month"""


def shared_ip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.shared_ip_summary(tables.responses(spark, data_dir), BIG_FIVE)


SHARED_IP_SUMMARY_SQL = f"""
SELECT IPC, count(*) AS rows,
       count_if(coalesce({S.items_valid()} AND {S.DURATION_VALID} AND {S.COUNTRY_VALID}, false)) AS pass_others
FROM responses GROUP BY IPC"""


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_submissions(tables.responses(spark, data_dir), BIG_FIVE)


def _content_cols() -> str:
    from traitlake.spec import raw_columns

    return ", ".join(raw_columns(BIG_FIVE))


DUPLICATE_SUBMISSIONS_SQL = f"""
WITH g AS (SELECT respondent_id FROM responses GROUP BY respondent_id HAVING count(*) >= 2),
r AS (SELECT * FROM responses WHERE respondent_id IN (SELECT respondent_id FROM g)),
a AS (SELECT respondent_id, count(*) AS copies, count(DISTINCT source_file) AS files,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM r GROUP BY respondent_id),
d AS (SELECT respondent_id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM r) GROUP BY respondent_id),
c AS (SELECT respondent_id, count(*) AS n_bodies FROM (SELECT DISTINCT respondent_id, {_content_cols()} FROM r)
      GROUP BY respondent_id)
SELECT a.respondent_id, copies, files, copies - n_rows AS exact_copies, first_loaded_at, last_loaded_at,
       n_bodies > 1 AS content_differs
FROM a JOIN d USING (respondent_id) JOIN c USING (respondent_id)"""


def item_speed_by_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long clean submissions took to give each answer to each item: do
    extreme or neutral answers come faster?"""
    raw = tables.responses(spark, data_dir)
    rows = clean.clean(raw, BIG_FIVE, keep=BIG_FIVE.timings)
    return profile.speed_by_answer(rows, BIG_FIVE)


ITEM_SPEED_BY_ANSWER_SQL = f"WITH c AS (SELECT * FROM responses WHERE {S.valid()}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS item, {c} AS response, count(*) AS rows, count({c}_E) AS timed_rows, "
    f"quantile_disc({c}_E, 0.5) AS median_ms FROM c GROUP BY {c}"
    for c in BIG_FIVE.items
)
