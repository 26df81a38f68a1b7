"""Gold kept current load by load.

Every load leaves its moments in a folder of its own beside the Gold tables.
Gold is published from these, so old Silver rows are never read again, and a
load that runs twice replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traitlake.functions import dates
from traitlake.operators import moments, scores
from traitlake.plans import sqltext as S
from traitlake.sources import bronze, storage, tables
from traitlake.spec import BIG_FIVE, Questionnaire

LOAD = "load_month"


def add_loads(silver: DataFrame, gold_path: str, loads: list[str] | None = None, spec: Questionnaire = BIG_FIVE) -> list[str]:
    """Bring loads of ``silver`` into Gold: those named, or all that Gold doesn't hold yet. Returns them.

    ``silver`` holds each respondent once, with the load it came in as its
    partition column ``load_month``; only the folders of these loads are read.
    """
    spark, stored = silver.sparkSession, f"{gold_path}/load_moments"
    if loads is None:
        known = {r[0] for r in spark.read.parquet(stored).select(LOAD).distinct().collect()} if bronze.exists(spark, stored) else set()
        loads = sorted({r[0] for r in silver.select(LOAD).distinct().collect()} - known)
    if loads:
        new = moments.moments(silver.where(F.col(LOAD).isin(loads)), (LOAD,), spec)
        new.repartition(LOAD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(stored)
        publish(spark, gold_path, spec=spec)
    return loads


def publish(spark: SparkSession, gold_path: str, min_n: int = 30, spec: Questionnaire = BIG_FIVE) -> None:
    """Write the Gold tables from the moments of all loads."""
    groups = moments.added(spark.read.parquet(f"{gold_path}/load_moments"), spec=spec)
    of_kind = lambda kind: groups.where(F.col("kind") == kind).withColumnRenamed("group", kind)
    gold = {
        "trait_summary": moments.summary(of_kind("all"), (), spec),
        "trait_summary_by_month": moments.summary(of_kind("year_month"), ("year_month",), spec),
        "traits_by_country": moments.summary(of_kind("country").where(F.col("n") >= min_n), ("country",), spec),
        "trait_correlations": moments.pairs(of_kind("all"), (), spec).select("trait_a", "trait_b", "respondents", "r"),
    }
    for name, table in gold.items():
        table.coalesce(1).write.mode("overwrite").parquet(f"{gold_path}/{name}")


def history(spark: SparkSession, gold_path: str, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """How the figures of all respondents stood after each load, from the stored moments; one row per load and trait pair."""
    loads = spark.read.parquet(f"{gold_path}/load_moments").where("kind = 'all'")
    loads = loads.withColumn(LOAD, F.col(LOAD).cast("string"))
    # One row per load, so the running sums are short.
    so_far = Window.orderBy(LOAD).rowsBetween(Window.unboundedPreceding, 0)
    sums = [c for c in loads.columns if c not in (LOAD, "kind", "group") and not c.endswith(("_min", "_max"))]
    running = loads.select(LOAD, F.col("n").alias("new_respondents"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    return moments.pairs(running, (LOAD, "new_respondents"), spec).select(
        LOAD, "trait_a", "trait_b", "new_respondents", "respondents", "mean_a", "mean_b", "sd_a", "sd_b", "r"
    )


def silver_by_load(spark: SparkSession, data_dir: str, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Silver's trait sums, stored with a folder for each month in which respondents were first loaded."""
    columns = [*scores.sum_columns(spec), dates.year_month(F.to_date("dateload")), F.col("country"), F.date_format("loaded_at", "yyyy-MM").alias(LOAD)]
    rows = scores.base_rows(tables.responses(spark, data_dir), columns, spec)
    path = storage.run_folder(spark, "silver_loads")
    rows.hint("rebalance", LOAD).write.partitionBy(LOAD).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from the monthly loads, and how its figures developed with them."""
    spec = tables.questionnaire(spark, data_dir)
    silver, gold_path = silver_by_load(spark, data_dir, spec), storage.run_folder(spark, "gold_loads")
    if not add_loads(silver, gold_path, spec=spec):
        return spark.createDataFrame([], GOLD_HISTORY_SCHEMA)
    return history(spark, gold_path, spec)


GOLD_HISTORY_SCHEMA = (
    "load_month string, trait_a string, trait_b string, new_respondents bigint, respondents bigint, "
    "mean_a double, mean_b double, sd_a double, sd_b double, r double"
)


def _history_sql() -> str:
    ts = BIG_FIVE.traits
    rows = " UNION ALL ".join(
        f"SELECT load_month, '{a.code}' AS trait_a, '{b.code}' AS trait_b, any_value(new) AS new_respondents, count(*) AS respondents, "
        f"avg({a.key}_sum) AS mean_a, avg({b.key}_sum) AS mean_b, stddev_samp({a.key}_sum) AS sd_a, stddev_samp({b.key}_sum) AS sd_b, "
        f"{S.pearson(a.key + '_sum', b.key + '_sum')} AS r FROM so_far GROUP BY load_month"
        for i, a in enumerate(ts) for b in ts[i + 1 :]
    )
    sums = ", ".join(f"{S.trait_sum(t)} AS {t.key}_sum" for t in ts)
    return (
        f"WITH {S.base_cte()}, s AS (SELECT strftime(loaded_at, '%Y-%m') AS loaded, {sums} FROM base), "
        "l AS (SELECT loaded AS load_month, count(*) AS new FROM s GROUP BY 1), "
        f"so_far AS (SELECT * FROM l JOIN s ON s.loaded <= l.load_month) {rows}"
    )


GOLD_INCREMENTAL_REFRESH_SQL = _history_sql()
