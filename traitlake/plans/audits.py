"""Later looks at published results: manifests against their tables, months that
moved after publication, items that work differently between countries, and a
short form of the questionnaire."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.functions import scoring as fs
from traitlake.operators import scores
from traitlake.plans import sqltext as S
from traitlake.sources import tables
from traitlake.spec import BIG_FIVE, Questionnaire


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored manifest beside a fresh count of its Bronze table.

    The status is ``ok`` when rows, months and dates agree, ``partial`` when
    the table holds fewer rows than were written, and else ``stale``. Tables
    are counted before the join, so a large one never meets its manifest row by
    row.
    """
    # An array of one month or none keeps a NULL month apart from a missing value in the distinct count.
    stored = tables.read_table(spark, data_dir, "bronze_rows").groupBy("table_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.array("year_month")).alias("months"),
        F.date_format(F.min("test_date"), "yyyy-MM-dd").alias("stored_min"),
        F.date_format(F.max("test_date"), "yyyy-MM-dd").alias("stored_max"),
    )
    pairs = tables.read_table(spark, data_dir, "bronze_manifests").join(stored, "table_id", "left").select(
        "table_id",
        F.col("rows_written").alias("written_rows"), F.coalesce("rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.col("n_partitions").alias("written_months"), F.coalesce("months", F.lit(0)).cast("long").alias("stored_months"),
        F.col("date_range_min").alias("written_min"), "stored_min",
        F.col("date_range_max").alias("written_max"), "stored_max",
    )
    agrees = F.lit(True)
    for what in ("rows", "months", "min", "max"):
        agrees = agrees & F.col(f"written_{what}").eqNullSafe(F.col(f"stored_{what}"))
    fewer = F.col("stored_rows") < F.col("written_rows")
    return pairs.withColumn("status", F.when(agrees, "ok").when(fewer, "partial").otherwise("stale"))


MANIFEST_AUDIT_SQL = """
WITH s AS (SELECT table_id, count(*) AS n, count(DISTINCT year_month) + max(CAST(year_month IS NULL AS INT)) AS months,
                  strftime(min(test_date), '%Y-%m-%d') AS lo, strftime(max(test_date), '%Y-%m-%d') AS hi
           FROM bronze_rows GROUP BY table_id),
p AS (SELECT m.table_id, rows_written, coalesce(n, 0) AS stored_rows, n_partitions, coalesce(months, 0) AS stored_months,
             date_range_min, lo, date_range_max, hi FROM bronze_manifests m LEFT JOIN s USING (table_id))
SELECT *, CASE WHEN rows_written IS NOT DISTINCT FROM stored_rows AND n_partitions IS NOT DISTINCT FROM stored_months
                    AND date_range_min IS NOT DISTINCT FROM lo AND date_range_max IS NOT DISTINCT FROM hi THEN 'ok'
               WHEN stored_rows < rows_written THEN 'partial' ELSE 'stale' END AS status FROM p"""


def monthly_mean_restatement(spark: SparkSession, data_dir: str, wait_days: int = 7) -> DataFrame:
    """How far each month's mean trait scores moved after publication.

    A month is published ``wait_days`` after its end with the respondents
    loaded until then; later ones move its means.
    """
    month = F.date_format("dateload", "yyyy-MM").alias("year_month")
    closed = F.date_add(F.last_day(F.to_date("dateload")), 1 + wait_days)
    early = (F.to_date("loaded_at") < closed).alias("early")
    raw = tables.responses(spark, data_dir)
    # The time of the first copy decides, so undated copies compete before they are left out.
    rows = scores.base_rows(raw, [month, early, *scores.sum_columns()]).where(F.col("year_month").isNotNull())
    totals = [F.struct(F.lit(t.code).alias("trait"), F.col(f"{t.key}_sum").alias("score")) for t in BIG_FIVE.traits]
    first = F.when(F.col("early"), F.col("score"))
    means = rows.select("year_month", "early", F.inline(F.array(*totals))).groupBy("year_month", "trait").agg(
        F.count(first).alias("first_respondents"), F.avg(first).alias("first_mean"),
        F.count("score").alias("respondents"), F.avg("score").alias("mean_score"),
    )
    return means.withColumn("change", F.round(F.col("mean_score") - F.col("first_mean"), 9))


MONTHLY_MEAN_RESTATEMENT_SQL = (
    f"WITH {S.base_cte()}, s AS (SELECT strftime(dateload, '%Y-%m') AS year_month, "
    "loaded_at < date_trunc('month', dateload) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS early, "
    + ", ".join(f"{S.trait_sum(t)} AS {t.code}" for t in BIG_FIVE.traits)
    + " FROM base WHERE dateload IS NOT NULL), u AS ("
    + " UNION ALL ".join(f"SELECT year_month, early, '{t.code}' AS trait, {t.code} AS score FROM s" for t in BIG_FIVE.traits)
    + ") SELECT year_month, trait, count(*) FILTER (early) AS first_respondents, avg(score) FILTER (early) AS first_mean, "
    "count(*) AS respondents, avg(score) AS mean_score, "
    "round(avg(score) - avg(score) FILTER (early), 9) AS change FROM u GROUP BY ALL"
)


def item_bias_by_country(spark: SparkSession, data_dir: str, min_n: int = 30) -> DataFrame:
    """Per country and item: the mean answer beyond that of all people with the same trait score.

    Rows are first summed by country, trait and score; everything after works
    on those few sums.
    """
    spec = tables.questionnaire(spark, data_dir)
    per_trait = [
        F.struct(
            F.lit(t.code).alias("trait"), fs.trait_sum(t, spec).alias("score"),
            F.array(*[F.struct(F.lit(i).alias("item"), fs.keyed(i, spec).alias("answer")) for i in t.items]).alias("answers"),
        )
        for t in spec.traits
    ]
    rows = scores.base_rows(tables.responses(spark, data_dir), [F.col("country"), F.array(*per_trait).alias("traits")], spec)
    answers = rows.select("country", F.inline("traits")).select("country", "trait", "score", F.inline("answers"))
    sums = answers.groupBy("country", "trait", "score", "item").agg(F.count(F.lit(1)).alias("n"), F.sum("answer").alias("total"))
    expected = sums.groupBy("item", "score").agg((F.sum("total") / F.sum("n")).alias("expected"))
    beyond = F.sum(F.col("total") - F.col("n") * F.col("expected")) / F.sum("n")
    return (
        sums.join(expected, ["item", "score"]).groupBy("country", "item", "trait")
        .agg(F.sum("n").alias("respondents"), F.round(beyond, 9).alias("bias"))
        .where(F.col("respondents") >= min_n)
        .select("country", "item", "trait", "respondents", "bias")
    )


ITEM_BIAS_BY_COUNTRY_SQL = (
    f"WITH {S.base_cte()}, u AS ("
    + " UNION ALL ".join(
        f"SELECT country, '{i}' AS item, '{t.code}' AS trait, {S.trait_sum(t)} AS score, {S.keyed(i)} AS answer FROM base"
        for t in BIG_FIVE.traits for i in t.items
    )
    + "), e AS (SELECT *, avg(answer) OVER (PARTITION BY item, score) AS expected FROM u) "
    "SELECT country, item, trait, count(*) AS respondents, round(avg(answer - expected), 9) AS bias FROM e "
    "GROUP BY country, item, trait HAVING count(*) >= 30"
)


def short_form_selection(spark: SparkSession, data_dir: str, n_items: int = 4) -> DataFrame:
    """The ``n_items`` items per trait whose sum correlates best with the whole trait score.

    One aggregate gives every trait's item covariances; all sets of items are
    compared from these on the driver, whose work depends on the questionnaire
    alone.
    """
    spec = tables.questionnaire(spark, data_dir)
    keyed = scores.keyed_rows(tables.responses(spark, data_dir), spec)
    rows = []
    for trait in spec.traits:
        pairs = [(a, b) for i, a in enumerate(trait.items) for b in trait.items[i:]]
        found = keyed.agg(F.count(F.lit(1)), *[F.covar_pop(a, b) for a, b in pairs]).first()
        rows.append((trait.code, found[0], *_best_set(trait.items, dict(zip(pairs, found[1:])), n_items)))
    return spark.createDataFrame(rows, "trait string, respondents bigint, items array<string>, r double")


def _best_set(items: tuple[str, ...], covariance: dict, n_items: int) -> tuple[list[str] | None, float | None]:
    """The set with the highest correlation; of equal ones the first in item order."""
    if None in covariance.values():
        return None, None
    cov = lambda a, b: covariance[a, b] if (a, b) in covariance else covariance[b, a]
    whole = sum(cov(a, b) for a in items for b in items)
    found = []
    for chosen in combinations(items, n_items):
        own = sum(cov(a, b) for a in chosen for b in chosen)
        if own > 1e-12 and whole > 1e-12:
            found.append((sum(cov(a, b) for a in chosen for b in items) / (own * whole) ** 0.5, list(chosen)))
    if not found:
        return None, None
    highest = max(r for r, _ in found)
    r, chosen = next((r, chosen) for r, chosen in found if r >= highest - 1e-9)
    return chosen, r
