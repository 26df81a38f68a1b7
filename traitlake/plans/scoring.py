"""Silver jobs: reverse keying, per-respondent trait scores and the analyses
built on them (summaries, norms, ranks, reliability, item correlations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.functions import scoring as fs
from traitlake.operators import items, ranks, scores, summaries
from traitlake.plans import sqltext as S
from traitlake.sources import storage, tables
from traitlake.spec import BIG_FIVE, Questionnaire

NORM_PERCENTILES = [5, 10, 25, 50, 75, 90, 95]
DECILE_PROBS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
MIN_COUNTRY_N = 30


def silver(spark: SparkSession, data_dir: str, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """The Silver rows computed from the raw store (not stored)."""
    return scores.trait_scores(tables.responses(spark, data_dir), spec)


def write_silver(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store Silver as Parquet, one folder per test month; return the stored table."""
    df.hint("rebalance", "year_month").write.mode(mode).partitionBy("year_month").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def trait_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the Silver table; return it as stored."""
    spec = tables.questionnaire(spark, data_dir)
    return write_silver(silver(spark, data_dir, spec), storage.run_folder(spark, "silver"))


TRAIT_SCORES_SQL = f"WITH {S.scores_cte()} SELECT * FROM scores"


def reverse_scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = tables.questionnaire(spark, data_dir)
    return scores.keyed_rows(tables.responses(spark, data_dir), spec).select("respondent_id", *spec.items)


REVERSE_SCORED_ANSWERS_SQL = f"WITH {S.keyed_cte()} SELECT * FROM keyed"


def _sums(spark: SparkSession, data_dir: str, extra=None) -> DataFrame:
    """Base rows with the five trait sums and any extra row-level columns."""
    cols = scores.sum_columns(BIG_FIVE) + (extra or [])
    return scores.base_rows(tables.responses(spark, data_dir), cols, BIG_FIVE)


def trait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trait_summary(_sums(spark, data_dir), BIG_FIVE)


def _summary_sql(by: str = "") -> str:
    parts = []
    for t in BIG_FIVE.traits:
        s = f"{t.key}_sum"
        sel = f"{by + ', ' if by else ''}'{t.code}' AS trait, count(*) AS respondents, avg({s}) AS mean_score, "
        sel += f"stddev_samp({s}) AS sd_score, min({s}) AS min_score, max({s}) AS max_score"
        parts.append(f"SELECT {sel} FROM scores" + (f" GROUP BY {by}" if by else ""))
    return f"WITH {S.scores_cte()} " + " UNION ALL ".join(parts)


TRAIT_SUMMARY_SQL = _summary_sql()


def trait_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from traitlake.functions import dates

    df = _sums(spark, data_dir, [dates.year_month(F.to_date("dateload"))])
    return summaries.trait_summary(df, BIG_FIVE, ("year_month",))


TRAIT_SUMMARY_BY_MONTH_SQL = _summary_sql("year_month")


def traits_by_country(spark: SparkSession, data_dir: str, min_n: int = MIN_COUNTRY_N) -> DataFrame:
    df = _sums(spark, data_dir, [F.col("country")])
    return summaries.trait_summary(df, BIG_FIVE, ("country",)).filter(F.col("respondents") >= min_n)


TRAITS_BY_COUNTRY_SQL = f"SELECT * FROM ({_summary_sql('country')}) WHERE respondents >= {MIN_COUNTRY_N}"


def trait_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trait_correlations(_sums(spark, data_dir), BIG_FIVE)


_PAIRS = [(a, b) for i, a in enumerate(BIG_FIVE.traits) for b in BIG_FIVE.traits[i + 1 :]]
TRAIT_CORRELATIONS_SQL = f"WITH {S.scores_cte()} " + " UNION ALL ".join(
    f"SELECT '{a.code}' AS trait_a, '{b.code}' AS trait_b, count(*) AS respondents, "
    f"{S.pearson(a.key + '_sum', b.key + '_sum')} AS r FROM scores"
    for a, b in _PAIRS
)


def speed_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    extra = [fs.trait_response_ms(t, BIG_FIVE) for t in BIG_FIVE.traits]
    return summaries.speed_score_correlation(_sums(spark, data_dir, extra), BIG_FIVE)


SPEED_SCORE_CORRELATION_SQL = f"WITH {S.scores_cte()} " + " UNION ALL ".join(
    f"SELECT '{t.code}' AS trait, count(*) AS respondents, {S.pearson(t.key + '_response_ms', t.key + '_sum')} AS r "
    "FROM scores"
    for t in BIG_FIVE.traits
)


def trait_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.score_histogram(_sums(spark, data_dir), BIG_FIVE)


TRAIT_SCORE_HISTOGRAM_SQL = f"WITH {S.scores_cte()} " + " UNION ALL ".join(
    f"SELECT '{t.code}' AS trait, {t.key}_sum AS score, count(*) AS respondents FROM scores GROUP BY {t.key}_sum"
    for t in BIG_FIVE.traits
)


def trait_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.zscores(_sums(spark, data_dir), BIG_FIVE)


TRAIT_ZSCORES_SQL = (
    f"WITH {S.scores_cte()}, st AS (SELECT "
    + ", ".join(f"avg({t.key}_sum) AS m_{t.key}, stddev_samp({t.key}_sum) AS s_{t.key}" for t in BIG_FIVE.traits)
    + " FROM scores) SELECT respondent_id, "
    + ", ".join(
        f"CASE WHEN s_{t.key} > 0 THEN ({t.key}_sum - m_{t.key}) / s_{t.key} END AS {t.key}_z" for t in BIG_FIVE.traits
    )
    + " FROM scores, st"
)


def trait_percentile_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks.percentile_norms(_sums(spark, data_dir), NORM_PERCENTILES, BIG_FIVE)


TRAIT_PERCENTILE_NORMS_SQL = (
    f"WITH {S.scores_cte()}, h AS ("
    + " UNION ALL ".join(
        f"SELECT '{t.code}' AS trait, {t.key}_sum AS score, count(*) AS n FROM scores GROUP BY {t.key}_sum"
        for t in BIG_FIVE.traits
    )
    + "), c AS (SELECT trait, score, sum(n) OVER (PARTITION BY trait ORDER BY score) AS cum, "
    "sum(n) OVER (PARTITION BY trait) AS tot FROM h), "
    "p AS (SELECT unnest([" + ", ".join(str(p) for p in NORM_PERCENTILES) + "]) AS pct) "
    "SELECT trait, CAST(pct AS INTEGER) AS pct, CAST(min(score) AS DOUBLE) AS score FROM c, p "
    "WHERE cum * 100 >= pct * tot GROUP BY trait, pct"
)


def trait_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks.percentile_rank_within(_sums(spark, data_dir, [F.col("country")]), "country", BIG_FIVE)


TRAIT_PERCENTILE_RANK_SQL = (
    f"WITH {S.scores_cte()} SELECT respondent_id, country, "
    + ", ".join(
        f"100.0 * ((rank() OVER (PARTITION BY country ORDER BY {t.key}_sum) - 1) + 0.5 * "
        f"count(*) OVER (PARTITION BY country, {t.key}_sum)) / count(*) OVER (PARTITION BY country) AS {t.key}_pct"
        for t in BIG_FIVE.traits
    )
    + " FROM scores"
)


def country_trait_ranking(spark: SparkSession, data_dir: str, min_n: int = MIN_COUNTRY_N) -> DataFrame:
    return ranks.country_ranking(_sums(spark, data_dir, [F.col("country")]), min_n, BIG_FIVE)


COUNTRY_TRAIT_RANKING_SQL = (
    f"WITH {S.scores_cte()}, m AS ("
    + " UNION ALL ".join(
        f"SELECT '{t.code}' AS trait, country, count(*) AS respondents, avg({t.key}_sum) AS mean_score "
        f"FROM scores GROUP BY country HAVING count(*) >= {MIN_COUNTRY_N}"
        for t in BIG_FIVE.traits
    )
    + ") SELECT trait, country, respondents, mean_score, "
    "CAST(rank() OVER (PARTITION BY trait ORDER BY mean_score DESC) AS INTEGER) AS rank FROM m"
)


def response_speed_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sums(spark, data_dir, [fs.total_ms(BIG_FIVE)])
    return ranks.speed_deciles(df, BIG_FIVE)


RESPONSE_SPEED_DECILES_SQL = (
    f"WITH {S.scores_cte()}, t AS (SELECT *, {S.timing_sum(BIG_FIVE.timings)} AS total_ms FROM base), "
    "j AS (SELECT t.total_ms, s.*, row_number() OVER (ORDER BY t.total_ms, t.respondent_id) AS pos, "
    "count(*) OVER () AS n FROM t JOIN scores s USING (respondent_id)) "
    "SELECT CAST(ceil(10.0 * pos / n) AS INTEGER) AS decile, count(*) AS respondents, "
    "CAST(min(total_ms) AS DOUBLE) AS min_total_ms, CAST(max(total_ms) AS DOUBLE) AS max_total_ms, "
    + ", ".join(f"avg({t.key}_sum) AS {t.key}_mean_score" for t in BIG_FIVE.traits)
    + " FROM j GROUP BY 1"
)


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    from traitlake.functions import dates

    df = _sums(spark, data_dir, [F.col("country"), dates.year_month(F.to_date("dateload"))])
    return summaries.country_month_rollup(df, BIG_FIVE)


_MEANS_SQL = ", ".join(f"avg({t.key}_sum) AS {t.key}_mean_score" for t in BIG_FIVE.traits)
COUNTRY_MONTH_ROLLUP_SQL = (
    f"WITH {S.scores_cte()} "
    f"SELECT 'month' AS level, country, year_month, count(*) AS respondents, {_MEANS_SQL} FROM scores GROUP BY country, year_month "
    f"UNION ALL SELECT 'country', country, NULL, count(*), {_MEANS_SQL} FROM scores GROUP BY country "
    f"UNION ALL SELECT 'all', NULL, NULL, count(*), {_MEANS_SQL} FROM scores"
)


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    extra = [F.col("lat_appx_lots_of_err").alias("lat"), F.col("long_appx_lots_of_err").alias("lon")]
    return summaries.geo_grid(_sums(spark, data_dir, extra), BIG_FIVE)


GEO_GRID_DENSITY_SQL = (
    f"WITH {S.scores_cte()} SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell, "
    f"count(*) AS respondents, {_MEANS_SQL} FROM scores WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2"
)


def trait_quantiles_approx(spark: SparkSession, data_dir: str, min_n: int = MIN_COUNTRY_N) -> DataFrame:
    """Deciles per country and trait within a rank error of 1/10,000 of the group size."""
    return ranks.approx_quantiles(_sums(spark, data_dir, [F.col("country")]), min_n, DECILE_PROBS, 10_000, BIG_FIVE)


def distinct_respondents_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct respondent_ids per test month by HyperLogLog++ (relative sd ``rsd``)."""
    raw = tables.responses(spark, data_dir)
    return raw.groupBy(F.date_format(F.to_date("dateload"), "yyyy-MM").alias("year_month")).agg(
        F.approx_count_distinct("respondent_id", rsd).alias("respondents_approx")
    )


# -- item-level ------------------------------------------------------------------


def _keyed(spark: SparkSession, data_dir: str, spec: Questionnaire) -> DataFrame:
    return scores.keyed_rows(tables.responses(spark, data_dir), spec)


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = tables.questionnaire(spark, data_dir)
    return items.item_summary(_keyed(spark, data_dir, spec), spec)


ITEM_SUMMARY_SQL = f"WITH {S.keyed_cte()} " + " UNION ALL ".join(
    f"SELECT '{i}' AS item, '{BIG_FIVE.trait_of(i).code}' AS trait, {str(BIG_FIVE.is_reversed(i)).lower()} AS reverse_keyed, "
    f"count(*) AS respondents, avg({i}) AS mean_keyed, stddev_samp({i}) AS sd_keyed FROM keyed"
    for i in BIG_FIVE.items
)


def cronbach_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = tables.questionnaire(spark, data_dir)
    return items.cronbach_alpha(_keyed(spark, data_dir, spec), spec)


CRONBACH_ALPHA_SQL = f"WITH {S.keyed_cte()} " + " UNION ALL ".join(
    f"SELECT '{t.code}' AS trait, count(*) AS respondents, "
    f"CASE WHEN var_samp({'+'.join(t.items)}) > 0 THEN {t.n_items / (t.n_items - 1)} * "
    f"(1 - ({' + '.join(f'var_samp({i})' for i in t.items)}) / var_samp({'+'.join(t.items)})) END AS alpha FROM keyed"
    for t in BIG_FIVE.traits
)


def item_total_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = tables.questionnaire(spark, data_dir)
    return items.item_total_correlations(_keyed(spark, data_dir, spec), spec)


ITEM_TOTAL_CORRELATIONS_SQL = f"WITH {S.keyed_cte()} " + " UNION ALL ".join(
    f"SELECT '{i}' AS item, '{BIG_FIVE.trait_of(i).code}' AS trait, "
    f"{S.pearson(i, '(' + ' + '.join(o for o in BIG_FIVE.trait_of(i).items if o != i) + ')')} AS r FROM keyed"
    for i in BIG_FIVE.items
)


def item_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = tables.questionnaire(spark, data_dir)
    return items.correlation_pairs(_keyed(spark, data_dir, spec), spec)


_ITEMS = BIG_FIVE.items
ITEM_CORRELATION_MATRIX_SQL = f"WITH {S.keyed_cte()} " + " UNION ALL ".join(
    f"SELECT '{_ITEMS[i]}' AS item_a, '{_ITEMS[j]}' AS item_b, {S.pearson(_ITEMS[i], _ITEMS[j])} AS r FROM keyed"
    for i in range(len(_ITEMS))
    for j in range(i + 1, len(_ITEMS))
)


def item_correlation_eigenvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scree data: eigenvalues of the 50 x 50 item correlation matrix."""
    spec = tables.questionnaire(spark, data_dir)
    m = items.correlation_matrix(_keyed(spark, data_dir, spec), spec)
    return items.eigen_table(spark, m, len(spec.items))


def careless_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = tables.questionnaire(spark, data_dir)
    raw = tables.responses(spark, data_dir)
    base = scores.base_rows(raw, [F.col(c) for c in spec.items + spec.timings], spec)
    return items.careless_indices(base, spec)


def five_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-factor fit of the keyed items: rotated loadings and whether each item
    loads most on its own trait's factor. Empty when an item has zero variance."""
    import numpy as np

    from traitlake.operators import models

    spec = tables.questionnaire(spark, data_dir)
    m = items.correlation_matrix(_keyed(spark, data_dir, spec), spec)
    n = len(spec.traits)
    if m is None or np.isnan(m).any():
        return models.loadings_frame(spark, [], n)
    rows, _ = models.factor_loadings(m, spec, n)
    return models.loadings_frame(spark, rows, n)


def personality_type_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Personality types: k-means clusters of the standardised trait scores, with centres and sizes."""
    from traitlake.operators import models

    z = summaries.zscores(_sums(spark, data_dir), BIG_FIVE)
    return models.personality_types(z, k, 7, BIG_FIVE)
