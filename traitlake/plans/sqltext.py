"""SQL fragments for the DuckDB check queries, generated from the questionnaire spec."""

from __future__ import annotations

from traitlake.spec import BIG_FIVE, Questionnaire

Q = BIG_FIVE


def items_valid(spec: Questionnaire = Q) -> str:
    return " AND ".join(f"{c} BETWEEN {spec.scale_min} AND {spec.scale_max}" for c in spec.items)


DURATION_VALID = "testelapse BETWEEN 60 AND 3600"
COUNTRY_VALID = "(country IS NOT NULL AND rtrim(country) <> '')"
IPC_VALID = "IPC = 1"


def valid(spec: Questionnaire = Q) -> str:
    return f"({items_valid(spec)} AND {DURATION_VALID} AND {COUNTRY_VALID} AND {IPC_VALID})"


def flag(rule: str) -> str:
    return f"NOT coalesce(({rule}), false)"


def timing_sum(cols) -> str:
    return "(" + " + ".join(f"coalesce({c}, 0)" for c in cols) + ")"


def response_ms(spec: Questionnaire = Q) -> str:
    return ", ".join(
        f"CAST({timing_sum([spec.timing(i) for i in t.items])} AS DOUBLE) AS {t.key}_response_ms" for t in spec.traits
    )


def clean_select(spec: Questionnaire = Q) -> str:
    return (
        ", ".join(spec.items)
        + ", testelapse, country, lat_appx_lots_of_err AS lat, long_appx_lots_of_err AS lon, "
        + "CAST(dateload AS DATE) AS test_date, "
        + response_ms(spec)
    )


def keyed(item: str, spec: Questionnaire = Q) -> str:
    if spec.is_reversed(item):
        return f"({spec.scale_min + spec.scale_max} - {item})"
    return item


def trait_sum(t, spec: Questionnaire = Q) -> str:
    return "(" + " + ".join(keyed(i, spec) for i in t.items) + ")"


def base_cte(spec: Questionnaire = Q) -> str:
    """``base``: valid rows, one per respondent_id, first by loaded_at then source_file."""
    return (
        "base AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        "(PARTITION BY respondent_id ORDER BY loaded_at, source_file) AS rn "
        f"FROM responses WHERE {valid(spec)}) WHERE rn = 1)"
    )


def scores_cte(spec: Questionnaire = Q) -> str:
    """``scores``: the Silver columns over ``base``."""
    sums = ", ".join(f"CAST({trait_sum(t, spec)} AS DOUBLE) AS {t.key}_sum" for t in spec.traits)
    means = ", ".join(f"CAST({trait_sum(t, spec)} AS DOUBLE) / {float(t.n_items)} AS {t.key}_mean" for t in spec.traits)
    return (
        base_cte(spec)
        + ", scores AS (SELECT respondent_id, CAST(dateload AS DATE) AS test_date, "
        + "strftime(CAST(dateload AS DATE), '%Y-%m') AS year_month, country, "
        + "lat_appx_lots_of_err AS lat, long_appx_lots_of_err AS lon, "
        + f"{sums}, {means}, {response_ms(spec)} FROM base)"
    )


def keyed_cte(spec: Questionnaire = Q) -> str:
    """``keyed``: respondent_id and the keyed answers over ``base``."""
    cols = ", ".join(f"CAST({keyed(i, spec)} AS DOUBLE) AS {i}" for i in spec.items)
    return base_cte(spec) + f", keyed AS (SELECT respondent_id, {cols} FROM base)"


def clean_cte(spec: Questionnaire = Q) -> str:
    return f"clean AS (SELECT {clean_select(spec)} FROM responses WHERE {valid(spec)})"


def pearson(a: str, b: str) -> str:
    return f"CASE WHEN stddev_samp({a}) * stddev_samp({b}) > 0 THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END"
