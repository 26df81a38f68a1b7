"""Silver scoring: base rows, keyed answers and per-respondent trait scores.

Base rows are the valid submissions, one per ``respondent_id``: the copy loaded
first (earliest ``loaded_at``, then smallest ``source_file``). Row-level
columns are computed before the deduplicating shuffle so that only the columns
a query needs cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traitlake.functions import dates, predicates, scoring
from traitlake.operators.dedup import first_copy
from traitlake.spec import BIG_FIVE, Questionnaire

KEY = "respondent_id"
ARRIVAL = ("loaded_at", "source_file")


def base_rows(raw: DataFrame, columns: list[Column], spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Valid rows deduplicated by respondent, with the given row-level ``columns``."""
    projected = raw.filter(predicates.valid(spec)).select(F.col(KEY), *[F.col(c) for c in ARRIVAL], *columns)
    carry = tuple(c for c in projected.columns if c != KEY and c not in ARRIVAL)
    return first_copy(projected, KEY, ARRIVAL, carry).select(KEY, *carry)


def sum_columns(spec: Questionnaire = BIG_FIVE) -> list[Column]:
    return [scoring.trait_sum(t, spec) for t in spec.traits]


def silver_columns(spec: Questionnaire = BIG_FIVE) -> list[Column]:
    """Row-level Silver columns, without the key."""
    return (
        [
            dates.test_date(),
            dates.year_month(F.to_date("dateload")),
            F.col("country"),
            F.col("lat_appx_lots_of_err").alias("lat"),
            F.col("long_appx_lots_of_err").alias("lon"),
        ]
        + sum_columns(spec)
        + [scoring.trait_mean(t, spec) for t in spec.traits]
        + [scoring.trait_response_ms(t, spec) for t in spec.traits]
    )


def silver_names(spec: Questionnaire = BIG_FIVE) -> list[str]:
    ks = [t.key for t in spec.traits]
    return (
        [KEY, "test_date", "year_month", "country", "lat", "lon"]
        + [f"{k}_sum" for k in ks]
        + [f"{k}_mean" for k in ks]
        + [f"{k}_response_ms" for k in ks]
    )


def silver_schema(spec: Questionnaire = BIG_FIVE) -> StructType:
    """Column types of the stored Silver table."""
    kinds = {KEY: "bigint", "test_date": "date", "year_month": "string", "country": "string"}
    return StructType.fromDDL(", ".join(f"{c} {kinds.get(c, 'double')}" for c in silver_names(spec)))


def trait_scores(raw: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """The Silver table: one scored row per respondent."""
    return base_rows(raw, silver_columns(spec), spec).select(*silver_names(spec))


def score_rows(valid_rows: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Score already-validated raw rows without deduplicating (one row in, one row out)."""
    return valid_rows.select(F.col(KEY), *silver_columns(spec)).select(*silver_names(spec))


def keyed_rows(raw: DataFrame, spec: Questionnaire = BIG_FIVE, extra: list[Column] | None = None) -> DataFrame:
    """Base rows with the 50 keyed answers under the item names."""
    return base_rows(raw, scoring.keyed_answers(spec) + (extra or []), spec)
