"""The cleaning view: keep valid submissions and project the clean columns.

``clean`` is one ``Filter`` and one ``Project`` over any raw source, so no
shuffle is added and the answer and duration bounds reach the scan as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.functions import dates, predicates, scoring
from traitlake.spec import BIG_FIVE, Questionnaire

CLEAN_META = ("testelapse", "country", "lat", "lon", "test_date")


def clean_columns(spec: Questionnaire = BIG_FIVE) -> tuple[str, ...]:
    """Names of the clean columns, in order (60 for BIG_FIVE)."""
    return spec.items + CLEAN_META + tuple(f"{t.key}_response_ms" for t in spec.traits)


def clean_projection(spec: Questionnaire = BIG_FIVE) -> list[Column]:
    return (
        [F.col(c) for c in spec.items]
        + [
            F.col("testelapse"),
            F.col("country"),
            F.col("lat_appx_lots_of_err").alias("lat"),
            F.col("long_appx_lots_of_err").alias("lon"),
            dates.test_date(),
        ]
        + [scoring.trait_response_ms(t, spec) for t in spec.traits]
    )


def clean(raw: DataFrame, spec: Questionnaire = BIG_FIVE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows only, projected to the clean columns.

    ``keep`` passes extra columns through in front, e.g. ``respondent_id``.
    Repeated rows stay: there is no key to deduplicate on.
    """
    return raw.filter(predicates.valid(spec)).select(*[F.col(k) for k in keep], *clean_projection(spec))


def with_rule_flags(raw: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Adds ``bad_items, bad_duration, bad_country, bad_ipc`` to every raw row."""
    return raw.select("*", *predicates.rule_flags(spec))


def rejected(raw: DataFrame, spec: Questionnaire = BIG_FIVE, keep: tuple[str, ...] = ("respondent_id", "source_file")) -> DataFrame:
    """Every invalid row with the rules it breaks; exact copies each kept."""
    flags = predicates.rule_flags(spec)
    return raw.select(*keep, *flags).filter(
        F.col("bad_items") | F.col("bad_duration") | F.col("bad_country") | F.col("bad_ipc")
    )


def rejection_counts(raw: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per test month: rows, failures per rule (a row may fail several) and rows kept."""
    flagged = raw.select(
        dates.year_month(F.to_date("dateload")).alias("year_month"), *predicates.rule_flags(spec)
    )
    bad = ("bad_items", "bad_duration", "bad_country", "bad_ipc")
    return flagged.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(b)).alias(b) for b in bad],
        F.count_if(~(F.col(bad[0]) | F.col(bad[1]) | F.col(bad[2]) | F.col(bad[3]))).alias("kept"),
    )


def with_partition_key(df: DataFrame, ingestion_ts: str | None = None) -> DataFrame:
    """Bronze columns: the clean columns, then ``ingestion_ts`` if given, then ``year_month``."""
    cols = [F.col(c) for c in df.columns]
    if ingestion_ts is not None:
        cols.append(F.lit(ingestion_ts).alias("ingestion_ts"))
    return df.select(*cols, dates.year_month())
