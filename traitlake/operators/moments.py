"""Trait statistics from sums that can be added up, so that new rows never need old ones.

A group's moments are its rows, each trait score's sum, least and greatest
value, and the sum of each product of two scores. Those of two sets of rows add
up to those of both.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.spec import BIG_FIVE, Questionnaire

#: What Gold describes: all respondents, those of a test month and those of a country.
GROUPS = ("year_month", "country")


def _product(a: str, b: str) -> str:
    return f"{a}_{b}"


def moments(scores: DataFrame, by: tuple[str, ...] = (), spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per ``by``, kind of group ('all' or one of ``GROUPS``) and group: its moments."""
    keys = [t.key for t in spec.traits]
    kinds = [F.struct(F.lit("all").alias("kind"), F.lit(None).cast("string").alias("group"))]
    kinds += [F.struct(F.lit(g).alias("kind"), F.col(g).alias("group")) for g in GROUPS]
    score = {k: F.col(f"{k}_sum") for k in keys}
    return scores.select(*by, *score.values(), F.inline(F.array(*kinds))).groupBy(*by, "kind", "group").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(score[k]).alias(k) for k in keys],
        *[F.min(score[k]).alias(f"{k}_min") for k in keys],
        *[F.max(score[k]).alias(f"{k}_max") for k in keys],
        *[F.sum(score[a] * score[b]).alias(_product(a, b)) for a, b in combinations_with_replacement(keys, 2)],
    )


def added(parts: DataFrame, by: tuple[str, ...] = ("kind", "group"), spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """The moments of all rows behind the moments ``parts``, per ``by``."""
    keys = [t.key for t in spec.traits]
    sums = ["n", *keys, *[_product(a, b) for a, b in combinations_with_replacement(keys, 2)]]
    return parts.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.min(f"{k}_min").alias(f"{k}_min") for k in keys], *[F.max(f"{k}_max").alias(f"{k}_max") for k in keys]
    )


def _spread(a: str, b: str) -> Column:
    """n times the sum of the products of both scores' distances from their means; as decimals, since the terms are close."""
    exact = lambda c: F.col(c).cast("decimal(18,4)")
    return (F.col("n").cast("decimal(12,0)") * F.col(_product(a, b)).cast("decimal(24,6)") - exact(a) * exact(b)).cast("double")


def deviation(key: str) -> Column:
    """The sample standard deviation; NULL below two rows."""
    return F.when(F.col("n") > 1, F.sqrt(_spread(key, key) / (F.col("n") * (F.col("n") - 1.0))))


def correlation(a: str, b: str) -> Column:
    """Pearson's r; NULL where a score doesn't vary."""
    return F.try_divide(_spread(a, b), F.sqrt(_spread(a, a)) * F.sqrt(_spread(b, b)))


def summary(groups: DataFrame, by: tuple[str, ...] = (), spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Moments as a trait summary: one row per group and trait."""
    rows = [
        F.struct(
            F.lit(t.code).alias("trait"), F.col("n").alias("respondents"), (F.col(t.key) / F.col("n")).alias("mean_score"),
            deviation(t.key).alias("sd_score"), F.col(f"{t.key}_min").alias("min_score"), F.col(f"{t.key}_max").alias("max_score"),
        )
        for t in spec.traits
    ]
    return groups.select(*by, F.inline(F.array(*rows)))


def pairs(groups: DataFrame, by: tuple[str, ...] = (), spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Moments as one row per group and pair of traits, with both scores' mean and deviation and their correlation."""
    mean = lambda t: F.col(t.key) / F.col("n")
    rows = [
        F.struct(
            F.lit(a.code).alias("trait_a"), F.lit(b.code).alias("trait_b"), F.col("n").alias("respondents"), mean(a).alias("mean_a"),
            mean(b).alias("mean_b"), deviation(a.key).alias("sd_a"), deviation(b.key).alias("sd_b"), correlation(a.key, b.key).alias("r"),
        )
        for a, b in combinations(spec.traits, 2)
    ]
    return groups.select(*by, F.inline(F.array(*rows)))
