"""Scoring expressions: reverse keying, trait sums and means, timing sums."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from traitlake.spec import BIG_FIVE, Questionnaire, Trait


def keyed(item: str, spec: Questionnaire = BIG_FIVE) -> Column:
    """The answer with negatively keyed items flipped: ``lo + hi - x``."""
    c = F.col(item)
    if spec.is_reversed(item):
        return (F.lit(spec.scale_min + spec.scale_max) - c).alias(item)
    return c.alias(item)


def keyed_answers(spec: Questionnaire = BIG_FIVE) -> list[Column]:
    return [keyed(i, spec) for i in spec.items]


def trait_sum(trait: Trait, spec: Questionnaire = BIG_FIVE) -> Column:
    """Sum of the trait's keyed answers; NULL if any answer is NULL."""
    return reduce(add, [keyed(i, spec) for i in trait.items]).alias(f"{trait.key}_sum")


def trait_mean(trait: Trait, spec: Questionnaire = BIG_FIVE) -> Column:
    return (trait_sum(trait, spec) / F.lit(float(trait.n_items))).alias(f"{trait.key}_mean")


def timing_sum(cols, name: str) -> Column:
    """Sum of timings with NULL counted as 0; negative and huge values are kept."""
    return reduce(add, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]).alias(name)


def trait_response_ms(trait: Trait, spec: Questionnaire = BIG_FIVE) -> Column:
    return timing_sum([spec.timing(i) for i in trait.items], f"{trait.key}_response_ms")


def total_ms(spec: Questionnaire = BIG_FIVE) -> Column:
    return timing_sum(spec.timings, "total_ms")


def answers_array(cols) -> Column:
    """The given columns as one ``array<double>``, NULL elements kept."""
    return F.array(*[F.col(c).cast("double") for c in cols])
