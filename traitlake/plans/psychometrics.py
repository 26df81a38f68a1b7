"""Item analyses that treat answers as ordered steps rather than numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traitlake.operators import ordinal, scores
from traitlake.sources import tables


def item_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sharply each item separates respondents, and at which trait level, from a graded response model per trait."""
    spec = tables.questionnaire(spark, data_dir)
    return ordinal.graded_response_model(scores.keyed_rows(tables.responses(spark, data_dir), spec), spec)


def item_polychoric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of every item pair as ordered answers, the input of a factor analysis of such items."""
    spec = tables.questionnaire(spark, data_dir)
    return ordinal.polychoric_correlations(scores.keyed_rows(tables.responses(spark, data_dir), spec), spec)
