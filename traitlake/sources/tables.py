"""Access to the stored tables of a data folder, one Parquet dataset per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from traitlake.spec import BIG_FIVE, Questionnaire, questionnaire_from_items


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<data_dir>/<name>.parquet``; Catalyst prunes the columns used."""
    return spark.read.parquet(table_path(data_dir, name))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw submissions: one row per stored copy, 113 columns."""
    return read_table(spark, data_dir, "responses")


def response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of raw upload files: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "response_lines")


def questionnaire(spark: SparkSession, data_dir: str) -> Questionnaire:
    """The questionnaire defined by ``questionnaire_items``, or the built-in one if absent."""
    path = table_path(data_dir, "questionnaire_items")
    if not os.path.exists(path) and "://" not in path:
        return BIG_FIVE
    return questionnaire_from_items(spark.read.parquet(path), responses(spark, data_dir).columns)
