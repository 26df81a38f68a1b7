"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet
and read back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.llm import decontamination, host_rules, near_duplicates, packing, secret_scan
from traitlake.llm.shared import save
from traitlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of poor form, and those of hosts known for it, go."""
    return host_rules.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets are masked in the text, and n_chars follows."""
    return secret_scan.mask_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, each from a single document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicate_removal),
    ("decontamination", benchmark_decontamination),
    ("secrets", secret_masking),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the result is the last stage's."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
