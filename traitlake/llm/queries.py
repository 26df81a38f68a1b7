"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.llm import (
    chat_trees, decontamination, host_rules, license_scan, near_duplicates, packing, periodic_runs, pseudonyms, quality_ranking, secret_scan,
    spelling_variants, suffix_tree, vector_search,
)
from traitlake.llm.shared import save
from traitlake.sources.tables import read_table


def _share(key: str, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and whether it is kept, given its own form and its host's record."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    counted = save(host_rules.measured(documents).drop("text"), "text_measures")
    hosts = save(host_rules.host_rates(counted), "host_verdicts")
    return host_rules.judge(counted, hosts).select("doc_id", "counts.*", "source", "host_rate", "base_failed", "kept")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same form.

    The key is the session's ``spark.traitlake.pseudonym.key``; without one, a
    new key is drawn and pseudonyms are linked within this run only.
    """
    given = spark.conf.get("spark.traitlake.pseudonym.key", None)
    key = given.encode() if given else secrets.token_bytes(32)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, key).select("doc_id", "text", "replaced.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near duplicates."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of up to 1,024 tokens, with a checksum of each one's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer)
    return packing.with_checksums(pieces).withColumn("offset", F.lit(0).cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` formatted for training and read back: turns, and the text that is trained on."""
    turns = turns.select("conv_id", "turn", "role", "text")
    return chat_trees.digests(chat_trees.format_paths(chat_trees.from_turns(turns))).withColumnRenamed("tree", "conv_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    described = save(quality_ranking.with_features(documents).drop("text"), "text_features")
    held_out = _share("doc_id", 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    ranking = quality_ranking.fit_ranking(described.where(~held_out).join(labels, "doc_id"))
    scored = described.select("doc_id", held_out.alias("held_out"), ranking.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of nine tenths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (_share("doc_id", 10) != 0).alias("train"))
    return suffix_tree.score_texts(documents, "train").withColumn("held_out", _share("doc_id", 10) == 0)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by place and kind."""
    found = secret_scan.with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def word_spellings(documents: DataFrame) -> DataFrame:
    """Every frequent word of the texts with the more frequent word it may be a variant of."""
    return spelling_variants.spelling_variants(spelling_variants.count_words(documents))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs of words: their number, the one with the most periods, and checksums.

    The checksums are of all runs, one line each, and of the text without its repetitions.
    """
    found = periodic_runs.with_runs(documents.select("doc_id", "text"))
    # Periods are compared as whole numbers: a fraction of two numbers may round to another one's.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    first = F.when(F.size("runs") > 0, F.aggregate("runs", F.col("runs")[0], lambda best, run: F.when(more(run, best), run).otherwise(best)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    return vector_search.nearest_by_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
