"""Quality rules at the level of hosts.

Each document is measured against a few text rules. A host's failure rate per
rule is then estimated over all its documents, shrunk towards the rate of all
hosts by a beta prior fitted to the data, so that a host with two documents is
not condemned by them. Documents of a condemned host are rejected with it, and
those that are full of symbols, too short or repetitive go on any host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.llm.shared import computed_once, save, words_of

SYMBOLS = "#*$%&|<>"
RULES = ("few_words", "repeated_words", "symbols", "repeated_lines")


@dataclass(frozen=True)
class Limits:
    """When a document fails a rule, and the failure rate at which a host is rejected."""

    min_words: int = 50
    repeated_words_percent: int = 50
    symbols_percent_of_chars: int = 10
    repeated_lines_percent: int = 30
    host_rate: float = 0.5


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one more column, ``counts``: what the rules look at.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one) and n_repeat_words
    (words inside a run of three that occurs again in the text). A NULL text
    counts as an empty one. Column names with a leading underscore are taken.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = documents.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    # A run's hash and its start share one 64-bit number, so that sorting plain numbers brings equal runs together.
    steps = steps.withColumn("_bits", F.expr("length(bin(size(_words)))"))
    steps = steps.withColumn("_runs", F.expr("""
        CASE WHEN size(_words) > 3 THEN sort_array(transform(
          sequence(0, size(_words) - 3),
          i -> shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | i)) END"""))
    steps = steps.withColumn("_again", F.expr("""
        CASE WHEN size(_runs) > 0 THEN sort_array(transform(
          filter(sequence(0, size(_runs) - 1),
            i -> (i > 0 AND shiftright(_runs[i], _bits) = shiftright(_runs[i - 1], _bits))
              OR (i + 1 < size(_runs) AND shiftright(_runs[i], _bits) = shiftright(_runs[i + 1], _bits))),
          i -> _runs[i] & (shiftleft(1L, _bits) - 1))) END"""))
    counts = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        (F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # Repeated runs that overlap cover each word once.
        F.expr("""
            CASE WHEN size(_again) > 0 THEN 3L + aggregate(
              sequence(1, size(_again) - 1), 0L, (sum, i) -> sum + least(3L, _again[i] - _again[i - 1]))
            ELSE 0L END""").alias("n_repeat_words"),
    )
    return steps.select(*[c for c in documents.columns if c != "counts"], computed_once(counts).alias("counts"))


def failures(limits: Limits) -> dict[str, Column]:
    """Whether a document fails each rule, from its ``counts``."""
    c = {k: F.col(f"counts.{k}") for k in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")}
    return {
        "few_words": c["n_words"] < limits.min_words,
        "repeated_words": 100 * c["n_repeat_words"] > limits.repeated_words_percent * c["n_words"],
        "symbols": 100 * c["n_symbols"] > limits.symbols_percent_of_chars * c["word_chars"],
        "repeated_lines": 100 * c["n_dup_lines"] > limits.repeated_lines_percent * c["n_lines"],
    }


def host_rates(documents: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """One row per non-NULL host: its documents and its shrunk failure rate per rule.

    ``documents`` come from :func:`measured`. The prior of a rule is the beta
    distribution whose mean is the rate over all documents and whose spread is
    that of the hosts' rates beyond what their sizes explain.
    """
    fails = failures(limits)
    hosts = save(
        documents.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_documents"), *[F.count_if(fails[r]).alias(r) for r in RULES]),
        "host_rates",
    )
    n = F.col("n_documents")
    moments = hosts.agg(
        F.avg(1 / n).alias("per_size"),
        *[(F.sum(r) / F.sum(n)).alias(f"{r}_mean") for r in RULES],
        *[F.var_pop(F.col(r) / n).alias(f"{r}_var") for r in RULES],
    ).first()
    rates = []
    for r in RULES:
        mean = moments[f"{r}_mean"] or 0.0
        noise = mean * (1 - mean)
        between = max((moments[f"{r}_var"] or 0.0) - noise * (moments["per_size"] or 0.0), noise / 1000)
        weight = noise / between if between else 1.0
        rates.append(((F.col(r) + mean * weight) / (n + weight)).alias(f"{r}_rate"))
    return hosts.select("host", "n_documents", *rates)


def judge(documents: DataFrame, hosts: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """``documents`` with ``base_failed`` (too few or mostly repeated words) and ``kept``.

    ``kept`` is false when the document failed by itself, which too many
    symbols count as too, or when its host's rate exceeds the limit under any rule. Documents without a host are judged
    by themselves alone.
    """
    fails = failures(limits)
    rejected = hosts.select(
        F.col("host").alias(host), F.greatest(*[F.col(f"{r}_rate") for r in RULES]).alias("host_rate")
    )
    base = fails["few_words"] | fails["repeated_words"]
    rate = F.coalesce(F.col("host_rate"), F.lit(0.0))
    return (
        documents.join(rejected, host, "left")
        .withColumn("base_failed", base)
        .withColumn("kept", ~base & ~fails["symbols"] & (rate <= limits.host_rate))
    )


def keep_good(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents (text, source and any other columns) that pass; their columns stay as they are."""
    wrapped = documents.select(F.struct("*").alias("row"), "text", "source")
    counted = save(measured(wrapped).drop("text"), "measured_documents")
    hosts = save(host_rates(counted, limits=limits), "host_verdicts")
    return judge(counted, hosts, limits=limits).where("kept").select("row.*")
