"""Exact ranks, percentiles and global positions without a single-task window.

Percentiles are read off per-group histograms (one row per distinct value), so
the rows themselves are only aggregated, never sorted in one task. Global row
positions use a range-partitioned sort and per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitlake.spec import BIG_FIVE, Questionnaire


def nearest_rank(
    hist: DataFrame, by: tuple[str, ...], value: str, count: str, pcts: list[int]
) -> DataFrame:
    """Per group and p: the smallest value ``s`` with at least p% of rows ``<= s``.

    ``hist`` holds one row per group and distinct value with its row count.
    With p = 50 this is the ``ceil(m / 2)``-th smallest value. Values are first
    counted in bands, sixteen to each doubling, whose number does not grow with
    the data; only the values of the band that holds a percentile are then sorted.
    """
    size = F.col(value).cast("double")
    banded = hist.where(F.col(value).isNotNull()).withColumn(
        "_band", (F.signum(size) * F.floor(16 * F.log2(1 + F.abs(size)))).cast("int")
    )
    group, in_band = Window.partitionBy(*by), Window.partitionBy(*by, "pct").orderBy(value)
    bands = banded.groupBy(*by, "_band").agg(F.sum(count).alias("_rows")).select(
        *by, "_band", "_rows", F.sum("_rows").over(group.orderBy("_band")).alias("_upto"), F.sum("_rows").over(group).alias("_n")
    )
    # The rank sought is the smallest whole number of rows that makes up p percent.
    rank = F.floor((F.col("pct") * F.col("_n") + 99) / 100)
    holding = bands.select("*", F.explode(F.array(*[F.lit(int(p)) for p in pcts])).alias("pct")).where(
        (rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_rows"))
    )
    holding = holding.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_band").alias("_held"), "pct",
                             (rank - F.col("_upto") + F.col("_rows")).alias("_rest"))
    same = F.col("_band") == F.col("_held")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    near = banded.join(holding, same).select(*by, "pct", value, "_rest", F.sum(count).over(in_band).alias("_upto"))
    return near.where("_upto >= _rest").groupBy(*by, "pct").agg(F.min(value).alias("value"))


def long_scores(scores: DataFrame, spec: Questionnaire = BIG_FIVE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per respondent and trait: ``keep..., trait, score``."""
    return scores.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(t.code).alias("trait"), F.col(f"{t.key}_sum").alias("score")) for t in spec.traits])),
    )


def percentile_norms(scores: DataFrame, pcts: list[int], spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Nearest-rank percentiles of each trait sum over all respondents."""
    hist = long_scores(scores, spec).groupBy("trait", "score").agg(F.count(F.lit(1)).alias("n"))
    return nearest_rank(hist, ("trait",), "score", "n", pcts).select(
        "trait", F.col("pct").cast("int").alias("pct"), F.col("value").cast("double").alias("score")
    )


def percentile_rank_within(scores: DataFrame, group: str = "country", spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Each respondent's mid-rank percentile per trait among respondents of the same group.

    ``100 * (rows below + 0.5 * rows equal) / rows`` is computed on the
    (group, trait, score) histogram. Each group then has one row with a map
    from score to percentile per trait, so the rows are joined once.
    """
    hist = long_scores(scores, spec, (group,)).groupBy(group, "trait", "score").agg(F.count(F.lit(1)).alias("n"))
    below = Window.partitionBy(group, "trait").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    pct = hist.select(
        group,
        "trait",
        "score",
        (
            F.lit(100.0)
            * (F.coalesce(F.sum("n").over(below), F.lit(0)) + F.lit(0.5) * F.col("n"))
            / F.sum("n").over(Window.partitionBy(group, "trait"))
        ).alias("pct"),
    )
    entry = F.struct("score", "pct")
    maps = pct.groupBy(F.col(group).alias("_group")).agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("trait") == t.code, entry))).alias(f"_{t.key}") for t in spec.traits]
    )
    return scores.join(maps, scores[group].eqNullSafe(maps["_group"]), "left").select(
        "respondent_id", group, *[F.try_element_at(f"_{t.key}", F.col(f"{t.key}_sum")).alias(f"{t.key}_pct") for t in spec.traits]
    )


def country_ranking(scores: DataFrame, min_n: int, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Countries with at least ``min_n`` respondents ranked per trait by mean sum (ties share)."""
    from traitlake.operators.summaries import trait_means

    means = trait_means(scores, spec, ("country",)).filter(F.col("respondents") >= min_n)
    long = means.select(
        "country",
        "respondents",
        F.inline(F.array(*[F.struct(F.lit(t.code).alias("trait"), F.col(f"{t.key}_mean_score").alias("mean_score")) for t in spec.traits])),
    )
    w = Window.partitionBy("trait").orderBy(F.col("mean_score").desc())
    return long.select("trait", "country", "respondents", "mean_score", F.rank().over(w).cast("int").alias("rank"))


def approx_quantiles(
    scores: DataFrame, min_n: int, probs: list[float], accuracy: int = 10_000, spec: Questionnaire = BIG_FIVE
) -> DataFrame:
    """Per country with ``min_n`` respondents: approximate quantiles of each trait sum.

    ``percentile_approx`` keeps a bounded summary per group and returns values
    that occur in the data; its rank error is at most ``1 / accuracy``.
    """
    ps = F.array(*[F.lit(float(p)) for p in probs])
    wide = scores.groupBy("country").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.percentile_approx(f"{t.key}_sum", ps, accuracy).alias(f"q_{t.key}") for t in spec.traits],
    ).filter(F.col("_n") >= min_n)
    rows = [
        F.struct(F.lit(t.code).alias("trait"), F.arrays_zip(ps.alias("q"), F.col(f"q_{t.key}").alias("score")).alias("qs"))
        for t in spec.traits
    ]
    per_trait = wide.select("country", F.inline(F.array(*rows)))
    return per_trait.select("country", "trait", F.inline("qs")).select(
        "country", "trait", F.col("q").cast("double").alias("q"), F.col("score").cast("double").alias("score")
    )


def with_global_position(df: DataFrame, order: tuple[str, ...], checkpoint: bool = True) -> DataFrame:
    """Adds ``position`` (1-based) in the total order given by ``order``.

    Rows are range-partitioned and sorted on ``order``; each row gets a
    monotonically increasing id within its partition and the counts of earlier
    partitions as an offset. The offsets table has one row per partition. The
    numbered rows are checkpointed so the ids are computed once.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    if checkpoint:
        from traitlake.sources.storage import shared_root

        shared_root(spark)
        numbered = numbered.checkpoint(eager=True)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per partition: the size is bounded by the partition count, not the data.
    joined = numbered.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return joined.withColumn("position", F.col("_off") + local + F.lit(1)).drop("_mid", "_pid", "_off")


def speed_deciles(scores_with_time: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Ten equal groups by (total_ms, respondent_id); position i of n is in decile ceil(10 i / n)."""
    positioned = with_global_position(
        scores_with_time.select("respondent_id", "total_ms", *[f"{t.key}_sum" for t in spec.traits]),
        ("total_ms", "respondent_id"),
    )
    total = positioned.count()
    dec = F.ceil(F.lit(10) * F.col("position") / F.lit(total)).cast("int")
    return (
        positioned.withColumn("decile", dec)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            F.min("total_ms").alias("min_total_ms"),
            F.max("total_ms").alias("max_total_ms"),
            *[F.avg(f"{t.key}_sum").alias(f"{t.key}_mean_score") for t in spec.traits],
        )
    )
