"""Item-level psychometrics over keyed answers: item statistics, reliability,
item-total correlations and the inter-item correlation matrix.

The correlation matrix is accumulated across partitions by MLlib; its size
depends on the number of items only, so the 50 x 50 matrix is the one thing
brought to the driver, e.g. for eigenvalues and factor loadings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlake.functions.stats import pearson
from traitlake.spec import BIG_FIVE, Questionnaire


def item_summary(keyed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per item: trait, key direction, respondents, mean and sample sd of the keyed answer."""
    aggs = [F.count(F.lit(1)).alias("respondents")]
    for i, c in enumerate(spec.items):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    rows = [
        F.struct(
            F.lit(c).alias("item"),
            F.lit(spec.trait_of(c).code).alias("trait"),
            F.lit(spec.is_reversed(c)).alias("reverse_keyed"),
            F.col(f"m{i}").alias("mean_keyed"),
            F.col(f"s{i}").alias("sd_keyed"),
        )
        for i, c in enumerate(spec.items)
    ]
    return keyed.agg(*aggs).select("respondents", F.inline(F.array(*rows))).select(
        "item", "trait", "reverse_keyed", "respondents", "mean_keyed", "sd_keyed"
    )


def cronbach_alpha(keyed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per trait: ``k / (k - 1) * (1 - sum of item variances / variance of the sum)``."""
    aggs = [F.count(F.lit(1)).alias("respondents")]
    for t in spec.traits:
        total = F.lit(0.0)
        for c in t.items:
            total = total + F.col(c)
        aggs.append(F.var_samp(total).alias(f"v_{t.key}"))
        aggs += [F.var_samp(c).alias(f"v_{c}") for c in t.items]
    wide = keyed.agg(*aggs)
    rows = []
    for t in spec.traits:
        k = float(t.n_items)
        item_var = F.lit(0.0)
        for c in t.items:
            item_var = item_var + F.col(f"v_{c}")
        alpha = F.lit(k / (k - 1.0)) * (F.lit(1.0) - F.try_divide(item_var, F.col(f"v_{t.key}")))
        rows.append(F.struct(F.lit(t.code).alias("trait"), alpha.alias("alpha")))
    return wide.select("respondents", F.inline(F.array(*rows))).select("trait", "respondents", "alpha")


def item_total_correlations(keyed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per item: r of its keyed answer with the sum of the other items of its trait."""
    aggs = []
    for i, c in enumerate(spec.items):
        rest = F.lit(0.0)
        for o in spec.trait_of(c).items:
            if o != c:
                rest = rest + F.col(o)
        aggs.append(pearson(F.col(c), rest).alias(f"r{i}"))
    rows = [
        F.struct(F.lit(c).alias("item"), F.lit(spec.trait_of(c).code).alias("trait"), F.col(f"r{i}").alias("r"))
        for i, c in enumerate(spec.items)
    ]
    return keyed.agg(*aggs).select(F.inline(F.array(*rows)))


def correlation_matrix(keyed: DataFrame, spec: Questionnaire = BIG_FIVE):
    """The item correlation matrix as a numpy array; NaN where an item has zero variance.

    MLlib's Pearson correlation accumulates the Gramian with a tree aggregate
    over the partitions; only the k x k result reaches the driver. Returns
    None when fewer than two rows exist.
    """
    import numpy as np
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(spec.items)
    vectors = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="keep").transform(keyed.select(*cols))
    try:
        m = Correlation.corr(vectors.select("_v"), "_v", "pearson").first()[0].toArray()
    except Exception:
        if keyed.limit(2).count() < 2:
            return None
        raise
    return np.asarray(m)


def correlation_pairs(keyed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Pearson r for every item pair, item_a before item_b in column order; NULL when undefined."""
    import math

    cols = spec.items
    m = correlation_matrix(keyed, spec)
    rows = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            v = None if m is None else float(m[i, j])
            rows.append((cols[i], cols[j], None if v is None or math.isnan(v) else v))
    return keyed.sparkSession.createDataFrame(rows, "item_a string, item_b string, r double")


def eigen_table(spark, matrix, k: int) -> DataFrame:
    """Scree rows: component, eigenvalue (descending), explained share and running total."""
    import numpy as np

    schema = "component int, eigenvalue double, explained double, cumulative double"
    if matrix is None or np.isnan(matrix).any():
        return spark.createDataFrame([], schema)
    vals = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    explained = vals / k
    cum = np.cumsum(explained)
    rows = [(i + 1, float(vals[i]), float(explained[i]), float(cum[i])) for i in range(k)]
    return spark.createDataFrame(rows, schema)


def careless_indices(df: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per row: longest run of equal answers in page order, distinct answers,
    sample sd of the answers and total answering time.

    All four are expressions evaluated inside the JVM.
    """
    page = F.array(*[F.col(c) for c in spec.pages])
    start = F.struct(
        F.lit(None).cast("double").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best")
    )

    def step(acc, x):
        run = F.when(acc["prev"] == x, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    longest = F.aggregate(page, start, step, lambda acc: acc["best"])
    # Answers are small numbers with few decimals, so plain sums of squares lose nothing.
    k = float(len(spec.items))
    total = sum((F.col(c) for c in spec.items), F.lit(0.0))
    squares = sum((F.col(c) * F.col(c) for c in spec.items), F.lit(0.0))
    from traitlake.functions.scoring import timing_sum

    return df.select(
        "respondent_id",
        longest.cast("int").alias("longstring"),
        F.size(F.array_distinct(page)).cast("int").alias("distinct_answers"),
        total.alias("total"),
        squares.alias("squares"),
        timing_sum(spec.timings, "total_item_ms"),
    ).select(
        "respondent_id", "longstring", "distinct_answers",
        F.sqrt(F.greatest(F.lit(0.0), F.col("squares") - F.col("total") * F.col("total") / k) / (k - 1.0)).alias("answer_sd"),
        "total_item_ms",
    )
