"""Document quality, learned from preferences between pairs of documents.

Every labelled good document is preferred to labelled bad ones. A
Bradley-Terry model gives each document a strength such that the difference of
two strengths is the log odds of the preference; it is fitted as a logistic
regression on the differences of the documents' features. The share of bad
documents among the labelled ones says at which quantile of the strengths a
document stops being good, and scores are centred there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.llm.shared import save

FEATURES = (
    "symbols", "marks", "capitals", "digits", "word_length", "distinct_words", "echoed_words", "repeated_lines", "log_words",
)
_BYTES = np.arange(256)
_KINDS = np.stack([
    np.isin(_BYTES, list(b"#*$%&|<>")), np.isin(_BYTES, list(b"!?")), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
]).astype(np.float64)


def features_of(text: str | None) -> list[float]:
    """Numbers that describe a text's form, not its topic or language; all 0 for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    shares = _KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    distinct = log(len(set(words)) + 1) / log(len(words) + 1)
    return [*shares, len(data) / len(words), distinct, echoes / len(words), 1 - len(set(lines)) / len(lines), log(len(words))]


def with_features(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``features``, in the order of ``FEATURES``."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features_of(t) for t in texts])

    return documents.withColumn("features", features(F.col(text)))


@dataclass(frozen=True)
class Ranking:
    """A fitted model: a weight per feature, and the strength that parts good from bad documents."""

    weights: tuple[float, ...]
    border: float = 0.0
    border_score: float = 0.3

    def strength(self, features: str = "features") -> Column:
        return sum((F.col(features)[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, features: str = "features") -> Column:
        """Strength as a score from 0 to 1, with ``border_score`` at the border."""
        shift = log(self.border_score / (1 - self.border_score)) - self.border
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), self.strength(features) + shift))))


def fit_ranking(labelled: DataFrame, rivals: int = 8, penalty: float = 1e-3, border_score: float = 0.3) -> Ranking:
    """Learn from rows with ``features`` and ``label`` (1 good, 0 bad; others are ignored).

    Every document meets about ``rivals`` documents of the other label, so the
    pairs grow with the labels and not with their square. Without both labels
    there is nothing to prefer, and every document scores ``border_score``.
    """
    labelled = save(
        labelled.where("label IN (0, 1) AND features IS NOT NULL").select("features", "label", F.monotonically_increasing_id().alias("row")), "labelled_features"
    )
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Ranking((0.0,) * len(FEATURES), 0.0, border_score)
    spread = labelled.agg(*[F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURES))]).first()
    scale = [s or 1.0 for s in spread]
    scaled = F.array(*[F.col("features")[i] / s for i, s in enumerate(scale)])
    bouts = max(1, min(sizes.values()) // rivals)
    rows = labelled.select("label", "row", scaled.alias("x"), F.pmod(F.xxhash64("row"), F.lit(bouts)).alias("bout"))
    good = rows.where("label = 1").select("bout", F.col("x").alias("good"), F.col("row").alias("good_row"))
    bad = rows.where("label = 0").select("bout", F.col("x").alias("bad"), F.col("row").alias("bad_row"))
    # Half of the pairs are stated the other way round, so that both outcomes occur.
    turned = F.pmod(F.xxhash64("good_row", "bad_row"), F.lit(2)) * 2 - 1
    pairs = save(
        good.join(bad, "bout").select(
            F.zip_with("good", "bad", lambda g, b: g - b).alias("difference"), turned.alias("side")
        ), "preference_pairs",
    ).select(
        array_to_vector(F.transform("difference", lambda d: d * F.col("side"))).alias("difference"),
        ((F.col("side") + 1) / 2).alias("preferred"),
    )
    model = LogisticRegression(
        featuresCol="difference", labelCol="preferred", fitIntercept=False, standardization=False, regParam=penalty, maxIter=50
    ).fit(pairs)
    fitted = Ranking(tuple(w / s for w, s in zip(model.coefficients.toArray().tolist(), scale)))
    share = sizes[0] / (sizes[0] + sizes[1])
    border = labelled.agg(F.percentile_approx(fitted.strength(), F.lit(share), F.lit(10_000))).first()[0]
    # Halfway to the next document, so that those at the quantile itself stay below the border.
    above = labelled.agg(F.min(F.when(fitted.strength() > border, fitted.strength()))).first()[0]
    return Ranking(fitted.weights, border if above is None else (border + above) / 2, border_score)
