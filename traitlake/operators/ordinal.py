"""Models of ordered answers: item response curves and polychoric correlations.

Both read the respondents' answers in Spark, which returns sums whose size
depends on the questionnaire alone; the models are fitted to these sums.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlake.sources import storage
from traitlake.spec import BIG_FIVE, Questionnaire

#: Trait levels at which response curves are evaluated, in standard deviations, and their normal weights.
LEVELS = np.linspace(-6, 6, 81)
LEVEL_WEIGHTS = np.exp(-(LEVELS**2) / 2) / np.exp(-(LEVELS**2) / 2).sum()


def summed(rows: DataFrame, size: int, values: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``rows`` of ``values(batch)``, an array of ``size`` numbers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += values(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "value"])

    sums = rows.mapInArrow(add_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size)
    result[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return result


def whole_answers(keyed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """(answers): every row of ``keyed`` without a fractional answer, as places on the scale from 0, in item order."""
    places = F.transform(F.array(*spec.items), lambda x: x - spec.scale_min)
    rows = keyed.select(places.alias("answers")).where(F.forall("answers", lambda x: x == F.floor(x)))
    return rows.select(F.col("answers").cast("array<int>").alias("answers"))


# -- graded response model -------------------------------------------------------


def answer_chances(slope: float, cuts: np.ndarray) -> np.ndarray:
    """The probability of each answer (rows) at each trait level; ``cuts`` are thresholds times slope."""
    at_least = 1 / (1 + np.exp(cuts[:, None] - slope * LEVELS))
    edge = np.ones((1, len(LEVELS)))
    return np.maximum(-np.diff(np.concatenate([edge, at_least, 0 * edge]), axis=0), 1e-300)


def best_curve(counts: np.ndarray, slope: float, cuts: np.ndarray) -> tuple[float, np.ndarray]:
    """The slope and cuts that make ``counts`` (answers by trait levels) likeliest, by Fisher scoring."""
    likelihood = lambda p: (counts * np.log(p)).sum()
    chances = answer_chances(slope, cuts)
    for _ in range(20):
        above = np.cumsum(chances[::-1], axis=0)[::-1][1:]
        steep = above * (1 - above)
        each = counts / chances
        pull = steep * (each[1:] - each[:-1])
        inverse = counts.sum(axis=0) / chances
        weight = np.zeros((len(cuts), len(cuts), len(LEVELS)))
        own = np.arange(len(cuts))
        weight[own, own] = steep**2 * (inverse[1:] + inverse[:-1])
        weight[own[:-1], own[1:]] = weight[own[1:], own[:-1]] = -steep[:-1] * steep[1:] * inverse[1:-1]
        gradient = np.concatenate([[(pull * LEVELS).sum()], -pull.sum(axis=1)])
        information = np.empty((len(cuts) + 1,) * 2)
        information[0, 0] = (weight * LEVELS**2).sum()
        information[0, 1:] = information[1:, 0] = -(weight * LEVELS).sum(axis=(1, 2))
        information[1:, 1:] = weight.sum(axis=2)
        move = np.linalg.lstsq(information, gradient, rcond=None)[0]
        before = likelihood(chances)
        for _ in range(30):
            new_slope, new_cuts = slope + move[0], cuts + move[1:]
            if new_slope > 0 and (np.diff(new_cuts) > 0).all() and likelihood(new := answer_chances(new_slope, new_cuts)) >= before:
                slope, cuts, chances = new_slope, new_cuts, new
                break
            move /= 2
        if np.abs(move).max() < 1e-7:
            break
    return slope, cuts


def _free(slope: float, cuts: np.ndarray) -> np.ndarray:
    """The same curve as numbers that may take any value; an item that separates nobody keeps a slope of a thousandth."""
    return np.concatenate([[np.log(max(slope, 1e-3)), cuts[0]], np.log(np.diff(cuts))])


def _bound(free: np.ndarray) -> tuple[float, np.ndarray]:
    return float(np.exp(free[0])), np.cumsum(np.concatenate([free[1:2], np.exp(free[2:])]))


def expected_answers(patterns: DataFrame, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each answer is expected at each trait level, and each trait's log-likelihood.

    ``patterns`` holds trait (its place), answers (to the trait's items) and n;
    ``chances`` is indexed by trait, item, answer and level.
    """
    traits, items, scale, levels = chances.shape
    logs, weights = np.log(chances).reshape(traits, items * scale, levels), LEVEL_WEIGHTS

    def values(batch: pa.RecordBatch) -> np.ndarray:
        trait, n = batch["trait"].to_numpy(), batch["n"].to_numpy()
        cells = batch["answers"].flatten().to_numpy().reshape(-1, items) + scale * np.arange(items)
        given = np.zeros((len(n), items * scale))
        np.put_along_axis(given, cells, 1.0, axis=1)
        expected, likelihood = np.zeros(logs.shape), np.zeros(traits)
        for t in np.unique(trait):
            rows = trait == t
            joint = given[rows] @ logs[t]
            most = joint.max(axis=1, keepdims=True)
            joint = np.exp(joint - most) * weights
            whole = joint.sum(axis=1, keepdims=True)
            expected[t] = given[rows].T @ (joint * (n[rows, None] / whole))
            likelihood[t] = n[rows] @ (np.log(whole) + most)[:, 0]
        return np.concatenate([expected.ravel(), likelihood])

    sums = summed(patterns, chances.size + traits, values)
    return sums[:-traits].reshape(chances.shape), sums[-traits:]


def graded_response_model(
    keyed: DataFrame, spec: Questionnaire = BIG_FIVE, first_slope: float = 1.0, tolerance: float = 1e-4, most_passes: int = 300
) -> DataFrame:
    """Each item's discrimination and thresholds, fitted per trait by maximum likelihood.

    ``keyed`` holds the keyed answers; rows with a fractional one are left out.
    A respondent's trait level is standard normal, and an answer is at least k
    with probability ``1 / (1 + exp(-discrimination * (level - threshold_k)))``.
    Returns item, trait, respondents, discrimination and thresholds, one from
    each answer value to the next. A threshold is NULL beside a value that
    nobody gave, and the discrimination where all gave the same one.

    Expectation-maximisation over the distinct answer patterns: Spark sums the
    expected answers at fixed trait levels, from which the curves follow. Each
    three passes, the steps made so far are extended; where that lowers the
    likelihood, the plain steps count. ``first_slope`` is where the fit starts
    and does not change its result.
    """
    spark, scale = keyed.sparkSession, int(spec.scale_max - spec.scale_min) + 1
    sizes = {t.n_items for t in spec.traits}
    if len(sizes) != 1:
        raise ValueError("traits must have equally many items")
    n_items = sizes.pop()
    parts = [F.struct(F.lit(i).alias("trait"), F.slice("answers", 1 + i * n_items, n_items).alias("answers")) for i in range(len(spec.traits))]
    patterns = storage.save(
        whole_answers(keyed, spec).select(F.inline(F.array(*parts))).groupBy("trait", "answers").agg(F.count("*").alias("n")), "answer_patterns"
    )
    shape = (len(spec.traits), n_items, scale)
    given = expected_answers(patterns, np.ones((*shape, len(LEVELS))))[0].sum(axis=3).round().reshape(-1, scale)
    used = [np.flatnonzero(row) for row in given]
    fitted = [i for i, values in enumerate(used) if len(values) > 1]

    def start(i: int) -> np.ndarray:
        share = np.cumsum(given[i][used[i]])[:-1] / given[i].sum()
        return _free(first_slope, np.log(share / (1 - share)))

    def em_step(curves: dict[int, np.ndarray]) -> tuple[dict[int, np.ndarray], np.ndarray]:
        chances = np.ones((len(used), scale, len(LEVELS)))
        for i, free in curves.items():
            chances[i, used[i]] = answer_chances(*_bound(free))
        expected, likelihood = expected_answers(patterns, chances.reshape(*shape, -1))
        expected = expected.reshape(chances.shape)
        return {i: _free(*best_curve(expected[i, used[i]], *_bound(free))) for i, free in curves.items()}, likelihood

    curves = {i: start(i) for i in fitted}
    for _ in range(most_passes // 3 if fitted else 0):
        one, _ = em_step(curves)
        if max(np.abs(one[i] - curves[i]).max() for i in fitted) < tolerance:
            curves = one
            break
        two, reached = em_step(one)
        ahead = {}
        for trait in range(len(spec.traits)):
            members = [i for i in fitted if i // n_items == trait]
            if members:
                step = {i: one[i] - curves[i] for i in members}
                bend = {i: two[i] - one[i] - step[i] for i in members}
                size = lambda parts: np.sqrt(sum((part**2).sum() for part in parts.values()))
                reach = max(size(step) / max(size(bend), 1e-12), 1.0)
                ahead |= {i: curves[i] + 2 * reach * step[i] + reach**2 * bend[i] for i in members}
        further, likelihood = em_step(ahead)
        curves = {i: further[i] if likelihood[i // n_items] >= reached[i // n_items] else two[i] for i in fitted}
    else:
        if fitted:
            raise RuntimeError(f"no stable fit after {most_passes} passes")

    rows = []
    for i, item in enumerate(spec.items):
        slope, thresholds = None, [None] * (scale - 1)
        if i in curves:
            slope, cuts = _bound(curves[i])
            for at, (low, high) in enumerate(itertools.pairwise(used[i])):
                if high == low + 1:
                    thresholds[low] = float(cuts[at] / slope)
        rows.append((item, spec.trait_of(item).code, int(given[i].sum()), slope, thresholds))
    return spark.createDataFrame(rows, "item string, trait string, respondents long, discrimination double, thresholds array<double>")


# -- polychoric correlations -----------------------------------------------------


def pair_counts(answers: DataFrame, items: int, scale: int) -> np.ndarray:
    """How often two answers to two items come together: item, answer, item, answer."""

    def values(batch: pa.RecordBatch) -> np.ndarray:
        cells = batch["answers"].flatten().to_numpy().reshape(-1, items) + scale * np.arange(items)
        given = np.zeros((len(cells), items * scale))
        np.put_along_axis(given, cells, 1.0, axis=1)
        return (given.T @ given).ravel()

    return summed(answers, (items * scale) ** 2, values).reshape(items, scale, items, scale)


def likeliest_correlations(tables: np.ndarray, steps: int = 1000) -> np.ndarray:
    """The correlation of two normal values under each table of answer counts; NaN where an item has one answer.

    Both values are cut so that the answer shares are met. The share of pairs
    below two cuts grows with the correlation by the joint density there, so
    one sum along the correlations from 0 outwards gives all likelihoods.
    """
    normal = NormalDist()
    shares = [np.cumsum(tables.sum(axis=axis), axis=1)[:, :-1] / tables.sum(axis=(1, 2))[:, None] for axis in (2, 1)]
    cut = np.vectorize(lambda p: -40.0 if p <= 0 else 40.0 if p >= 1 else normal.inv_cdf(p), otypes=[float])
    a, b = cut(shares[0])[:, :, None, None], cut(shares[1])[:, None, :, None]
    angle = np.linspace(0, np.pi / 2 - 1e-6, 2 * steps + 1)
    found = []
    for sign in (-1, 1):
        density = np.exp(-(a**2 + b**2 - 2 * sign * a * b * np.sin(angle)) / (2 * np.cos(angle) ** 2)) / (2 * np.pi)
        pieces = (density[..., :-1:2] + 4 * density[..., 1::2] + density[..., 2::2]) * angle[2] / 6
        grown = np.concatenate([np.zeros((*pieces.shape[:3], 1)), np.cumsum(pieces, axis=3)], axis=3)
        below = np.zeros((len(tables), *(n + 1 for n in tables.shape[1:]), steps + 1))
        below[:, 1:-1, 1:-1] = (shares[0][:, :, None] * shares[1][:, None, :])[..., None] + sign * grown
        below[:, -1, 1:-1], below[:, 1:-1, -1], below[:, -1, -1] = shares[1][..., None], shares[0][..., None], 1.0
        chances = np.maximum(np.diff(np.diff(below, axis=1), axis=2), 1e-15)
        found.append(np.einsum("pij,pijr->pr", tables, np.log(chances)))
    likelihood = np.concatenate([found[0][:, :0:-1], found[1]], axis=1)
    angles = np.concatenate([-angle[:0:-2], angle[::2]])
    best = likelihood.argmax(axis=1)
    # A parabola through the best value and its neighbours.
    inner = np.clip(best, 1, len(angles) - 2)
    low, mid, high = (np.take_along_axis(likelihood, (inner + d)[:, None], 1)[:, 0] for d in (-1, 0, 1))
    bend = low - 2 * mid + high
    shift = np.where((best == inner) & (bend < 0), (low - high) / (2 * np.where(bend < 0, bend, -1.0)), 0.0)
    result = np.sin(angles[best] + shift * angle[2])
    several = [(tables.sum(axis=axis) > 0).sum(axis=1) > 1 for axis in (1, 2)]
    return np.where(several[0] & several[1], result, np.nan)


def polychoric_correlations(keyed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """(item_a, item_b, respondents, r) for each pair of items, their keyed answers taken as ordered.

    Rows with a fractional answer are left out. ``r`` is the correlation of two
    normal values, cut into answers, that makes the pair's counts likeliest;
    NULL when either item has fewer than two distinct answers.
    """
    items, scale = len(spec.items), int(spec.scale_max - spec.scale_min) + 1
    counts = pair_counts(whole_answers(keyed, spec), items, scale)
    pairs = list(itertools.combinations(range(items), 2))
    respondents = int(counts[0, :, 0].sum())
    found = np.full(len(pairs), np.nan)
    for at in range(0, len(pairs) if respondents else 0, 64):
        found[at : at + 64] = likeliest_correlations(np.stack([counts[i, :, j] for i, j in pairs[at : at + 64]]))
    rows = [(spec.items[i], spec.items[j], respondents, None if np.isnan(r) else float(r)) for (i, j), r in zip(pairs, found)]
    return keyed.sparkSession.createDataFrame(rows, "item_a string, item_b string, respondents long, r double")
