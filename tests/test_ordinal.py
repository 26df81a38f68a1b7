"""Graded response model and polychoric correlations on simulated answers."""

from __future__ import annotations

import numpy as np
import pytest

from traitlake.operators import ordinal
from traitlake.spec import Questionnaire, Trait

SPEC = Questionnaire((Trait("A", "a", (), 5), Trait("B", "b", (), 5)))


def simulated(spark, n=6000):
    """Answers under known curves: slopes 0.6 to 2.2; nobody gives a 1 to B1, a 3 to B2 or anything but 5 to B3."""
    draw = np.random.default_rng(11)
    slopes = np.linspace(0.6, 2.2, 10)
    thresholds = np.array([-1.5, -0.4, 0.3, 1.2]) + np.linspace(-0.5, 0.5, 10)[:, None]
    level = draw.normal(size=(2, n))[np.repeat([0, 1], 5)]
    at_least = 1 / (1 + np.exp(-slopes[:, None, None] * (level[:, None] - thresholds[:, :, None])))
    answers = 1.0 + (draw.random((10, 1, n)) < at_least).sum(axis=1)
    answers[5][answers[5] == 1], answers[6][answers[6] == 3], answers[7][:] = 2, 4, 5
    rows = [tuple(map(float, row)) for row in answers.T]
    odd = [(2.5, *rows[0][1:])] * 50
    return answers, slopes, thresholds, spark.createDataFrame(rows + odd, ", ".join(f"{i} double" for i in SPEC.items))


def log_likelihood(answers, slopes, thresholds):
    """The log-likelihood of whole rows, over finer trait levels than the fit uses."""
    level = np.linspace(-7, 7, 401)
    weight = np.exp(-(level**2) / 2)
    logs = 0
    for given, slope, cuts in zip(answers, slopes, thresholds):
        above = 1 / (1 + np.exp(-slope * (level - np.array(cuts)[:, None])))
        chances = -np.diff(np.concatenate([np.ones((1, 401)), above, np.zeros((1, 401))]), axis=0)
        logs = logs + np.log(chances)[given.astype(int) - 1]
    return np.log(np.exp(logs) @ (weight / weight.sum())).sum()


def test_graded_response_model(spark):
    answers, slopes, thresholds, keyed = simulated(spark)
    fits = [{r.item: r for r in ordinal.graded_response_model(keyed, SPEC, first_slope=s).collect()} for s in (1.0, 3.0)]
    for item in SPEC.items:
        one, two = (fit[item] for fit in fits)
        assert one.respondents == 6000
        if one.discrimination is not None:
            assert two.discrimination == pytest.approx(one.discrimination, rel=0.005)
            assert [t for t in two.thresholds if t] == pytest.approx([t for t in one.thresholds if t], abs=0.01)
    assert fits[0]["B1"].thresholds[0] is None and None not in fits[0]["B1"].thresholds[1:]
    assert [t is None for t in fits[0]["B2"].thresholds] == [False, True, True, False]
    assert fits[0]["B3"].discrimination is None and fits[0]["B3"].thresholds == [None] * 4
    # No small change to any parameter of the first trait is likelier.
    a = [fits[0][item].discrimination for item in SPEC.items[:5]]
    b = [fits[0][item].thresholds for item in SPEC.items[:5]]
    assert a == pytest.approx(slopes[:5], rel=0.15)
    assert np.array(b) == pytest.approx(thresholds[:5], abs=0.25)
    best = log_likelihood(answers[:5], a, b)
    for i in range(5):
        for factor in (0.98, 1.02):
            assert log_likelihood(answers[:5], [x * factor if j == i else x for j, x in enumerate(a)], b) < best
        for k in range(4):
            for shift in (-0.05, 0.05):
                moved = [[t + shift * (j == i and m == k) for m, t in enumerate(row)] for j, row in enumerate(b)]
                assert log_likelihood(answers[:5], a, moved) < best


def test_models_without_rows(spark):
    _, _, _, keyed = simulated(spark, 1)
    none = keyed.limit(0)
    assert {(r.respondents, r.discrimination) for r in ordinal.graded_response_model(none, SPEC).collect()} == {(0, None)}
    assert {(r.respondents, r.r) for r in ordinal.polychoric_correlations(none, SPEC).collect()} == {(0, None)}


def test_polychoric_correlations_recover_the_true_ones(spark):
    draw = np.random.default_rng(4)
    n, true = 40_000, {("A1", "A2"): 0.7, ("A1", "A3"): -0.3, ("A1", "A4"): 0.0, ("A1", "A5"): 0.95}
    values = draw.normal(size=(10, n))
    for (_, item), r in true.items():
        at = SPEC.items.index(item)
        values[at] = r * values[0] + np.sqrt(1 - r * r) * values[at]
    answers = 1.0 + (values[:, None] > np.array([-1.2, -0.2, 0.5, 1.4])[:, None]).sum(axis=1)
    answers[5], answers[6], answers[7] = 6 - answers[0], answers[0], 3.0
    keyed = spark.createDataFrame([tuple(map(float, row)) for row in answers.T], ", ".join(f"{i} double" for i in SPEC.items))
    found = {(r.item_a, r.item_b): r.r for r in ordinal.polychoric_correlations(keyed, SPEC).collect()}
    assert len(found) == 45
    for pair, r in true.items():
        assert found[pair] == pytest.approx(r, abs=0.02)
    assert found["A1", "B1"] == pytest.approx(-1, abs=1e-3) and found["A1", "B2"] == pytest.approx(1, abs=1e-3)
    assert found["A2", "B1"] == pytest.approx(-found["A1", "A2"], abs=1e-6)
    assert found["A1", "B3"] is None


def test_polychoric_correlation_of_two_by_two_tables():
    """With both cuts at the median, the share below both is 1/4 + arcsin(r) / (2 pi)."""
    for r in (-0.9, -0.2, 0.0, 0.5, 0.99):
        both = 0.25 + np.arcsin(r) / (2 * np.pi)
        table = 1e6 * np.array([[both, 0.5 - both], [0.5 - both, both]])
        assert ordinal.likeliest_correlations(table[None])[0] == pytest.approx(r, abs=1e-4)
