"""Queries without reference SQL, checked by brute force, error bounds or properties."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from traitlake.operators import items, ranks, scores
from traitlake.plans import scoring, silver_gold
from traitlake.sources import tables
from traitlake.spec import BIG_FIVE


@pytest.fixture(scope="module")
def keyed_pdf(spark, small_dir):
    return scores.keyed_rows(tables.responses(spark, small_dir)).toPandas()


def test_careless_indices_match_brute_force(spark, small_dir):
    raw = tables.responses(spark, small_dir)
    got = {r.respondent_id: r for r in scoring.careless_responders(spark, small_dir).collect()}
    base = scores.base_rows(raw, [F.col(c) for c in BIG_FIVE.items + BIG_FIVE.timings]).toPandas()
    assert len(got) == len(base)
    for row in base.to_dict("records"):
        answers = [row[c] for c in BIG_FIVE.pages]
        best = run = 1
        for a, b in zip(answers, answers[1:]):
            run = run + 1 if a == b else 1
            best = max(best, run)
        g = got[int(row["respondent_id"])]
        assert g.longstring == best
        assert g.distinct_answers == len(set(answers))
        assert math.isclose(g.answer_sd, float(np.std(answers, ddof=1)), rel_tol=1e-9, abs_tol=1e-12)
        timings = [row[c] for c in BIG_FIVE.timings]
        assert g.total_item_ms == sum(0.0 if v is None or v != v else v for v in timings)


def test_speed_deciles_partition_respondents_in_order(spark, small_dir):
    dec = scoring.response_speed_deciles(spark, small_dir).orderBy("decile").collect()
    n = sum(r.respondents for r in dec)
    assert [r.decile for r in dec] == list(range(1, 11))
    assert all(abs(r.respondents - n / 10) <= 1 for r in dec)
    assert all(a.max_total_ms <= b.min_total_ms for a, b in zip(dec, dec[1:]))


def test_global_position_is_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    pos = ranks.with_global_position(df, ("k", "id")).collect()
    assert sorted(r.position for r in pos) == list(range(1, 1001))
    assert all(r.position == r.k + 1 for r in pos)


def test_approx_quantiles_within_stated_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = scoring.trait_quantiles_approx(spark, d).collect()
    base = scores.base_rows(tables.responses(spark, d), scores.sum_columns() + [F.col("country")]).toPandas()
    assert got
    for r in got:
        vals = base.loc[base.country == r.country, f"{r.trait.lower()}_sum"].to_numpy()
        n = len(vals)
        assert n >= 30 and r.score in set(vals)
        assert (vals < r.score).sum() <= (r.q + 0.01) * n
        assert (vals <= r.score).sum() >= (r.q - 0.01) * n


def test_distinct_respondents_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.year_month: r.respondents_approx for r in scoring.distinct_respondents_approx(spark, d).collect()}
    raw = tables.responses(spark, d).select(F.date_format(F.to_date("dateload"), "yyyy-MM").alias("m"), "respondent_id")
    exact = {r.m: r.n for r in raw.groupBy("m").agg(F.count_distinct("respondent_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_correlation_matrix_and_eigenvalues(spark, small_dir, keyed_pdf):
    m = items.correlation_matrix(scores.keyed_rows(tables.responses(spark, small_dir)))
    want = np.corrcoef(keyed_pdf[list(BIG_FIVE.items)].to_numpy().T)
    assert np.allclose(m, want, atol=1e-9)
    eig = scoring.item_correlation_eigenvalues(spark, small_dir).orderBy("component").collect()
    vals = [r.eigenvalue for r in eig]
    assert len(vals) == 50 and vals == sorted(vals, reverse=True)
    assert math.isclose(sum(vals), 50.0, rel_tol=1e-9)
    assert math.isclose(eig[-1].cumulative, 1.0, rel_tol=1e-9)


def test_zero_variance_item_gives_null_correlations_and_no_eigenvalues(spark):
    from tests.rows import frame, valid_row

    rows = [valid_row(i, EXT1=float(1 + i % 5), EXT2=float(1 + (i * 3) % 5)) for i in range(10)]
    keyed = scores.keyed_rows(frame(spark, rows))
    pairs = {(r.item_a, r.item_b): r.r for r in items.correlation_pairs(keyed).collect()}
    assert pairs[("EXT1", "EST1")] is None and pairs[("EXT1", "EXT2")] is not None
    assert items.eigen_table(spark, items.correlation_matrix(keyed), 50).count() == 0


def test_gold_refresh_writes_every_table(spark, small_dir):
    got = {r.table: r.rows for r in silver_gold.gold_refresh(spark, small_dir).collect()}
    assert got["trait_summary"] == 5 and got["trait_correlations"] == 10 and got["speed_score_correlation"] == 5
    assert got["trait_summary_by_month"] == 5 * scoring.trait_summary_by_month(spark, small_dir).select("year_month").distinct().count()


def test_spec_from_definition_table_matches_builtin(spark, small_dir):
    spec = tables.questionnaire(spark, small_dir)
    assert spec.items == BIG_FIVE.items and spec.reversed == BIG_FIVE.reversed and spec.pages == BIG_FIVE.pages
