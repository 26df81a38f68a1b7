"""Properties over generated submissions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import ITEMS, frame, valid_row
from traitlake.functions import scoring
from traitlake.operators import scores
from traitlake.spec import BIG_FIVE

answers = st.lists(st.sampled_from([1.0, 2.0, 2.5, 3.0, 4.0, 5.0]), min_size=50, max_size=50)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(answers, min_size=1, max_size=6))
def test_keying_twice_is_identity_and_sums_stay_in_range(spark, sheets):
    rows = [valid_row(i, **dict(zip(ITEMS, a))) for i, a in enumerate(sheets)]
    df = frame(spark, rows)
    keyed = df.select("respondent_id", *scoring.keyed_answers(BIG_FIVE))
    twice = keyed.select("respondent_id", *scoring.keyed_answers(BIG_FIVE))
    assert twice.exceptAll(df.select("respondent_id", *ITEMS)).count() == 0
    s = scores.trait_scores(df).collect()
    assert all(10 <= r[f"{t.key}_sum"] <= 50 for r in s for t in BIG_FIVE.traits)


def test_all_fives_gives_the_keyed_sums(spark):
    r = scores.trait_scores(frame(spark, [valid_row(**{c: 5.0 for c in ITEMS})])).first()
    assert [r.ext_sum, r.est_sum, r.agr_sum, r.csn_sum, r.opn_sum] == [30.0, 18.0, 34.0, 34.0, 38.0]


def test_first_copy_prefers_earliest_valid_load(spark):
    import datetime

    rows = [
        valid_row(1, EXT1=1.0, source_file="b", loaded_at=datetime.datetime(2017, 1, 2)),
        valid_row(1, EXT1=2.0, source_file="a", loaded_at=datetime.datetime(2017, 1, 2)),
        valid_row(1, EXT1=0.0, source_file="0", loaded_at=datetime.datetime(2016, 1, 1)),
    ]
    r = scores.keyed_rows(frame(spark, rows)).collect()
    assert len(r) == 1 and r[0].EXT1 == 2.0


def test_month_counts_add_up(spark, small_dir):
    from traitlake.plans import cleaning

    total = cleaning.clean_rows(spark, small_dir).count()
    assert sum(r.rows for r in cleaning.rows_per_month(spark, small_dir).collect()) == total
