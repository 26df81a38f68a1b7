"""Cleaning rules at their boundaries, derived columns and the clean plan."""

from __future__ import annotations

import datetime

import pytest

from tests.rows import frame, valid_row
from traitlake.operators import clean
from traitlake.spec import BIG_FIVE

KEEP = [
    {},
    {"EXT1": 1.0},
    {"EXT1": 5.0},
    {"EXT1": 2.5},
    {"testelapse": 60.0},
    {"testelapse": 3600.0},
    {"country": "NA"},
]
DROP = [
    {"EXT1": 0.0},
    {"OPN10": 6.0},
    {"AGR3": None},
    {"CSN2": float("nan")},
    {"testelapse": 59.0},
    {"testelapse": 3601.0},
    {"testelapse": None},
    {"country": None},
    {"country": ""},
    {"country": " "},
    {"IPC": 0},
    {"IPC": 2},
    {"IPC": None},
]


@pytest.mark.parametrize("change", KEEP, ids=str)
def test_kept(spark, change):
    assert clean.clean(frame(spark, [valid_row(**change)])).count() == 1


@pytest.mark.parametrize("change", DROP, ids=str)
def test_dropped(spark, change):
    assert clean.clean(frame(spark, [valid_row(**change)])).count() == 0


def test_rejection_flags_name_every_failed_rule(spark):
    df = frame(spark, [valid_row(1, EXT1=0.0, IPC=None), valid_row(2)])
    rows = clean.rejected(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.bad_items, r.bad_duration, r.bad_country, r.bad_ipc) == (True, False, False, True)


def test_clean_columns_and_derived_values(spark):
    df = clean.clean(frame(spark, [valid_row()]))
    assert df.columns == list(clean.clean_columns(BIG_FIVE))
    assert len(df.columns) == 60
    r = df.first()
    assert r.test_date == datetime.date(2016, 12, 31)
    assert [r[f"{t.key}_response_ms"] for t in BIG_FIVE.traits] == [10_000.0] * 5


def test_timing_sums_treat_null_as_zero_and_keep_negatives(spark):
    rows = [
        valid_row(1, EXT3_E=None),
        valid_row(2, **{f"EXT{i}_E": None for i in range(1, 11)}),
        valid_row(3, EXT5_E=-20_000.0),
    ]
    got = dict(clean.clean(frame(spark, rows), keep=("respondent_id",)).select("respondent_id", "ext_response_ms").collect())
    assert got == {1: 9_000.0, 2: 0.0, 3: -11_000.0}


def test_month_key_boundary(spark):
    rows = [valid_row(1), valid_row(2, dateload=datetime.datetime(2017, 1, 1, 0, 0, 0))]
    df = clean.with_partition_key(clean.clean(frame(spark, rows), keep=("respondent_id",)))
    got = dict(df.select("respondent_id", "year_month").collect())
    assert got == {1: "2016-12", 2: "2017-01"}


def test_null_dateload_passes_the_view(spark):
    df = clean.clean(frame(spark, [valid_row(dateload=None)]))
    assert df.count() == 1 and df.first().test_date is None


def test_clean_adds_no_shuffle_and_pushes_bounds(spark, small_dir):
    from traitlake.sources import tables

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = clean.clean(tables.responses(spark, small_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(testelapse,60.0)" in plan and "EqualTo(IPC,1)" in plan
    assert "LessThanOrEqual(OPN10,5.0)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
