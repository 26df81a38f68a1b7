"""Audits of published results against their SQL, and loads whose first rows are all invalid."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tests.rows import frame, valid_row
from traitlake.operators import scores
from traitlake.plans import audits, bronze_jobs, silver_gold
from traitlake.sources import tables
from traitlake.spec import BIG_FIVE


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["manifest_audit", "monthly_mean_restatement", "item_bias_by_country"])
def test_matches_reference(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    assert_same(getattr(audits, name)(spark, d), duck(d), getattr(audits, f"{name.upper()}_SQL"))


def test_short_form_is_the_best_of_all_sets(spark, small_dir):
    keyed = scores.keyed_rows(tables.responses(spark, small_dir)).toPandas()
    found = {r.trait: r for r in audits.short_form_selection(spark, small_dir).collect()}
    for trait in BIG_FIVE.traits:
        whole = keyed[list(trait.items)].sum(axis=1)
        r = {s: np.corrcoef(keyed[list(s)].sum(axis=1), whole)[0, 1] for s in combinations(trait.items, 4)}
        best = max(r, key=r.get)
        assert found[trait.code]["items"] == list(best) and abs(found[trait.code].r - r[best]) < 1e-9
        assert found[trait.code].respondents == len(keyed)


def test_a_missing_column_fails_the_read_back(spark, tmp_path):
    path = str(tmp_path / "bronze")
    rows = bronze_jobs.bronze_rows(frame(spark, [valid_row(1), valid_row(2)]), "2024-01-01T00:00:00Z")
    rows.drop("lat", "lon").write.partitionBy("year_month").parquet(path)
    with pytest.raises(bronze_jobs.ReadBackError):
        bronze_jobs.verify_read_back(spark, path, 2, len(rows.columns), rows.schema)


def test_loads_survive_a_first_batch_without_valid_rows(spark, tmp_path):
    bad, good = frame(spark, [valid_row(1, IPC=2)]), frame(spark, [valid_row(2)])
    silver, bronze = str(tmp_path / "silver"), str(tmp_path / "bronze")
    assert silver_gold.read_silver(spark, silver).count() == 0
    assert bronze_jobs.incremental_append(bad, bronze).count() == 0
    for batch, stored in ((bad, 0), (good, 1), (good, 1)):
        silver_gold.merge_new_respondents(batch, silver)
        assert silver_gold.read_silver(spark, silver).count() == stored
        assert bronze_jobs.incremental_append(batch, bronze).count() == stored


def test_negative_zero_is_stored_once(spark, tmp_path):
    rows = [valid_row(i, lat_appx_lots_of_err=lat) for i, lat in enumerate((0.0, -0.0))]
    assert bronze_jobs.incremental_append(frame(spark, rows), str(tmp_path / "bronze")).count() == 1
