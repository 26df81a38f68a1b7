"""Gold from the loads' moments against a full rebuild."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from traitlake.plans import gold_loads


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_reference(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(gold_loads.gold_incremental_refresh(spark, data_dir), duck(data_dir), gold_loads.GOLD_INCREMENTAL_REFRESH_SQL)
