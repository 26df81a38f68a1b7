"""The questionnaire definition as read from its table."""

from __future__ import annotations

import pytest

from traitlake.sources import tables
from traitlake.spec import BIG_FIVE, questionnaire_from_items, raw_columns


def test_definition_is_checked_against_the_raw_columns(spark, small_dir):
    items = tables.read_table(spark, small_dir, "questionnaire_items")
    assert questionnaire_from_items(items, raw_columns()).items == BIG_FIVE.items
    with pytest.raises(ValueError, match="without a column"):
        questionnaire_from_items(items, BIG_FIVE.items[1:])
    with pytest.raises(ValueError, match="repeats"):
        questionnaire_from_items(items.union(items), BIG_FIVE.items)
