"""Date expressions for test dates and month partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def test_date(col: str = "dateload") -> Column:
    """Calendar date of the test start; NULL stays NULL."""
    return F.to_date(F.col(col)).alias("test_date")


def year_month(col: str | Column = "test_date") -> Column:
    """``yyyy-MM`` of a date, the partition key; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM").alias("year_month")


def utc_run_stamp() -> str:
    """Current UTC time as ``yyyy-MM-ddTHH:mm:ssZ``, one value per run."""
    from datetime import datetime, timezone

    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
