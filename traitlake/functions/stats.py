"""Aggregate expressions that stay defined on degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson r; NULL when a side is constant or fewer than two rows exist.

    Spark's ``corr`` divides by zero on a constant column under ANSI mode, so r
    is built from the sample covariance and deviations with ``try_divide``.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def share_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as double; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
