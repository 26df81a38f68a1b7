"""Pick one row per key without collecting a key's rows into one task.

``first_copy`` is a grouped ``min`` over a struct that starts with the ordering
columns. The aggregate runs map-side first, so a key holding a large share of
all rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copy(
    df: DataFrame,
    key: str | tuple[str, ...] = "respondent_id",
    order: tuple[str, ...] = ("loaded_at", "source_file"),
    carry: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (NULLs first).

    ``carry`` lists the other columns to return; by default all of them. Rows
    that tie on ``order`` must be equal in ``carry``, since any of them may be
    returned.
    """
    keys = (key,) if isinstance(key, str) else tuple(key)
    if carry is None:
        carry = tuple(c for c in df.columns if c not in keys and c not in order)
    picked = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + carry])
