"""Audits of the raw store: repeated submissions and content fingerprints."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.spec import BIG_FIVE, Questionnaire, raw_columns


def duplicate_submissions(raw: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per respondent_id stored two or more times: copies, files, exact copies,
    first and last load, and whether the questionnaire content differs.

    Each row's questionnaire content is reduced to a fingerprint first, so only
    five narrow columns are shuffled.
    """
    narrow = raw.select("respondent_id", "source_file", "loaded_at", content_key(raw, raw_columns(spec)).alias("content"))
    distinct_rows = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("n"))
    out = distinct_rows.groupBy("respondent_id").agg(
        F.sum("n").alias("copies"),
        F.count_distinct("source_file").alias("files"),
        (F.sum("n") - F.count(F.lit(1))).alias("exact_copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.min("content") != F.max("content")).alias("content_differs"),
    )
    return out.where("copies >= 2")


def row_text(df: DataFrame, cols: tuple[str, ...], sep: str = "|") -> Column:
    """Canonical text of a row: doubles as decimal(20,4), dates as yyyy-MM-dd, NULL as \\N.

    Neighbouring doubles are cast as one array: the generated code is then a
    short loop, where one cast for each column is too long to be compiled.
    """
    types = dict(df.dtypes)
    parts = []
    for is_number, group in groupby(cols, lambda c: types[c] in ("double", "float")):
        if is_number:
            texts = F.array(*group).cast("array<decimal(20,4)>").cast("array<string>")
            parts.append(F.array_join(texts, sep, "\\N"))
            continue
        for c in group:
            v = F.date_format(F.col(c), "yyyy-MM-dd") if types[c] == "date" else F.col(c).cast("string")
            parts.append(F.coalesce(v, F.lit("\\N")))
    return F.concat_ws(sep, *parts)


def row_value(df: DataFrame, cols: tuple[str, ...]) -> Column:
    """The first 15 hex digits of the MD5 of the row text, as an integer."""
    return F.conv(F.substring(F.md5(row_text(df, cols)), 1, 15), 16, 10).cast("decimal(38,0)")


def content_checksum(df: DataFrame, cols: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Order-independent checksum: the sum over rows of their row values; repeats included."""
    value = row_value(df, cols)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(value), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum"),
    )


def content_key(df: DataFrame, cols: tuple[str, ...]) -> Column:
    """A 256-bit fingerprint of the given columns; NULLs match NULLs, 0.0 matches -0.0, positions matter."""
    types = dict(df.dtypes)

    def exact(c: str) -> Column:
        if types[c] == "double":
            return (F.col(c) + F.lit(0.0)).alias(c)  # adding zero turns -0.0 into 0.0
        # As JSON, times would lose their microseconds.
        return F.col(c).cast("string").alias(c) if types[c].startswith("timestamp") else F.col(c)

    values = [exact(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*values)), 256)
