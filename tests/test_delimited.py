"""Headed delimited files: round trip, tokens per column, malformed lines."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.rows import frame, raw_schema, valid_row
from traitlake.sources import delimited


def test_round_trip_and_namibia(spark, tmp_path):
    schema = raw_schema()
    rows = [valid_row(1), valid_row(2, country="NA", EXT1=None), valid_row(3, country=None)]
    df = frame(spark, rows)
    path = str(tmp_path / "tsv")
    delimited.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, schema)
    got = {r.respondent_id: r for r in back.collect()}
    assert got[2].country == "NA" and got[2].EXT1 is None and got[3].country is None
    assert back.exceptAll(df).count() == 0
    pandas_like = delimited.read_delimited(spark, path, schema, null_tokens={"country": ("", "NA")})
    assert pandas_like.filter(F.col("country").isNull()).count() == 2


def test_malformed_lines_are_reported(spark, tmp_path):
    path = tmp_path / "f.tsv"
    # Made-up file: a header, two good lines, one line with a field too many and one too few.
    path.write_text("a\tb\n1\tx\n2\ty\n3\tz\textra\n4\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    r = delimited.delimited_dry_run(spark, str(path), schema).first()
    assert (r.rows, r.columns, r.malformed_lines) == (4, 2, 2)
    read = delimited.read_delimited(spark, str(path), schema)
    assert sorted(map(tuple, read.collect())) == [(1, "x"), (2, "y")]
    assert read.count() == 2 and read.select("a").count() == 2
