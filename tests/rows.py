"""Hand-built raw submissions for rule-boundary tests."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from traitlake.spec import BIG_FIVE

ITEMS = BIG_FIVE.items
TIMINGS = BIG_FIVE.timings


def raw_schema() -> T.StructType:
    fields = [T.StructField("respondent_id", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ITEMS + TIMINGS]
    fields += [
        T.StructField("dateload", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in ("screenw", "screenh", "introelapse", "testelapse", "endelapse")],
        T.StructField("IPC", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat_appx_lots_of_err", T.DoubleType()),
        T.StructField("long_appx_lots_of_err", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    return T.StructType(fields)


def valid_row(rid: int = 1, **changes) -> dict:
    """All answers 3, all timings 1000, 300 s on the page, one address, US, 2016-12-31 23:59:59."""
    row = {"respondent_id": rid}
    row.update({c: 3.0 for c in ITEMS})
    row.update({c: 1000.0 for c in TIMINGS})
    row.update(
        dateload=datetime.datetime(2016, 12, 31, 23, 59, 59),
        screenw=1280.0,
        screenh=800.0,
        introelapse=5.0,
        testelapse=300.0,
        endelapse=5.0,
        IPC=1,
        country="US",
        lat_appx_lots_of_err=38.0,
        long_appx_lots_of_err=-97.0,
        source_file="export_20170102_n000.tsv",
        loaded_at=datetime.datetime(2017, 1, 2, 2, 0, 0),
    )
    row.update(changes)
    return row


def frame(spark, rows: list[dict]):
    schema = raw_schema()
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
