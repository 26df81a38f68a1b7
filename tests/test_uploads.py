"""Upload-file parsing on hand-made files: header binding, BOM, CR, quotes,
tokens, malformed lines, and the folder round trip."""

from __future__ import annotations

import datetime

import pytest

from tests.rows import ITEMS, TIMINGS
from traitlake.plans.uploads import append_uploads, load_lines
from traitlake.sources import uploads
from traitlake.spec import raw_columns

COLS = list(raw_columns())


def values(**over):
    v = {c: "3" for c in ITEMS}
    v.update({c: "1000" for c in TIMINGS})
    v.update(dateload="2017-05-06 07:08:09", screenw="1280", screenh="800", introelapse="4", testelapse="300",
             endelapse="2", IPC="1", country="US", lat_appx_lots_of_err="1.5", long_appx_lots_of_err="-2.25")
    v.update(over)
    return v


def line(cols, **over):
    v = values(**over)
    return "\t".join(v[c] for c in cols)


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, ls in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_binding_by_name_bom_cr_quotes_and_tokens(spark):
    shuffled = list(reversed(COLS))
    files = {
        "a.tsv": [uploads.BOM + "\t".join(COLS), line(COLS), line(COLS, country='"GB"', EXT1="2.5")],
        # Every line of this file ends with a carriage return; its missing token is NA.
        "b.tsv": ["\t".join(shuffled) + "\r", line(shuffled, country="NA", testelapse="NA") + "\r", "\r",
                  "\t".join(shuffled) + "\r", line(shuffled, EXT2="NULL", IPC="x") + "\r"],
    }
    typed = {(r.file_name, r.line_no): r for r in uploads.typed_rows(lines_frame(spark, files)).collect()}
    assert sorted(typed) == [("a.tsv", 2), ("a.tsv", 3), ("b.tsv", 2), ("b.tsv", 5)]
    r = typed[("a.tsv", 3)]
    assert r.country == "GB" and r.answers[0] == 2.5 and r.dateload == datetime.datetime(2017, 5, 6, 7, 8, 9)
    r = typed[("b.tsv", 2)]
    assert r.country == "NA" and r.testelapse is None and r.answers == [3.0] * 50 and r.timings == [1000.0] * 50
    r = typed[("b.tsv", 5)]
    assert r.answers[1] is None and r.IPC is None and r.lat_appx_lots_of_err == 1.5


def test_pandas_tokens_make_namibia_missing(spark):
    files = {"a.tsv": ["\t".join(COLS), line(COLS, country="NA")]}
    r = uploads.typed_rows(lines_frame(spark, files), tokens=uploads.PANDAS_NULL_TOKENS, keep_na_country=False).first()
    assert r.country is None


def test_missing_and_unknown_header_columns(spark):
    cols = [c for c in COLS if c != "screenw"] + ["browser"]
    v = values(browser="firefox")
    files = {"a.tsv": ["\t".join(cols), "\t".join(v[c] for c in cols)]}
    r = uploads.typed_rows(lines_frame(spark, files)).first()
    assert r.screenw is None and r.screenh == 800.0
    h = uploads.header_check(lines_frame(spark, files)).first()
    assert h.missing_columns == ["screenw"] and h.extra_columns == ["browser"] and h.reordered is False


def test_malformed_lines_and_dry_run(spark):
    files = {"a.tsv": ["\t".join(COLS), line(COLS), line(COLS) + "\textra", "\t".join(["1"] * 3), "", line(COLS)]}
    lf = lines_frame(spark, files)
    bad = {r.line_no: (r.field_count, r.reason) for r in uploads.malformed_lines(lf).collect()}
    assert bad == {3: (111, "too_many_fields"), 4: (3, "too_few_fields")}
    d = uploads.dry_run(lf).first()
    assert (d.data_rows, d.columns, d.malformed_lines) == (2, 110, 2)


def test_token_counts_are_exact_and_unquoted(spark):
    files = {"a.tsv": ["\t".join(COLS), line(COLS, country="", EXT1="nan"), line(COLS, country='"NA"', EXT1="NAN")]}
    got = {(r.column_name, r.token): r.fields for r in uploads.null_token_counts(lines_frame(spark, files)).collect()}
    assert got == {("country", ""): 1, ("EXT1", "nan"): 1}


def test_folder_round_trip_keeps_lines(spark, tmp_path):
    files = {"a.tsv": [uploads.BOM + "\t".join(COLS), line(COLS), "", line(COLS) + "\r"]}
    lf = lines_frame(spark, files)
    folder = str(tmp_path / "incoming")
    lf.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy(
        "file_name").text(folder)
    back = uploads.read_folder(spark, folder)
    assert sorted(back.collect()) == sorted(lf.collect())


def test_load_modes(spark, tmp_path):
    lines = lines_frame(spark, {"a.csv": ["\t".join(COLS), line(COLS), "too\tshort"]})
    raw, quarantine = str(tmp_path / "raw"), str(tmp_path / "quarantine")
    stored = lambda: (spark.read.parquet(raw).count(), spark.read.parquet(quarantine).count())
    load_lines(lines, raw, quarantine)
    with pytest.raises(FileExistsError):
        load_lines(lines, raw, str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()
    load_lines(lines, raw, quarantine, "append")
    assert stored() == (2, 2)
    load_lines(lines, raw, quarantine, "replace")
    assert stored() == (1, 1)


def test_a_large_file_is_numbered_across_its_blocks(spark, tmp_path):
    """Lines of many lengths, empty ones included, in a file of several blocks; the last has no newline."""
    lines = [uploads.BOM + "head"] + ["x" * (i % 50) for i in range(20_000)] + ["end"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.tsv").write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 4
        got = uploads.read_folder(spark, str(tmp_path / "in")).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == [("big.tsv", i + 1, text) for i, text in enumerate(lines)]


def test_types_follow_the_whole_file(spark):
    files = {
        "a.tsv": ["n\tx\ts\tn\tbig", '"1"\t.5\t2017-01-01\tz\t9223372036854775808', "-2\tNA\t3\tz\t1", "too\tshort"],
        "empty.tsv": ["n"],
    }
    lines = lines_frame(spark, files)
    got = {(r.file_name, r.column_name): (r.data_type, r.missing_fields) for r in uploads.column_types(lines).collect()}
    assert got == {
        ("a.tsv", "n"): ("bigint", 0), ("a.tsv", "x"): ("double", 1), ("a.tsv", "s"): ("string", 0), ("a.tsv", "big"): ("double", 0),
        ("empty.tsv", "n"): ("string", 0),
    }
    rows = uploads.inferred_rows(lines, "a.tsv").orderBy("line_no").collect()
    assert [(r.n, r.x, r.s) for r in rows] == [(1, 0.5, "2017-01-01"), (-2, None, "3")]


def test_uploads_reach_bronze_once(spark, tmp_path):
    """Two new lines, one of them repeated, one invalid and one malformed; a second run appends nothing."""
    new = [line(COLS), line(COLS), line(COLS, EXT1="4"), line(COLS, IPC="2"), "too\tshort"]
    lines, bronze = lines_frame(spark, {"a.tsv": ["\t".join(COLS), *new]}), str(tmp_path / "bronze")
    appended = [sorted(r.line_no for r in append_uploads(lines, bronze, str(tmp_path / run)).collect()) for run in ("one", "two")]
    assert appended == [[2, 4], []]
    assert spark.read.parquet(bronze).count() == 2
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "one" / "invalid")).collect()] == [5]
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "one" / "malformed")).collect()] == [6]


def test_only_plain_numbers_are_read(spark):
    rows = [line(COLS, EXT1="5d", EXT2="0x1p3", EXT3="1e0", screenw="12f", IPC="9007199254740993"), line(COLS, IPC="1.0"), line(COLS, IPC="1.5")]
    odd, whole, part = uploads.typed_rows(lines_frame(spark, {"a": ["\t".join(COLS), *rows]})).orderBy("line_no").collect()
    assert odd.answers[:4] == [None, None, 1.0, 3.0] and odd.screenw is None
    assert (odd.IPC, whole.IPC, part.IPC) == (9007199254740993, 1, None)
