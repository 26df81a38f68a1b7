"""Upload files with quoted remarks against a reader that goes character by character."""

from __future__ import annotations

import collections
import os

import pytest

from traitlake.plans.uploads import load_records
from traitlake.sources import records, tables, uploads


def read(text):
    """(first line, lines, fields or None) of every record; None when a quote stays open."""
    found, at, line = [], 0, 1
    while at <= len(text):
        fields, first, ended = [], line, False
        while not ended:
            value, quoted = "", text[at : at + 1] == '"'
            at += quoted
            while quoted:
                end = text.find('"', at)
                if end < 0:
                    return [*found, (first, text[at:].count("\n") + line - first + 1, None)]
                value += text[at:end]
                line += text.count("\n", at, end)
                quoted = text[end : end + 2] == '""'
                value += '"' * quoted
                at = end + 1 + quoted
            stop = min((i for i in (text.find("\t", at), text.find("\n", at), len(text)) if i >= 0))
            ended = text[stop : stop + 1] != "\t"
            rest = text[at:stop]
            value += rest.removesuffix("\r") if ended else rest
            fields.append(value)
            at = stop + 1
        found.append((first, line - first + 1, fields))
        line += 1
    return found


def plain(rows):
    """The data records and the malformed ones, by file and first line."""
    files, data, bad = collections.defaultdict(list), {}, {}
    for row in sorted(rows, key=lambda r: r.line_no):
        files[row.file_name].append(row.line)
    for name, lines in files.items():
        (_, _, header), *body = read("\n".join(lines).removeprefix(uploads.BOM))
        for first, count, fields in body:
            if fields is None or (fields not in ([""], header) and len(fields) != len(header)):
                bad[name, first] = "open_quote" if fields is None else "too_few_fields" if len(fields) < len(header) else "too_many_fields"
            elif fields not in ([""], header):
                remark = dict(zip(header, fields)).get("remark")
                data[name, first] = count, None if remark in uploads.DEFAULT_NULL_TOKENS else remark
    return data, bad


@pytest.mark.parametrize("folder,block", [("sf0.001", 10_000), ("sf0.001", 3), ("odd", 50)])
def test_remarks_are_loaded_whole(spark, data_root, tmp_path, folder, block):
    lines = tables.read_table(spark, os.path.join(data_root, folder), "remark_lines")
    loaded = load_records(lines.repartition(5), str(tmp_path / "raw"), str(tmp_path / "bad"), block).collect()
    data, bad = plain(lines.collect())
    assert {(r.file_name, r.line_no): (r.line_count, r.remark) for r in loaded} == data and len(loaded) == len(data) > 5
    assert {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == bad
    assert all(len(r.answers) == 50 for r in loaded) and any(r.dateload for r in loaded)


def test_quotes_in_odd_places(spark):
    # Made-up file: quotes inside fields, doubled ones, text after a closing quote, and one that stays open.
    text = 'a\tremark\nx\t5" wide\n"x\ty"\t"say ""hi""\n\n""\r\n"" end"tail\r\n\t""""\n\r\na\tremark\nz\tz\tz\n"""q"""\t""\nb\t"never\nc\td\n'
    for block in (1, 2, 4, 100):
        lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(text.split("\n"), 1)], "file_name string, line_no long, line string")
        found = {r.line_no: (r.line_count, r.reason, r.fields) for r in records.classified_records(lines, block).collect()}
        assert found == {
            2: (1, None, ["x", '5" wide']), 3: (4, None, ["x\ty", 'say "hi"\n\n"\r\n" endtail']), 7: (1, None, ["", '"']),
            10: (1, "too_many_fields", ["z", "z", "z"]), 11: (1, None, ['"q"', ""]), 12: (3, "open_quote", None),
        }
