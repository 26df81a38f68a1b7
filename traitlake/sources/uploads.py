"""Raw tab-separated upload files, parsed by header name.

An upload file is a header line naming its columns in any order, then one
submission per line. Files come as ``(file_name, line_no, line)`` rows, read
from a folder of text files by :func:`read_folder` or stored that way. Each
file's header is extracted once and joined to its lines; the header table
has one row per file, so adaptive execution broadcasts it when it is small
and shuffles it otherwise. All parsing is built-in string and array
expressions.

Line rules: one trailing carriage return is dropped from every line and a
leading byte-order mark from line 1; later lines that are empty or repeat the
header are skipped; a data line must have exactly as many fields as the
header, other lines are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traitlake.sources import storage
from traitlake.spec import BIG_FIVE, RAW_META_COLUMNS, Questionnaire, raw_columns

BOM = "﻿"
TAB = "\t"

# Missing-value tokens written by the exporters; 'NA' is also Namibia's country code.
DEFAULT_NULL_TOKENS = ("", "NULL", "nan", "NA")
# The full list a pandas CSV reader treats as missing, for parity with such loads.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# Tokens counted by the missing-value report.
REPORTED_TOKENS = ("", "NULL", "NA", "nan")
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` from a folder of uncompressed text files, one row per line.

    A large file is read by several tasks, one per block. Lines are numbered
    within their block first; the lines of the blocks before it are added
    after, from a table with one row per block. The lines are stored in
    between, so that both steps see the same blocks. A final newline does not
    start another line.
    """
    text = spark.read.text(folder, lineSep="\n")
    name = F.col("file_name") if "file_name" in text.columns else F.element_at(F.split("_metadata.file_path", "/"), -1)
    numbered = text.select(
        name.cast("string").alias("file_name"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    stored_path = storage.run_folder(spark, "upload_lines")
    numbered.write.parquet(stored_path)
    stored = spark.read.schema(numbered.schema).parquet(stored_path)
    blocks = stored.groupBy("path", "size", "block").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    file = Window.partitionBy("path")
    before = F.sum("lines").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # Spark's text source drops a leading byte-order mark, which leaves the lines three bytes short of
    # the file's size, or two when the last line has no newline.
    shifts = blocks.select(
        "path", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
        (F.col("size") - F.sum("bytes").over(file)).isin(2, 3).alias("marked"),
    )
    lines = stored.join(shifts, ["path", "block"]).withColumn("line_no", F.col("place") + F.col("shift"))
    marked_first = F.col("marked") & (F.col("line_no") == 1)
    return lines.select("file_name", "line_no", F.when(marked_first, F.concat(F.lit(BOM), "line")).otherwise(F.col("line")).alias("line"))


def strip_cr(c: Column) -> Column:
    """The text without one carriage return at its end."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def normalized(lines: DataFrame) -> DataFrame:
    """Lines without one trailing CR; line 1 also without a leading BOM; ``had_bom`` flag."""
    first = F.col("line_no") == 1
    out = lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("line"))
    return out.select(
        "file_name",
        "line_no",
        F.when(first & F.col("line").startswith(BOM), F.substring("line", F.lit(2), F.length("line"))).otherwise(F.col("line")).alias("line"),
        (first & F.col("line").startswith(BOM)).alias("had_bom"),
    )


def _pos(name: str) -> str:
    return f"_pos_{name}"


def headers(norm: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """One row per file: ``header`` text, its ``names``, ``had_bom`` and, per
    expected column, its 1-based position in the header (0 when absent)."""
    h = norm.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"), F.split("line", TAB, -1).alias("names"), "had_bom"
    )
    return h.select(
        "*", *[F.array_position("names", F.lit(c)).cast("int").alias(_pos(c)) for c in raw_columns(spec)]
    )


def classified(lines: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Every line after the header with ``fields``, ``field_count``, ``expected_fields``,
    the header's column positions and ``kind``: 'data', 'malformed', or 'skip'
    for blank lines and repeated headers."""
    norm = normalized(lines)
    hdr = headers(norm, spec)
    body = norm.filter(F.col("line_no") > 1).join(hdr.drop("had_bom"), "file_name")
    fields = F.split(F.col("line"), TAB, -1)
    kind = (
        F.when((F.col("line") == "") | (F.col("line") == F.col("header")), "skip")
        .when(F.size(fields) == F.size("names"), "data")
        .otherwise("malformed")
    )
    return body.select(
        "file_name",
        "line_no",
        fields.alias("fields"),
        F.size(fields).cast("int").alias("field_count"),
        F.size("names").cast("int").alias("expected_fields"),
        "names",
        *[_pos(c) for c in raw_columns(spec)],
        kind.alias("kind"),
    )


def unquote(c: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def _number(c: Column) -> Column:
    """A plain decimal number; Spark's cast alone would also take '5d' or '0x1p3'."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def _bigint(c: Column) -> Column:
    """A whole number in any notation, exact to the last digit."""
    d = F.when(c.rlike(NUMBER), c.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def _timestamp(c: Column) -> Column:
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def typed_rows(
    lines: DataFrame,
    spec: Questionnaire = BIG_FIVE,
    tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
    keep_na_country: bool = True,
) -> DataFrame:
    """Data lines as typed submissions in ``responses`` column order.

    ``answers`` and ``timings`` are lists in column order with NULL elements
    kept; columns missing from a header are NULL, unknown names are ignored,
    unparsable values are NULL. With ``keep_na_country`` the token 'NA' stays
    a country (Namibia); pass ``PANDAS_NULL_TOKENS`` for the wider token list.
    Values are bound, unquoted, nulled and typed in separate projections so
    each step's expression is evaluated once per field.
    """
    cols = raw_columns(spec)
    data = classified(lines, spec).filter(F.col("kind") == "data")
    bound = data.select(
        "file_name",
        "line_no",
        *[F.when(F.col(_pos(c)) > 0, F.try_element_at("fields", F.col(_pos(c)))).alias(c) for c in cols],
    )
    unquoted = bound.select("file_name", "line_no", *[unquote(F.col(c)).alias(c) for c in cols])
    return typed_values(unquoted, ("file_name", "line_no"), spec, tokens, keep_na_country)


def typed_values(
    values: DataFrame, keep: tuple[str, ...], spec: Questionnaire, tokens: tuple[str, ...], keep_na_country: bool
) -> DataFrame:
    """Submissions whose columns are texts, typed as in :func:`typed_rows`; the columns ``keep`` stay in front."""
    cols = raw_columns(spec)

    def tokens_for(c):
        return [t for t in tokens if not (keep_na_country and c == "country" and t == "NA")]

    present = values.select(
        *keep, *[F.when(~F.col(c).isin(*tokens_for(c)), F.col(c)).alias(c) for c in cols]
    )
    meta = []
    for c in RAW_META_COLUMNS:
        if c == "dateload":
            meta.append(_timestamp(F.col(c)).alias(c))
        elif c == "IPC":
            meta.append(_bigint(F.col(c)).alias(c))
        elif c == "country":
            meta.append(F.col(c))
        else:
            meta.append(_number(F.col(c)).alias(c))
    return present.select(
        *keep,
        F.array(*[_number(F.col(c)) for c in spec.items]).alias("answers"),
        F.array(*[_number(F.col(c)) for c in spec.timings]).alias("timings"),
        *meta,
    )


def as_raw_columns(typed: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Typed rows with the answer and timing lists spread back into named columns."""
    return typed.select(
        "file_name",
        "line_no",
        *[F.col("answers")[i].alias(c) for i, c in enumerate(spec.items)],
        *[F.col("timings")[i].alias(c) for i, c in enumerate(spec.timings)],
        *RAW_META_COLUMNS,
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines whose field count differs from their header's."""
    return classified(lines).filter(F.col("kind") == "malformed").select(
        "file_name",
        "line_no",
        "field_count",
        "expected_fields",
        F.when(F.col("field_count") < F.col("expected_fields"), "too_few_fields").otherwise("too_many_fields").alias("reason"),
    )


def dry_run(lines: DataFrame) -> DataFrame:
    """Per file: data lines, header columns and malformed lines; nothing is written."""
    hdr = headers(normalized(lines.filter(F.col("line_no") == 1))).select(
        "file_name", F.size("names").cast("int").alias("columns")
    )
    counts = classified(lines).groupBy("file_name").agg(
        F.count_if(F.col("kind") == "data").alias("data_rows"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
    )
    return hdr.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        "columns",
        F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
    )


def column_types(lines: DataFrame, tokens: tuple[str, ...] = PANDAS_NULL_TOKENS) -> DataFrame:
    """Per file and header name: the type that all its data lines fit, and how many fields are missing.

    A column is ``bigint`` when every field is a whole number of 64 bits and
    none is missing, ``double`` when all that are there are numbers, else
    ``string``, also without data lines. Of a repeated name the first column counts.
    """
    hdr = headers(normalized(lines.where("line_no = 1")))
    columns = hdr.select("file_name", F.explode(F.array_distinct("names")).alias("column_name"))
    data = classified(lines).where("kind = 'data'")
    fields = data.select("file_name", F.posexplode(F.arrays_zip("names", "fields")).alias("at", "field"), "names").where(
        F.array_position("names", F.col("field.names")) == F.col("at") + 1
    ).select("file_name", F.col("field.names").alias("column_name"), unquote(F.col("field.fields")).alias("value"))
    missing = F.col("value").isin(*tokens)
    whole = F.col("value").rlike(WHOLE_NUMBER) & F.col("value").try_cast("bigint").isNotNull()
    found = fields.groupBy("file_name", "column_name").agg(
        F.count_if(missing).alias("missing"), F.bool_and(missing | F.col("value").rlike(NUMBER)).alias("numbers"), F.bool_and(whole).alias("wholes")
    )
    kind = F.when(F.col("wholes"), "bigint").when(F.col("numbers"), "double").otherwise("string")
    return columns.join(found, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", kind.alias("data_type"), F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing_fields")
    )


def inferred_rows(lines: DataFrame, file_name: str, tokens: tuple[str, ...] = PANDAS_NULL_TOKENS) -> DataFrame:
    """The data lines of one file under its own header names, typed by :func:`column_types`."""
    lines = lines.where(F.col("file_name") == file_name)
    types = {r.column_name: r.data_type for r in column_types(lines, tokens).collect()}
    data = classified(lines).where("kind = 'data'")
    value = lambda name: unquote(F.element_at("fields", F.array_position("names", F.lit(name)).cast("int")))
    return data.select(
        "line_no", *[F.when(~value(name).isin(*tokens), value(name)).cast(kind).alias(name) for name, kind in types.items()]
    )


def header_check(lines: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Per file: expected columns missing from the header, unexpected names, reordering, BOM."""
    expected = F.array(*[F.lit(c) for c in raw_columns(spec)])
    hdr = headers(normalized(lines.filter(F.col("line_no") == 1)))
    names = F.col("names")
    same_set = (F.size(names) == F.size(expected)) & (F.array_sort(names) == F.array_sort(expected))
    return hdr.select(
        "file_name",
        F.array_sort(F.array_except(expected, names)).alias("missing_columns"),
        F.array_sort(F.array_except(names, expected)).alias("extra_columns"),
        (same_set & (names != expected)).alias("reordered"),
        "had_bom",
    )


def null_token_counts(lines: DataFrame, spec: Questionnaire = BIG_FIVE, tokens: tuple[str, ...] = REPORTED_TOKENS) -> DataFrame:
    """Per expected column and token: data-line fields exactly equal to the token."""
    data = classified(lines, spec).filter(F.col("kind") == "data")
    pairs = data.select(F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("v")).alias("z")).select(
        F.inline("z")
    )
    expected = [F.lit(c) for c in raw_columns(spec)]
    hits = pairs.filter(F.col("v").isin(*tokens) & F.col("n").isin(*expected))
    return hits.groupBy(F.col("n").alias("column_name"), F.col("v").alias("token")).agg(
        F.count(F.lit(1)).alias("fields")
    )
