"""Upload files whose quoted fields run over several lines, such as free-text remarks.

A field that begins with a double quote ends at the next quote that isn't
doubled; tabs and line breaks before it belong to the field. Whether a line
begins inside such a field depends on all lines before it. Each line therefore
reports how it ends in either case, blocks of lines are combined in parallel,
and a table with one row per block says how each block begins. A large file
gives the same records however its lines are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitlake.sources import storage, uploads
from traitlake.spec import BIG_FIVE, Questionnaire, raw_columns

BLOCK_LINES = 10_000
#: Text inside quotes, a whole quoted field, and any number of whole fields.
INSIDE = '[^"]*+(?:""[^"]*+)*+'
QUOTED = f'"{INSIDE}"[^\\t]*+'
FIELDS = f'(?:(?:{QUOTED}|[^"\\t][^\\t]*+|)\\t)*+'


def _odd(n: Column) -> Column:
    return n.bitwiseAND(1) == 1


def _state(last_sure: Column, turns: Column, begin: Column) -> Column:
    """Whether a quote is open after some steps: since the last step with a sure end, or the begin, each turn changes it."""
    return F.when(last_sure.isNotNull(), last_sure["open"] != _odd(turns - last_sure["turns"])).otherwise(begin != _odd(turns))


def _with_steps(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Adds what :func:`_state` needs before each row (sure_before, turns_before) and after it (sure, turns).

    Columns ``from_closed`` and ``from_open`` say whether a quote is open after
    the row, by how it was before.
    """
    so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.col("from_closed") & ~F.col("from_open")).cast("long")
    steps = rows.withColumn("turns", F.sum(turn).over(so_far)).withColumn("turns_before", F.col("turns") - turn)
    sure = F.when(F.col("from_closed") == F.col("from_open"), F.struct(F.col("from_closed").alias("open"), "turns"))
    return steps.withColumns({"sure": F.last(sure, True).over(so_far), "sure_before": F.last(sure, True).over(before)})


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_name, line_no, line_count, line): every record, by its first line; ``line`` is NULL when its quote never closes."""
    first_line = F.col("line_no") == 1
    text = F.when(first_line & F.col("line").startswith(uploads.BOM), F.substring("line", F.lit(2), F.length("line"))).otherwise(F.col("line"))
    rows = lines.select("file_name", "line_no", F.floor((F.col("line_no") - 1) / block_lines).alias("block"), text.alias("line")).withColumns({
        "from_closed": F.col("line").rlike(f'^{FIELDS}"{INSIDE}\\z'),
        "from_open": F.col("line").rlike(f'^{INSIDE}(?:"[^\\t]*+\\t{FIELDS}"{INSIDE})?+\\z'),
    })
    steps = storage.save(_with_steps(rows, ["file_name", "block"], "line_no"), "upload_quotes")
    ends = steps.groupBy("file_name", "block").agg(F.max_by(F.struct("sure", "turns"), "line_no").alias("end"))
    either = {name: _state(F.col("end.sure"), F.col("end.turns"), F.lit(begin)) for name, begin in (("from_closed", False), ("from_open", True))}
    blocks = _with_steps(ends.select("file_name", "block", *[c.alias(n) for n, c in either.items()]), ["file_name"], "block")
    begins = blocks.select("file_name", "block", _state(F.col("sure_before"), F.col("turns_before"), F.lit(False)).alias("begin"))

    opened = _state(F.col("sure_before"), F.col("turns_before"), F.col("begin"))
    placed = steps.join(begins, ["file_name", "block"]).withColumn("continues", opened).select(
        "file_name", "block", "line_no", "line", F.when(~F.col("continues"), F.col("line_no")).alias("start"),
        F.when(F.col("continues"), F.col("from_open")).otherwise(F.col("from_closed")).alias("open"),
    )
    placed = storage.save(placed, "upload_records")
    starts = placed.groupBy("file_name", "block").agg(F.max("start").alias("start"), F.max_by("open", "line_no").alias("open"))
    by_block = Window.partitionBy("file_name").orderBy("block")
    carried = starts.select(
        "file_name", "block", F.max("start").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
        # The last record of a file that ends inside quotes.
        F.when(
            F.last("open").over(by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.max("start").over(Window.partitionBy("file_name"))
        ).alias("broken"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = placed.withColumn("start", F.max("start").over(in_block)).join(carried, ["file_name", "block"]).select(
        "file_name", F.coalesce("start", "carried").alias("start"), "line_no", "line", "broken"
    )
    # What follows a quote that never closes can be most of a file, so its text isn't collected.
    part = F.when(~F.equal_null("start", "broken"), F.struct("line_no", "line"))
    whole = owned.groupBy("file_name", "start").agg(F.count("*").alias("line_count"), F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    return whole.select("file_name", F.col("start").alias("line_no"), "line_count", F.when(F.size("parts") > 0, uploads.strip_cr(joined)).alias("line"))


def classified_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every record after the header with its ``fields``, unquoted, the header's ``names``, and ``reason`` where it is malformed.

    Blank records and repeated headers are left out.
    """
    found = storage.save(records(lines, block_lines), "upload_records")
    headers = found.where("line_no = 1").select("file_name", F.col("line").alias("header"), F.split("line", uploads.TAB, -1).alias("names"))
    body = found.where("line_no > 1").join(headers, "file_name").where("line IS NULL OR (line != '' AND line != header)")
    raw = F.regexp_extract_all(F.concat("line", F.lit("\t")), F.lit(f'({QUOTED}|[^"\\t][^\\t]*+|)\\t'), F.lit(1))
    inner = lambda f, group: F.regexp_extract(f, f'^"({INSIDE})"([^\\t]*+)\\z', group)
    plain = lambda f: F.when(f.startswith('"'), F.concat(F.replace(inner(f, 1), F.lit('""'), F.lit('"')), inner(f, 2))).otherwise(f)
    fields = F.size("fields") - F.size("names")
    reason = F.when(F.col("line").isNull(), "open_quote").when(fields < 0, "too_few_fields").when(fields > 0, "too_many_fields")
    return body.withColumn("fields", F.transform(raw, plain)).select("file_name", "line_no", "line_count", "names", "fields", reason.alias("reason"))


def typed_records(
    classified: DataFrame, spec: Questionnaire = BIG_FIVE, tokens: tuple[str, ...] = uploads.DEFAULT_NULL_TOKENS, keep_na_country: bool = True
) -> DataFrame:
    """The well-formed records as typed submissions with their ``remark``, as :func:`uploads.typed_rows` gives lines."""
    origin = ("file_name", "line_no", "line_count")
    value = lambda c: F.try_element_at("fields", F.nullif(F.array_position("names", F.lit(c)), F.lit(0)).cast("int")).alias(c)
    bound = classified.where("reason IS NULL").select(*origin, *[value(c) for c in ("remark", *raw_columns(spec))])
    bound = bound.withColumn("remark", F.when(~F.col("remark").isin(*tokens), F.col("remark")))
    return uploads.typed_values(bound, (*origin, "remark"), spec, tokens, keep_na_country)
