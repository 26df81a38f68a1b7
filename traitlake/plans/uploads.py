"""Upload-file jobs: dry run, header check, malformed-line quarantine, missing-token
report, and cleaning of parsed upload rows with the raw-table rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlake.operators import audit, clean
from traitlake.plans import bronze_jobs
from traitlake.sources import bronze, records, storage, tables, uploads
from traitlake.spec import BIG_FIVE, RAW_META_COLUMNS, raw_columns


def upload_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.dry_run(tables.response_lines(spark, data_dir))


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.header_check(tables.response_lines(spark, data_dir), BIG_FIVE)


def upload_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.malformed_lines(tables.response_lines(spark, data_dir))


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.null_token_counts(tables.response_lines(spark, data_dir), BIG_FIVE)


def clean_uploaded(typed: DataFrame) -> DataFrame:
    """Parsed upload rows through the cleaning rules; answers as one list."""
    raw = uploads.as_raw_columns(typed, BIG_FIVE)
    c = clean.clean(raw, BIG_FIVE, keep=("file_name", "line_no"))
    rest = [x for x in c.columns if x not in BIG_FIVE.items]
    return c.select(
        "file_name", "line_no", F.array(*[F.col(i) for i in BIG_FIVE.items]).alias("answers"),
        *[x for x in rest if x not in ("file_name", "line_no")],
    )


def upload_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions from the upload files, with the clean derived columns.

    The parsed rows are stored as a raw table first, as the file load does,
    and the cleaning rules run over that table.
    """
    base = storage.run_folder(spark, "upload_load")
    stored = load_lines(tables.response_lines(spark, data_dir), f"{base}/raw", f"{base}/quarantine")
    return clean_uploaded(stored)


def load_lines(lines: DataFrame, raw_path: str, quarantine_path: str, mode: str = "fail",
               tokens: tuple[str, ...] = uploads.DEFAULT_NULL_TOKENS) -> DataFrame:
    """Parse upload lines, write the typed rows to a raw table and the malformed
    lines to a quarantine table. When either exists, ``mode`` says whether to
    fail before anything is written, to replace both or to append to them.
    Returns the raw table."""
    spark, save_mode = lines.sparkSession, storage.SAVE_MODES[mode]
    taken = [p for p in (raw_path, quarantine_path) if mode == "fail" and bronze.exists(spark, p)]
    if taken:
        raise FileExistsError(f"already exists: {', '.join(taken)}")
    typed = uploads.typed_rows(lines, BIG_FIVE, tokens)
    uploads.malformed_lines(lines).write.mode(save_mode).parquet(quarantine_path)
    typed.write.mode(save_mode).parquet(raw_path)
    return spark.read.parquet(raw_path)


def load_records(lines: DataFrame, raw_path: str, quarantine_path: str, block_lines: int = records.BLOCK_LINES) -> DataFrame:
    """Parse upload files with quoted remarks, write the typed submissions to a new raw table
    and the malformed records, with their first line and the reason, to a new quarantine
    table. Returns the raw table."""
    spark = lines.sparkSession
    found = storage.save(records.classified_records(lines, block_lines), "upload_fields")
    found.where("reason IS NOT NULL").select("file_name", "line_no", "line_count", "reason").write.parquet(quarantine_path)
    records.typed_records(found).write.parquet(raw_path)
    return spark.read.parquet(raw_path)


def upload_remark_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions with free-text remarks that run over several lines, loaded whole."""
    base = storage.run_folder(spark, "upload_remarks")
    return load_records(tables.read_table(spark, data_dir, "remark_lines"), f"{base}/raw", f"{base}/quarantine")


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of every upload file, judged over all its data lines."""
    return uploads.column_types(tables.response_lines(spark, data_dir))


def stored_counts(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Per upload file: its data lines, those whose content the raw store holds, and the others.

    Upload files carry no submission id, so rows match when they are equal in
    every questionnaire column. Equal lines are counted before they are
    compared with the store.
    """
    columns = raw_columns(BIG_FIVE)
    key = lambda rows: audit.content_key(rows, columns).alias("content")
    sent = uploads.as_raw_columns(uploads.typed_rows(lines), BIG_FIVE)
    sent = sent.select("file_name", key(sent)).groupBy("file_name", "content").agg(F.count(F.lit(1)).alias("lines"))
    # Files can't tell an empty country from a missing one.
    known = raw.withColumn("country", F.nullif("country", F.lit("")))
    known = known.select(key(known)).distinct().withColumn("known", F.lit(True))
    per_file = sent.join(known, "content", "left").groupBy("file_name").agg(
        F.sum("lines").alias("data_rows"), F.sum(F.when(F.col("known"), F.col("lines"))).alias("stored_rows")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return lines.where("line_no = 1").select("file_name").distinct().join(per_file, "file_name", "left").select(
        "file_name", count("data_rows").alias("data_rows"), count("stored_rows").alias("stored_rows"),
        (count("data_rows") - count("stored_rows")).alias("new_rows"),
    )


def upload_vs_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many submissions of each resent file the raw store already holds."""
    return stored_counts(tables.read_table(spark, data_dir, "resent_lines"), tables.responses(spark, data_dir))


def append_uploads(lines: DataFrame, bronze_path: str, work: str) -> DataFrame:
    """Take upload files into Bronze and return the appended rows, with their file and line.

    Under ``work``, malformed lines and invalid submissions are set aside with
    the reason. Of lines with equal content the first by file name and line
    number counts, and none that Bronze holds already. Running the job again
    with another ``work`` folder adds nothing.
    """
    spark, origin, columns = lines.sparkSession, ("file_name", "line_no"), clean.clean_columns(BIG_FIVE)
    raw = uploads.as_raw_columns(load_lines(lines, f"{work}/raw", f"{work}/malformed"), BIG_FIVE)
    clean.rejected(raw, BIG_FIVE, keep=origin).write.parquet(f"{work}/invalid")
    valid = clean.with_partition_key(clean.clean(raw, BIG_FIVE, keep=origin))
    new = bronze_jobs.unseen(valid.withColumn("content_key", audit.content_key(valid, columns)), bronze_path, origin)
    new.write.parquet(f"{work}/accepted")
    accepted = spark.read.schema(new.schema).parquet(f"{work}/accepted")
    stored = accepted.select(*columns, "content_key", F.col("file_name").alias("source_file"), "year_month")
    bronze.write_partitioned(stored, bronze_path, "append")
    return accepted


def upload_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw store into Bronze, then append what the resent upload files bring that is new."""
    base = storage.run_folder(spark, "upload_append")
    bronze_jobs.append_unseen(tables.responses(spark, data_dir), f"{base}/bronze")
    added = append_uploads(tables.read_table(spark, data_dir, "resent_lines"), f"{base}/bronze", f"{base}/uploads")
    columns = clean.clean_columns(BIG_FIVE)
    return bronze_jobs.with_answer_list(added.select("file_name", "line_no", *columns, "year_month")).select(
        "file_name", "line_no", "answers", *columns[len(BIG_FIVE.items):], "year_month"
    )


def _expected_list() -> str:
    return "[" + ", ".join(f"'{c}'" for c in raw_columns(BIG_FIVE)) + "]"


_LINES_CTE = """
n0 AS (SELECT file_name, line_no,
              CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
       FROM response_lines),
n AS (SELECT file_name, line_no,
             CASE WHEN line_no = 1 AND prefix(l, chr(65279)) THEN substr(l, 2) ELSE l END AS line,
             (line_no = 1 AND prefix(l, chr(65279))) AS had_bom FROM n0),
h AS (SELECT file_name, line AS header, string_split(line, chr(9)) AS names, had_bom FROM n WHERE line_no = 1),
b AS (SELECT n.file_name, n.line_no, string_split(n.line, chr(9)) AS fields, h.names,
             CASE WHEN n.line = '' OR n.line = h.header THEN 'skip'
                  WHEN len(string_split(n.line, chr(9))) = len(h.names) THEN 'data' ELSE 'malformed' END AS kind
      FROM n JOIN h USING (file_name) WHERE n.line_no > 1)"""

UPLOAD_DRY_RUN_SQL = f"""
WITH {_LINES_CTE}
SELECT h.file_name, CAST(coalesce(count_if(kind = 'data'), 0) AS BIGINT) AS data_rows,
       CAST(len(any_value(h.names)) AS INTEGER) AS columns,
       CAST(coalesce(count_if(kind = 'malformed'), 0) AS BIGINT) AS malformed_lines
FROM h LEFT JOIN b USING (file_name) GROUP BY h.file_name"""

UPLOAD_HEADER_CHECK_SQL = f"""
WITH {_LINES_CTE}, e AS (SELECT {_expected_list()} AS expected)
SELECT file_name,
       list_sort(list_distinct(list_filter(expected, lambda x: NOT list_contains(names, x)))) AS missing_columns,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(expected, x)))) AS extra_columns,
       (list_sort(names) = list_sort(expected) AND names <> expected) AS reordered,
       had_bom
FROM h, e"""

UPLOAD_MALFORMED_LINES_SQL = f"""
WITH {_LINES_CTE}
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count, CAST(len(names) AS INTEGER) AS expected_fields,
       CASE WHEN len(fields) < len(names) THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM b WHERE kind = 'malformed'"""

NULL_TOKEN_COUNTS_SQL = f"""
WITH {_LINES_CTE}, z AS (SELECT unnest(names) AS n, unnest(fields) AS v FROM b WHERE kind = 'data')
SELECT n AS column_name, v AS token, count(*) AS fields FROM z
WHERE v IN ('', 'NULL', 'NA', 'nan') AND list_contains({_expected_list()}, n)
GROUP BY n, v"""


def _typed_sql() -> str:
    """DuckDB text of the header-bound parse: one row per data line, typed."""
    cols = raw_columns(BIG_FIVE)

    def bound(c):
        pos = f"coalesce(list_position(names, '{c}'), 0)"
        return f"CASE WHEN {pos} > 0 THEN fields[{pos}] END AS \"{c}\""

    def unq(c):
        return (
            f"CASE WHEN length(\"{c}\") >= 2 AND prefix(\"{c}\", '\"') AND suffix(\"{c}\", '\"') "
            f"THEN substr(\"{c}\", 2, length(\"{c}\") - 2) ELSE \"{c}\" END AS \"{c}\""
        )

    def tok(c):
        toks = "'', 'NULL', 'nan'" if c == "country" else "'', 'NULL', 'nan', 'NA'"
        return f"CASE WHEN \"{c}\" IN ({toks}) THEN NULL ELSE \"{c}\" END AS \"{c}\""

    def num(c):
        return f"TRY_CAST(\"{c}\" AS DOUBLE)"

    meta = []
    for c in RAW_META_COLUMNS:
        if c == "dateload":
            meta.append(
                "CASE WHEN regexp_full_match(dateload, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
                "THEN TRY_CAST(dateload AS TIMESTAMP) END AS dateload"
            )
        elif c == "IPC":
            meta.append(
                f"CASE WHEN {num(c)} = floor({num(c)}) AND abs({num(c)}) < 9.0e18 THEN CAST({num(c)} AS BIGINT) END AS IPC"
            )
        elif c == "country":
            meta.append("country")
        else:
            meta.append(f"{num(c)} AS {c}")
    return (
        f"WITH {_LINES_CTE}, "
        f"v AS (SELECT file_name, line_no, {', '.join(bound(c) for c in cols)} FROM b WHERE kind = 'data'), "
        f"u AS (SELECT file_name, line_no, {', '.join(unq(c) for c in cols)} FROM v), "
        f"t AS (SELECT file_name, line_no, {', '.join(tok(c) for c in cols)} FROM u) "
        f"SELECT file_name, line_no, [{', '.join(num(c) for c in BIG_FIVE.items)}] AS answers, "
        f"[{', '.join(num(c) for c in BIG_FIVE.timings)}] AS timings, {', '.join(meta)} FROM t"
    )


UPLOADED_ROWS_SQL = _typed_sql()


def _clean_uploaded_sql() -> str:
    idx = {c: i + 1 for i, c in enumerate(BIG_FIVE.items)}
    valid = " AND ".join(f"answers[{i}] BETWEEN 1 AND 5" for i in idx.values())
    ms = ", ".join(
        "CAST(" + " + ".join(f"coalesce(timings[{idx[i]}], 0)" for i in t.items) + f" AS DOUBLE) AS {t.key}_response_ms"
        for t in BIG_FIVE.traits
    )
    return (
        f"WITH p AS ({UPLOADED_ROWS_SQL}) SELECT file_name, line_no, answers, testelapse, country, "
        f"lat_appx_lots_of_err AS lat, long_appx_lots_of_err AS lon, CAST(dateload AS DATE) AS test_date, {ms} "
        f"FROM p WHERE {valid} AND testelapse BETWEEN 60 AND 3600 AND country IS NOT NULL "
        "AND rtrim(country) <> '' AND IPC = 1"
    )


UPLOAD_CLEAN_ROWS_SQL = _clean_uploaded_sql()


def _resent(sql: str) -> str:
    """The same parse over the files that were sent again."""
    return sql.replace("response_lines", "resent_lines")


def _overlap_sql() -> str:
    stored = ", ".join(["answers", "timings", *RAW_META_COLUMNS])
    known = (
        f"SELECT DISTINCT [{', '.join(BIG_FIVE.items)}] AS answers, [{', '.join(BIG_FIVE.timings)}] AS timings, "
        + ", ".join("nullif(country, '') AS country" if c == "country" else c for c in RAW_META_COLUMNS)
        + " FROM responses"
    )
    same = " AND ".join(f"u.{c} IS NOT DISTINCT FROM k.{c}" for c in stored.split(", "))
    return (
        f"WITH u AS ({_resent(UPLOADED_ROWS_SQL)}), k AS ({known}), "
        f"m AS (SELECT u.file_name, u.line_no, k.answers IS NOT NULL AS known FROM u LEFT JOIN k ON {same}) "
        "SELECT f.file_name, count(m.line_no) AS data_rows, count_if(coalesce(known, false)) AS stored_rows, "
        "count(m.line_no) - count_if(coalesce(known, false)) AS new_rows "
        "FROM (SELECT DISTINCT file_name FROM resent_lines WHERE line_no = 1) f LEFT JOIN m USING (file_name) GROUP BY 1"
    )


UPLOAD_VS_STORE_OVERLAP_SQL = _overlap_sql()


def _bronze_append_sql() -> str:
    columns = clean.clean_columns(BIG_FIVE)[len(BIG_FIVE.items):]
    same = " AND ".join(f"u.{c} IS NOT DISTINCT FROM b.{c}" for c in ("answers", *columns))
    return (
        f"WITH b AS (SELECT DISTINCT answers, {', '.join(columns)} FROM ({bronze_jobs.BRONZE_INCREMENTAL_APPEND_SQL})), "
        f"u AS (SELECT *, row_number() OVER (PARTITION BY answers, {', '.join(columns)} ORDER BY file_name, line_no) AS copy "
        f"FROM ({_resent(_clean_uploaded_sql())})) "
        f"SELECT file_name, line_no, answers, {', '.join(columns)}, strftime(test_date, '%Y-%m') AS year_month "
        f"FROM u WHERE copy = 1 AND NOT EXISTS (SELECT 1 FROM b WHERE {same})"
    )


UPLOAD_BRONZE_APPEND_SQL = _bronze_append_sql()

_MISSING = ", ".join(f"'{t}'" for t in uploads.PANDAS_NULL_TOKENS)
UPLOAD_SCHEMA_INFERENCE_SQL = f"""
WITH {_LINES_CTE},
c AS (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM h),
v0 AS (SELECT b.file_name, c.column_name, fields[list_position(names, c.column_name)] AS v
       FROM b JOIN c USING (file_name) WHERE kind = 'data'),
v AS (SELECT file_name, column_name,
             CASE WHEN length(v) >= 2 AND prefix(v, '"') AND suffix(v, '"') THEN substr(v, 2, length(v) - 2) ELSE v END AS v
      FROM v0),
t AS (SELECT file_name, column_name, count_if(v IN ({_MISSING})) AS missing,
             bool_and(v IN ({_MISSING}) OR regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS numbers,
             bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS wholes
      FROM v GROUP BY 1, 2)
SELECT file_name, column_name, CASE WHEN wholes THEN 'bigint' WHEN numbers THEN 'double' ELSE 'string' END AS data_type,
       coalesce(missing, 0) AS missing_fields
FROM c LEFT JOIN t USING (file_name, column_name)"""
