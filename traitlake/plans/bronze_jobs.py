"""Bronze jobs: the gated full refresh with manifest and verification, read-back
and month-range reads, content checksums, and the incremental loads (append of
unseen content, and rewrite of the months a load touches)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traitlake.functions import dates, predicates, scoring
from traitlake.operators import audit, clean, quality
from traitlake.operators.dedup import first_copy
from traitlake.plans import sqltext as S
from traitlake.sources import bronze, compaction, storage, tables
from traitlake.spec import BIG_FIVE, Questionnaire

SOURCE_VIEW = "clean_responses"
SOURCE_DB = "raw_store"
MANIFEST_SCHEMA = (
    "ingestion_ts string, source_view string, source_db string, rows_written bigint, columns bigint, "
    "partition_col string, n_partitions bigint, date_range_min string, date_range_max string, "
    "score_min double, score_max double, compression string, quality_gate string"
)


class ReadBackError(RuntimeError):
    """The table read back differs from what was written."""


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return how many rows it wrote.

    The count is observed during the write. When the plan turned out empty,
    adaptive execution drops the observing operator; the rows are then counted
    directly, which is cheap for an empty plan.
    """
    from py4j.protocol import Py4JJavaError
    from pyspark.sql import Observation

    seen = Observation(f"write_{id(df)}")
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    try:
        return int(seen.get["rows"])
    except (Py4JJavaError, KeyError, AssertionError):
        return df.count()


def bronze_rows(raw: DataFrame, ingestion_ts: str | None, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Clean rows plus ``ingestion_ts`` and ``year_month`` (62 columns for BIG_FIVE)."""
    return clean.with_partition_key(clean.clean(raw, spec), ingestion_ts)


def verify_read_back(spark: SparkSession, path: str, rows: int, cols: int, schema=None) -> DataFrame:
    """Read the table back and fail unless its row and column counts are those written."""
    back = bronze.read_partitioned(spark, path, schema)
    got_rows = back.count()
    # The columns are those of the stored files and folders, whatever schema the rows are read with.
    got_cols = len(bronze.read_partitioned(spark, path).columns) if got_rows else cols
    if got_rows != rows or got_cols != cols:
        raise ReadBackError(f"read back {got_rows} rows x {got_cols} columns, wrote {rows} x {cols}")
    return back


def extract(
    raw: DataFrame,
    path: str,
    ingestion_ts: str,
    rules: quality.GateRules = quality.GateRules(),
    source_view: str = SOURCE_VIEW,
    source_db: str = SOURCE_DB,
    spec: Questionnaire = BIG_FIVE,
) -> DataFrame:
    """The Bronze job on raw submissions: clean them, then :func:`extract_clean`."""
    return extract_clean(clean.clean(raw, spec), path, ingestion_ts, rules, source_view, source_db, spec)


def extract_clean(
    rows: DataFrame,
    path: str,
    ingestion_ts: str,
    rules: quality.GateRules = quality.GateRules(),
    source_view: str = SOURCE_VIEW,
    source_db: str = SOURCE_DB,
    spec: Questionnaire = BIG_FIVE,
) -> DataFrame:
    """Stamp rows that are clean already, gate, overwrite the month folders, verify, write the manifest.

    The rows are read once and kept in the shared folder until the job ends, so
    gate and table see the same ones even if the source changes meanwhile. One
    aggregate feeds both the gate and the manifest. The gate raises
    :class:`~traitlake.operators.quality.QualityGateError` before any write,
    so a failed run leaves earlier output untouched. The manifest is written
    only after the read-back matched. Returns the manifest as one row.
    """
    spark = rows.sparkSession
    stamped = clean.with_partition_key(rows, ingestion_ts)
    with storage.temporary(stamped, "bronze_input") as df:
        stats_df = quality.gate_stats(df, spec, rules)
        stats = stats_df.first()
        one_row = spark.createDataFrame([stats], stats_df.schema)
        report = quality.report_from_stats(one_row, len(df.columns), rules).collect()
        quality.enforce(report)
        bronze.write_partitioned(df, path, "overwrite")
    verify_read_back(spark, path, stats["rows"], len(df.columns), df.schema)
    manifest = {
        "ingestion_ts": ingestion_ts,
        "source_view": source_view,
        "source_db": source_db,
        "rows_written": int(stats["rows"]),
        "columns": len(df.columns),
        "partition_col": bronze.PARTITION_COL,
        "n_partitions": int(stats["n_partitions"] or 0),
        "date_range_min": None if stats["date_min"] is None else stats["date_min"].isoformat(),
        "date_range_max": None if stats["date_max"] is None else stats["date_max"].isoformat(),
        "output_path": path,
        "compression": bronze.COMPRESSION,
        "score_range": {"min": stats["score_min"], "max": stats["score_max"]},
        "quality_gate": "passed",
        "spark_version": spark.version,
    }
    bronze.write_manifest(spark, path, manifest)
    row = dict(manifest)
    row.pop("output_path")
    row.pop("spark_version")
    rng = row.pop("score_range")
    row["score_min"], row["score_max"] = rng["min"], rng["max"]
    order = [
        "ingestion_ts", "source_view", "source_db", "rows_written", "columns", "partition_col", "n_partitions",
        "date_range_min", "date_range_max", "score_min", "score_max", "compression", "quality_gate",
    ]
    return spark.createDataFrame([tuple(row[k] for k in order)], MANIFEST_SCHEMA)


def bronze_extract(spark: SparkSession, data_dir: str, min_rows: int = 500_000) -> DataFrame:
    """Run the Bronze job twice, each time into a new folder; one manifest row per run.

    Run ``all`` takes every clean row and ``min_rows``, the gate's minimum for
    the full questionnaire export; run ``dated`` leaves undated rows out and
    takes one row or more. A run that fails its gate writes nothing and is
    reported as failed.
    """
    raw = tables.responses(spark, data_dir)
    runs = {"all": (raw, min_rows), "dated": (raw.where(F.col("dateload").isNotNull()), 1)}
    out = None
    for run, (rows, least) in runs.items():
        try:
            manifest = extract(rows, storage.run_folder(spark, "bronze"), dates.utc_run_stamp(), quality.GateRules(min_rows=least))
        except quality.QualityGateError:
            manifest = spark.createDataFrame([{"rows_written": 0, "quality_gate": "failed"}], MANIFEST_SCHEMA)
        row = manifest.select(F.lit(run).alias("run"), "*")
        out = row if out is None else out.union(row)
    return out


def bronze_quality_report(spark: SparkSession, data_dir: str, min_rows: int = 500_000) -> DataFrame:
    """The four gate checks over the Bronze rows, each with observed value and verdict."""
    df = bronze_rows(tables.responses(spark, data_dir), dates.utc_run_stamp())
    return quality.quality_report(df, BIG_FIVE, quality.GateRules(min_rows=min_rows))


_ITEMS_SQL = ", ".join(BIG_FIVE.items)
BRONZE_QUALITY_REPORT_SQL = f"""
WITH {S.clean_cte()},
s AS (SELECT count(*) AS n,
             count_if(country IS NULL) + count_if(test_date IS NULL) + count_if(testelapse IS NULL) AS nulls,
             min(least({_ITEMS_SQL})) AS lo, max(greatest({_ITEMS_SQL})) AS hi FROM clean)
SELECT 'min_rows' AS "check", CAST(n AS VARCHAR) AS observed, '>= 500000' AS expected,
       coalesce(n >= 500000, false) AS passed FROM s
UNION ALL SELECT 'column_count', '62', '= 62', true FROM s
UNION ALL SELECT 'key_nulls', coalesce(CAST(nulls AS VARCHAR), 'NULL'), '= 0 in country, test_date, testelapse',
       coalesce(nulls = 0 AND n > 0, false) FROM s
UNION ALL SELECT 'score_range', '[' || coalesce(CAST(lo AS VARCHAR), 'NULL') || ', ' || coalesce(CAST(hi AS VARCHAR), 'NULL') || ']',
       'within [1.0, 5.0]', coalesce(lo >= 1.0 AND hi <= 5.0, false) FROM s"""


def write_bronze(raw: DataFrame, path: str, ingestion_ts: str) -> DataFrame:
    """Full refresh of the Bronze table; returns the verified read-back.

    The written row count is observed during the write itself, so the rows
    are not computed a second time for the check.
    """
    df = bronze_rows(raw, ingestion_ts)
    written = counted_write(df, lambda d: bronze.write_partitioned(d, path, "overwrite"))
    return verify_read_back(raw.sparkSession, path, written, len(df.columns), df.schema)


def bronze_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze, read it back verified, and count rows per month in month order."""
    back = write_bronze(tables.responses(spark, data_dir), storage.run_folder(spark, "bronze"), dates.utc_run_stamp())
    return back.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("year_month").asc_nulls_first())


BRONZE_READ_BACK_SQL = (
    f"WITH {S.clean_cte()} SELECT strftime(test_date, '%Y-%m') AS year_month, count(*) AS rows "
    "FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def with_answer_list(df: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Replace the answer columns by one ``answers`` list in column order."""
    rest = [c for c in df.columns if c not in spec.items]
    return df.select(scoring.answers_array(spec.items).alias("answers"), *rest)


def bronze_month_range(spark: SparkSession, data_dir: str, lo: str = "2016-01", hi: str = "2017-01") -> DataFrame:
    """Write Bronze, then read only the month folders with ``lo <= year_month < hi``."""
    raw = tables.responses(spark, data_dir)
    path = storage.run_folder(spark, "bronze")
    df = bronze_rows(raw, dates.utc_run_stamp())
    bronze.write_partitioned(df, path, "overwrite")
    return with_answer_list(bronze.read_months(spark, path, lo, hi, df.schema))


def bronze_content_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the order-independent checksum of the clean rows."""
    df = clean.clean(tables.responses(spark, data_dir))
    return audit.content_checksum(df, clean.clean_columns(BIG_FIVE))


def bronze_month_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and content checksum per test month, to locate the months where two
    ingestions differ without comparing whole tables."""
    df = clean.with_partition_key(clean.clean(tables.responses(spark, data_dir)))
    return audit.content_checksum(df, clean.clean_columns(BIG_FIVE), ("year_month",))


def _checksum_sql(by_month: bool = False) -> str:
    parts = []
    for c in clean.clean_columns(BIG_FIVE):
        if c == "country":
            v = "country"
        elif c == "test_date":
            v = "strftime(test_date, '%Y-%m-%d')"
        else:
            v = f"CAST(CAST({c} AS DECIMAL(20,4)) AS VARCHAR)"
        parts.append(f"coalesce({v}, '\\N')")
    text = " || '|' || ".join(parts)
    month = "strftime(test_date, '%Y-%m') AS year_month, " if by_month else ""
    return (
        f"WITH {S.clean_cte()} SELECT {month}count(*) AS rows, "
        f"CAST(coalesce(sum(CAST(('0x' || substr(md5({text}), 1, 15)) AS HUGEINT)), 0) AS DECIMAL(38,0)) AS checksum "
        f"FROM clean{' GROUP BY 1' if by_month else ''}"
    )


BRONZE_CONTENT_CHECKSUM_SQL = _checksum_sql()
BRONZE_MONTH_CHECKSUMS_SQL = _checksum_sql(by_month=True)


# -- incremental loads -----------------------------------------------------------

ARRIVAL = ("loaded_at", "source_file")


def load_batches(raw: DataFrame, unit: str = "year") -> list[DataFrame]:
    """The rows of ``raw`` as one batch per load window, oldest first.

    A window is a calendar ``unit`` of ``loaded_at``. The rows are written once
    with a folder for each window, so a batch reads its own folder only. Rows
    without a load time come first. The list is as long as the load history.
    """
    spark, folder = raw.sparkSession, storage.run_folder(raw.sparkSession, "loads")
    dated = raw.select("*", F.date_trunc(unit, "loaded_at").cast("string").alias("load_window"))
    dated.hint("rebalance", "load_window").write.partitionBy("load_window").parquet(folder)
    stored = spark.read.schema(dated.schema).parquet(folder)
    windows = stored.select("load_window").distinct().orderBy(F.col("load_window").asc_nulls_first()).collect()
    return [stored.where(F.col("load_window").eqNullSafe(F.lit(w.load_window))).drop("load_window") for w in windows]


def keyed_clean(raw: DataFrame, spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Clean rows with their arrival columns, ``content_key`` and ``year_month``."""
    cols = clean.clean_columns(spec)
    c = clean.clean(raw, spec, keep=ARRIVAL)
    return c.select(*cols, *ARRIVAL, audit.content_key(c, cols).alias("content_key"), dates.year_month())


def append_unseen(batch: DataFrame, path: str, spec: Questionnaire = BIG_FIVE) -> int:
    """Append the batch's clean rows whose 60-column content is not stored yet.

    Within the batch the first arrival of each content is kept. Stored rows are
    never rewritten. Returns the number of rows appended.
    """
    new = unseen(keyed_clean(batch, spec), path).select(*appended_schema(batch, spec).names)
    # Stored files are listed when the plan is built, so the rows appended
    # below are never read back by the same job.
    return counted_write(new, lambda d: bronze.write_partitioned(d, path, "append"))


def unseen(keyed: DataFrame, path: str, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """The rows whose ``content_key`` the Bronze table at ``path`` lacks; of equal ones the first by ``order``.

    Stored keys are read only from the months that the rows touch.
    """
    spark = keyed.sparkSession
    firsts = first_copy(keyed, "content_key", order)
    if not bronze.exists(spark, path):
        return firsts
    months = [r.year_month for r in keyed.select("year_month").distinct().collect()]
    stored = bronze.read_partitioned(spark, path, keyed.select("content_key", "year_month").schema)
    return firsts.join(stored.where(in_months(months)).select("content_key"), "content_key", "left_anti")


def in_months(months: list[str | None]) -> Column:
    """Whether ``year_month`` is one of ``months``, of which one may be None; it reaches the scan as a partition filter."""
    known = F.col("year_month").isin([m for m in months if m is not None])
    return known | F.col("year_month").isNull() if None in months else known


def incremental_append(raw: DataFrame, path: str, unit: str = "year", spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Load the raw store into Bronze window by window in arrival order; return the table."""
    for batch in load_batches(raw.where(predicates.valid(spec)), unit):
        append_unseen(batch, path, spec)
    return bronze.read_or_empty(raw.sparkSession, path, appended_schema(raw, spec))


def appended_schema(raw: DataFrame, spec: Questionnaire = BIG_FIVE) -> StructType:
    """The columns that :func:`append_unseen` stores."""
    return keyed_clean(raw, spec).select(*clean.clean_columns(spec), "content_key", "source_file", "year_month").schema


def bronze_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze built by appending unseen content one load window at a time."""
    out = incremental_append(tables.responses(spark, data_dir), storage.run_folder(spark, "bronze_append"))
    return with_answer_list(out.select(*clean.clean_columns(BIG_FIVE), "year_month", "source_file"))


BRONZE_INCREMENTAL_APPEND_SQL = (
    f"WITH c AS (SELECT {S.clean_select()}, loaded_at, source_file FROM responses WHERE {S.valid()}), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY "
    + ", ".join(clean.clean_columns(BIG_FIVE))
    + " ORDER BY loaded_at, source_file) AS rn FROM c) "
    f"SELECT [{', '.join(BIG_FIVE.items)}] AS answers, testelapse, country, lat, lon, test_date, "
    + ", ".join(f"{t.key}_response_ms" for t in BIG_FIVE.traits)
    + ", strftime(test_date, '%Y-%m') AS year_month, source_file FROM r WHERE rn = 1"
)


def overwrite_touched_months(batch: DataFrame, path: str, spec: Questionnaire = BIG_FIVE) -> list[str | None]:
    """Bring newly loaded files into Bronze by rewriting only the months that their clean rows touch.

    A touched month becomes its stored rows and the batch's. Stored rows of the
    batch's own files are replaced, so loading a batch again changes nothing.
    Returns the touched months.
    """
    spark = batch.sparkSession
    storage.shared_root(spark)
    new = clean.with_partition_key(clean.clean(batch, spec, keep=ARRIVAL))
    months = [r.year_month for r in new.select("year_month").distinct().collect()]
    if months:
        stored = bronze.read_or_empty(spark, path, new.schema).where(in_months(months))
        others = stored.join(new.select(*ARRIVAL).distinct(), list(ARRIVAL), "left_anti").select(*new.columns)
        # The months are read in full before the write replaces their folders.
        bronze.write_partitioned(others.union(new).checkpoint(), path, "overwrite", dynamic=True)
    return months


def month_overwrite(raw: DataFrame, path: str, unit: str = "year", spec: Questionnaire = BIG_FIVE) -> DataFrame:
    """Load the raw store window by window, each rewriting the months it touches; return the table."""
    for batch in load_batches(raw.where(predicates.valid(spec)), unit):
        overwrite_touched_months(batch, path, spec)
    schema = clean.with_partition_key(clean.clean(raw, spec, keep=ARRIVAL)).schema
    return bronze.read_or_empty(raw.sparkSession, path, schema)


def bronze_month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze kept current by rewriting the months each load window touches; rows per month."""
    out = month_overwrite(tables.responses(spark, data_dir), storage.run_folder(spark, "bronze_months"))
    return out.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")
    )


BRONZE_MONTH_OVERWRITE_SQL = (
    f"WITH c AS (SELECT CAST(dateload AS DATE) AS d, loaded_at, source_file FROM responses WHERE {S.valid()}) "
    "SELECT strftime(d, '%Y-%m') AS year_month, count(*) AS rows, "
    "max(loaded_at) AS last_loaded_at FROM c GROUP BY 1"
)


def compact_table(spark: SparkSession, path: str, schema: StructType, small: int = compaction.SMALL_FILE) -> DataFrame:
    """Compact a Bronze table; per month its rows and checksum, and its files before and after.

    The checksum covers the clean columns, as in :func:`bronze_month_checksums`.
    """
    files = lambda name: compaction.data_files(spark, path).groupBy("year_month").agg(F.count("*").alias(name))
    # Kept aside, as the files it counts are about to be replaced.
    before = storage.save(files("files_before"), "bronze_files")
    compaction.compact(spark, path, schema, small)
    stored = bronze.read_partitioned(spark, path, schema)
    content = audit.content_checksum(stored, clean.clean_columns(BIG_FIVE), ("year_month",))
    same_month = lambda other: content["year_month"].eqNullSafe(other["year_month"])
    after = files("files_after")
    return content.join(before, same_month(before)).join(after, same_month(after)).select(
        content["year_month"], "rows", "checksum", "files_before", "files_after"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw store into Bronze one calendar month of arrivals at a time, then merge the small files this leaves."""
    path = storage.run_folder(spark, "bronze_compaction")
    rows = clean.with_partition_key(clean.clean(tables.responses(spark, data_dir), keep=("loaded_at",)))
    schema = rows.drop("loaded_at").schema
    with storage.partition_size(spark, compaction.TASK_SIZE):
        for batch in load_batches(rows, "month"):
            bronze.write_partitioned(batch.drop("loaded_at"), path, "append")
    return compact_table(spark, path, schema) if bronze.exists(spark, path) else spark.createDataFrame(
        [], "year_month string, rows bigint, checksum decimal(38,0), files_before bigint, files_after bigint"
    )

