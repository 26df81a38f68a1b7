"""Headed delimited files through Spark's CSV source.

For exports that share one column order. The header is checked against the
schema's names (``enforceSchema`` off), missing-value tokens are applied per
column after reading the fields as text, and malformed lines are kept in a
corrupt-record column instead of failing the read. Files whose headers differ
in order are read with :mod:`traitlake.sources.uploads` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\t",
    null_tokens: dict[str, tuple[str, ...]] | tuple[str, ...] = ("",),
    keep_corrupt: bool = False,
) -> DataFrame:
    """Read headed files into ``schema``; tokens become NULL per column, then values are cast.

    ``null_tokens`` is one tuple for every column or a mapping from column to
    its tokens. Unparsable values are NULL. Lines with too few or too many
    fields are left out; with ``keep_corrupt`` they stay, and their raw text is
    in ``_corrupt_record``.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    if keep_corrupt:
        text_schema = text_schema.add(T.StructField(CORRUPT, T.StringType(), True))
    raw = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE" if keep_corrupt else "DROPMALFORMED")
        # A pruned scan would not notice lines with a wrong number of fields.
        .option("columnPruning", "false")
        .option("nullValue", "\u0000")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(text_schema)
        .csv(path)
    )

    def tokens(name):
        return null_tokens.get(name, ("",)) if isinstance(null_tokens, dict) else null_tokens

    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        present = F.when(~c.isin(*tokens(f.name)), c)
        cols.append(present.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else present.alias(f.name))
    if keep_corrupt:
        cols.append(F.col(CORRUPT))
    return raw.select(*cols)


def delimited_dry_run(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Rows, columns and malformed lines of headed files, without writing anything.

    Every column is referenced, so a pruned scan cannot hide malformed lines.
    """
    df = read_delimited(spark, path, schema, sep, keep_corrupt=True)
    # Referencing every column makes each field parse (and lets Spark run a
    # query that needs the corrupt-record column).
    every = F.length(F.concat_ws("", *[F.col(f.name).cast("string") for f in schema.fields])) >= 0
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(schema.fields)).alias("columns"),
        F.count_if(F.col(CORRUPT).isNotNull() & every).cast("bigint").alias("malformed_lines"),
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write headed delimited text; NULL is written as an empty field."""
    df.write.mode(mode).option("header", "true").option("sep", sep).option("nullValue", "").csv(path)
