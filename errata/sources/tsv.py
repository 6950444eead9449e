"""Tab-separated stage files: read, write and id lists.

Stage files are handed to and from tools outside the cluster, so their format
is fixed: tab separator, a header line (except the judge input), cells quoted
with ``"`` only when needed, inner quotes doubled, quoted newlines allowed,
no trimming, null written as an empty field.  On reading, a cell equal as a
whole to one of :data:`NA_TOKENS` becomes null, as the tools that write these
files expect.

Spark's CSV defaults differ on every one of these points (backslash escapes,
no multi-line cells, trimming on write), so the options are always set here.
A multi-line file cannot be split, so stage files stay at the edges of a job;
Parquet is used between stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from errata.functions.text import strip_ws

# Cells read as missing by default: the empty string and the 18 tokens after it.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
             "nan", "null")

_RECORD = "__record"

READ_OPTIONS = {
    "sep": "\t", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "encoding": "UTF-8", "columnPruning": "false",
}

WRITE_OPTIONS = {
    "sep": "\t", "quote": '"', "escape": '"', "header": "true",
    "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _read(spark: SparkSession, path: str, columns: Sequence[str], header: bool) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in [*columns, _RECORD]])
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("header", header) \
        .option("columnNameOfCorruptRecord", _RECORD).csv(path)
    # Spark keeps the text of records with more or fewer fields than columns.  Tabs outside quoted cells
    # tell the two apart; the check is a filter, so it runs inside the scan that consumes the file.
    bare = F.regexp_replace(F.col(_RECORD), r'(^|\t)"(?:[^"]|"")*+"', "$1")
    fields = F.length(bare) - F.length(F.replace(bare, F.lit("\t"))) + 1
    return df.where(F.when(F.col(_RECORD).isNull() | (fields <= len(columns)), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"record with an extra field in {path}: "),
                             F.coalesce(F.col(f"`{columns[0]}`"), F.lit(""))))))


def _cells(df: DataFrame, names: Sequence[str], na_values: Sequence[str]) -> DataFrame:
    na = [v for v in na_values if v != ""]

    def cell(n):
        c = F.col(f"`{n}`")
        if na:
            c = F.when(c.isin(*na), F.lit(None).cast("string")).otherwise(c)
        if "" not in na_values:
            c = F.coalesce(c, F.lit(""))
        return c.alias(n)

    return df.select(*[cell(n) for n in names])


def read_tsv(spark: SparkSession, path: str, names: Sequence[str] | None = None,
             na_values: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Read the (all-text) columns ``names`` of a headed stage file, or all of them.

    Columns are found by their name in the header, whatever their order; one
    that is not there raises.  Blank lines are skipped; missing tokens become
    null, as do the last cells of a record with too few fields.  With
    ``na_values=()`` nothing is nulled and empty fields read as ``""``.  A
    missing path raises when the plan is built; a record with an extra field
    raises when the data is read.
    """
    found = spark.read.options(**READ_OPTIONS).option("header", "true").csv(path).columns
    missing = [n for n in names or () if n not in found]
    if missing and found:
        raise ValueError(f"no column {', '.join(missing)} in {path}")
    return _cells(_read(spark, path, found or names or [], True), names or found, na_values)


def read_tsv_headerless(spark: SparkSession, path: str, names: Sequence[str],
                        na_values: Sequence[str] = NA_TOKENS) -> DataFrame:
    """As :func:`read_tsv` for a file without header: line 1 is data, columns go by position."""
    return _cells(_read(spark, path, names, False), names, na_values)


def write_tsv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` to the new folder ``path`` as tab-separated part files, header first in each.

    An existing ``path`` is an error: nothing already there is replaced.
    """
    (df.write.mode("errorifexists").options(**WRITE_OPTIONS)
     .option("header", "true" if header else "false").csv(path))


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ids of a plain text file, one per line: stripped, empty lines dropped."""
    lines = spark.read.text(path)
    return (lines.select(strip_ws("value").alias("rid"))
            .where(F.col("rid") != "").distinct())
