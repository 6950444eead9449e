"""Table profiles: shape, label counts and missing values.

:func:`profile_dataset` takes all three in one scan: it groups by the label
column (partial aggregation keeps that cheap even for a dominant label) and
counts nulls per column inside the same aggregation; totals are sums over
the label groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.session import shared_root
from errata.sources.tsv import read_tsv

PROFILE_SCHEMA = "dataset string, metric string, key string, value bigint, error string"


def label_distribution(df: DataFrame, col: str = "target_err") -> DataFrame:
    """Rows per non-null label, largest first, ties by label."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(col)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Null cells per column, for columns that have any (white space is not missing)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "n_missing")
    return long.where(F.col("n_missing") > 0)


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, row count, column count and column names in schema order."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def _profile_one(name: str, df: DataFrame, label_col: str) -> DataFrame:
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
    has_label = label_col in df.columns
    if has_label:
        groups = df.groupBy(F.col(label_col).alias("_label")).agg(
            F.count(F.lit(1)).alias("_rows"), *nulls)
    else:
        groups = df.agg(F.count(F.lit(1)).alias("_rows"), *nulls).withColumn(
            "_label", F.lit(None).cast("string"))
    groups = groups.checkpoint(eager=True)

    def metric(m, key, value):
        return F.struct(F.lit(m).alias("metric"), key.alias("key"), value.alias("value"))

    totals = groups.agg(
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(df.columns))])
    rows = totals.select(F.explode(F.array(
        metric("rows", F.lit(""), F.col("_rows")),
        metric("columns", F.lit(""), F.lit(len(df.columns)).cast("bigint")),
        *[metric("missing", F.lit(c), F.col(f"_null_{i}")) for i, c in enumerate(df.columns)],
    )).alias("m")).select("m.*").where((F.col("metric") != "missing") | (F.col("value") > 0))
    if has_label:
        labels = groups.where(F.col("_label").isNotNull()).select(
            F.lit("label").alias("metric"), F.col("_label").alias("key"),
            F.col("_rows").alias("value"))
        rows = rows.unionByName(labels)
    return rows.select(F.lit(name).alias("dataset"), "metric", "key",
                       F.col("value").cast("bigint").alias("value"),
                       F.lit(None).cast("string").alias("error"))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A stage table: tab-separated (``.tsv``, header names) or Parquet."""
    if path.rstrip("/").endswith(".tsv"):
        return read_tsv(spark, path)
    return spark.read.parquet(path)


def profile_datasets(spark: SparkSession, paths: Mapping[str, str],
                     label_col: str = "target_err") -> DataFrame:
    """Profile every named table; one that cannot be read gives a single error row.

    Each table's profile is materialised before the next is read, so a table
    that fails while being read is reported without stopping the others.
    """
    shared_root(spark)
    parts = []
    for name, path in paths.items():
        try:
            parts.append(_profile_one(name, read_dataset(spark, path), label_col))
        except Exception as exc:
            parts.append(spark.createDataFrame(
                [(name, "error", "", None, f"{type(exc).__name__}: {exc}")], PROFILE_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
