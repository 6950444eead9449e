"""Upsert-style sinks for Structured Streaming without a table format.

:class:`ChangelogSink` is a ``foreachBatch`` writer: every micro-batch's
changed rows go to ``<path>/batch=<id>``, written once: a batch replayed
after a crash finds its committed output and skips, instead of adding to it.  The
current table is resolved at read time (:func:`read_latest`): for each key,
the row from the highest batch, or the row with the greatest version column.
Together with the query's checkpoint this gives an exactly-once upsert into
plain Parquet.  A periodic compaction into a new table (read_latest, write) keeps the
number of batch folders read bounded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.session import glob_paths

BATCH_COL = "batch"


class ChangelogSink:
    """``foreachBatch`` writer of one folder per micro-batch."""

    def __init__(self, path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.transform = transform

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id, self.transform)


def write_batch(df: DataFrame, path: str, batch_id: int,
                transform: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
    """Write one micro-batch under ``<path>/batch=<id>/attempt=<uuid>``, once.

    A batch replayed after a restart finds its committed attempt (the folder
    with ``_SUCCESS``) and is neither recomputed nor written again, so model
    calls are not repeated and no row appears twice.  An attempt that failed
    has no ``_SUCCESS``, so readers pass it over; nothing is deleted.
    """
    spark = df.sparkSession
    if glob_paths(spark, f"{path}/{BATCH_COL}={batch_id}/attempt=*/_SUCCESS"):
        return
    out = transform(df, batch_id) if transform else df
    out.write.mode("errorifexists").parquet(
        f"{path}/{BATCH_COL}={batch_id}/attempt=a{uuid.uuid4().hex}")


def read_all(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Every row written by a :class:`ChangelogSink` (empty with ``schema_ddl`` if none yet)."""
    committed = glob_paths(spark, f"{path}/{BATCH_COL}=*/attempt=*/_SUCCESS")
    if not committed:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.option("basePath", path).parquet(*[p.rpartition("/")[0] for p in committed])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema_ddl: str,
                version: Sequence[str] = (BATCH_COL,), before_batch: int | None = None) -> DataFrame:
    """The current row per key: the one with the greatest ``version`` columns.

    With ``before_batch``, only batches before it count (the table as it was
    when that batch started).
    """
    rows = read_all(spark, path, schema_ddl + f", {BATCH_COL} bigint, attempt string")
    if before_batch is not None:
        rows = rows.where(F.col(BATCH_COL) < before_batch)
    values = [c for c in rows.columns if c not in keys and c not in (BATCH_COL, "attempt")]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*version)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema_ddl: str,
            target: str) -> DataFrame:
    """Write the current rows of a changelog to the new folder ``target`` and return them.

    ``target`` is a changelog whose first batch has the number of the last one
    folded in, so the same stream can go on with it; the old batch folders can
    then be archived by whoever owns them.
    """
    last = read_all(spark, path, schema_ddl + f", {BATCH_COL} bigint").agg(F.max(BATCH_COL)).first()[0]
    latest = read_latest(spark, path, keys, schema_ddl)
    latest.write.mode("errorifexists").parquet(f"{target}/{BATCH_COL}={last or 0}/attempt=compacted")
    return read_latest(spark, target, keys, schema_ddl)
