"""Materialised stage tables.

Each stage of a multi-step job is written once as Parquet under the job's
folder and read back.  That cuts the lineage (a lost executor recomputes from
the stage table, not from the first input), guarantees that a model stage
runs once even when later steps branch, and gives every stage a table a
person can inspect.  Row counts are taken with ``DataFrame.observe`` during
the write, so counting costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from errata.sources.tsv import write_tsv


class StageStore:
    """Writes named stage tables under ``root`` and reads them back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._observations: dict[str, Observation] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame, metrics: dict[str, Column] | None = None,
             partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as stage ``name`` and return the stored table."""
        if metrics:
            obs = Observation(name)
            df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
            self._observations[name] = obs
        # Stage folders are new; an existing one is an error, never replaced.
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def export_tsv(self, name: str, df: DataFrame | None = None) -> str:
        """Also write stage ``name`` as a headed tab-separated file; returns its path."""
        target = self.path(f"{name}.tsv")
        write_tsv(df if df is not None else self.read(name), target)
        return target

    def metrics(self, name: str) -> dict:
        """Values observed while stage ``name`` was written."""
        return self._observations[name].get
