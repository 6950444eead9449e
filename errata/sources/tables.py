"""Declared schemas of the stored input tables and a loader that checks them.

Each input table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The
loader selects the declared columns by name, so a missing column fails when the
plan is built, and column pruning still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Crawl profile of one site: how to find listing pages, links and bodies.
    "site_profiles": _schema(
        ("site", S), ("base_url", S), ("listing_template", S), ("listing_limit", I),
        ("card_selector", S), ("link_selector", S), ("link_prefix", S), ("body_selector", S)),
    # One stored fetch of a web page.
    "web_pages": _schema(
        ("page_id", L), ("url", S), ("html", S), ("http_status", I), ("fetched_at", TS)),
    # English source sentence, its correct German translation and the requested error.
    "segments": _schema(
        ("rid", S), ("src_en", S), ("mt_de", S), ("target_err", S), ("source", S),
        ("doc_url", S), ("added_at", TS)),
    # One attempt of one model request.
    "model_calls": _schema(
        ("call_id", L), ("rid", S), ("task", S), ("pass", I), ("attempt", I),
        ("requested_at", TS), ("status", S), ("reply", S), ("output_tokens", I),
        ("latency_ms", I), ("run_id", S), ("model", S), ("temperature", D),
        ("max_output_tokens", I)),
    # Raw lines of the held-out id file.
    "heldout_ids": _schema(("line", S)),
}

PAIR_COLUMNS = ["rid", "src_en", "mt_de", "target_err"]
INJECTED_COLUMNS = PAIR_COLUMNS + ["mt_de_injected"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    The file's own columns are checked first (a footer read), so a missing
    column fails when the plan is built.  Reading with the declared schema
    takes the stored timestamps as UTC instants whatever the session's zone.
    """
    path = table_path(data_dir, name)
    found = spark.read.parquet(path).columns
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    missing = [f.name for f in schema if f.name not in found]
    if missing:
        raise ValueError(f"table {name!r} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def load_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a file stream; files added later arrive as new batches.

    A table stored as a folder of part files is streamed from that folder.  A
    table stored as a single file is streamed from its parent folder, filtered
    to that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
