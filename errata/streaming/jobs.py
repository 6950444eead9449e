"""Incremental jobs over tables that grow by new files: label counts, call log, injection, corpus, training split.

Each job reads its table as a file stream, keeps its progress in a
checkpoint folder (``state_dir``; pass the same one to resume after a stop)
and writes through an exactly-once sink.  ``trigger_once=True`` processes
everything available and stops, which is how a scheduled incremental run
works; the returned DataFrame is the job's current result table.

No watermark is set: late rows (by event time) are never dropped, so state
for deduplication and windows is kept for the life of the stream, in the
RocksDB state store the session is configured with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.functions.text import is_error_label
from errata.operators import inject as inj
from errata.operators import web
from errata.operators.calls import dedupe_calls
from errata.operators.inference import REPLAY_POLICY, ReplayModel, recorded_attempts
from errata.plans.stages import StageStore
from errata.session import RECOMMENDED_CONF, path_exists, work_dir
from errata.sources.tables import PAIR_COLUMNS, load, load_stream
from errata.streaming.sinks import ChangelogSink, read_all, read_latest, write_batch
from errata.streaming.training_rows import EMITTED, training_rows


def run_stream(query_builder, state_dir: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def streaming_label_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of sentence pairs per exact label (null its own group)."""
    state_dir = state_dir or work_dir(spark, "stream-label-counts")
    counts = load_stream(spark, data_dir, "segments", max_files_per_trigger).groupBy("target_err").agg(
        F.count(F.lit(1)).alias("count"))
    sink = ChangelogSink(f"{state_dir}/table")
    run_stream(counts.writeStream.outputMode("update").foreachBatch(sink), state_dir, trigger_once)
    return read_latest(spark, sink.path, ["target_err"], "target_err string, count bigint")


CALL_COLUMNS = ["call_id", "rid", "task", "pass", "attempt", "requested_at", "status", "reply"]
CALL_DDL = ("call_id bigint, rid string, task string, pass int, attempt int, "
            "requested_at timestamp, status string, reply string")


def streaming_dedupe_calls(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The call log landed with each ``call_id`` once, however late a copy arrives."""
    state_dir = state_dir or work_dir(spark, "stream-dedupe-calls")
    calls = load_stream(spark, data_dir, "model_calls", max_files_per_trigger).dropDuplicates(["call_id"])
    table = f"{state_dir}/table"
    run_stream(calls.select(*CALL_COLUMNS).writeStream.outputMode("append").format("parquet")
         .option("path", table), state_dir, trigger_once)
    # Spark's own file sink keeps a log of committed files and reads by it.
    landed = spark.read.parquet(table) if path_exists(spark, table) else spark.createDataFrame([], CALL_DDL)
    return landed.select(*CALL_COLUMNS)


def streaming_call_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls and failed calls per task in one-hour windows (UTC), late rows counted."""
    state_dir = state_dir or work_dir(spark, "stream-call-monitor")
    calls = load_stream(spark, data_dir, "model_calls", max_files_per_trigger).dropDuplicates(["call_id"])
    per_hour = calls.groupBy(F.window("requested_at", "1 hour").alias("w"), "task").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("status") != "ok").alias("n_failed"))
    sink = ChangelogSink(
        f"{state_dir}/table",
        lambda df, _: df.select(F.col("w.start").alias("window_start"), "task", "n_calls", "n_failed"))
    run_stream(per_hour.writeStream.outputMode("update").foreachBatch(sink), state_dir, trigger_once)
    return read_latest(spark, sink.path, ["window_start", "task"],
                       "window_start timestamp, task string, n_calls bigint, n_failed bigint")


INJECTED_DDL = ("rid string, src_en string, mt_de string, target_err string, "
                "mt_de_injected string, status string")


def streaming_inject_segments(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              model=None, trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Inject errors into rows to corrupt as they arrive; each row once, across restarts.

    Without ``model`` the stored call log is replayed.  A micro-batch whose
    output is complete is not recomputed after a restart, so its calls are
    not made twice.
    """
    state_dir = state_dir or work_dir(spark, "stream-inject")
    recorded = None
    policy = None
    if model is None:
        model = ReplayModel()
        # The replay table is built once per run, not once per micro-batch.
        recorded = StageStore(spark, work_dir(spark, "stream-replay")).save(
            "recorded", recorded_attempts(dedupe_calls(load(spark, data_dir, "model_calls")),
                                          "inject", 1))
        policy = REPLAY_POLICY
    rows = load_stream(spark, data_dir, "segments", max_files_per_trigger).where(is_error_label("target_err")).select(
        *PAIR_COLUMNS)

    def inject_batch(df: DataFrame, _batch_id: int) -> DataFrame:
        kwargs = {"policy": policy} if policy else {}
        out = inj.inject_errors(df, model, recorded=recorded, **kwargs)
        return out.select(*PAIR_COLUMNS, "mt_de_injected", "status")

    sink = ChangelogSink(f"{state_dir}/table", inject_batch)
    run_stream(rows.writeStream.foreachBatch(sink), state_dir, trigger_once)
    return read_all(spark, sink.path, INJECTED_DDL).select(*PAIR_COLUMNS, "mt_de_injected", "status")


LINK_DDL = "listing_url string, site string, idx int, title string, url string"
BODY_DDL = "url string, site string, text string"


FETCH_DDL = "url string, page_id bigint, fetched_at timestamp"


def streaming_corpus_harvest(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the full corpus current as fetches arrive.

    Per URL, the latest usable fetch wins (a later failed fetch never replaces
    a good one; a late-arriving older fetch does not win).  The state is a
    small changelog of ``(url, page_id, fetched_at)``, not the pages: each
    micro-batch compares its own best fetch per URL with the state as it was
    before the batch, re-parses only the URLs whose fetch is newer (HTML
    comes from the batch itself), and upserts link rows by listing URL and
    bodies by URL.  The corpus is the latest links joined with the latest
    bodies.
    """
    state_dir = state_dir or work_dir(spark, "stream-corpus")
    profiles = load(spark, data_dir, "site_profiles")
    pages = load_stream(spark, data_dir, "web_pages", max_files_per_trigger).where(
        (F.col("http_status") == 200) & F.col("html").isNotNull())
    fetches_path = f"{state_dir}/fetches"
    links_path, bodies_path = f"{state_dir}/links", f"{state_dir}/bodies"

    def upsert(df: DataFrame, batch_id: int) -> None:
        best = df.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at", "html"),
                                              F.struct("fetched_at", "page_id")).alias("_b"))
        best = best.select("url", "_b.page_id", "_b.fetched_at", "_b.html")
        # The state before this batch, so that a replayed batch decides alike.
        known = read_latest(spark, fetches_path, ["url"], FETCH_DDL,
                            version=("fetched_at", "page_id"), before_batch=batch_id).select(
            "url", F.struct("fetched_at", "page_id").alias("_known"))
        newer = (best.join(known, "url", "left")
                 .where(F.col("_known").isNull()
                        | (F.struct("fetched_at", "page_id") > F.col("_known")))
                 .drop("_known").persist())
        write_batch(newer.select("url", "page_id", "fetched_at"), fetches_path, batch_id)
        listings = web.all_listing_pages(profiles, newer)
        links = web.links_from_listings(listings).select(
            "listing_url", "site", "idx", "title", "url")
        # Listing pages whose new fetch has no links still replace their old rows.
        marker = listings.select(F.col("url").alias("listing_url"), "site",
                                 F.lit(None).cast("int").alias("idx"),
                                 F.lit(None).cast("string").alias("title"),
                                 F.lit(None).cast("string").alias("url"))
        write_batch(links.unionByName(marker), links_path, batch_id)
        prof = web.with_profile_host(profiles)
        hosted = newer.withColumn("_host", web.host_of("url"))
        targets = hosted.join(prof, hosted["_host"] == prof["_prefix_host"]).where(
            F.col("url").startswith(F.col("link_prefix")))
        bodies = web.extract_bodies(targets.select("url", "site", "html", "body_selector"))
        write_batch(bodies.select("url", "site", "text"), bodies_path, batch_id)
        newer.unpersist()

    run_stream(pages.writeStream.foreachBatch(upsert), state_dir, trigger_once)
    return corpus_view(spark, links_path, bodies_path)


def corpus_view(spark: SparkSession, links_path: str, bodies_path: str) -> DataFrame:
    """Current corpus rows from the link and body changelogs."""
    links = read_all(spark, links_path, LINK_DDL + ", batch bigint, attempt string")
    newest = links.groupBy("listing_url").agg(F.max("batch").alias("_newest"))
    current = (links.join(newest, "listing_url")
               .where((F.col("batch") == F.col("_newest")) & F.col("url").isNotNull()))
    bodies = read_latest(spark, bodies_path, ["url", "site"], BODY_DDL)
    out = current.join(bodies, ["url", "site"], "left")
    return out.select(F.col("site").alias("source"), "title",
                      F.coalesce(F.col("text"), F.lit("")).alias("text"), "url")


def streaming_training_set(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The training split of all sentence pairs, model replies and held-out ids that have arrived.

    Every micro-batch publishes the rows of the row ids that it brings news of under
    ``<state_dir>/table``: a late reply fills its row, a better one replaces
    it, and an id listed later takes its rows back.  A batch costs what it
    brings, however many rows have been published, and neither the order of
    arrival nor a restart changes the result.
    """
    state_dir = state_dir or work_dir(spark, "stream-training-set")
    feeds = [load_stream(spark, data_dir, name, max_files_per_trigger) for name in ("segments", "model_calls", "heldout_ids")]
    sink = ChangelogSink(f"{state_dir}/table")
    # The state has an entry per row id, so it belongs in RocksDB, not in memory, whatever the session uses for other queries.
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store, None)
    spark.conf.set(store, RECOMMENDED_CONF[store])
    try:
        run_stream(training_rows(*feeds).writeStream.outputMode("update").foreachBatch(sink), state_dir, trigger_once)
    finally:
        spark.conf.set(store, before) if before else spark.conf.unset(store)
    return published_training_set(spark, state_dir)


def published_training_set(spark: SparkSession, state_dir: str) -> DataFrame:
    """The training split as the last finished micro-batch of :func:`streaming_training_set` left it."""
    latest = read_latest(spark, f"{state_dir}/table", ["key"], EMITTED)
    return latest.select("rid", F.explode("pairs").alias("pair")).select("rid", "pair.*")
