"""Releases of the dataset: publication, provenance, changes between builds, and a baseline detector."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.ratings import RATING_COLUMNS
from errata.functions.text import is_error_label, strip_ws
from errata.operators import dataset as ds
from errata.operators.calls import chosen_calls
from errata.operators.detector import fit_detector, score_errors
from errata.operators.web import usable_pages
from errata.plans.calllog import ANNOTATIONS_CTE, annotation_requests, annotations_by_rid
from errata.plans.sqltext import BUILD_CTES, blank_sql, strip_sql, with_build
from errata.plans.training import LogBuild
from errata.session import glob_paths, work_dir
from errata.sources.tables import PAIR_COLUMNS, load
from errata.sources.tsv import write_tsv

log = logging.getLogger(__name__)


def dataset_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every final row with its split, its page fetch and the model call that wrote its translation."""
    b = LogBuild(spark, data_dir, materialize=False)
    rows = lookup(b.segments.select(*PAIR_COLUMNS, "doc_url"), chosen_calls(b.calls), "rid")
    # The first pass's call counts if its reply has text, else the repair pass's.
    call = F.when(is_error_label("target_err"), F.coalesce(*[
        F.when(strip_ws(f"{task}.reply") != "", F.col(task)) for task in ("inject", "reinject")]))
    rows = rows.withColumn("_call", call).select(
        "rid", "src_en",
        F.when(is_error_label("target_err"), F.coalesce(strip_ws("_call.reply"), F.lit("")))
        .otherwise(F.col("mt_de")).alias("mt_de"),
        "target_err", "doc_url", *[F.col(f"_call.{c}").alias(c) for c in ("task", "call_id", "run_id", "model")])
    rows = lookup(rows, b.ids.withColumn("split", F.lit("heldout")), "rid")
    fetched = usable_pages(load(spark, data_dir, "web_pages")).select(F.col("url").alias("doc_url"), "page_id")
    out = lookup(rows, fetched, "doc_url").select(
        *PAIR_COLUMNS, F.coalesce("split", F.lit("train")).alias("split"), "doc_url", "page_id",
        "task", "call_id", "run_id", "model")
    return b.store.save("provenance", out)


DATASET_PROVENANCE_SQL = with_build(f"""
SELECT s.rid, s.src_en,
       CASE WHEN coalesce(s.target_err, 'NOT') = 'NOT' THEN s.mt_de
            WHEN NOT {blank_sql('i.reply')} THEN {strip_sql('i.reply')}
            ELSE coalesce({strip_sql('r.reply')}, '') END AS mt_de,
       s.target_err, CASE WHEN ids.rid IS NULL THEN 'train' ELSE 'heldout' END AS split, s.doc_url, p.page_id,
       {", ".join(f'''CASE WHEN coalesce(s.target_err, 'NOT') = 'NOT' THEN NULL
            WHEN NOT {blank_sql('i.reply')} THEN i.{c}
            WHEN NOT {blank_sql('r.reply')} THEN r.{c} END AS {c}''' for c in ("task", "call_id", "run_id", "model"))}
FROM segments s
LEFT JOIN picked i ON i.rid = s.rid AND i.task = 'inject' AND i.pass = 1
LEFT JOIN picked r ON r.rid = s.rid AND r.task = 'reinject' AND r.pass = 2
LEFT JOIN ids ON ids.rid = s.rid
LEFT JOIN usable p ON p.url = s.doc_url
""", """
picked AS (
  SELECT * FROM calls WHERE status = 'ok' AND rid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rid, task, pass ORDER BY requested_at DESC, call_id DESC) = 1),
usable AS (
  SELECT url, page_id FROM web_pages WHERE http_status = 200 AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)
""")


def release_changes(spark: SparkSession, data_dir: str,
                    before: str = "2025-07-01 00:00:00 UTC") -> DataFrame:
    """Training rows whose number differs between the build at the time ``before`` and the current one.

    The earlier build sees the sentence pairs added and the model calls sent before that
    time, and today's held-out ids.
    """
    until = F.lit(before).cast("timestamp")
    now = LogBuild(spark, data_dir, materialize=False)
    then = LogBuild(spark, data_dir, materialize=False, tables={
        "segments": now.segments.where(F.col("added_at") < until),
        "model_calls": now.calls.where(F.col("requested_at") < until)})

    def train(b: LogBuild, n_before: int, n_after: int) -> DataFrame:
        return ds.block_ids(b.assembled, b.ids).select(
            *PAIR_COLUMNS, F.lit(n_before).alias("_before"), F.lit(n_after).alias("_after"))

    # One aggregation of both builds; grouping takes null as equal to null.
    counts = train(then, 1, 0).unionByName(train(now, 0, 1)).groupBy(*PAIR_COLUMNS).agg(
        F.sum("_before").alias("n_before"), F.sum("_after").alias("n_after"))
    change = (F.when(F.col("n_before") == 0, "added").when(F.col("n_after") == 0, "removed")
              .otherwise("recounted"))
    return counts.where(F.col("n_before") != F.col("n_after")).select(
        *PAIR_COLUMNS, change.alias("change"), "n_before", "n_after")


RELEASE_CHANGES_SQL = f"""
WITH earlier AS (
  WITH segments AS (SELECT * FROM main.segments WHERE added_at < TIMESTAMP '2025-07-01'),
  model_calls AS (SELECT * FROM main.model_calls WHERE requested_at < TIMESTAMP '2025-07-01'),
  {BUILD_CTES.strip()}
  SELECT * FROM train),
latest AS (WITH {BUILD_CTES.strip()} SELECT * FROM train),
counts AS (
  SELECT rid, src_en, mt_de, target_err, count(*) FILTER (WHERE old) AS n_before,
         count(*) FILTER (WHERE NOT old) AS n_after
  FROM (SELECT *, true AS old FROM earlier UNION ALL SELECT *, false FROM latest)
  GROUP BY rid, src_en, mt_de, target_err)
SELECT rid, src_en, mt_de, target_err,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'recounted' END AS change,
       n_before, n_after
FROM counts WHERE n_before <> n_after
"""

ANNOTATION_COLUMNS = ["bt_en", *RATING_COLUMNS]


def publish_release(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish ``train``, ``eval`` and ``eval_judged`` as tab-separated files; their rows are returned.

    Each publication is a new ``version=<n>`` folder under ``target``.  Its ``report`` (rows per
    file and label) is written last and completes it: :func:`current_release` then gives the new
    files in place of the earlier ones, and a publication that stops half-way changes nothing.
    """
    b = LogBuild(spark, data_dir, materialize=False)
    judged = lookup(b.heldout, annotations_by_rid(annotation_requests(spark, data_dir)), "rid")
    parts = {"train": ds.block_ids(b.final, b.ids), "eval": b.heldout, "eval_judged": judged}
    release = None
    for name, rows in parts.items():
        rows = rows.withColumn("file", F.lit(name))
        release = rows if release is None else release.unionByName(rows, allowMissingColumns=True)
    release = b.store.save("release", release.select("file", *PAIR_COLUMNS, *ANNOTATION_COLUMNS))

    version = f"{target or work_dir(spark, 'release')}/version={time.time_ns()}"
    for name, rows in parts.items():
        write_tsv(release.where(F.col("file") == name).select(*rows.columns), f"{version}/{name}.tsv")
    write_tsv(release.groupBy("file", "target_err").agg(F.count(F.lit(1)).alias("n_rows")), f"{version}/report.tsv")
    log.info("release published in %s", version)
    return release


def current_release(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest complete publication under ``target``; null before the first."""
    complete = glob_paths(spark, f"{target}/version=*/report.tsv/_SUCCESS")
    return max(complete).rsplit("/", 2)[0] if complete else None


PUBLISH_RELEASE_SQL = with_build(f"""
SELECT 'train' AS file, *, {", ".join(f"NULL AS {c}" for c in ANNOTATION_COLUMNS)} FROM train
UNION ALL
SELECT 'eval', *, {", ".join("NULL" for _ in ANNOTATION_COLUMNS)} FROM heldout
UNION ALL
SELECT 'eval_judged', h.*, {", ".join(f"a.{c}" for c in ANNOTATION_COLUMNS)}
FROM heldout h LEFT JOIN (SELECT DISTINCT rid, {", ".join(ANNOTATION_COLUMNS)} FROM ann) a ON a.rid = h.rid
""", ANNOTATIONS_CTE)


def train_error_detector(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out rows scored by a detector that learnt from the training split; the model is stored."""
    b = LogBuild(spark, data_dir, materialize=False)
    model = fit_detector(ds.block_ids(b.final, b.ids), model_path or work_dir(spark, "error-detector"))
    return score_errors(b.heldout, model)
