"""Jobs over the model-call log: request outcomes, cost, latency, runs, ratings.

Every job deduplicates the log by ``call_id`` first (a resumed run writes some
calls twice).  Counts of distinct requests use a struct of the request key,
so a null rid is one value, as it is in the log's own notion of a request.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.ratings import RATING_COLUMNS, parse_failure, parse_ratings
from errata.functions.text import is_error_label, strip_ws
from errata.operators import calls as log_ops
from errata.operators import concurrency
from errata.operators.fidelity import LONGEST, f_score, ngram_counts
from errata.plans.sqltext import (rating_parts_sql, ratings_select_sql, ratings_valid_sql,
                                  strip_sql, with_build)
from errata.plans.stages import StageStore
from errata.session import ship_package, work_dir
from errata.sources.tables import load

log = logging.getLogger(__name__)

CALLS_CTE = "WITH calls AS (SELECT DISTINCT * FROM model_calls)\n"


def _calls(spark: SparkSession, data_dir: str, only: Column | None = None) -> DataFrame:
    """Each call once.  Copies of a call are identical, so ``only`` filters them at the scan."""
    calls = load(spark, data_dir, "model_calls")
    return log_ops.dedupe_calls(calls if only is None else calls.where(only))


def _export(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as a table and a headed TSV file of its own; return the stored table."""
    store = StageStore(spark, work_dir(spark, job))
    saved = store.save(job, df)
    store.export_tsv(job, saved)
    return saved


def dedupe_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call log with each call once."""
    return _calls(spark, data_dir)


DEDUPE_MODEL_CALLS_SQL = CALLS_CTE + "SELECT * FROM calls"


def final_reply_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request resolved to its outcome, attempts, chosen reply and last attempt time."""
    return log_ops.final_reply_per_request(load(spark, data_dir, "model_calls"))


FINAL_REPLY_PER_REQUEST_SQL = with_build(
    "SELECT rid, task, pass, outcome, attempts, reply, last_at FROM resolved")


def call_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, requests, output tokens and mean latency per task and status."""
    return _calls(spark, data_dir).groupBy("task", "status").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct(F.struct("rid", "pass")).alias("n_requests"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.avg("latency_ms").alias("mean_latency_ms"))


CALL_OUTCOME_SUMMARY_SQL = CALLS_CTE + """
SELECT task, status, count(*) AS n_calls, count(DISTINCT (coalesce(rid, chr(0)), rid IS NULL, pass)) AS n_requests,
       coalesce(sum(output_tokens), 0) AS output_tokens, avg(latency_ms) AS mean_latency_ms
FROM calls GROUP BY task, status
"""


def calls_per_row_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, calls, calls per request, successful calls and output tokens per task."""
    out = _calls(spark, data_dir).groupBy("task").agg(
        F.count_distinct(F.struct("rid", "pass")).alias("n_requests"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"))
    return out.select("task", "n_requests", "n_calls",
                      (F.col("n_calls") / F.col("n_requests")).alias("calls_per_request"),
                      "n_ok", "output_tokens")


CALLS_PER_ROW_COST_SQL = CALLS_CTE + """
SELECT task, n_requests, n_calls, n_calls / n_requests AS calls_per_request, n_ok, output_tokens
FROM (SELECT task, count(DISTINCT (coalesce(rid, chr(0)), rid IS NULL, pass)) AS n_requests,
             count(*) AS n_calls, count(*) FILTER (WHERE status = 'ok') AS n_ok,
             coalesce(sum(output_tokens), 0) AS output_tokens
      FROM calls GROUP BY task)
"""


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile latency of successful calls per task and model."""
    ok = _calls(spark, data_dir, F.col("status") == "ok")
    q = F.percentile_approx("latency_ms", [0.5, 0.95], 10000)
    return (ok.groupBy("task", "model")
            .agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q"))
            .select("task", "model", "n_calls", F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p95_ms")))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, requests, time span and share of successful calls per run."""
    return _calls(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct(F.struct("rid", "task", "pass")).alias("n_requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        (F.count_if(F.col("status") == "ok") / F.count(F.lit(1))).alias("ok_share"))


RUN_SUMMARY_SQL = CALLS_CTE + """
SELECT run_id, count(*) AS n_calls,
       count(DISTINCT (coalesce(rid, chr(0)), rid IS NULL, task, pass)) AS n_requests,
       min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS ok_share
FROM calls GROUP BY run_id
"""


def retry_attempt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per task, outcome and number of attempts."""
    req = log_ops.final_reply_per_request(load(spark, data_dir, "model_calls"))
    return req.groupBy("task", "outcome", "attempts").agg(F.count(F.lit(1)).alias("n_requests"))


RETRY_ATTEMPT_HISTOGRAM_SQL = with_build(
    "SELECT task, outcome, attempts, count(*) AS n_requests FROM resolved GROUP BY ALL")


def permanent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that ended rejected or out of attempts; written as a rerun list."""
    req = log_ops.resolve_requests(_calls(spark, data_dir))
    failed = req.where(F.col("outcome").isin("bad_request", "exhausted")).select(
        "rid", "task", "pass", "outcome", "attempts", "last_status", "last_at")
    return _export(spark, "permanent_failures", failed)


PERMANENT_FAILURES_SQL = with_build("""
SELECT r.rid, r.task, r.pass, r.outcome, r.attempts, l.status AS last_status, r.last_at
FROM resolved r
JOIN (SELECT rid, task, pass, status,
             row_number() OVER (PARTITION BY rid, task, pass ORDER BY requested_at DESC, call_id DESC) AS rn
      FROM calls) l
  ON l.rn = 1 AND l.task = r.task AND l.pass = r.pass AND l.rid IS NOT DISTINCT FROM r.rid
WHERE r.outcome IN ('bad_request', 'exhausted')
""")


def _judge_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calls(spark, data_dir, (F.col("task") == "judge") & (F.col("status") == "ok"))


def parse_judge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five integer ratings per stored judge reply, all present or all null."""
    return _judge_replies(spark, data_dir).select("call_id", "rid", *parse_ratings("reply"))


_JUDGE_PARTS = CALLS_CTE + f""", judged AS (
  SELECT call_id, rid, reply, {rating_parts_sql('reply')} AS parts
  FROM calls WHERE task = 'judge' AND status = 'ok')
"""

PARSE_JUDGE_RATINGS_SQL = _JUDGE_PARTS + (
    f"SELECT call_id, rid, {ratings_select_sql('parts', RATING_COLUMNS)} FROM judged")


def judge_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge replies that give no ratings, with the reason; written as a quarantine table."""
    n_parts, reason = parse_failure("reply")
    bad = (_judge_replies(spark, data_dir)
           .select("call_id", "rid", "reply", n_parts.alias("n_parts"), reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    return _export(spark, "judge_parse_failures", bad)


JUDGE_PARSE_FAILURES_SQL = _JUDGE_PARTS + f"""
SELECT call_id, rid, reply, CAST(coalesce(len(parts), 0) AS INTEGER) AS n_parts,
       CASE WHEN parts IS NULL OR len(parts) <> 5 THEN 'part_count'
            WHEN len(list_filter(parts, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0 THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM judged WHERE NOT coalesce({ratings_valid_sql('parts')}, false)
"""


def annotations_by_rid(requests: DataFrame) -> DataFrame:
    """``bt_en`` and the five ratings of every rid that has a back-translation request.

    When either call has no ok attempt, ``bt_en`` is ``""`` and the ratings null.
    """
    bt = log_ops.request_replies(requests, "backtranslate", 1).select(
        "rid", F.col("outcome").alias("_bt_outcome"), F.col("reply").alias("_bt_reply"))
    jd = log_ops.request_replies(requests, "judge", 1).select(
        "rid", F.col("outcome").alias("_j_outcome"), F.col("reply").alias("_j_reply"))
    per_rid = bt.join(jd, "rid", "left")
    both_ok = (F.col("_bt_outcome") == "ok") & F.coalesce(F.col("_j_outcome") == "ok", F.lit(False))
    ratings = parse_ratings("_j_reply")
    return per_rid.select(
        "rid", F.when(both_ok, strip_ws("_bt_reply")).otherwise(F.lit("")).alias("bt_en"),
        *[F.when(both_ok, r).alias(n) for r, n in zip(ratings, RATING_COLUMNS)])


def annotation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved first-pass back-translation and judge requests of the log."""
    return log_ops.resolve_requests(_calls(
        spark, data_dir, F.col("task").isin("backtranslate", "judge") & (F.col("pass") == 1)))


def _annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The judged table: one row per sentence pair whose rid has a back-translation request."""
    segments = load(spark, data_dir, "segments").select("rid", "src_en", "mt_de", "target_err")
    rows = lookup(segments, annotations_by_rid(annotation_requests(spark, data_dir)), "rid", "inner")
    return rows.select("src_en", "mt_de", "bt_en", F.col("target_err").alias("label"), *RATING_COLUMNS, "rid")


def annotations_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The judged table rebuilt from stored replies, also written as headed TSV."""
    return _export(spark, "annotations", _annotations(spark, data_dir))


ANNOTATIONS_CTE = f"""
bt AS (SELECT rid, outcome AS bt_outcome, reply AS bt_reply FROM resolved
       WHERE task = 'backtranslate' AND pass = 1 AND rid IS NOT NULL),
jd AS (SELECT rid, outcome AS j_outcome, reply AS j_reply FROM resolved
       WHERE task = 'judge' AND pass = 1 AND rid IS NOT NULL),
ann0 AS (
  SELECT s.src_en, s.mt_de, s.target_err, s.rid,
         bt.bt_outcome = 'ok' AND coalesce(jd.j_outcome = 'ok', false) AS both_ok,
         bt.bt_reply, {rating_parts_sql('jd.j_reply')} AS parts
  FROM segments s JOIN bt ON bt.rid = s.rid LEFT JOIN jd ON jd.rid = s.rid),
ann AS (
  SELECT src_en, mt_de, CASE WHEN both_ok THEN {strip_sql('bt_reply')} ELSE '' END AS bt_en,
         target_err AS label,
         {", ".join(f"CASE WHEN both_ok THEN {n} END AS {n}" for n in RATING_COLUMNS)}, rid
  FROM (SELECT *, {ratings_select_sql('parts', RATING_COLUMNS)} FROM ann0))
"""

ANNOTATIONS_FROM_LOG_SQL = with_build("SELECT * FROM ann", ANNOTATIONS_CTE)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each score was given on each scale, per label."""
    ann = _annotations(spark, data_dir).where(
        F.col("label").isNotNull() & F.col(RATING_COLUMNS[0]).isNotNull())
    long = ann.unpivot(["label"], list(RATING_COLUMNS), "scale", "score")
    return long.groupBy("label", "scale", "score").agg(F.count(F.lit(1)).alias("count"))


RATING_DISTRIBUTION_SQL = with_build("""
SELECT label, scale, score, count(*) AS count FROM (
  UNPIVOT (SELECT * FROM ann WHERE label IS NOT NULL AND error_obviousness IS NOT NULL)
  ON error_obviousness, error_severity, localization_complexity, contextual_dependency, adequacy_deviation
  INTO NAME scale VALUE score)
GROUP BY label, scale, score
""", ANNOTATIONS_CTE)


def rating_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rated rows and the five mean ratings per label."""
    ann = _annotations(spark, data_dir)
    names = ("mean_obviousness", "mean_severity", "mean_localization", "mean_context",
             "mean_adequacy")
    return ann.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(RATING_COLUMNS[0]).isNotNull()).alias("n_rated"),
        *[F.avg(c).alias(n) for c, n in zip(RATING_COLUMNS, names)])


RATING_SUMMARY_BY_LABEL_SQL = with_build("""
SELECT label, count(*) AS n_rows, count(error_obviousness) AS n_rated,
       avg(error_obviousness) AS mean_obviousness, avg(error_severity) AS mean_severity,
       avg(localization_complexity) AS mean_localization, avg(contextual_dependency) AS mean_context,
       avg(adequacy_deviation) AS mean_adequacy
FROM ann GROUP BY label
""", ANNOTATIONS_CTE)


def call_cost_by_run_and_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, calls, output tokens, failure share and mean latency per run and task."""
    out = _calls(spark, data_dir).groupBy("run_id", "task").agg(
        F.count_distinct(F.struct("rid", "pass")).alias("n_requests"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.avg("latency_ms").alias("mean_latency_ms"))
    return out.withColumn("failure_share", (F.col("n_calls") - F.col("n_ok")) / F.col("n_calls"))


CALL_COST_BY_RUN_AND_TASK_SQL = CALLS_CTE + """
SELECT run_id, task, count(DISTINCT (coalesce(rid, chr(0)), rid IS NULL, pass)) AS n_requests,
       count(*) AS n_calls, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       coalesce(sum(output_tokens), 0) AS output_tokens, avg(latency_ms) AS mean_latency_ms,
       (count(*) - count(*) FILTER (WHERE status = 'ok')) / count(*) AS failure_share
FROM calls GROUP BY run_id, task
"""

#: Severity at or above which a rating calls the error harmful, and at or below which harmless.
SEVERE_AT, MILD_AT = 4, 2


def judge_agreement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the judge's severity disagrees with the label, per label.

    A clean row (``NOT`` or no label) rated severe, or a corrupted row rated mild, is a
    disagreement: either the label or the injected error is suspect.
    """
    ann = _annotations(spark, data_dir).where(F.col("error_severity").isNotNull())
    sev = F.col("error_severity")
    disagree = F.when(is_error_label("label"), sev <= MILD_AT).otherwise(sev >= SEVERE_AT)
    out = ann.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count_if(sev >= SEVERE_AT).alias("n_severe"),
        F.count_if(sev <= MILD_AT).alias("n_mild"),
        F.count_if(disagree).alias("n_disagree"))
    return out.withColumn("disagree_share", F.col("n_disagree") / F.col("n_rated"))


JUDGE_AGREEMENT_BY_LABEL_SQL = with_build(f"""
SELECT label, count(*) AS n_rated,
       count(*) FILTER (WHERE error_severity >= {SEVERE_AT}) AS n_severe,
       count(*) FILTER (WHERE error_severity <= {MILD_AT}) AS n_mild,
       count(*) FILTER (WHERE CASE WHEN coalesce(label, 'NOT') = 'NOT' THEN error_severity >= {SEVERE_AT}
                                   ELSE error_severity <= {MILD_AT} END) AS n_disagree,
       count(*) FILTER (WHERE CASE WHEN coalesce(label, 'NOT') = 'NOT' THEN error_severity >= {SEVERE_AT}
                                   ELSE error_severity <= {MILD_AT} END) / count(*) AS disagree_share
FROM ann WHERE error_severity IS NOT NULL GROUP BY label
""", ANNOTATIONS_CTE)


#: The end of each scale that contradicts a clean label, and a corrupted one.  A real error may be
#: hidden, short or plain without context, so the other scales have no direction there.
CONTRADICTS_CLEAN = {"error_obviousness": "low", "error_severity": "high",
                     "localization_complexity": "high", "adequacy_deviation": "high"}
CONTRADICTS_ERROR = {"error_severity": "low", "adequacy_deviation": "low"}


def judge_agreement_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high scores per label and rating scale, and how many contradict the label."""
    rated = _annotations(spark, data_dir).where(F.col(RATING_COLUMNS[0]).isNotNull())
    score = F.col("score")
    counts = rated.unpivot(["label"], list(RATING_COLUMNS), "scale", "score").groupBy("label", "scale").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count_if(score <= MILD_AT).alias("n_low"),
        F.count_if(score >= SEVERE_AT).alias("n_high"))

    def contradicting(ends: dict[str, str]) -> Column:
        return F.coalesce(*[F.when(F.col("scale") == scale, F.col(f"n_{end}")) for scale, end in ends.items()])

    disagree = F.when(is_error_label("label"), contradicting(CONTRADICTS_ERROR)).otherwise(
        contradicting(CONTRADICTS_CLEAN))
    return counts.withColumn("n_disagree", disagree).withColumn(
        "disagree_share", F.col("n_disagree") / F.col("n_rated"))


JUDGE_AGREEMENT_BY_SCALE_SQL = with_build("""
SELECT label, scale, n_rated, n_low, n_high, n_disagree, n_disagree / n_rated AS disagree_share
FROM (
  SELECT *, CASE WHEN coalesce(label, 'NOT') <> 'NOT'
                 THEN CASE WHEN scale IN ('error_severity', 'adequacy_deviation') THEN n_low END
                 WHEN scale = 'error_obviousness' THEN n_low
                 WHEN scale <> 'contextual_dependency' THEN n_high END AS n_disagree
  FROM (
    SELECT label, scale, count(*) AS n_rated, count(*) FILTER (WHERE score <= 2) AS n_low,
           count(*) FILTER (WHERE score >= 4) AS n_high
    FROM (
      UNPIVOT (SELECT * FROM ann WHERE error_obviousness IS NOT NULL)
      ON error_obviousness, error_severity, localization_complexity, contextual_dependency, adequacy_deviation
      INTO NAME scale VALUE score)
    GROUP BY label, scale))
""", ANNOTATIONS_CTE)


def backtranslation_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each back-translation matches its source, in 0..1; the score of the whole corpus is stored and logged."""
    ship_package(spark)
    store = StageStore(spark, work_dir(spark, "backtranslation-fidelity"))
    counted = _annotations(spark, data_dir).withColumn("counts", ngram_counts(F.col("bt_en"), F.col("src_en")))
    rows = store.save("counts", counted.select("rid", "src_en", "bt_en", "label", "counts.*"))
    each = [[F.col(name)[n] for n in range(LONGEST)] for name in ("matches", "said", "source")]
    corpus = store.save("corpus", rows.agg(f_score(*[[F.sum(c) for c in columns] for columns in each]).alias("chrf")))
    log.info("back-translation fidelity of the corpus: %s", corpus.first().chrf)
    return rows.select("rid", "src_en", "bt_en", "label", f_score(*each).alias("chrf"))


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open calls per run: peak and its moment, busy time and mean, to set rate limits by."""
    return concurrency.requests_in_flight(load(spark, data_dir, "model_calls"))


REQUESTS_IN_FLIGHT_SQL = CALLS_CTE.rstrip() + """,
moments AS (
  SELECT run_id, moment, sum(change) AS change FROM (
    SELECT run_id, requested_at AS moment, 1 AS change FROM calls WHERE latency_ms > 0
    UNION ALL SELECT run_id, requested_at + to_milliseconds(latency_ms), -1 FROM calls WHERE latency_ms > 0)
  GROUP BY run_id, moment),
swept AS (
  SELECT run_id, moment, sum(change) OVER w AS n, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasts
  FROM moments WINDOW w AS (PARTITION BY run_id ORDER BY moment)),
busy AS (
  SELECT run_id, max(n) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at,
         sum(lasts) FILTER (WHERE n > 0) AS busy, sum(n * lasts) AS call_time
  FROM swept GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(peak, 0) AS BIGINT) AS peak, peak_at, coalesce(busy, 0) / 1e6 AS busy_seconds,
       call_time / busy AS mean_in_flight
FROM (SELECT DISTINCT run_id FROM calls) r LEFT JOIN busy ON busy.run_id = r.run_id
"""
