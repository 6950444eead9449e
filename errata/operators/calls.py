"""Operators over the model-call log.

A *request* is ``(rid, task, pass)``; its attempts are rows of the log.  A
resumed run may write a call twice, with the same ``call_id`` and identical
values, so every operator here starts from :func:`dedupe_calls`.  Request
resolution is one hash aggregation whose aggregates (count, max, ``max_by``,
``bool_or``) all combine map-side, so a request with very many attempts, or the
single request formed by all null-rid calls of a task, never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.text import strip_ws

#: Attempts after which a request is given up.
MAX_ATTEMPTS = 6

REQUEST_KEY = ["rid", "task", "pass"]

#: Tasks whose replies are injected translations, with the pass that each belongs to.
INJECTION_PASSES = {"inject": 1, "reinject": 2}


def dedupe_calls(calls: DataFrame) -> DataFrame:
    """One row per ``call_id``; copies of a call are identical."""
    return calls.dropDuplicates(["call_id"])


def resolve_requests(calls: DataFrame) -> DataFrame:
    """One row per request of a deduplicated log, with its outcome.

    ``outcome`` is ``ok`` if any attempt succeeded, else ``bad_request`` if one
    was rejected, else ``exhausted`` after :data:`MAX_ATTEMPTS` attempts, else
    ``unfinished``.  ``reply`` is the latest ok attempt's raw reply (ties: larger
    ``call_id``); ``last_status`` and ``last_at`` describe the latest attempt.
    """
    latest = F.struct("requested_at", "call_id")
    ok = F.col("status") == "ok"
    agg = calls.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(ok).alias("_any_ok"),
        F.bool_or(F.col("status") == "bad_request").alias("_any_bad"),
        F.max_by("reply", F.when(ok, latest)).alias("reply"),
        F.max_by("status", latest).alias("last_status"),
        F.max("requested_at").alias("last_at"),
    )
    outcome = (F.when(F.col("_any_ok"), "ok")
               .when(F.col("_any_bad"), "bad_request")
               .when(F.col("attempts") >= MAX_ATTEMPTS, "exhausted")
               .otherwise("unfinished"))
    return agg.select(*REQUEST_KEY, outcome.alias("outcome"), "attempts", "reply",
                      "last_status", "last_at")


def final_reply_per_request(calls: DataFrame) -> DataFrame:
    """Public columns of :func:`resolve_requests`, computed from a raw (undeduplicated) log."""
    return resolve_requests(dedupe_calls(calls)).select(
        "rid", "task", "pass", "outcome", "attempts", "reply", "last_at")


def request_replies(requests: DataFrame, task: str, pass_no: int) -> DataFrame:
    """Resolved requests of one task and pass, keyed by non-null ``rid``."""
    return (requests.where((F.col("task") == task) & (F.col("pass") == pass_no)
                           & F.col("rid").isNotNull())
            .select("rid", "outcome", "attempts", "reply"))


def chosen_calls(calls: DataFrame) -> DataFrame:
    """Per rid, the calls whose replies the build uses: ``inject`` (first pass) and ``reinject`` (second).

    Each is a struct of the latest ok call (ties: larger ``call_id``), null without one.  Copies
    of a call are identical, so the log needs no deduplication here.
    """
    sent = F.struct("requested_at", "call_id")
    call = F.struct("task", "call_id", "run_id", "model", "reply")
    used = {task: (F.col("task") == task) & (F.col("pass") == n) for task, n in INJECTION_PASSES.items()}
    ok = calls.where((F.col("status") == "ok") & F.col("rid").isNotNull() & (used["inject"] | used["reinject"]))
    return ok.groupBy("rid").agg(*[F.max_by(call, F.when(used[task], sent)).alias(task) for task in INJECTION_PASSES])


def attach_replies(rows: DataFrame, requests: DataFrame, task: str, pass_no: int) -> DataFrame:
    """Each row with the raw reply and outcome of its request; null when it has none."""
    replies = request_replies(requests, task, pass_no).select("rid", "reply", "outcome")
    return lookup(rows, replies, "rid")


def injections_from_log(to_inject: DataFrame, requests: DataFrame) -> DataFrame:
    """First-pass injected table: the stripped ok reply of ``(rid, inject, 1)``, or ``""``."""
    replies = request_replies(requests, "inject", 1).select("rid", "reply")
    joined = lookup(to_inject, replies, "rid")
    return joined.select(*to_inject.columns,
                         F.coalesce(strip_ws("reply"), F.lit("")).alias("mt_de_injected"))


def repair_from_log(blank: DataFrame, requests: DataFrame, with_status: bool = False) -> DataFrame:
    """Blank rows filled from the stored ``(rid, reinject, 2)`` reply, or ``""`` without one."""
    replies = request_replies(requests, "reinject", 2).select(
        "rid", "reply", F.col("outcome").alias("retry_status"))
    joined = lookup(blank.drop("mt_de_injected"), replies, "rid")
    cols = [c for c in blank.columns if c != "mt_de_injected"]
    extra = ["retry_status"] if with_status else []
    return joined.select(*cols, F.coalesce(strip_ws("reply"), F.lit("")).alias("mt_de_injected"),
                         *extra).select(*blank.columns, *extra)


def unfinished_rows(to_inject: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows whose ``(rid, inject, 1)`` request is not finished, with attempts made so far.

    Finished means an ok or rejected attempt, or :data:`MAX_ATTEMPTS` attempts.
    Rows without any call and rows with a null rid are included with 0.
    """
    state = request_replies(requests, "inject", 1).select(
        "rid", (F.col("outcome") != "unfinished").alias("_done"), "attempts")
    joined = lookup(to_inject, state, "rid")
    return (joined.where(~F.coalesce(F.col("_done"), F.lit(False)))
            .select(*to_inject.columns,
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("done_attempts")))
