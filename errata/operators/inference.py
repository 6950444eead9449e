"""Distributed model calls with bounded retries.

A *model* is a picklable object with a ``client()`` method returning a
callable ``request -> str``; ``client()`` runs once per thread of a task, so a
connection or session is shared by many rows.  A request is a dict::

    {"key", "task", "pass", "attempt", "idempotency_key",
     "messages": [{"role", "content"}, ...], "temperature", "max_output_tokens",
     "recorded": [...] or None}

The callable raises :class:`PermanentModelError` for a request that must not
be retried (a rejected request); any other exception is retried.  Requests
are built with native expressions and handed to Python as one JSON column,
and Arrow carries all other columns past Python unchanged.

An endpoint sees up to ``partitions`` times :attr:`RetryPolicy.in_flight`
requests at once.  Rows are hash-partitioned by the idempotency key, which
is a hash of the run, task, pass, row key and prompt: a retried Spark task
recomputes the same keys and the same jitter, and the endpoint can drop
duplicates.
"""

from __future__ import annotations

import json
import random
import sys
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from errata.functions.text import WHITESPACE
from errata.operators.calls import MAX_ATTEMPTS
from errata.session import ship_package

REQUEST_COL = "_request"


class PermanentModelError(Exception):
    """The request was rejected; retrying it cannot help."""


class RetryableModelError(Exception):
    """A transient failure (rate limit, server error, timeout)."""


@dataclass(frozen=True)
class RetryPolicy:
    """How requests are sent.

    Each has up to ``max_attempts`` tries, waiting ``base ** attempt`` s plus
    up to ``jitter`` s between.  A task has up to ``in_flight`` requests open
    at once, and starts no more than ``per_second`` calls a second, if given.
    """

    max_attempts: int = 6
    base_seconds: float = 2.0
    jitter_seconds: float = 0.6
    wait: bool = True
    in_flight: int = 1
    per_second: float | None = None

    def delay(self, attempt: int, rng: random.Random) -> float:
        return self.base_seconds ** attempt + rng.uniform(0.0, self.jitter_seconds)


class Pace:
    """Spaces out the calls of all threads of a task; without a rate they go at once."""

    def __init__(self, per_second: float | None, clock: Callable[[], float] = time.monotonic,
                 sleep: Callable[[float], None] = time.sleep):
        self.gap, self.clock, self.sleep = 1 / per_second if per_second else 0.0, clock, sleep
        self.lock, self.next = threading.Lock(), 0.0

    def wait(self) -> None:
        if self.gap:
            with self.lock:
                start = max(self.next, self.clock())
                self.next = start + self.gap
            self.sleep(max(0.0, start - self.clock()))


def call_with_retries(client: Callable[[dict], str], request: dict,
                      policy: RetryPolicy, sleep: Callable[[float], None] = time.sleep):
    """``(reply, status, attempts)`` for one request; reply is stripped, null on failure."""
    rng = random.Random(request.get("idempotency_key"))
    attempt = 0
    while True:
        attempt += 1
        try:
            text = client({**request, "attempt": attempt})
            return (text or "").strip(WHITESPACE), "ok", attempt
        except PermanentModelError:
            return None, "failed", attempt
        except Exception:
            if attempt >= policy.max_attempts:
                return None, "failed", attempt
            if policy.wait:
                sleep(policy.delay(attempt, rng))


def messages(*pairs: tuple[str, Column]) -> Column:
    """An ``array<struct<role, content>>`` of chat messages."""
    return F.array(*[F.struct(F.lit(role).alias("role"), content.alias("content"))
                     for role, content in pairs])


def request_column(key: Column, task: str, pass_no: int, msgs: Column, temperature: float,
                   max_output_tokens: int, run_id: str = "", recorded: Column | None = None,
                   skip_when: Column | None = None) -> Column:
    """The JSON request of a row, or null when ``skip_when`` holds (no call is made)."""
    idem = F.sha2(F.concat_ws("\x1f", F.lit(run_id), F.lit(task), F.lit(str(pass_no)),
                              F.coalesce(key.cast("string"), F.lit("")),
                              F.to_json(msgs)), 256)
    body = F.struct(
        key.cast("string").alias("key"), F.lit(task).alias("task"),
        F.lit(pass_no).alias("pass"), idem.alias("idempotency_key"), msgs.alias("messages"),
        F.lit(temperature).alias("temperature"),
        F.lit(max_output_tokens).alias("max_output_tokens"),
        (recorded if recorded is not None else F.lit(None).cast(RECORDED_TYPE)).alias("recorded"))
    req = F.to_json(body)
    return req if skip_when is None else F.when(~F.coalesce(skip_when, F.lit(False)), req)


def apply_model(df: DataFrame, model, request_col: str = REQUEST_COL,
                policy: RetryPolicy = RetryPolicy(), partitions: int | None = None) -> DataFrame:
    """Append ``reply``, ``status`` and ``attempts`` for each row's request.

    A null request is not sent: status ``skipped``, attempts 0.  Output rows
    are the input rows, one each, with their columns unchanged.  With
    ``partitions``, rows are dealt out by a hash of the request, and rows
    without one by a hash of their other values, so that they spread as well.
    """
    ship_package(df.sparkSession)
    if partitions:
        request = F.col(request_col)
        others = F.xxhash64(*[F.col(c) for c in df.columns if c != request_col])
        df = df.repartition(partitions, F.when(request.isNull(), others).otherwise(F.xxhash64(request)))
    out_schema = T.StructType(df.schema.fields + [
        T.StructField("reply", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("attempts", T.IntegerType())])

    request_at = df.columns.index(request_col)

    def run(batches):
        own, pace = threading.local(), Pace(policy.per_second)

        def send(request: dict) -> str:
            pace.wait()
            return own.client(request)

        def answer(raw: str | None) -> tuple[str | None, str, int]:
            return (None, "skipped", 0) if raw is None else call_with_retries(send, json.loads(raw), policy)

        # One client per thread, as clients need not be safe to share; replies keep the order of their rows.
        with ThreadPoolExecutor(policy.in_flight, initializer=lambda: setattr(own, "client", model.client())) as pool:
            for batch in batches:
                replies, statuses, attempts = zip(*pool.map(answer, batch.column(request_at).to_pylist()), strict=True) \
                    if len(batch) else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(replies, pa.string()), pa.array(statuses, pa.string()),
                     pa.array(attempts, pa.int32())], names=[f.name for f in out_schema.fields])

    return df.mapInArrow(run, out_schema)


# --- replaying a stored call log ------------------------------------------------

RECORDED_TYPE = T.ArrayType(T.StructType([
    T.StructField("status", T.StringType()), T.StructField("reply", T.StringType())]))


def recorded_attempts(calls: DataFrame, task: str, pass_no: int) -> DataFrame:
    """``(rid, recorded)``: the logged attempts of each request, in attempt order.

    ``calls`` must be deduplicated.  A request holds at most a few attempts per
    copy of its rid, so the list per rid stays small.
    """
    sel = calls.where((F.col("task") == task) & (F.col("pass") == pass_no)
                      & F.col("rid").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("attempt", "requested_at", "call_id",
                                                   "status", "reply")))
    return sel.groupBy("rid").agg(ordered.alias("_a")).select(
        "rid", F.transform("_a", lambda a: F.struct(a["status"].alias("status"),
                                                    a["reply"].alias("reply"))).alias("recorded"))


class ReplayModel:
    """A model that answers each request from its recorded attempts.

    Attempt ``k`` gets the ``k``-th logged outcome: the latest ok reply is
    returned (a null one is empty text), a rejected request raises
    :class:`PermanentModelError`, anything else is a retryable failure.  The
    last recorded attempt ends the request: there is nothing more to replay.
    Replays have no rate limit and are as long as the log, so they are run
    with :data:`REPLAY_POLICY`.
    """

    def client(self):
        def answer(request: dict) -> str:
            recorded = request.get("recorded") or []
            k = request["attempt"]
            replies = [i for i, rec in enumerate(recorded, 1) if rec["status"] == "ok"]
            if replies and k == replies[-1]:
                return recorded[k - 1].get("reply") or ""
            if k >= len(recorded) or not replies and recorded[k - 1]["status"] == "bad_request":
                raise PermanentModelError("rejected, or no recorded attempt left")
            raise RetryableModelError(recorded[k - 1]["status"])
        return answer


REPLAY_POLICY = RetryPolicy(max_attempts=sys.maxsize, wait=False)


class ResumeModel:
    """A live model behind the call log: finished requests are not sent again.

    A request whose recorded attempts include ok replies gets the latest one;
    one that was rejected, or used up its attempts, stays failed; every other
    request (never sent or stopped early) goes to ``model``.
    """

    def __init__(self, model):
        self.model = model

    def client(self):
        live = self.model.client()

        def answer(request: dict) -> str:
            recorded = request.get("recorded") or []
            for rec in reversed(recorded):
                if rec["status"] == "ok":
                    return rec.get("reply") or ""
            if len(recorded) >= MAX_ATTEMPTS or any(rec["status"] == "bad_request" for rec in recorded):
                raise PermanentModelError("finished without a reply in an earlier run")
            return live(request)
        return answer

