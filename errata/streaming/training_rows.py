"""Keep the training rows of every row id current while pairs, model replies and held-out ids arrive.

The streaming aggregate of a row id holds its sentence pairs, the latest sent
reply of both passes and whether the id is held out.  Whatever arrives, in any
order, changes the state of its id only; the rows to publish are then emitted
again as a whole.  The state is kept by Spark's own aggregates: there are as
many ids as pairs, too many to call Python for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.text import is_blank, is_error_label, strip_ws
from errata.operators.calls import INJECTION_PASSES

EMITTED = "key string, rid string, pairs array<struct<src_en:string,mt_de:string,target_err:string>>"


def events(segments: DataFrame, calls: DataFrame, heldout_lines: DataFrame) -> DataFrame:
    """The three inputs as one stream of events under the row id that they concern.

    Pairs without an id never meet a reply or a held-out id; each gets a key of its own, so they spread.
    """
    nothing = {"src_en": "string", "mt_de": "string", "target_err": "string", "task": "string", "sent": "bigint",
               "call_id": "bigint", "reply": "string"}

    def event(rows: DataFrame, rid: Column, kind: str, *columns: str) -> DataFrame:
        other = F.concat(F.lit("\x00"), F.xxhash64("rid", "src_en", "mt_de", "target_err").cast("string")) if kind == "pair" else F.lit("")
        return rows.select(F.coalesce(F.concat(F.lit("="), rid), other).alias("key"), F.lit(kind).alias("kind"), *[
            F.col(c) if c in columns else F.lit(None).cast(t).alias(c) for c, t in nothing.items()])

    used = (F.col("status") == "ok") & F.col("rid").isNotNull() & F.expr(
        " OR ".join(f"(task = '{task}' AND pass = {n})" for task, n in INJECTION_PASSES.items()))
    replies = calls.where(used).withColumn("sent", F.unix_micros("requested_at"))
    ids = heldout_lines.select(strip_ws("line").alias("rid")).where("rid != ''")
    return event(segments, F.col("rid"), "pair", "src_en", "mt_de", "target_err") \
        .unionAll(event(replies, F.col("rid"), "reply", "task", "sent", "call_id", "reply")) \
        .unionAll(event(ids, F.col("rid"), "held"))


def latest_reply(pass_no: int) -> Column:
    """The reply of a pass that was sent last, not the last to arrive; copies of a call change nothing."""
    tasks = [task for task, n in INJECTION_PASSES.items() if n == pass_no]
    return F.max_by("reply", F.when(F.col("task").isin(tasks), F.struct("sent", "call_id")))


def training_rows(segments: DataFrame, calls: DataFrame, heldout_lines: DataFrame) -> DataFrame:
    """A stream of (key, rid, pairs): all training rows of each row id that something arrived for."""
    pair = F.struct("src_en", "mt_de", "target_err")
    state = events(segments, calls, heldout_lines).groupBy("key").agg(
        F.collect_list(F.when(F.col("kind") == "pair", pair)).alias("pairs"),
        latest_reply(1).alias("first"), latest_reply(2).alias("second"),
        F.bool_or(F.col("kind") == "held").alias("held"))
    injected = F.when(is_blank("first"), F.coalesce(strip_ws("second"), F.lit(""))).otherwise(strip_ws("first"))
    rows = F.transform("pairs", lambda p: F.struct(
        p["src_en"].alias("src_en"),
        F.when(is_error_label(p["target_err"]), F.col("injected")).otherwise(p["mt_de"]).alias("mt_de"),
        p["target_err"].alias("target_err")))
    return state.withColumn("injected", injected).select(
        "key", F.when(F.col("key").startswith("="), F.substring("key", 2, 2**31 - 1)).alias("rid"),
        F.when(F.col("held"), F.array().cast("array<struct<src_en:string,mt_de:string,target_err:string>>"))
        .otherwise(rows).alias("pairs"))
