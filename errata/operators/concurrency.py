"""How many model calls were open at once, by a sweep over their starts and ends.

Starts and ends are summed per moment and cut into time windows.  The number of calls open at
the start of a window comes from the sums of the windows before it, so only one row per window
is ever ordered over a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from errata.operators.calls import dedupe_calls


def requests_in_flight(calls: DataFrame, minutes: int = 10) -> DataFrame:
    """Per run: the peak of open calls, its earliest moment, the busy time and the mean over that time.

    A call is open from ``requested_at`` until ``latency_ms`` later, the end excluded; without a
    positive latency it never is.  ``minutes`` is the length of a time window and changes no result.
    """
    start = F.unix_micros("requested_at")
    calls = dedupe_calls(calls).select(
        "run_id", start.alias("_start"), (F.greatest("latency_ms", F.lit(0)).cast("bigint") * 1000).alias("_open"))
    per_run = calls.groupBy("run_id").agg(F.coalesce(F.sum("_open"), F.lit(0)).alias("_call_time"))

    moments = calls.where("_open > 0").select("run_id", F.explode(F.array(
        F.struct(F.col("_start").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("_start") + F.col("_open")).alias("at"), F.lit(-1).alias("change")))).alias("e"))
    changes = moments.groupBy("run_id", F.col("e.at").alias("_at")).agg(F.sum("e.change").alias("_change"))
    changes = changes.withColumn("_window", F.floor(F.col("_at") / (minutes * 60_000_000)))

    by_window = Window.partitionBy("run_id").orderBy("_window")
    windows = changes.groupBy("run_id", "_window").agg(
        F.sum("_change").alias("_sum"), F.min("_at").alias("_first")).select(
        "run_id", "_window", F.lead("_first").over(by_window).alias("_next"),
        (F.sum("_sum").over(by_window) - F.col("_sum")).alias("_carried"))
    by_time = Window.partitionBy("run_id", "_window").orderBy("_at")
    swept = changes.join(windows, ["run_id", "_window"]).select(
        "run_id", "_at", (F.col("_carried") + F.sum("_change").over(by_time)).alias("_n"),
        F.coalesce(F.lead("_at").over(by_time), "_next").alias("_until"))

    found = swept.groupBy("run_id").agg(
        F.max(F.struct("_n", -F.col("_at"))).alias("_peak"),
        F.sum(F.when(F.col("_n") > 0, F.col("_until") - F.col("_at"))).alias("_busy"))
    return per_run.join(found, "run_id", "left").select(
        "run_id", F.coalesce("_peak._n", F.lit(0)).alias("peak"),
        F.timestamp_micros(-F.col("_peak.col2")).alias("peak_at"),
        (F.coalesce("_busy", F.lit(0)) / 1_000_000).alias("busy_seconds"),
        (F.col("_call_time") / F.col("_busy")).alias("mean_in_flight"))
