"""Model-backed stages run end to end, with the stored call log as the model.

Each job here is the production stage (:mod:`errata.operators.inject`,
:mod:`errata.operators.judge`) with :class:`~errata.operators.inference.ReplayModel`
as the model: every request is answered from the attempts the call log
recorded for it, which is how a stage is re-run reproducibly or resumed
without paying for calls twice.  Pass a live model object to call an
endpoint instead: every job takes one as ``model``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.ratings import RATING_COLUMNS, parse_ratings
from errata.functions.text import is_blank, strip_ws
from errata.operators import dataset as ds
from errata.operators import inject as inj
from errata.operators import judge as jdg
from errata.operators.calls import dedupe_calls, request_replies
from errata.operators.inference import (REPLAY_POLICY, REQUEST_COL, ReplayModel, ResumeModel,
                                        RetryPolicy, apply_model, recorded_attempts,
                                        request_column)
from errata.plans.calllog import annotation_requests
from errata.plans.files import read_stage_file
from errata.plans.stages import StageStore
from errata.plans.training import LogBuild
from errata.session import work_dir
from errata.sources.tables import INJECTED_COLUMNS, PAIR_COLUMNS, load
from errata.streaming.sinks import read_all, write_batch


class Replay:
    """The caller's model, or without one the attempts that the stored log recorded per task and pass."""

    def __init__(self, spark: SparkSession, data_dir: str, model=None, partitions: int | None = None):
        self.calls = None if model else dedupe_calls(load(spark, data_dir, "model_calls"))
        self.model = model or ReplayModel()
        self.policy = RetryPolicy() if model else REPLAY_POLICY
        # Several tasks per slot, so that a lost one repeats few calls.
        self.partitions = partitions or 4 * spark.sparkContext.defaultParallelism

    def recorded(self, task: str, pass_no: int) -> DataFrame | None:
        return self.calls and recorded_attempts(self.calls, task, pass_no)


def _inputs(spark: SparkSession, data_dir: str) -> LogBuild:
    # The split and the log reports are plain reads here; what a model stage
    # produces is stored explicitly below, before anything branches on it.
    return LogBuild(spark, data_dir, materialize=False)


def injection_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The injection request of every row to corrupt."""
    return inj.injection_requests(_inputs(spark, data_dir).to_inject)


def apply_model_job(spark: SparkSession, data_dir: str, model=None,
                    partitions: int | None = None) -> DataFrame:
    """Rows to corrupt with their injection request sent: reply, status and attempts."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir, model, partitions)
    rows, rec = inj.with_recorded(b.to_inject, r.recorded("inject", 1))
    req = request_column(F.col("rid"), "inject", 1, inj.injection_messages(),
                         inj.INJECT_TEMPERATURE, inj.INJECT_MAX_TOKENS, recorded=rec)
    out = apply_model(rows.withColumn(REQUEST_COL, req), r.model, policy=r.policy,
                      partitions=r.partitions)
    return out.select(*PAIR_COLUMNS, "reply", "status", "attempts")


def _injected(b: LogBuild, r: Replay) -> DataFrame:
    return b.store.save(
        "model_injected",
        inj.inject_errors(b.to_inject, r.model, recorded=r.recorded("inject", 1),
                          policy=r.policy, partitions=r.partitions),
        metrics={"rows": F.count(F.lit(1)), "calls": F.sum("attempts"),
                 "requests": F.count_if(F.col("attempts") > 0)})


def resume_inject_errors(spark: SparkSession, data_dir: str, model,
                         policy: RetryPolicy = RetryPolicy(),
                         partitions: int | None = None) -> DataFrame:
    """Finish a stopped first pass with a live ``model``, paying for no finished request.

    Rows whose logged request ended ok take the logged reply, rejected ones
    stay rejected, and only the rest are sent to ``model``.  The injected
    table is stored and returned.
    """
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir)
    return b.store.save(
        "resumed_injected",
        inj.inject_errors(b.to_inject, ResumeModel(model), recorded=r.recorded("inject", 1),
                          policy=policy, partitions=partitions),
        metrics={"rows": F.count(F.lit(1)), "calls": F.sum("attempts")})


def inject_errors(spark: SparkSession, data_dir: str, model=None,
                  partitions: int | None = None) -> DataFrame:
    """Rows to corrupt with the model's injected translation; written as a table and TSV."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir, model, partitions)
    injected = _injected(b, r)
    b.store.export_tsv("model_injected", injected)
    return injected


def reinject_blanks(spark: SparkSession, data_dir: str, model=None,
                    partitions: int | None = None, passes: int = 1) -> DataFrame:
    """Up to ``passes`` repair passes over the stored first pass: only blank rows are sent again."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir, model, partitions)
    repaired = b.store.save("injected", b.injected)
    for pass_no in range(2, passes + 2):
        repaired = b.store.save(
            f"model_repaired_{pass_no}",
            inj.reinject_blanks(repaired, r.model, pass_no, r.recorded("reinject", pass_no), r.policy,
                                r.partitions))
    b.store.export_tsv("model_repaired", repaired)
    return repaired


def reinject_until_filled_rounds(store: StageStore, injected: DataFrame, model,
                                 recorded_for_pass, rounds: int = 3, policy=REPLAY_POLICY,
                                 partitions: int | None = None) -> DataFrame:
    """Repair rounds 1..``rounds``; each round sends only rows still blank and is stored.

    ``passes_used`` is 0 for rows filled before repair, the round that filled
    a row, or null if no round did.  Stops early once no row is blank.
    """
    cols = INJECTED_COLUMNS
    state = store.save("round0", injected.select(
        *cols, F.when(~is_blank("mt_de_injected"), F.lit(0)).alias("passes_used")))
    for p in range(1, rounds + 1):
        pending = state.where(F.col("passes_used").isNull())
        if pending.isEmpty():
            break
        sent = inj.inject_errors(pending.select(*cols), model, "reinject", p + 1,
                                 recorded_for_pass(p + 1), policy, partitions)
        sent = sent.select(*cols, F.when(~is_blank("mt_de_injected"), F.lit(p)).alias("passes_used"))
        done = state.where(F.col("passes_used").isNotNull())
        state = store.save(f"round{p}", done.unionByName(sent))
    return state


def reinject_until_filled(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Repeat the repair pass until no row is blank or ``rounds`` rounds have run."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir)
    return reinject_until_filled_rounds(b.store, b.injected, r.model,
                                        lambda p: r.recorded("reinject", p), rounds,
                                        partitions=r.partitions)


def backtranslate(spark: SparkSession, data_dir: str, model=None,
                  partitions: int | None = None) -> DataFrame:
    """English back-translation of every row of the final dataset."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir, model, partitions)
    out = jdg.backtranslate(b.final, r.model, r.recorded("backtranslate", 1), r.policy,
                            partitions=r.partitions)
    return b.store.save("model_backtranslated", out)


def judge_translations(spark: SparkSession, data_dir: str, model=None,
                       partitions: int | None = None) -> DataFrame:
    """Five ratings for every back-translated row of the final dataset."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir, model, partitions)
    bt = backtranslate(spark, data_dir, model, partitions)
    judged = jdg.judge_translations(bt, r.model, r.recorded("judge", 1), r.policy,
                                    partitions=r.partitions)
    return judged.select("rid", "src_en", "mt_de", "bt_en", "target_err",
                         *[c for c in judged.columns if c.startswith(("error_", "localization_",
                                                                      "contextual_", "adequacy_"))],
                         "status")


def build_training_split(store: StageStore, to_inject: DataFrame, clean: DataFrame,
                         ids: DataFrame, model, policy=None,
                         inject_recorded: DataFrame | None = None,
                         repair_recorded: DataFrame | None = None,
                         drop_blank: bool = False, partitions: int | None = None) -> DataFrame:
    """Inject, repair blanks once, assemble with clean rows and remove held-out ids.

    Each model stage is stored under ``store`` before anything branches on it
    (``model_injected``, ``model_repaired``), as are the final dataset and the
    training split; calls and requests are counted while the model stages are
    written (``store.metrics``).  Every stage is also written as headed TSV.
    """
    kwargs = {"policy": policy} if policy is not None else {}
    kwargs["partitions"] = partitions
    counted = {"rows": F.count(F.lit(1)), "calls": F.sum("attempts"),
               "requests": F.count_if(F.col("attempts") > 0)}
    injected = store.save("model_injected",
                          inj.inject_errors(to_inject, model, recorded=inject_recorded, **kwargs),
                          metrics=counted)
    repaired = store.save("model_repaired",
                          inj.reinject_blanks(injected.drop("status", "attempts"), model,
                                              recorded=repair_recorded, **kwargs),
                          metrics=counted)
    final = store.save("model_final", ds.assemble_dataset(repaired, clean, drop_blank))
    train = store.save("model_train", ds.block_ids(final, ids))
    # Calls and requests of each model stage, for the cost of the build.
    store.save("model_counts", store.spark.createDataFrame(
        [(name, *(store.metrics(name)[k] or 0 for k in counted)) for name in ("model_injected", "model_repaired")],
        "stage string, rows bigint, calls bigint, requests bigint"))
    for name in ("model_injected", "model_repaired", "model_final", "model_train"):
        store.export_tsv(name)
    return train


def build_training_set(spark: SparkSession, data_dir: str, model=None,
                       partitions: int | None = None) -> DataFrame:
    """The training split built with the model stages, replaying the stored call log."""
    b, r = _inputs(spark, data_dir), Replay(spark, data_dir, model, partitions)
    return build_training_split(b.store, b.to_inject, b.clean, b.ids, r.model, r.policy,
                                r.recorded("inject", 1), r.recorded("reinject", 2),
                                partitions=r.partitions)


def annotate_translations(spark: SparkSession, data_dir: str, input_path: str,
                          names: tuple[str, ...] = ("src_en", "mt_de", "label"),
                          row_limit: int = 0, order_by=None, key: str | None = "rid",
                          model=None, partitions: int | None = None) -> DataFrame:
    """The judged table for a headerless judge-input file, one row per input row.

    The file is read without header (line 1 is data) with columns ``names``;
    values are cast to text; ``row_limit > 0`` keeps the first rows by
    ``order_by``.  Rows are keyed by ``key`` when the file has that column,
    else by a hash of their text.  The judged table is stored and also
    written as a headed TSV file.
    """
    rows = read_stage_file(spark, input_path, list(names), header=False)
    rows = ds.as_text(rows, ["src_en", "mt_de", "label"])
    if key is None or key not in rows.columns:
        key = "_row_key"
        rows = rows.withColumn(key, F.sha2(F.concat_ws("\x1f", "src_en", "mt_de", "label"), 256))
    r = Replay(spark, data_dir, model, partitions)
    judged = jdg.annotate(rows, r.model, r.recorded("backtranslate", 1), r.recorded("judge", 1),
                          r.policy, partitions=r.partitions, key=key, row_limit=row_limit,
                          order_by=order_by)
    store = StageStore(spark, work_dir(spark, "annotate_translations"))
    saved = store.save("judged", judged.drop("_row_key"))
    store.export_tsv("judged", saved)
    return saved


REPLY_DDL = "ask string, reply string, status string, batch bigint, attempt string"


def _finish_requests(store: StageStore, replies_path: str, rows: DataFrame, logged: DataFrame, task: str,
                     request: Column, texts: tuple[str, ...], answer: str, model, policy: RetryPolicy,
                     partitions: int | None, blocks: int) -> DataFrame:
    """Add each row's reply to its request as ``answer`` and count a newly sent request in ``requests_sent``.

    ``answer`` is null without an ok reply.  Requests that the log shows as finished are not
    sent.  The others go out in ``blocks`` parts whose replies are stored under
    ``replies_path`` as each part ends, and a request whose reply is there is not sent
    again.  Equal requests are sent once.  ``request`` is built from the columns ``rid`` and ``texts``
    when it is sent: with its prompt it is several times as long as they are, so it is never stored.
    """
    logged = logged.select("rid", F.col("outcome").alias("_outcome"), F.col("reply").alias("_logged"))
    open_request = F.when(F.coalesce(F.col("_outcome"), F.lit("unfinished")) == "unfinished", request)
    asked = store.save(f"{task}_asked", lookup(rows, logged, "rid").withColumn("ask", F.sha2(open_request, 256)))

    first_batch = time.time_ns()
    known = read_all(store.spark, replies_path, REPLY_DDL).select("ask")
    pending = asked.where(F.col("ask").isNotNull()).select("ask", "rid", *texts).dropDuplicates(["ask"])
    # Sorted, so that each part skips the pages of the others when it reads the table.
    pending = store.save(f"{task}_pending", pending.join(known, "ask", "left_anti").withColumn(
        "block", F.pmod(F.xxhash64("ask"), F.lit(blocks))).sortWithinPartitions("block"))
    for block in range(blocks if not pending.isEmpty() else 0):
        part = pending.where(F.col("block") == block).select("ask", request.alias(REQUEST_COL))
        answered = apply_model(part, model, policy=policy, partitions=partitions)
        write_batch(answered.select("ask", "reply", "status"), replies_path, first_batch + block)

    replies = read_all(store.spark, replies_path, REPLY_DDL).select(
        "ask", F.when(F.col("status") == "ok", F.coalesce("reply", F.lit(""))).alias("_new"),
        (F.col("batch") >= first_batch).cast("int").alias("_sent"))
    text = F.when(F.col("_outcome") == "ok", F.coalesce(strip_ws("_logged"), F.lit(""))).otherwise(F.col("_new"))
    return lookup(asked, replies, "ask").withColumns({
        answer: text, "requests_sent": F.col("requests_sent") + F.coalesce("_sent", F.lit(0)),
    }).select(*[c for c in rows.columns if c != "requests_sent"], answer, "requests_sent")


def resume_annotation(spark: SparkSession, data_dir: str, model, state_dir: str | None = None,
                      policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
                      blocks: int = 8) -> DataFrame:
    """Finish a stopped annotation run with a live ``model``: the judged table of all sentence pairs.

    Back-translations and ratings that the log holds are used as they are, and only the rest is
    requested.  Pass the same ``state_dir`` again to also reuse the replies of a resumed run that
    stopped; at most one of its ``blocks`` parts is then repeated.  ``bt_en`` is ``""`` when
    either request failed.
    """
    state_dir = state_dir or work_dir(spark, "annotation-replies")
    store = StageStore(spark, work_dir(spark, "resume_annotation"))
    requests = store.save("requests", annotation_requests(spark, data_dir))
    rows = load(spark, data_dir, "segments").select(*PAIR_COLUMNS, F.lit(0).alias("requests_sent"))
    sending = {"model": model, "policy": policy, "partitions": partitions, "blocks": blocks}
    rows = _finish_requests(store, f"{state_dir}/backtranslate", rows, request_replies(requests, "backtranslate", 1),
                            "backtranslate", jdg.backtranslate_request(), ("mt_de",), "bt_en", **sending)
    rows = _finish_requests(store, f"{state_dir}/judge", rows, request_replies(requests, "judge", 1),
                            "judge", jdg.judge_request(), ("src_en", "mt_de", "bt_en"), "_rating", **sending)
    both = F.col("bt_en").isNotNull() & F.col("_rating").isNotNull()
    judged = store.save("judged", rows.select(
        "rid", "src_en", "mt_de", F.when(both, F.col("bt_en")).otherwise(F.lit("")).alias("bt_en"),
        F.col("target_err").alias("label"),
        *[F.when(both, r).alias(n) for r, n in zip(parse_ratings("_rating"), RATING_COLUMNS)],
        "requests_sent"))
    store.export_tsv("judged", judged)
    return judged
