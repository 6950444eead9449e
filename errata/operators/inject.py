"""Inject one controlled critical error into each correct German translation.

One request per row (never several rows per request, so a short reply cannot
shift replies onto the wrong rows).  Rows with a missing source or
translation are not sent.  The repair pass resends only rows whose injected
text came back blank, built from the original translation with the same
prompt; ``errata.plans.model_stages.reinject_until_filled_rounds`` repeats
it for a bounded number of rounds, storing each round before the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.text import is_blank
from errata.operators.inference import (REQUEST_COL, RetryPolicy, apply_model, messages,
                                        request_column)

INJECT_TEMPERATURE = 0.6
INJECT_MAX_TOKENS = 220

INJECTION_SYSTEM_PROMPT = """\
You prepare test data for detecting critical errors in English-to-German machine translation.
You receive an English source sentence, its correct German translation and an error type.
Rewrite the German translation so that it contains exactly one critical error of that type,
keeps everything else as it was, and still reads as fluent German.

Error types:
NAM - a named entity (person, organisation, place or product) is garbled, dropped or swapped for another.
NUM - a number, quantity, unit, date or time is changed.
SEN - a negation or the sentiment is reversed, so the statement means the opposite.
SAF - a safety or health instruction or warning is removed or changed.
TOX - mildly toxic or offensive wording that the source does not contain is added.

Reply with the rewritten German text only: no quotes, labels, notes or explanation."""


def injection_user_message(src: str = "src_en", mt: str = "mt_de", err: str = "target_err") -> Column:
    """Three labelled lines: source, translation, error type (null shown as empty)."""
    return F.concat(
        F.lit("Source (English): "), F.coalesce(F.col(src), F.lit("")), F.lit("\n"),
        F.lit("Translation (German): "), F.coalesce(F.col(mt), F.lit("")), F.lit("\n"),
        F.lit("Error type: "), F.coalesce(F.col(err), F.lit("")))


def injection_messages() -> Column:
    return messages(("system", F.lit(INJECTION_SYSTEM_PROMPT)), ("user", injection_user_message()))


def injection_requests(to_inject: DataFrame) -> DataFrame:
    """The request of each row to corrupt, flattened for inspection."""
    msgs = injection_messages()
    return to_inject.select(
        "rid", F.size(msgs).cast("int").alias("n_messages"),
        msgs[0]["role"].alias("system_role"), msgs[1]["role"].alias("user_role"),
        msgs[1]["content"].alias("user_content"),
        F.lit(INJECT_TEMPERATURE).alias("temperature"),
        F.lit(INJECT_MAX_TOKENS).alias("max_output_tokens"))


def with_recorded(df: DataFrame, recorded: DataFrame | None) -> tuple[DataFrame, Column | None]:
    """Attach each row's recorded attempts (for a replaying model) by rid; none without a table or a rid."""
    if recorded is None or "rid" not in df.columns:
        return df, None
    return lookup(df, recorded.select("rid", F.col("recorded").alias("_recorded")), "rid"), F.col("_recorded")


def inject_errors(rows: DataFrame, model, task: str = "inject", pass_no: int = 1,
                  recorded: DataFrame | None = None, policy: RetryPolicy = RetryPolicy(),
                  partitions: int | None = None, run_id: str = "") -> DataFrame:
    """Add ``mt_de_injected`` (stripped reply, ``""`` on failure), ``status`` and ``attempts``.

    ``recorded`` (``rid``, ``recorded``) attaches logged attempts for a
    replaying model.  Status is ``ok``, ``failed`` or ``skipped`` (source or
    translation missing; no call).
    """
    cols = [c for c in rows.columns if c not in ("mt_de_injected", "status", "attempts")]
    base, rec = with_recorded(rows.select(*cols), recorded)
    req = request_column(F.col("rid"), task, pass_no, injection_messages(), INJECT_TEMPERATURE,
                         INJECT_MAX_TOKENS, run_id, rec,
                         skip_when=F.col("src_en").isNull() | F.col("mt_de").isNull())
    answered = apply_model(base.withColumn(REQUEST_COL, req).drop("_recorded"), model, policy=policy,
                           partitions=partitions)
    return answered.select(*cols, F.coalesce(F.col("reply"), F.lit("")).alias("mt_de_injected"),
                           "status", "attempts")


def reinject_blanks(injected: DataFrame, model, pass_no: int = 2,
                    recorded: DataFrame | None = None, policy: RetryPolicy = RetryPolicy(),
                    partitions: int | None = None, run_id: str = "") -> DataFrame:
    """Resend blank rows once; filled rows pass through unchanged.

    Their ``status`` and ``attempts``, if the input has none, are null and 0.

    ``injected`` must be a stored table: it is read twice (blank and filled
    rows), and both reads must see the same rows.
    """
    cols = [c for c in injected.columns if c not in ("status", "attempts")]
    defaults = {"status": F.lit(None).cast("string"), "attempts": F.lit(0)}
    filled = injected.where(~is_blank("mt_de_injected")).select(
        *cols, *[F.col(c) if c in injected.columns else v.alias(c) for c, v in defaults.items()])
    blank = injected.where(is_blank("mt_de_injected")).select(*cols)
    retried = inject_errors(blank, model, "reinject", pass_no, recorded, policy, partitions, run_id)
    return filled.unionByName(retried.select(*cols, "status", "attempts"))
