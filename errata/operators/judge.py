"""Back-translate and rate translations with a model.

Back-translation sees only the German text; the judge sees source,
translation and back-translation (never the label) and replies with five
1-5 ratings, parsed natively by :mod:`errata.functions.ratings`.  A reply
that does not parse is kept as ``unparsed`` and not requested again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.ratings import RATING_COLUMNS, parse_ratings
from errata.functions.text import is_blank
from errata.operators.dataset import cap_rows
from errata.operators.inference import (REQUEST_COL, RetryPolicy, apply_model, messages,
                                        request_column)
from errata.operators.inject import with_recorded

BACKTRANSLATE_TEMPERATURE = 0.2
BACKTRANSLATE_MAX_TOKENS = 200
JUDGE_TEMPERATURE = 0.0
JUDGE_MAX_TOKENS = 20

BACKTRANSLATE_PROMPT = """\
Translate the following German text into English. Keep the meaning exactly as it is,
including anything that looks wrong, and reply with the English translation only.

German text:
"""

JUDGE_PROMPT_HEAD = """\
You review a machine translation from English into German that may contain a critical error.
"""

JUDGE_RUBRIC = """\
Rate the translation on five scales from 1 to 5. Prefer 2, 3 or 4, and use 1 or 5 only when clearly justified.
1. error_obviousness: how hard the error is to notice (1 = glaring, 5 = nearly hidden).
2. error_severity: how much harm it does if missed (1 = stylistic, 5 = reverses the intent).
3. localization_complexity: how much of the text the error spans (1 = one token, 5 = structural).
4. contextual_dependency: how much context is needed to judge it (1 = the sentence alone, 5 = expert knowledge or the whole document).
5. adequacy_deviation: how far the meaning drifts from the source (1 = minimal, 5 = opposite).
Reply with the five integers only, in this order, separated by tabs."""


def backtranslate_request(key: str = "rid", run_id: str = "", recorded: Column | None = None) -> Column:
    """The back-translation request of a row; null (not sent) without a translation."""
    msgs = messages(("user", F.concat(F.lit(BACKTRANSLATE_PROMPT), F.col("mt_de"))))
    return request_column(F.col(key), "backtranslate", 1, msgs, BACKTRANSLATE_TEMPERATURE,
                          BACKTRANSLATE_MAX_TOKENS, run_id, recorded, skip_when=F.col("mt_de").isNull())


def backtranslate(rows: DataFrame, model, recorded: DataFrame | None = None,
                  policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
                  run_id: str = "", key: str = "rid") -> DataFrame:
    """Add ``bt_en`` (``""`` on failure) and ``status``; null ``mt_de`` is skipped."""
    cols = rows.columns
    base, rec = with_recorded(rows, recorded)
    req = backtranslate_request(key, run_id, rec)
    out = apply_model(base.withColumn(REQUEST_COL, req).drop("_recorded"), model, policy=policy,
                      partitions=partitions)
    return out.select(*cols, F.coalesce(F.col("reply"), F.lit("")).alias("bt_en"), "status")


def judge_messages():
    content = F.concat(
        F.lit(JUDGE_PROMPT_HEAD), F.lit("\nSource (English): "), F.col("src_en"),
        F.lit("\nTranslation (German): "), F.col("mt_de"),
        F.lit("\nBack-translation (English): "), F.col("bt_en"), F.lit("\n\n"), F.lit(JUDGE_RUBRIC))
    return messages(("user", content))


def judge_request(key: str = "rid", run_id: str = "", recorded: Column | None = None) -> Column:
    """The rating request of a row; null (not sent) when a text is missing or ``bt_en`` is blank."""
    skip = is_blank("bt_en") | F.col("src_en").isNull() | F.col("mt_de").isNull()
    return request_column(F.col(key), "judge", 1, judge_messages(), JUDGE_TEMPERATURE,
                          JUDGE_MAX_TOKENS, run_id, recorded, skip_when=skip)


def judge_translations(rows: DataFrame, model, recorded: DataFrame | None = None,
                       policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
                       run_id: str = "", key: str = "rid") -> DataFrame:
    """Add the five ratings and ``status`` (ok, unparsed, failed, or skipped for blank ``bt_en``)."""
    cols = [c for c in rows.columns if c != "status"]
    base, rec = with_recorded(rows.select(*cols), recorded)
    req = judge_request(key, run_id, rec)
    out = apply_model(base.withColumn(REQUEST_COL, req).drop("_recorded"), model, policy=policy,
                      partitions=partitions)
    ratings = parse_ratings("reply")
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(ratings[0].isNull(), F.lit("unparsed")).otherwise(F.lit("ok")))
    return out.select(*cols, *ratings, status.alias("status"))


def annotate(rows: DataFrame, model, bt_recorded: DataFrame | None = None,
             judge_recorded: DataFrame | None = None, policy: RetryPolicy = RetryPolicy(),
             partitions: int | None = None, run_id: str = "", key: str = "rid",
             row_limit: int = 0, order_by=None) -> DataFrame:
    """Back-translate then rate every row; one output row per input row.

    ``row_limit > 0`` first keeps the first rows by ``order_by`` (for a trial
    run before paying for every row); 0 or less keeps all of them.

    Outcomes: both calls succeed and parse (text and ratings); the reply does
    not parse (text, null ratings); back-translation or judge fails (``""``,
    null ratings).  Columns: src_en, mt_de, bt_en, label, the five ratings,
    status, then any other input column.
    """
    if row_limit > 0:
        rows = cap_rows(rows, row_limit, order_by or (F.col(key).asc_nulls_last(),))
    bt = backtranslate(rows, model, bt_recorded, policy, partitions, run_id, key)
    bt = bt.withColumnRenamed("status", "_bt_status")
    judged = judge_translations(bt, model, judge_recorded, policy, partitions, run_id, key)
    failed = F.col("status") == "failed"
    status = F.when(F.col("_bt_status") == "skipped", F.lit("skipped")).when(
        F.col("_bt_status") == "failed", F.lit("failed")).otherwise(F.col("status"))
    first = ["src_en", "mt_de", "bt_en", "label", *RATING_COLUMNS, "status"]
    out = judged.withColumns({
        "bt_en": F.when(failed | (F.col("_bt_status") == "failed"), F.lit("")).otherwise(F.col("bt_en")),
        "status": status,
    }).drop("_bt_status")
    return out.select(*first, *[c for c in out.columns if c not in first])
