import pandas as pd
import pytest
from pyspark.sql import functions as F

from errata.functions.ratings import RATING_COLUMNS, parse_failure, parse_ratings
from errata.plans import calllog as cl
from tests.oracle import assert_same, duck

CASES = [
    ("dedupe_model_calls", cl.dedupe_model_calls, cl.DEDUPE_MODEL_CALLS_SQL),
    ("final_reply_per_request", cl.final_reply_per_request, cl.FINAL_REPLY_PER_REQUEST_SQL),
    ("call_outcome_summary", cl.call_outcome_summary, cl.CALL_OUTCOME_SUMMARY_SQL),
    ("calls_per_row_cost", cl.calls_per_row_cost, cl.CALLS_PER_ROW_COST_SQL),
    ("run_summary", cl.run_summary, cl.RUN_SUMMARY_SQL),
    ("retry_attempt_histogram", cl.retry_attempt_histogram, cl.RETRY_ATTEMPT_HISTOGRAM_SQL),
    ("permanent_failures", cl.permanent_failures, cl.PERMANENT_FAILURES_SQL),
    ("parse_judge_ratings", cl.parse_judge_ratings, cl.PARSE_JUDGE_RATINGS_SQL),
    ("judge_parse_failures", cl.judge_parse_failures, cl.JUDGE_PARSE_FAILURES_SQL),
    ("annotations_from_log", cl.annotations_from_log, cl.ANNOTATIONS_FROM_LOG_SQL),
    ("rating_distribution", cl.rating_distribution, cl.RATING_DISTRIBUTION_SQL),
    ("rating_summary_by_label", cl.rating_summary_by_label, cl.RATING_SUMMARY_BY_LABEL_SQL),
    ("call_cost_by_run_and_task", cl.call_cost_by_run_and_task, cl.CALL_COST_BY_RUN_AND_TASK_SQL),
    ("judge_agreement_by_label", cl.judge_agreement_by_label, cl.JUDGE_AGREEMENT_BY_LABEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


REPLIES = [
    ("1\t2\t3\t4\t5", (1, 2, 3, 4, 5), None),
    ("1, 2, 3, 4, 5", (1, 2, 3, 4, 5), None),
    ("1  2\n3 4 5", (1, 2, 3, 4, 5), None),
    ("\t1 2 3 4 5\n", (1, 2, 3, 4, 5), None),
    ("+1\t02\t 3\t4\t5", (1, 2, 3, 4, 5), None),
    ("1\t2,3,4,5", None, "part_count"),
    ("1\t\t2\t3\t4\t5", None, "part_count"),
    ("1,2,3,4,5,", None, "part_count"),
    ("1 2 3 4", None, "part_count"),
    ("0 2 3 4 5", None, "out_of_range"),
    ("1 2 3 4 6", None, "out_of_range"),
    ("1.0 2 3 4 5", None, "not_integer"),
    ("Scores: 1,2,3,4,5", None, "not_integer"),
    ("no idea", None, "part_count"),
    ("", None, "part_count"),
    (" 3　 4 5 1 2", (3, 4, 5, 1, 2), None),
]


def test_rating_replies(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in REPLIES], "reply string")
    n_parts, reason = parse_failure("reply")
    got = df.select("reply", *parse_ratings("reply"), reason.alias("reason")).collect()
    for (reply, want, why), row in zip(REPLIES, got):
        values = tuple(row[c] for c in RATING_COLUMNS)
        assert values == (want or (None,) * 5), reply
        assert row["reason"] == why, reply


def test_latency_quantiles_within_rank_bound(spark, sf001):
    got = cl.latency_quantiles(spark, sf001).toPandas()
    calls = pd.read_parquet(f"{sf001}/model_calls.parquet").drop_duplicates("call_id")
    calls = calls[calls.status == "ok"]
    for row in got.itertuples():
        lat = calls[(calls.task == row.task) & (calls.model == row.model)].latency_ms.sort_values()
        n = len(lat)
        assert n == row.n_calls
        for value, q in ((row.p50_ms, 0.5), (row.p95_ms, 0.95)):
            lo, hi = (lat < value).sum(), (lat <= value).sum()
            # some rank of `value` in [lo, hi] must lie within 0.01 n of q * n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_annotation_rows_have_all_or_no_ratings(spark, sf001):
    ann = cl.annotations_from_log(spark, sf001)
    some = F.lit(False)
    every = F.lit(True)
    for c in RATING_COLUMNS:
        some = some | F.col(c).isNotNull()
        every = every & F.col(c).between(1, 5)
    assert ann.where(some & ~F.coalesce(every, F.lit(False))).count() == 0
