import datetime
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import tests.model_double as doubles
from errata.functions.ratings import RATING_COLUMNS
from errata.operators import inference as inf
from errata.operators import inject as inj
from errata.operators import judge as jdg
from errata.plans import model_stages as ms
from errata.plans import training as tr
from errata.plans.stages import StageStore
from errata.session import work_dir
from errata.sources.tables import SCHEMAS

cloudpickle.register_pickle_by_value(doubles)

NO_WAIT = inf.RetryPolicy(wait=False)
SCHEMA = "rid string, src_en string, mt_de string, target_err string"


@pytest.fixture(scope="module")
def rows(spark):
    data = [(str(k), f"Source {k} here.", f"Quelle {k} hier ist.", ("NAM", "NUM", "SEN", "SAF", "TOX")[k % 5])
            for k in range(1, 120)]
    data += [("200", None, "Text.", "NAM"), ("201", "Text.", None, "NUM")]
    return spark.createDataFrame(data, SCHEMA)


def test_inject_errors_follows_the_double(spark, rows):
    out = inj.inject_errors(rows, doubles.DoubleModel(), policy=NO_WAIT).toPandas()
    assert len(out) == rows.count()
    for r in out.itertuples():
        k = int(r.rid)
        if r.src_en is None or r.mt_de is None:
            assert (r.status, r.attempts, r.mt_de_injected) == ("skipped", 0, "")
        elif k % 7 == 0:
            assert r.status == "failed" and r.mt_de_injected == ""
            assert r.attempts == (2 if k % 5 == 0 else 1)
        else:
            assert r.status == "ok" and r.mt_de_injected == f"[{r.target_err}] {r.mt_de}"
            assert r.attempts == (2 if k % 5 == 0 else 1)


def test_retryable_failures_stop_after_six_attempts(spark, rows):
    out = inj.inject_errors(rows.limit(3), doubles.AlwaysRetryable(), policy=NO_WAIT).collect()
    assert {(r.status, r.attempts) for r in out} == {("failed", 6)}


def test_backoff_waits_between_attempts_only():
    waits = []
    policy = inf.RetryPolicy()

    def client(req):
        raise inf.RetryableModelError("busy")

    reply, status, n = inf.call_with_retries(client, {"idempotency_key": "k"}, policy, waits.append)
    assert (reply, status, n) == (None, "failed", 6)
    assert len(waits) == 5
    for attempt, w in enumerate(waits, 1):
        assert 2 ** attempt <= w <= 2 ** attempt + 0.6


def test_results_do_not_depend_on_partitioning(spark, rows):
    a = inj.inject_errors(rows, doubles.DoubleModel(), policy=NO_WAIT, partitions=1)
    b = inj.inject_errors(rows.repartition(7), doubles.DoubleModel(), policy=NO_WAIT, partitions=5)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_repair_sends_blank_rows_only(spark, rows):
    store = StageStore(spark, work_dir(spark, "test-repair"))
    first = store.save("first", inj.inject_errors(rows, doubles.DoubleModel(), policy=NO_WAIT))
    # Without the first pass's own counts, every attempt in the result is one of the repair pass.
    repaired = inj.reinject_blanks(first.drop("status", "attempts"), doubles.DoubleModel(), policy=NO_WAIT).toPandas()
    assert len(repaired) == first.count()
    sent = repaired[repaired.attempts > 0]
    blank_first = first.where(F.col("mt_de_injected") == "").count()
    skipped = repaired[repaired.status == "skipped"]
    assert len(sent) + len(skipped) == blank_first
    for r in sent.itertuples():
        k = int(r.rid)
        assert (r.status == "failed") == (k % 49 == 0)


def test_repair_with_no_blank_row_makes_no_call(spark):
    df = spark.createDataFrame([("1", "a", "b", "NAM", "x")], SCHEMA + ", mt_de_injected string")
    out = inj.reinject_blanks(df, doubles.AlwaysRetryable(), policy=NO_WAIT).collect()
    assert [(r.status, r.attempts, r.mt_de_injected) for r in out] == [(None, 0, "x")]


def test_injection_request_shape(spark, rows):
    req = inj.injection_requests(rows).where(F.col("rid") == "200").first()
    assert (req.n_messages, req.system_role, req.user_role) == (2, "system", "user")
    assert req.user_content.split("\n") == ["Source (English): ", "Translation (German): Text.",
                                            "Error type: NAM"]
    assert (req.temperature, req.max_output_tokens) == (0.6, 220)


def test_annotate_outcomes(spark, rows):
    data = rows.withColumnRenamed("target_err", "label")
    out = jdg.annotate(data, doubles.DoubleModel(), policy=NO_WAIT).toPandas()
    assert list(out.columns[:10]) == ["src_en", "mt_de", "bt_en", "label", *RATING_COLUMNS, "status"]
    assert len(out) == data.count()
    for r in out.itertuples():
        k = int(r.rid)
        ratings = [getattr(r, c) for c in RATING_COLUMNS]
        if r.mt_de is None:
            assert r.status == "skipped"
        elif k % 23 == 0 or (r.src_en is not None and k % 29 == 0):
            assert r.status == "failed" and r.bt_en == "" and all(x is None or x != x for x in ratings)
        elif r.src_en is None:
            assert r.status == "skipped"
        elif k % 11 == 0:
            assert r.status == "unparsed" and r.bt_en != ""
        else:
            assert r.status == "ok"
            assert r.bt_en == " ".join(reversed(r.mt_de.split(" ")))
            assert ratings == [1 + (k // (j + 1)) % 5 for j in range(5)]


def test_empty_input_gives_empty_judged_table(spark):
    empty = spark.createDataFrame([], "rid string, src_en string, mt_de string, label string")
    out = jdg.annotate(empty, doubles.DoubleModel(), policy=NO_WAIT)
    assert out.count() == 0 and "adequacy_deviation" in out.columns


def test_replayed_injection_matches_the_log(spark, sf001):
    replayed = ms.inject_errors(spark, sf001).where(F.col("status") != "skipped")
    logged = tr.injections_from_log(spark, sf001)
    a = replayed.select(*logged.columns).exceptAll(logged)
    assert a.count() == 0


def test_build_training_set_laws(spark, sf001):
    live = ms.build_training_set(spark, sf001)
    logged = tr.block_heldout_rows(spark, sf001)
    key = ["rid", "src_en", "target_err"]
    assert live.select(*key).exceptAll(logged.select(*key)).count() == 0
    assert logged.select(*key).exceptAll(live.select(*key)).count() == 0


def test_until_filled_never_grows_the_blank_set(spark, sf001):
    out = ms.reinject_until_filled(spark, sf001).toPandas()
    first = tr.blank_injections(spark, sf001).count()
    still = (out.passes_used.isna()).sum()
    assert still <= first
    assert ((out.passes_used == 0) | out.passes_used.isna() | (out.passes_used >= 1)).all()


def test_resume_sends_only_unfinished_requests(spark, rows):
    calls = spark.sparkContext.accumulator(0)

    class Counting(doubles.DoubleModel):
        def client(self):
            inner = super().client()

            def answer(req):
                calls.add(1)
                return inner(req)
            return answer

    # A made-up earlier run: row 1 answered, row 2 rejected, row 3 stopped early.
    recorded = spark.createDataFrame(
        [("1", [("ok", "gespeichert")]), ("2", [("bad_request", None)]), ("3", [("timeout", None)])],
        "rid string, recorded array<struct<status string, reply string>>")
    subset = rows.where(F.col("rid").isin("1", "2", "3", "4"))
    out = {r.rid: r for r in inj.inject_errors(subset, inf.ResumeModel(Counting()), recorded=recorded,
                                               policy=NO_WAIT).collect()}
    assert out["1"].mt_de_injected == "gespeichert" and out["1"].attempts == 1
    assert out["2"].status == "failed"
    assert out["3"].mt_de_injected.startswith("[") and out["4"].mt_de_injected.startswith("[")
    assert calls.value == 2


def test_training_split_operator_with_a_live_model(spark, rows):
    store = StageStore(spark, work_dir(spark, "test-split"))
    clean = spark.createDataFrame([("500", "Clean.", "Sauber.", "NOT")], SCHEMA)
    ids = spark.createDataFrame([("3",), ("500",)], "rid string")
    train = ms.build_training_split(store, rows, clean, ids, doubles.DoubleModel(), NO_WAIT)
    got = {r.rid: r for r in train.collect()}
    assert "3" not in got and "500" not in got and len(got) == rows.count() - 1
    assert got["1"].mt_de == f"[{got['1'].target_err}] Quelle 1 hier ist."
    calls = store.metrics("model_injected")["calls"] + store.metrics("model_repaired")["calls"]
    assert calls > rows.count() - 2


def test_annotate_row_limit_keeps_first_rows(spark, rows):
    data = rows.withColumnRenamed("target_err", "label")
    out = jdg.annotate(data, doubles.DoubleModel(), policy=NO_WAIT, row_limit=5,
                       order_by=(F.col("rid").asc(),))
    assert sorted(r.rid for r in out.collect()) == sorted(r.rid for r in data.orderBy("rid").limit(5).collect())


def test_resumed_first_pass_sends_only_unfinished_requests(spark, sf001):
    sent = spark.sparkContext.accumulator(0)

    class Counting(doubles.DoubleModel):
        def client(self):
            inner = super().client()

            def answer(req):
                sent.add(1)
                return inner(req)
            return answer

    out = ms.resume_inject_errors(spark, sf001, Counting(), policy=NO_WAIT)
    logged = tr.injections_from_log(spark, sf001)
    ok_rows = logged.where(F.col("mt_de_injected") != "").count()
    assert out.count() == logged.count()
    # Rows answered in the log keep the logged text; the live model saw the rest only.
    assert out.where(F.col("status") == "ok").count() >= ok_rows
    assert 0 < sent.value < out.count()


def test_replay_gives_null_and_late_replies():
    # Made-up attempts: the log leaves out null fields.
    def answer(*recorded):
        request = {"idempotency_key": "k", "recorded": list(recorded)}
        return inf.call_with_retries(inf.ReplayModel().client(), request, inf.REPLAY_POLICY)

    busy = {"status": "timeout"}
    assert answer({"status": "ok"}) == ("", "ok", 1)
    assert answer(*[busy] * 6, {"status": "ok", "reply": "late"}) == ("late", "ok", 7)
    assert answer({"status": "ok", "reply": "a"}, {"status": "ok", "reply": "b"}) == ("b", "ok", 2)
    assert answer(busy, busy) == (None, "failed", 2)
    resumed = inf.ResumeModel(doubles.AlwaysRetryable()).client()
    assert resumed({"recorded": [busy, {"status": "ok"}]}) == ""
    with pytest.raises(inf.PermanentModelError):
        resumed({"recorded": [busy] * 6})


def test_large_integers_and_skipped_rows_stay_whole(spark):
    rows = spark.range(400).selectExpr("IF(id % 2 = 0, 9007199254740993, null) AS big", "id", "CAST(null AS string) AS _request")
    out = inf.apply_model(rows, doubles.DoubleModel(), partitions=4)
    assert out.where("big = 9007199254740993").count() == 200
    assert out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200


def test_rows_without_ids_are_annotated_by_the_callers_model(spark, tmp_path):
    path = str(tmp_path / "judge.tsv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("One.\tEins.\tNOT\nOne.\tEins.\tNOT\nTwo.\t\tNUM\n")
    out = ms.annotate_translations(spark, "unused", path, model=doubles.DoubleModel(), partitions=2)
    assert out.count() == 3 and "_row_key" not in out.columns
    assert {r.status for r in out.where("mt_de IS NULL").collect()} == {"skipped"}


def test_resume_annotation_sends_only_what_is_missing(spark, tmp_path):
    at = datetime.datetime(2025, 1, 1)
    texts = {  # rid: back-translation attempts, judge attempts
        "both": (["ok:stored"], ["ok:5 4 3 2 1"]), "unparsed": (["ok:stored"], ["ok:no idea"]),
        "rejected": (["bad_request:"], ["ok:5 4 3 2 1"]), "no judge": (["ok:stored"], ["timeout:"]),
        "blank": (["ok: "], []), "spent": (["timeout:"] * 6, []), "none": ([], []),
    }
    segments = [(rid, "source", "text", "NAM", "s", "u", at) for rid in texts] + [
        ("none", "source", "text", "NAM", "s", "u", at), (None, "source", "text", None, "s", "u", at),
        ("no text", "source", None, "NOT", "s", "u", at), ("no source", None, "text", "NOT", "s", "u", at)]
    calls = []
    for rid, tasks in texts.items():
        for task, attempts in zip(("backtranslate", "judge"), tasks):
            for n, attempt in enumerate(attempts, 1):
                status, reply = attempt.split(":")
                calls.append((len(calls), rid, task, 1, n, at, status, reply or None, 1, 1, "r", "m", 0.0, 9))
    root = str(tmp_path)
    spark.createDataFrame(segments, SCHEMAS["segments"]).write.parquet(f"{root}/segments.parquet")
    spark.createDataFrame(calls, SCHEMAS["model_calls"]).write.parquet(f"{root}/model_calls.parquet")
    sent = tmp_path / "sent"
    sent.mkdir()

    def run():
        out = ms.resume_annotation(spark, root, doubles.CountingModel(str(sent)), state_dir=f"{root}/state")
        return sorted((r.rid or "", r.bt_en, r.error_obviousness, r.requests_sent) for r in out.collect())

    new = "made-up back-translation"
    want = sorted([("both", "stored", 5, 0), ("unparsed", "stored", None, 0), ("rejected", "", None, 0),
                   ("no judge", "stored", 1, 1), ("blank", "", None, 0), ("spent", "", None, 0),
                   ("none", new, 1, 2), ("none", new, 1, 2), ("", new, 1, 2), ("no text", "", None, 0),
                   ("no source", "", None, 1)])
    assert run() == want
    assert len(list(sent.iterdir())) == 6  # equal rows share their two requests
    assert run() == [(*row[:3], 0) for row in want]
    assert len(list(sent.iterdir())) == 6


def test_resumed_stages_store_no_prompts(spark, tmp_path):
    rows = spark.createDataFrame([("1", "One.", "Eins."), ("2", "Two.", "Zwei.")], "rid string, src_en string, mt_de string") \
        .withColumn("requests_sent", F.lit(0))
    logged = spark.createDataFrame([("2", "ok", "Two.")], "rid string, outcome string, reply string")
    store = StageStore(spark, f"{tmp_path}/stages")
    out = ms._finish_requests(store, f"{tmp_path}/replies", rows, logged, "backtranslate", jdg.backtranslate_request(), ("mt_de",),
                              "bt_en", doubles.DoubleModel(), inf.RetryPolicy(), None, 2)
    assert {r.rid: r.requests_sent for r in out.collect()} == {"1": 1, "2": 0}
    prompt = jdg.BACKTRANSLATE_PROMPT.split("\n")[0]
    for name in ("backtranslate_asked", "backtranslate_pending"):
        assert not any(prompt in str(value) for row in store.read(name).collect() for value in row)


def test_filled_rows_keep_their_status_in_a_repair(spark):
    rows = spark.createDataFrame([("1", "a", "b", "NAM", "c", "ok", 3), ("2", "a", "b", "NAM", "", "failed", 6)],
                                 "rid string, src_en string, mt_de string, target_err string, "
                                 "mt_de_injected string, status string, attempts int")
    out = {r.rid: r for r in inj.reinject_blanks(rows, doubles.DoubleModel()).collect()}
    assert (out["1"].status, out["1"].attempts) == ("ok", 3)
    assert (out["2"].mt_de_injected, out["2"].status, out["2"].attempts) == ("[NAM] b", "ok", 1)


class SlowModel:
    """Answers after a short wait, with the name of the request."""

    def client(self):
        def answer(request: dict) -> str:
            time.sleep(0.05)
            return f"reply {request['key']}"
        return answer


def test_requests_in_flight_keep_rows_and_save_time(spark):
    rows = spark.createDataFrame([(str(i), "a", "b", "NUM") for i in range(80)], "rid string, src_en string, mt_de string, target_err string") \
        .coalesce(1)
    taken, found = [], []
    for n in (1, 8):
        start = time.perf_counter()
        out = inj.inject_errors(rows, SlowModel(), policy=inf.RetryPolicy(in_flight=n))
        found.append([(r.rid, r.mt_de_injected, r.status) for r in out.collect()])
        taken.append(time.perf_counter() - start)
    assert found[0] == found[1] == [(str(i), f"reply {i}", "ok") for i in range(80)]
    assert taken[0] - taken[1] > 2


def test_calls_of_a_task_keep_their_rate():
    now = [0.0]
    pace = inf.Pace(4, clock=lambda: now[0], sleep=lambda s: now.__setitem__(0, now[0] + s))
    times = []
    for _ in range(5):
        pace.wait()
        times.append(now[0])
    assert times == [0.0, 0.25, 0.5, 0.75, 1.0]
