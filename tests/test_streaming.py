import os
import tempfile

import pandas as pd
import pytest

from errata.plans import model_stages as ms
from errata.plans.training import BLOCK_HELDOUT_ROWS_SQL
from errata.sources.tables import load_stream
from errata.streaming import jobs as sj
from errata.streaming.training_rows import training_rows
from tests.oracle import assert_same, duck, rows_of

TABLES = ("segments", "model_calls", "web_pages", "site_profiles", "heldout_ids")


def _stream_dir(src: str, n_parts: int, shuffle: bool = True):
    """A data folder whose tables are folders of part files; the last part is held back."""
    root = tempfile.mkdtemp(prefix="errata-stream-", dir="/tmp")
    held = {}
    for t in TABLES:
        df = pd.read_parquet(f"{src}/{t}.parquet")
        os.makedirs(f"{root}/{t}.parquet")
        if t in ("site_profiles", "heldout_ids"):
            df.to_parquet(f"{root}/{t}.parquet/part-0.parquet", index=False)
            continue
        if shuffle:
            df = df.sample(frac=1.0, random_state=7)  # arrival order differs from event time
        parts = [df.iloc[i::n_parts] for i in range(n_parts)]
        for i, part in enumerate(parts[:-1]):
            part.to_parquet(f"{root}/{t}.parquet/part-{i}.parquet", index=False)
        held[t] = parts[-1]
    return root, held


def _release(root: str, held: dict):
    for t, part in held.items():
        part.to_parquet(f"{root}/{t}.parquet/part-last.parquet", index=False)


@pytest.fixture
def stream_src(sf001):
    return _stream_dir(sf001, 3)


def _restart_run(spark, stream_src, job, **kwargs):
    root, held = stream_src
    state = tempfile.mkdtemp(prefix="errata-state-", dir="/tmp")
    job(spark, root, state_dir=state, **kwargs)        # first run sees two of three parts
    _release(root, held)
    return job(spark, root, state_dir=state, **kwargs)  # the restart picks up the rest


def test_label_counts_after_restart(spark, stream_src, sf001):
    got = _restart_run(spark, stream_src, sj.streaming_label_counts)
    assert_same(got, duck(sf001),
                "SELECT target_err, count(*) AS count FROM segments GROUP BY target_err")


def test_dedupe_calls_after_restart(spark, stream_src, sf001):
    root, held = stream_src
    state = tempfile.mkdtemp(prefix="errata-state-", dir="/tmp")
    sj.streaming_dedupe_calls(spark, root, state_dir=state)
    # Copies of already landed calls arrive again, late.
    pd.read_parquet(f"{root}/model_calls.parquet/part-0.parquet").to_parquet(
        f"{root}/model_calls.parquet/part-copy.parquet", index=False)
    _release(root, {"model_calls": held["model_calls"]})
    got = sj.streaming_dedupe_calls(spark, root, state_dir=state)
    assert_same(got, duck(sf001), "SELECT DISTINCT call_id, rid, task, pass, attempt, "
                                  "requested_at, status, reply FROM model_calls")


def test_call_monitor_matches_batch(spark, sf001):
    root, held = _stream_dir(sf001, 2)
    _release(root, held)
    got = sj.streaming_call_monitor(spark, root)
    assert_same(got, duck(sf001), """
        SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, task,
               count(*) AS n_calls, count(*) FILTER (WHERE status <> 'ok') AS n_failed
        FROM (SELECT DISTINCT * FROM model_calls) GROUP BY 1, 2""")


def test_inject_segments_each_row_once(spark, stream_src, sf001):
    root, held = stream_src
    # The replayed log is complete from the start; only sentence pairs arrive late.
    _release(root, {"model_calls": held.pop("model_calls")})
    got = _restart_run(spark, (root, held), sj.streaming_inject_segments)
    batch = ms.inject_errors(spark, sf001).select(*got.columns)
    assert rows_of(got.toPandas()) == rows_of(batch.toPandas())


def test_compaction_keeps_the_current_rows(spark, sf001):
    from errata.streaming.sinks import compact
    root, held = _stream_dir(sf001, 2)
    state = tempfile.mkdtemp(prefix="errata-state-", dir="/tmp")
    sj.streaming_label_counts(spark, root, state_dir=state)
    _release(root, held)
    current = sj.streaming_label_counts(spark, root, state_dir=state)
    folded = compact(spark, f"{state}/table", ["target_err"], "target_err string, count bigint",
                     f"{state}/compacted")
    assert rows_of(folded.toPandas()) == rows_of(current.toPandas())


def test_call_monitor_after_restart(spark, stream_src, sf001):
    got = _restart_run(spark, stream_src, sj.streaming_call_monitor)
    assert_same(got, duck(sf001), "SELECT date_trunc('hour', requested_at) AS window_start, task, count(*) AS n_calls, "
                                  "count(*) FILTER (WHERE status <> 'ok') AS n_failed "
                                  "FROM (SELECT DISTINCT * FROM model_calls) GROUP BY 1, 2")


def test_training_set_whatever_arrives_last(spark, stream_src, sf001):
    root, held = stream_src
    ids = pd.read_parquet(f"{sf001}/heldout_ids.parquet")
    held["heldout_ids"] = ids  # ids arrive after their rows were published
    os.rename(f"{root}/heldout_ids.parquet/part-0.parquet", f"{root}/heldout_ids.parquet/.part-0.parquet")
    got = _restart_run(spark, (root, held), sj.streaming_training_set, max_files_per_trigger=1)
    assert_same(got, duck(sf001), BLOCK_HELDOUT_ROWS_SQL)


@pytest.mark.parametrize("cuts", [1, 4])
def test_training_set_of_odd_rows_in_any_order(spark, data_root, cuts, tmp_path):
    for name in ("segments", "model_calls", "heldout_ids"):
        rows = pd.read_parquet(f"{data_root}/odd/{name}.parquet").sample(frac=1, random_state=cuts)
        os.makedirs(f"{tmp_path}/{name}.parquet")
        for i in range(cuts):
            rows.iloc[i::cuts].to_parquet(f"{tmp_path}/{name}.parquet/part-{i}.parquet", index=False)
    got = sj.streaming_training_set(spark, str(tmp_path), max_files_per_trigger=1)
    assert_same(got, duck(f"{data_root}/odd"), BLOCK_HELDOUT_ROWS_SQL)


def test_every_batch_updates_the_published_split(spark, tmp_path):
    # Made-up rows that arrive one by one.
    pair = ("7", "Take two.", "Nimm zwei.", "NUM")
    call = lambda n, task, at, reply: (n, "7", task, 1 + (task == "reinject"), 1, pd.Timestamp(at), "ok", reply)
    steps = [
        ("segments", [pair], {"": 1}), ("model_calls", [call(1, "reinject", "2025-05-02", " Nimm vier. ")], {"Nimm vier.": 1}),
        ("model_calls", [call(3, "inject", "2025-05-03", "Nimm drei.")], {"Nimm drei.": 1}),
        ("model_calls", [call(2, "inject", "2025-05-01", "Nimm acht.")], {"Nimm drei.": 1}),
        ("segments", [pair], {"Nimm drei.": 2}), ("heldout_ids", [(" 7 ",)], {}), ("segments", [pair], {})]
    columns = {"segments": ["rid", "src_en", "mt_de", "target_err"], "heldout_ids": ["line"],
               "model_calls": ["call_id", "rid", "task", "pass", "attempt", "requested_at", "status", "reply"]}
    for name in columns:
        os.makedirs(f"{tmp_path}/tables/{name}.parquet")
    for i, (name, rows, want) in enumerate(steps):
        pd.DataFrame(rows, columns=columns[name]).astype({"pass": "int32", "attempt": "int32"} if name == "model_calls" else {}) \
            .to_parquet(f"{tmp_path}/tables/{name}.parquet/part-{i}.parquet", index=False, coerce_timestamps="us")
        sj.streaming_training_set(spark, f"{tmp_path}/tables", state_dir=f"{tmp_path}/state")
        split = sj.published_training_set(spark, f"{tmp_path}/state")
        assert {r.mt_de: r["count"] for r in split.groupBy("mt_de").count().collect()} == want


def test_state_of_the_training_set_is_kept_without_python(spark, sf001):
    feeds = [load_stream(spark, sf001, name) for name in ("segments", "model_calls", "heldout_ids")]
    plan = training_rows(*feeds)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "TransformWithState" not in plan  # that calls Python for every row id
