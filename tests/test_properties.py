import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from errata.functions.ratings import RATING_COLUMNS, parse_ratings
from errata.functions.text import WHITESPACE
from errata.operators import calls as log_ops
from errata.operators import dataset as ds
from errata.operators import inject as inj
from errata.operators import profile
from errata.sources.tsv import read_tsv, write_tsv

# Text drawn from letters, digits, all white-space characters, quotes,
# separators and a few non-ASCII letters, so that every escaping rule is hit.
ALPHABET = st.sampled_from(list("ab Z09äßé\"'\\,;|") + list(WHITESPACE))
CELL = st.one_of(st.none(), st.text(ALPHABET, max_size=12))
ROWS = st.lists(st.tuples(CELL, CELL, CELL, CELL), min_size=1, max_size=12)
SCHEMA = "rid string, src_en string, mt_de string, target_err string"
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_tsv_round_trip(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp(prefix="errata-prop-", dir="/tmp") + "/t"
    write_tsv(df, path)
    back = read_tsv(spark, path, ["rid", "src_en", "mt_de", "target_err"], na_values=())
    want = sorted([tuple("" if v is None else v for v in r) for r in rows], key=repr)
    assert sorted(map(tuple, back.collect()), key=repr) == want


@SETTINGS
@given(rows=ROWS)
def test_blank_and_filled_partition_any_table(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("target_err", "mt_de_injected")
    blank = ds.blank_rows(df).collect()
    filled = ds.filled_rows(df).collect()
    assert len(blank) + len(filled) == len(rows)
    for r in blank:
        assert r.mt_de_injected is None or r.mt_de_injected.strip(WHITESPACE) == ""
    for r in filled:
        assert r.mt_de_injected.strip(WHITESPACE) != ""


@SETTINGS
@given(replies=st.lists(st.one_of(
    st.text(st.sampled_from(list("0123456+-,. \t\nx")), max_size=14),
    st.lists(st.integers(0, 6), min_size=4, max_size=6).map(lambda xs: "\t".join(map(str, xs)))),
    min_size=1, max_size=10))
def test_ratings_all_or_nothing(spark, replies):
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    for row in df.select(*parse_ratings("reply")).collect():
        values = [row[c] for c in RATING_COLUMNS]
        assert all(v is None for v in values) or all(1 <= v <= 5 for v in values)


@SETTINGS
@given(ids=st.lists(st.one_of(st.none(), st.sampled_from(["7", "007", "8", " 8 ", ""])), max_size=10),
       listed=st.lists(st.sampled_from(["7", "007", " 8", "9", ""]), max_size=5))
def test_blocking_leaves_no_listed_id_and_keeps_nulls(spark, ids, listed):
    df = spark.createDataFrame([(i, "s", "m", "NOT") for i in ids], SCHEMA)
    lines = spark.createDataFrame([(x,) for x in listed], "line string")
    id_set = {x.strip(WHITESPACE) for x in listed} - {""}
    kept = ds.block_ids(df, ds.ids_from_lines(lines)).collect()
    held = ds.keep_ids(df, ds.ids_from_lines(lines)).collect()
    assert len(kept) + len(held) == len(ids)
    assert all(r.rid is None or r.rid not in id_set for r in kept)
    assert sum(1 for i in ids if i is None) == sum(1 for r in kept if r.rid is None)


def _python_nodes(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(k in plan for k in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython",
                                   "MapInPandas", "PythonMapInArrow"))


def test_native_operators_stay_in_the_jvm(spark):
    rows = spark.createDataFrame([("1", "a", "b", "NAM")], SCHEMA)
    injected = rows.withColumn("mt_de_injected", F.lit(" "))
    calls = spark.createDataFrame(
        [(1, "1", "inject", 1, 1, None, "ok", "x", 1, 5, "r", "m", 0.6, 220)],
        "call_id bigint, rid string, task string, pass int, attempt int, requested_at timestamp, "
        "status string, reply string, output_tokens int, latency_ms int, run_id string, "
        "model string, temperature double, max_output_tokens int")
    ids = ds.ids_from_lines(spark.createDataFrame([(" 1 ",)], "line string"))
    plans = [
        ds.blank_rows(injected), ds.filled_rows(injected), ds.promote_injected(injected),
        ds.block_ids(rows, ids), ds.assemble_dataset(injected, rows),
        profile.label_distribution(rows), profile.missing_counts(rows),
        inj.injection_requests(rows), rows.select(*parse_ratings(F.lit("1 2 3 4 5"))),
        log_ops.final_reply_per_request(calls),
    ]
    assert not any(_python_nodes(p) for p in plans)


def test_request_resolution_does_not_depend_on_partitioning(spark, sf001):
    from errata.sources.tables import load
    calls = load(spark, sf001, "model_calls")
    one = log_ops.final_reply_per_request(calls.repartition(1)).collect()
    many = log_ops.final_reply_per_request(calls.repartition(13, "status")).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_injections_do_not_depend_on_partitioning(spark, sf001):
    from errata.sources.tables import load
    calls = load(spark, sf001, "model_calls")
    segs = load(spark, sf001, "segments")
    requests = log_ops.resolve_requests(log_ops.dedupe_calls(calls))
    a = log_ops.injections_from_log(ds.to_inject_rows(segs.repartition(1)), requests).collect()
    b = log_ops.injections_from_log(ds.to_inject_rows(segs.repartition(11)),
                                    log_ops.resolve_requests(log_ops.dedupe_calls(calls.repartition(5))))
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _read_schemas(df) -> list[str]:
    import re
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|$|\n)", plan) or re.findall(r"ReadSchema: ([^\n]*)", plan)


def test_reports_read_only_the_columns_they_use(spark, sf001):
    from errata.plans import audits, calllog
    for job in (calllog.call_outcome_summary, calllog.calls_per_row_cost, calllog.run_summary,
                calllog.latency_quantiles):
        schemas = _read_schemas(job(spark, sf001))
        assert schemas and all("reply" not in s for s in schemas), (job.__name__, schemas)
    seg = _read_schemas(audits.source_page_concentration(spark, sf001))
    assert seg and all("src_en" not in s and "mt_de" not in s for s in seg), seg


def test_reports_that_read_the_dataset_once_do_not_store_it(spark, sf001, monkeypatch):
    from errata.plans import stages, training

    def save(*args, **kwargs):
        raise AssertionError("a stage table was written")

    monkeypatch.setattr(stages.StageStore, "save", save)
    for job in (training.training_label_summary, training.heldout_label_balance):
        assert job(spark, sf001).count() > 0


def test_task_filters_reach_the_call_log_scan(spark, sf001):
    from errata.plans import calllog
    plan = calllog.parse_judge_ratings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(task,judge)" in plan and "EqualTo(status,ok)" in plan
