import time

import pytest

from errata.plans import training as tr
from tests.oracle import assert_same, duck

CASES = [
    ("split_inject_and_clean", tr.split_inject_and_clean, tr.SPLIT_INJECT_AND_CLEAN_SQL),
    ("injections_from_log", tr.injections_from_log, tr.INJECTIONS_FROM_LOG_SQL),
    ("blank_injections", tr.blank_injections, tr.BLANK_INJECTIONS_SQL),
    ("filled_injections", tr.filled_injections, tr.FILLED_INJECTIONS_SQL),
    ("repair_blanks_from_log", tr.repair_blanks_from_log, tr.REPAIR_BLANKS_FROM_LOG_SQL),
    ("merge_repaired", tr.merge_repaired, tr.MERGE_REPAIRED_SQL),
    ("promote_injected", tr.promote_injected, tr.PROMOTE_INJECTED_SQL),
    ("assemble_dataset", tr.assemble_dataset, tr.ASSEMBLE_DATASET_SQL),
    ("block_heldout_rows", tr.block_heldout_rows, tr.BLOCK_HELDOUT_ROWS_SQL),
    ("heldout_rows", tr.heldout_rows, tr.HELDOUT_ROWS_SQL),
    ("read_heldout_ids", tr.read_heldout_ids, tr.READ_HELDOUT_IDS_SQL),
    ("training_label_summary", tr.training_label_summary, tr.TRAINING_LABEL_SUMMARY_SQL),
    ("stage_row_counts", tr.stage_row_counts, tr.STAGE_ROW_COUNTS_SQL),
    ("repair_effectiveness", tr.repair_effectiveness, tr.REPAIR_EFFECTIVENESS_SQL),
    ("unchanged_injections", tr.unchanged_injections, tr.UNCHANGED_INJECTIONS_SQL),
    ("attach_replies", tr.attach_replies, tr.ATTACH_REPLIES_SQL),
    ("resume_injection", tr.resume_injection, tr.RESUME_INJECTION_SQL),
    ("heldout_label_balance", tr.heldout_label_balance, tr.HELDOUT_LABEL_BALANCE_SQL),
    ("text_leakage", tr.text_leakage, tr.TEXT_LEAKAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_blank_and_filled_partition_the_first_pass(spark, sf001):
    b = tr.LogBuild(spark, sf001)
    n = b.injected.count()
    assert tr.blank_injections(spark, sf001).count() + tr.filled_injections(spark, sf001).count() == n


def test_build_laws(spark, sf001):
    b = tr.LogBuild(spark, sf001)
    train = b.run(export_tsv=True)
    assert b.final.count() == b.segments.count()
    assert b.repaired.count() == b.injected.count() == b.to_inject.count()
    assert train.join(b.ids, "rid", "inner").count() == 0
    assert train.count() + b.heldout.count() == b.final.count()


def test_edit_distance_of_long_texts_is_exact_and_quick(spark):
    # Made-up texts: n characters of the second are replaced by one that the first lacks.
    rows = [(n, "äb c" * 400, "€" * n + ("äb c" * 400)[n:]) for n in (0, 1, 16, 17, 128, 129, 1024, 1025, 1600)]
    rows += [(3, None, "a"), (7, "ab" * 100_000, "ab" * 99_998 + "abc" + "d" * 6)]
    start = time.perf_counter()
    got = spark.createDataFrame(rows, "n int, a string, b string").select("n", "a", tr.edit_distance("a", "b").alias("d")).collect()
    assert [r.d for r in got] == [None if r.a is None else r.n for r in got]
    assert time.perf_counter() - start < 15  # comparing every character with every other takes minutes


def test_edit_distance_matches_brute_force(spark, sf001):
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    got = tr.injection_edit_distance(spark, sf001)
    rep = tr.LogBuild(spark, sf001).repaired.toPandas()
    ws = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    rep = rep[rep.mt_de.notna() & (rep.mt_de_injected.fillna("").str.strip(ws) != "")]
    want = sorted(((r.rid, r.target_err, lev(r.mt_de, r.mt_de_injected), len(r.mt_de))
                   for r in rep.itertuples()), key=repr)
    have = sorted((tuple(r) for r in got.collect()), key=repr)
    assert have == want
