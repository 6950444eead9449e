import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from errata.operators.detector import fit_detector, score_errors
from errata.plans import calllog, release
from errata.session import glob_paths
from errata.sources.tsv import read_tsv
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (release.dataset_provenance, release.DATASET_PROVENANCE_SQL),
    (release.release_changes, release.RELEASE_CHANGES_SQL),
    (release.publish_release, release.PUBLISH_RELEASE_SQL),
    (calllog.judge_agreement_by_scale, calllog.JUDGE_AGREEMENT_BY_SCALE_SQL),
], ids=["dataset_provenance", "release_changes", "publish_release", "judge_agreement_by_scale"])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_no_changes_after_all_data(spark, sf001):
    assert release.release_changes(spark, sf001, "2100-01-01 00:00:00 UTC").isEmpty()


def test_a_new_release_takes_the_place_of_the_last(spark, sf001):
    target = tempfile.mkdtemp(prefix="errata-release-", dir="/tmp")
    assert release.current_release(spark, target) is None
    release.publish_release(spark, sf001, target)
    first = release.current_release(spark, target)
    rows = release.publish_release(spark, sf001, target)
    second = release.current_release(spark, target)
    assert first != second and len(glob_paths(spark, f"{target}/version=*")) == 2
    for name in ("train", "eval", "eval_judged"):
        assert read_tsv(spark, f"{second}/{name}.tsv").count() == rows.where(F.col("file") == name).count()
    os.makedirs(f"{target}/version=9999999999999999999")  # a publication that stopped early
    assert release.current_release(spark, target) == second


def test_missing_heldout_list_stops_the_release(spark, sf001):
    folder = tempfile.mkdtemp(prefix="errata-no-ids-", dir="/tmp")
    for table in ("segments", "model_calls"):
        os.symlink(f"{sf001}/{table}.parquet", f"{folder}/{table}.parquet")
    with pytest.raises(Exception, match="heldout_ids"):
        release.publish_release(spark, folder)


def test_detector_ranks_held_out_errors_first(spark, sf001):
    out = release.train_error_detector(spark, sf001)
    want = release.LogBuild(spark, sf001, materialize=False).heldout
    assert out.select(want.columns).exceptAll(want).isEmpty() and out.count() == want.count()
    got = out.toPandas()
    assert got.score.between(0, 1).all()
    error = got.target_err.notna() & (got.target_err != "NOT")
    ranks = got.score.rank()
    n, m = error.sum(), (~error).sum()
    assert n >= 100 and m >= 100
    assert (ranks[error].sum() - n * (n + 1) / 2) / (n * m) >= 0.85


def test_detector_scores_by_text_alone(spark):
    # Sentences made up for the test.
    train = spark.createDataFrame(
        [("1", "Open the door.", "Öffnen Sie die Tür.", "NOT"), ("2", "Open the door.", "Öffnen Sie die Tür. Verdammt.", "TOX"),
         ("3", None, None, None), ("4", "Wait 5 minutes.", "Warten Sie 7 Minuten.", "NUM")],
        "rid string, src_en string, mt_de string, target_err string")
    model = fit_detector(train, tempfile.mkdtemp(prefix="errata-model-", dir="/tmp") + "/model")
    rows = spark.createDataFrame(
        [("1", "Open it.", "Öffnen. Verdammt.", "NOT"), (None, "Open it.", "Öffnen. Verdammt.", "TOX"),
         ("5", None, None, None), ("6", "", " ", "NAM")],
        "rid string, src_en string, mt_de string, target_err string")
    got = pd.DataFrame(score_errors(rows, model).collect(), columns=[*rows.columns, "score", "predicted"])
    assert got.score[0] == got.score[1] and got.score[2] == got.score[3] and got.score.between(0, 1).all()
