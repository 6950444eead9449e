import tempfile

import pandas as pd

from errata.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="errata-cli-", dir="/tmp") + "/labels"
    assert main(["label_distribution", sf001, out]) == 0
    got = pd.read_parquet(out)
    want = pd.read_parquet(f"{sf001}/segments.parquet").target_err.value_counts()
    assert dict(zip(got.target_err, got["count"])) == want.to_dict()
