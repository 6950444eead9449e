"""Run one job and store its result: ``python -m errata JOB DATA_DIR OUT_DIR``.

``JOB`` is a job name such as ``build_training_set_from_log`` or
``streaming_call_monitor`` (``python -m errata --list`` prints them all).
The result is written as Parquet to ``OUT_DIR``, which must not exist yet;
``--tsv`` writes the tab-separated stage-file format instead.  Under
``spark-submit`` the session settings come from the submit command; set
``spark.checkpoint.dir`` to shared storage there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from errata.plans import audits, calllog, files, model_stages, release, training, web
from errata.session import build_session
from errata.sources.tsv import write_tsv
from errata.streaming import jobs as streaming

MODULES = (training, calllog, release, audits, web, model_stages, files, streaming)


def jobs() -> dict:
    """Every public function of ``(spark, data_dir, ...)`` in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            required = [p for p, v in inspect.signature(fn).parameters.items()
                        if v.default is inspect.Parameter.empty]
            if params[:2] == ["spark", "data_dir"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m errata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--tsv", action="store_true", help="write a headed tab-separated folder")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in available:
        parser.error("give a job name (see --list), a data folder and a new output folder")
    started_here = SparkSession.getActiveSession() is None
    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.tsv:
        write_tsv(result, args.out_dir)
    else:
        result.write.mode("errorifexists").parquet(args.out_dir)
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
