"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("site_profiles", "web_pages", "segments", "model_calls", "heldout_ids")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(_norm_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if ordered:
        g = [tuple(_norm_value(v) for v in r) for r in got.astype(object).where(got.notna(), None).itertuples(index=False, name=None)]
        w = [tuple(_norm_value(v) for v in r) for r in want.astype(object).where(want.notna(), None).itertuples(index=False, name=None)]
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        missing = [r for r in w if r not in set(g)][:5]
        extra = [r for r in g if r not in set(w)][:5]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
