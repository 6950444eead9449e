from pyspark import cloudpickle
from pyspark.sql import functions as F

import tests.model_double as doubles
from errata.operators import dataset as ds
from errata.operators import inference as inf
from errata.operators import inject as inj

cloudpickle.register_pickle_by_value(doubles)

SCHEMA = "rid string, src_en string, mt_de string, target_err string"


def test_block_compares_ids_as_text_and_keeps_nulls(spark):
    rows = spark.createDataFrame([("007", "a", "b", "NAM"), ("7", "c", "d", "NUM"),
                                  (None, "e", "f", "SEN")], SCHEMA)
    ids = ds.ids_from_lines(spark.createDataFrame([("007",)], "line string"))
    assert sorted((r.rid or "") for r in ds.block_ids(rows, ids).collect()) == ["", "7"]
    assert [r.rid for r in ds.keep_ids(rows, ids).collect()] == ["007"]


def test_assembly_keeps_an_id_present_on_both_sides(spark):
    repaired = spark.createDataFrame([("1", "a", "b", "NAM", "x")], SCHEMA + ", mt_de_injected string")
    clean = spark.createDataFrame([("1", "a", "b", "NOT")], SCHEMA)
    out = sorted(map(tuple, ds.assemble_dataset(repaired, clean).collect()))
    assert out == [("1", "a", "b", "NOT"), ("1", "a", "x", "NAM")]
    blank = repaired.withColumn("mt_de_injected", F.lit(" "))
    assert ds.assemble_dataset(blank, clean, drop_blank=True).count() == 1


def test_repair_retries_every_row_when_all_are_blank(spark):
    rows = spark.createDataFrame([(str(k), "s", "m", "NUM", "") for k in (1, 2, 3, 4)],
                                 SCHEMA + ", mt_de_injected string")
    out = inj.reinject_blanks(rows, doubles.DoubleModel(), policy=inf.RetryPolicy(wait=False)).collect()
    assert all(r.attempts >= 1 for r in out) and len(out) == 4
    assert {r.mt_de_injected for r in out} == {"[NUM] m"}
