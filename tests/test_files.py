import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from errata.operators import profile
from errata.sources.tsv import read_id_list, read_tsv, read_tsv_headerless, write_tsv

# Cells made up for the test: tabs, newlines, quotes, backslashes, padding,
# missing-value words and non-ASCII letters.
TRICKY = [
    ("1", "a\tb", None, ""),
    ("007", 'he said "hi"', "  padded  ", "x\ny\r\nz"),
    ("3", "back\\slash", "NA", "Grüße „zitiert“"),
    (None, '"', "null", " "),
]
SCHEMA = "rid string, src_en string, mt_de string, target_err string"
NAMES = ["rid", "src_en", "mt_de", "target_err"]


def _fresh():
    return tempfile.mkdtemp(prefix="errata-files-", dir="/tmp") + "/out"


def test_round_trip_keeps_every_cell(spark):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    path = _fresh()
    write_tsv(df, path)
    back = read_tsv(spark, path, NAMES, na_values=())
    want = sorted([tuple("" if v is None else v for v in r) for r in TRICKY], key=repr)
    assert sorted(map(tuple, back.collect()), key=repr) == want
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                assert fh.readline().rstrip("\n") == "\t".join(NAMES)


def test_missing_tokens_become_null_by_default(spark):
    path = _fresh()
    write_tsv(spark.createDataFrame(TRICKY, SCHEMA), path)
    rows = {r.src_en: r for r in read_tsv(spark, path, NAMES).collect()}
    assert rows["back\\slash"].mt_de is None and rows['"'].mt_de is None
    assert rows["a\tb"].target_err is None and rows["a\tb"].mt_de is None
    assert rows['he said "hi"'].mt_de == "  padded  "


def test_headerless_reads_line_one_as_data(spark):
    path = _fresh()
    write_tsv(spark.createDataFrame(TRICKY, SCHEMA).select("src_en", "mt_de", "target_err"), path,
              header=False)
    assert read_tsv_headerless(spark, path, ["src_en", "mt_de", "label"]).count() == len(TRICKY)


def test_extra_field_raises(spark):
    path = _fresh() + ".tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a\tb\n1\t2\n3\t4\t5\n")
    with pytest.raises(Exception, match="extra field"):
        read_tsv(spark, path, ["a", "b"]).collect()


def test_missing_path_raises(spark):
    with pytest.raises(AnalysisException):
        read_tsv(spark, "/tmp/errata-no-such-file.tsv", NAMES)


def test_id_list(spark):
    path = _fresh() + ".txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(" 1 \n\n1\n2\n007\n")
    assert sorted(r.rid for r in read_id_list(spark, path).collect()) == ["007", "1", "2"]


def test_label_distribution_and_missing_counts(spark):
    df = spark.createDataFrame([("NAM", None), ("NAM", " "), ("NOT", "x"), (None, "y")],
                               "target_err string, text string")
    assert [tuple(r) for r in profile.label_distribution(df).collect()] == [("NAM", 2), ("NOT", 1)]
    assert sorted(tuple(r) for r in profile.missing_counts(df).collect()) == [("target_err", 1),
                                                                              ("text", 1)]


def _file(text: str) -> str:
    path = _fresh() + ".tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_columns_go_by_header_name(spark):
    path = _file("b\ta\n2\t1\n")
    assert [tuple(r) for r in read_tsv(spark, path, ["a", "b"]).collect()] == [("1", "2")]
    with pytest.raises(ValueError, match="no column c"):
        read_tsv(spark, path, ["c"])


def test_extra_fields_raise_whatever_they_hold_and_short_records_end_in_nulls(spark):
    # Made-up records: an empty extra field before a filled one, and tabs inside quoted cells.
    with pytest.raises(Exception, match="extra field"):
        read_tsv(spark, _file("a\tb\n5\t6\t\t7\n"), ["a"]).collect()
    rows = read_tsv(spark, _file('a\tb\n"x\t""y"\n1\t"2\t3"\n'), ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [('x\t"y', None), ("1", "2\t3")]
