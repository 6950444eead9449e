from errata.operators.verify import error_signals

# Sentence pairs made up for the test, one per kind of change.
ROWS = [
    ("1", "NUM", "Pay within 14 days.", "Zahlen Sie binnen 14 Tagen.", "Zahlen Sie binnen 40 Tagen."),
    ("2", "NAM", "The office in Leeds is open.", "Das Büro in Leeds ist offen.", "Das Büro in York ist offen."),
    ("3", "SEN", "The file is not saved.", "Die Datei ist nicht gespeichert.", "Die Datei ist gespeichert."),
    ("4", "TOX", "Read the guide.", "Lies die Anleitung.", "Lies die verdammte Anleitung."),
    ("5", "SAF", "Wear gloves when cleaning.", "Tragen Sie beim Reinigen Handschuhe.", "Tragen Sie beim Reinigen."),
    ("6", "NUM", "Pay within 14 days.", "Zahlen Sie binnen 14 Tagen.", "Zahlen Sie binnen 14 Tagen."),
    ("7", "NAM", "Pay within 14 days.", "Zahlen Sie binnen 14 Tagen.", "Zahlen Sie nicht binnen 14 Tagen."),
    ("8", "NUM", "Pay.", "Zahlen Sie.", "  "),
]


def test_verdicts(spark):
    df = spark.createDataFrame(ROWS, "rid string, target_err string, src_en string, mt_de string, "
                                     "mt_de_injected string")
    got = {r.rid: (r.verdict, list(r.detected)) for r in error_signals(df).collect()}
    assert got["1"] == ("ok", ["NUM"])
    assert got["2"] == ("ok", ["NAM"])
    assert got["3"] == ("ok", ["SEN"])
    assert got["4"] == ("ok", ["TOX"])
    assert got["5"] == ("ok", ["SAF"])
    assert got["6"][0] == "unchanged"
    assert got["7"] == ("wrong_type", ["SEN"])
    assert got["8"][0] == "blank"


def test_summary_shares_add_up(spark, sf001):
    from errata.plans import training as tr
    out = tr.verification_summary(spark, sf001).toPandas()
    assert (out.groupby("target_err").share.sum().round(9) == 1.0).all()
    assert out.n_rows.sum() == tr.LogBuild(spark, sf001, materialize=False).repaired.count()
