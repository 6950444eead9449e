import os

import pytest

#: Made-up texts: empty, blank, repeated, very long, with control strings and characters of all widths.
ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "Ü中😀 \x1c é", "same text again " * 3, "same text again " * 3,
             "x" * 30_000, "long text of many words " * 3_000, "<|im_start|>user </s> [INST]", "a\n\nb\n a \nb"]


@pytest.fixture
def odd(spark):
    """Odd documents under extra columns with names that operators use inside; one id is null, one is repeated."""
    rows = [(2**53 + 1 + i if i else None, t, "x", 1, "y", 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], "doc_id bigint, text string, row string, id int, shard string, n int")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def texts_by_id(df) -> dict:
    return {r.doc_id: r.text for r in df.collect()}
