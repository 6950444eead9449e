"""Token ids: round trips and comparison with the libraries on whole texts."""

import hashlib

import numpy as np
from tokenizers import Tokenizer

from errata.llm import bpe, queries, token_files
from errata.session import work_dir


def test_encoding_equals_the_library_and_decodes(spark, odd, tokenizer_dir):
    ranks = bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = bpe.Encoder(ranks).library
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = bpe.decode_documents(bpe.encode_documents(odd, ranks), ranks).collect()
    assert len(rows) == odd.count()
    for r in rows:
        assert list(r.ids) == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_very_long_white_space(tokenizer_dir):
    encoder = bpe.Encoder(bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"))
    for space in (" ", "\n", "\xa0", "\u3000", "\t\xa0", " \u2003\n", "\x1c", " \x1f"):
        for end in ("", "x", " x", "\n7", "\x1c"):
            short = "a" + space * 12_000 + "b c" + space * 11_000 + end
            assert encoder._encode_piece(short) == encoder.library.encode_ordinary(short)
    for space in (" ", "\xa0", "\u3000", "\t\xa0", " \n\u2028"):
        long = space * (1_500_000 // len(space)) + "x"  # the library alone fails on this
        assert encoder.decode(encoder.encode(long)) == long.encode()


def test_token_digests_are_those_of_the_library(spark, tokenizer_dir, tmp_path):
    texts = {1: "Ünder the 中 sky, we'll see 1234!", 2: None, 3: "", 4: "tab\t\tand  two spaces \n", 5: "word " * 50_000}
    spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, ids int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    library = bpe.Encoder(bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")).library
    rows = {r.doc_id: tuple(r)[1:] for r in queries.document_tokens(spark, str(tmp_path), tokenizer_dir).collect()}
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert rows.pop(i) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256((text or "").encode()).hexdigest())
    assert not rows


def test_files_hold_all_documents_in_order(spark, odd, tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    folder = work_dir(spark, "test")
    token_files.write_token_files(odd.repartition(3), folder, definition, end_id=0)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    want = sorted(((r.doc_id or 0, r.text or "") for r in odd.collect()))
    before = 0
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row.doc_id or 0, row.start, row.n_tokens) == (doc_id, before, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        before += len(ids)


def test_empty_table_gives_no_documents(spark, odd, tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    folder = work_dir(spark, "test")
    token_files.write_token_files(odd.limit(0), folder, definition, end_id=0)
    assert token_files.read_token_files(spark, folder).count() == 0
