"""Encoding against the tokenizer library on made-up texts, and exact round trips."""

import os

import pytest

from uptake.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

ODD = ["", None, " ", "\n\n", "It's the cat's 12 hats!!'s  \n x", "naïve Übergröße çà ñ 日本語 🙂🙂",
       "a" * 700, "word " * 300 + "end", ("It'll be 'fine' \n\n" * 60) + "  ", "x" + " " * 5000 + "y", " " * 5000,
       "ab\x1c \x1d c　 d", "!" * 400 + "'s" + "é" * 300, "one two\n" * 40 + "z" * 400 + " three four" * 40]


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (100, 30), (37, 8)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, chunk, overlap):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(3, ODD[4], "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(docs, RANKS, chunk, overlap), RANKS).collect()
    plain = bpe.encoding_of(RANKS, bpe.PATTERN)
    want = sorted((repr(d), plain.encode_ordinary(t or "")) for d, t, _ in rows)
    assert sorted((repr(r.doc_id), r.ids) for r in got) == want
    assert sorted(bytes(r.decoded).decode() for r in got) == sorted(t or "" for _, t, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, RANKS), RANKS).count() == 0


def test_long_texts_are_cut_at_seams(spark):
    docs = spark.createDataFrame([(1, "some words, it's 12 more\n" * 200)], "doc_id long, text string")
    pieces = bpe.long_pieces(docs, 500, 50).orderBy("part").collect()
    assert len(pieces) == 10
    assert "".join(p.text for p in pieces) == "some words, it's 12 more\n" * 200
    one = spark.createDataFrame([(1, "fine words " * 50 + "x" * 900)], "doc_id long, text string")
    assert "".join(p.text for p in bpe.long_pieces(one, 200, 20).orderBy("part").collect()) \
        == "fine words " * 50 + "x" * 900
