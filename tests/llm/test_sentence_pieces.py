"""Sentence-piece ids and texts against the library, on made-up texts and on the corpus."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.conftest import data_dir
from uptake.llm import queries, sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", None, " ", "   ", "\n\n", "a", " a  b ", "▁", " ▁ x▁▁y", "<s> text </s><unk><0x0A>", "naïve ñ 日本語 🙂🙂 ﷽ ﬁ",
       "a\x00b\tc\r\n", "=" * 300, "ab" * 5000, " " * 3000 + "x", "日本語" * 2000, "12345 67", "é ​�"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from([*"abehilnorst  ▁\n1é日🙂=", "ing", "the", " of", "<s>", "  "])).map("".join) | st.text())
def test_any_text_encodes_as_in_the_library(text):
    encoder = sentence_pieces.encoder_of(MODEL)
    assert encoder.encode_text(text) == encoder.processor.encode(text)


@pytest.mark.parametrize("end_id", [True, False])
def test_odd_rows(spark, library, end_id):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(2, " ", "x"), (2, "other", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sentence_pieces.decode(sentence_pieces.encode(docs, MODEL, end_id), MODEL).collect()
    want = [(d, library.encode(t or "", add_eos=end_id)) for d, t, _ in rows]
    assert sorted((repr(r.doc_id), r.ids, r.decoded) for r in got) \
        == sorted((repr(d), ids, library.decode(ids)) for d, ids in want)
    assert sorted(r.decoded for r in got) == sorted((t or "").replace("▁", " ") for _, t, _ in rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert sentence_pieces.decode(sentence_pieces.encode(none, MODEL), MODEL).count() == 0


def test_corpus_digests(spark, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}
    got = queries.piece_encoded_documents(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert tuple(r) == (r.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(library.decode(ids).encode()).hexdigest())
