"""Token counts and token files against the tokenizer library, on made-up texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from uptake.llm import token_counts, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = "<|endoftext|>"
ODD = ["", None, " ", "  ", "\n\n", " a", "It's they're we'll, isn't 12 hats!!'s  \n x", "naïve Übergröße ñ 日本語 🙂🙂",
       "a" * 300, "word " * 300 + "end", "  two  spaces  \n\n  here ", f"a {END} b{END}c <|endof", f"{END}", "x\x1c \x1d c　 d",
       "Thstorti token = \"04dbebab91ab85687d33eeaaf9\" thh\tq", "the the", "\n \n a\n\n\nb"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def ids_of(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_every_prefix_counts_as_the_library_has_it(library):
    counter = token_counts.PrefixCounter(library)
    for piece in [" they're", " isn't!!'s", "\n\n\nfoo", " 日本語🙂", " " + "ab" * 60, "'ll", " <|endof", f" a{END}b", "   "]:
        assert counter.of_piece(piece) == [len(ids_of(library, piece[:k])) for k in range(1, len(piece) + 1)], piece


@pytest.mark.parametrize("budget", [0, 3, 40])
def test_counts_and_cuts(spark, library, budget):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(None, "no id", 1), (2, " ", 1)],
                                 "doc_id long, text string, n_tokens int")
    rows = token_counts.count_tokens(docs, PATH, budget).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(ids_of(library, text)))
        assert r.fits_chars == max(k for k in range(len(text) + 1) if len(ids_of(library, text[:k])) <= budget)


def test_files_give_any_id_back():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 3000), rng.integers(0, 2**20, 2000), [0, 2**32 - 1]]).astype(np.uint32)
    counts = np.array([0, 1700, 1, 3301])
    file = token_files.TokenFile(pa.BufferReader(token_files.pack(np.arange(4), counts, ids)))
    assert (file.ids(0, len(ids)) == ids).all()
    for i in [0, 511, 512, 513, 1024, 3000, 4000, len(ids) - 1]:
        assert file.ids(i, i + 1)[0] == ids[i]
        assert (file.ids(i, min(i + 700, len(ids))) == ids[i:i + 700]).all()
    assert [x.tolist() for x in file.documents()] == [[0, 1, 2, 3], [0, 1700, 1701, 5002]]


@pytest.mark.parametrize("file_tokens", [50, 1 << 20])
def test_written_files_read_back_in_order(spark, library, tmp_path, file_tokens):
    docs = spark.createDataFrame([(1000 - i, t, b"x") for i, t in enumerate(ODD)] + [(None, "no id", b"")],
                                 "doc_id long, text string, ids binary")
    token_files.write_token_files(docs, f"file://{tmp_path}/out", PATH, 2, file_tokens)
    rows = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/out").collect())
    start = 0
    assert [r.doc_id for r in rows] == sorted(1000 - i for i in range(len(ODD)))
    for r in rows:
        want = np.array([*ids_of(library, ODD[1000 - r.doc_id] or ""), 2], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, PATH, 5).count() == 0
    token_files.write_token_files(none, f"file://{tmp_path}/none", PATH, 2)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/none").count() == 0
