"""Shared passages on made-up texts; code search against comparing all codes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from uptake.llm import code_search, passages

rng = random.Random(5)
WORDS = [f"w{i}" for i in range(20_000)]


def text(n):
    return rng.choices(WORDS, k=n)


def test_shared_passages(spark):
    passage, half = text(60), text(60)
    changed = [*passage[:20], "new", *passage[20:41], *passage[42:]]
    rows = [(1, [*text(80), *half[:30], *text(50)]), (2, [*text(100), *passage, *text(30)]), (3, [*text(7), *passage]),
            (4, [*changed, *text(90)]), (5, text(400)), (6, [*text(9), *half, *text(3)]), (7, [*half, *text(30)]),
            (8, [*passage[:40], *text(200)]), (9, text(3)), (12, text(30_000) + passage)]
    docs = spark.createDataFrame([(i, " ".join(t), 1) for i, t in rows] + [(10, None, 1), (11, "", 1), (None, " ".join(passage), 1)],
                                 "doc_id long, text string, at int")
    got = {(r.doc_id, r.source_id): r for r in passages.shared_passages(docs).collect()}
    assert got.keys() == {(3, 2), (4, 2), (12, 2), (7, 6)}
    assert tuple(got[3, 2])[1:6] == (7, 67, 2, 100, 160) and got[3, 2].similarity == 1
    assert 0.9 < got[4, 2].similarity < 1
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_passages_with_words_changed_throughout(spark):
    rows, want = [], {}
    for k, (size, step) in enumerate([(60, 15), (60, 10), (100, 8), (200, 6), (60, 5)]):
        passage = text(size)
        changed = [f"new{i}" if i % step == step - 1 and i < size - 4 else w for i, w in enumerate(passage)]
        rows += [(2 * k, " ".join([*text(70), *passage, *text(40)])), (2 * k + 1, " ".join([*text(30), *changed, *text(90)]))]
        want[2 * k + 1] = (30, 30 + size, 2 * k, 70, 70 + size)
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == want


def test_passage_whose_parts_stand_in_earlier_documents(spark):
    passage = text(60)
    rows = [(1, [*text(50), *passage[:35], *text(50)]), (2, [*text(50), *passage[25:], *text(50)]),
            (6, [*text(20), *passage, *text(50)]), (7, [*passage, *text(50)])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    assert [tuple(r)[:6] for r in passages.shared_passages(docs).collect()] == [(7, 0, 60, 6, 20, 80)]


@pytest.mark.parametrize("block", [7, 1000])
def test_passage_of_frequent_parts(spark, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    passage = text(60)
    parts = [passage[:35], passage[25:]]
    rows = [(i, [*text(40), *(passage if i in (40, 60) else parts[i % 2]), *text(40)]) for i in [*range(16), *range(40, 62)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    assert [tuple(r)[:6] for r in passages.shared_passages(docs).collect()] == [(60, 40, 100, 40, 40, 100)]


def test_passage_that_stands_twice_in_a_document(spark):
    passage = text(60)
    rows = [(1, [*text(50), *passage]), (2, [*passage, *text(200), *passage, *text(9)]), (3, ["same"] * 3000), (4, ["same"] * 2000)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    found = [r for r in passages.shared_passages(docs).collect()]
    assert sorted(tuple(r)[1:6] for r in found if r.doc_id == 2) == [(0, 60, 1, 50, 110), (260, 320, 1, 50, 110)]
    assert any(r.doc_id == 4 for r in found)


def test_frequent_seeds_across_batches():
    rows = [(1, d) for d in range(25)] + [(2, d) for d in (3, 3, 9)] + [(3, 4)]
    wanted = {(d, s) for d in range(25) for s in range(d)} | {(9, 3)}
    for size in (1, 4, 40):
        batches = (pa.RecordBatch.from_pydict({"seed": [s for s, _ in part], "doc_id": [d for _, d in part], "at": [[0]] * len(part)})
                   for part in (rows[i:i + size] for i in range(0, len(rows), size)))
        got = {(d, s) for b in passages.matched(batches)
               for d, s in zip(b["doc_id"].to_pylist(), b["source_id"].to_pylist(), strict=True)}
        assert got == wanted


def test_chains_rise_in_both_texts():
    found = passages.chains([(0, 50), (5, 55), (9, 10), (12, 61), (300, 70), (12, 61)])
    assert sorted(found) == [[(0, 50), (5, 55), (12, 61)], [(9, 10)], [(300, 70)]]


@pytest.mark.parametrize("bits", [64, 24])
def test_nearest_codes(spark, bits):
    values = np.random.default_rng(3).normal(size=(700, bits))
    values[100:300] = values[100]  # many equal codes
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)] + [(None, values[0].tolist(), "x"), (900, None, "x"), (901, [1.0], "x")]
    codes = code_search.sign_codes(spark.createDataFrame(rows, "id long, embedding array<double>, code string"), bits).checkpoint()
    got = sorted(tuple(r) for r in code_search.nearest_codes(codes, codes.where("id % 50 = 0"), 7).collect())
    signs = values > 0
    want = []
    for q in range(0, 700, 50):
        order = sorted((int((signs[q] != signs[i]).sum()), i) for i in range(700) if i != q)[:7]
        want += [(q, i, d, n + 1) for n, (d, i) in enumerate(order)]
    assert sorted(got) == sorted(want)
    assert code_search.nearest_codes(codes.limit(0), codes, 7).count() == code_search.nearest_codes(codes, codes.limit(0), 7).count() == 0
