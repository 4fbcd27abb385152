"""Rearranged texts against a plain version, and exact round trips, on made-up texts and on the corpus."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from uptake.llm import fill_in_middle, queries

ODD = ["", None, "x", "<P>", "holds <S> inside", "ends with <", "<M", "é日🙂\n\r\x00 z̀", "a b  c\n", "words " * 3000, "   ", "S><P"]


def plainly(doc, text, unit=None):
    """(n, form, prefix_chars, middle_chars, output) by slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    ends = [0, *(m.end() for m in re.finditer(unit, text))] if unit else list(range(len(text) + 1))
    ends[-1] = len(text) if len(ends) > 1 else 0
    low, high = (ends[k] for k in sorted(x % len(ends) for x in h[:2]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(ends) - 1, "plain", None, None, text
    p, m, s = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return len(ends) - 1, form, low, high - low, (s + p if form == "spm" else p + s) + m


@settings(max_examples=200, deadline=None)
@given(st.text("ab \n", max_size=700), st.sampled_from([r"(?s:.)", r"\S+\s*", "ab"]))
def test_skip_list_reaches_every_rank(text, unit):
    units = fill_in_middle.SkipList(text, re.compile(unit))
    ends = [0, *(m.end() for m in re.finditer(unit, text))]
    assert units.units == len(ends) - 1
    assert [units.code_points_before(k) for k in range(len(ends) - 1)] == ends[:-1]
    assert units.code_points_before(units.units) == (len(text) if units.units else 0)


@pytest.mark.parametrize("unit", [None, r"\w+", "zzz"])
def test_odd_rows(spark, unit):
    rows = [(i, t, "x") for i, t in enumerate(ODD * 8)] + [(2, "again", "x"), (2, "again", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = fill_in_middle.rearrange(docs, "1:", **({"unit": unit} if unit else {}))
    got = fill_in_middle.restore(out).collect()
    want = [(d, *plainly(d, t, unit), t or "") for d, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert fill_in_middle.restore(fill_in_middle.rearrange(none, "1:")).count() == 0


def test_corpus_digests(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    got = queries.infilling_documents(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(texts)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        *head, output = plainly(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *head, *(hashlib.sha256((t or "").encode()).hexdigest()
                                              for t in (output, texts[r.doc_id])))
