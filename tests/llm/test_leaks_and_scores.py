"""Benchmark leaks on made-up questions; language-model scores against plain counting."""

import math
import tempfile
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.conftest import data_dir
from uptake.llm.benchmark_leaks import find_leaks, windows
from uptake.llm.language_model import score

ITEM = "If Anna drives 60 km to Berlin and Anna then returns in 2 hours, how fast does Anna drive on average?"


def test_leaks(spark):
    other = ITEM.replace("Anna", "Omar").replace("60 km", "90.5 miles").replace("Berlin", "Lima").replace("2 hours", "3 days")
    mixed_up = other.replace("does Omar", "does Zoe")
    filler = "here are some other words that say nothing about it "
    docs = spark.createDataFrame([
        (1, filler + ITEM + " " + filler, 0), (2, filler + other, 0), (3, filler + mixed_up, 0), (4, filler * 5, 0),
        (5, None, 0), (6, "", 0), (7, "two words", 0), (8, ITEM.lower().replace("anna", "Anna").replace("berlin", "Berlin"), 0),
        (9, ITEM[:40], 0), (9, ITEM[:40], 0), (None, ITEM, 0), (10, filler * 20_000 + ITEM, 0),
        (11, filler + ITEM.lower(), 0), (12, ITEM.upper() + " " + filler, 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, ITEM, 5), (1, ITEM, 5), (2, None, 5), (3, "", 5), (4, "too short", 5), (None, ITEM, 5)],
                                      "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.same_values for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 1): True, (2, 1): False, (8, 1): True, (10, 1): True, (11, 1): True, (12, 1): True}
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_corpus_leaks(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir()}/benchmark.parquet")
    got = {r.doc_id for r in find_leaks(docs, benchmark).collect()}
    items = [" ".join(r.text.lower().split()) for r in benchmark.collect()]
    want = {r.doc_id for r in docs.collect() if any(i in " ".join(r.text.lower().split()) for i in items)}
    assert want and want == got


def test_windows_are_compiled(spark):
    """Nothing is interpreted word by word."""
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    plan = windows(docs, "doc_id")._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "lambda" not in plan


def plain_scores(rows):
    texts = {i: ["", *t.translate({c: c + 32 for c in range(65, 91)}).split(), ""] for i, t in rows if t and t.split()}
    words = Counter(w for t in texts.values() for w in t[1:])
    pairs, holders = Counter(), defaultdict(set)
    for i, t in texts.items():
        for p in zip(t, t[1:]):
            pairs[p] += 1
            holders[p].add(i)
    total = sum(words.values())
    return {i: sum(math.log10(pairs[p] / words[p[0]] if len(holders[p]) > 1 else 0.4 * words[p[1]] / total)
                   for p in zip(t, t[1:])) / (len(t) - 1) for i, t in texts.items()}


@pytest.mark.parametrize("frequent,pairs", [(1e-5, 3_000_000), (1e-2, 20_000)])
def test_scores_equal_plain_counting(spark, monkeypatch, frequent, pairs):
    from uptake.llm import language_model
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "PAIRS_PER_TASK", pairs)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    rows += [(10**6, None), (10**6 + 1, " \n"), (10**6 + 2, "one"), (10**6 + 3, "the the THE " * 20_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in [*rows, (None, "the")]], "doc_id long, text string, n int")
    got, want = {r.doc_id: r.log10_score for r in score(docs).collect()}, plain_scores(rows)
    assert got.keys() == {i for i, _ in rows}
    for i, value in got.items():
        assert value == pytest.approx(want[i], abs=1e-9) if i in want else value is None


def test_few_pairs_are_counted_at_once(spark, monkeypatch):
    sizes, apply = tempfile.mkdtemp(prefix="uptake-tests-"), GroupedData.applyInArrow

    def noting_sizes(self, join, schema):
        def noted(group):
            pairs = sum(len(d) for d in group.column("doc").to_pylist()) // 8
            with open(f"{sizes}/{uuid.uuid4().hex}", "w") as out:
                out.write(str(pairs))
            return join(group)
        return apply(self, noted, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", noting_sizes)
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50_000)), lambda i: (i * F.col("id") % 199_999).cast("string")), " ")
    assert score(spark.range(1, 51).select(F.col("id").alias("doc_id"), text.alias("text"))).where("n_scored = 50001").count() == 50
    found = [int(p.read_text()) for p in Path(sizes).iterdir()]
    assert sum(found) == 50 * 50_001 and max(found) < 1_500_000


def test_no_documents_to_score(spark):
    assert score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
