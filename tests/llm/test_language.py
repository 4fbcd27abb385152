"""Language prediction: held-out accuracy on the corpus, and odd made-up texts."""

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from uptake.llm import language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    held_out = language.fold(F.col("doc_id")) == 1
    model = language.train(docs.where(~held_out))
    got = language.identify(docs.where(held_out).select("doc_id", "text"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right > 0.98


def test_known_words_come_before_ngrams():
    model = language.LanguageModel([("a", "dog", 9), ("a", "dogma", 1), ("b", "dig", 5), ("b", "dog", 1)])
    rows, costs = model.costs[0]
    assert (model.cost_of("dog") == costs[rows["dog"]]).all()
    rows, costs = model.costs[4]
    assert (model.cost_of("dogs") == costs[[rows[" dog"]]].mean(0)).all()
    assert model.cost_of("日本") is None


def test_odd_rows(spark):
    model = language.LanguageModel([("en", "the", 5), ("de", "der", 5)])
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !? ²", "x"), (4, "the THE", None), (4, "the THE", None),
            (None, "der " * 50_000, "x"), (6, "日本語", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").select("doc_id", "text", "score")
    got = sorted((repr(r.doc_id), r.lang_pred, round(r.score, 3) > 0) for r in language.identify(docs, model).collect())
    assert got == [("1", "und", False), ("2", "und", False), ("3", "und", False), ("4", "en", True), ("4", "en", True),
                   ("6", "de", False), ("None", "de", True)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(none)
    assert model.languages == [] and language.identify(none, model).count() == 0
    assert language.Scorer(model).predict("the") == ("und", 0.0)


def test_scores_are_those_of_each_word_alone(monkeypatch):
    monkeypatch.setattr(language, "MEMO_WORDS", 3)
    model = language.LanguageModel([("a", "dog", 9), ("a", "dogma", 1), ("b", "dig", 5), ("b", "dog", 1)])
    words = ["dog", "dogs", "日本", "digs", "dig", "do", "dogs", "gma", "日", "dog"]
    known = [c for w in words if (c := model.cost_of(w)) is not None]
    mean = np.sum(known, 0, dtype=float) / len(known)
    odds = 10 ** ((mean.min() - mean) * len(known))
    scorer = language.Scorer(model)
    for _ in range(2):
        lang, score = scorer.predict(" ".join(words))
        assert lang == model.languages[mean.argmin()] and np.isclose(score, odds.max() / odds.sum())
