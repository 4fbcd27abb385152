"""The corpus pipeline on made-up documents and on the corpus."""

import os

import corpus_pipeline
from tests.conftest import data_dir
from uptake.llm import bpe

SECRET = "0123456789abcdef0123456789abcdef"  # made up


def test_stages_take_effect(spark, tmp_path):
    english = "the man and the woman saw that it was the end of the road and said so to the others there"
    german = "der Mann und die Frau sahen dass es das Ende der Strasse war und sagten es den anderen dort"
    own = "die Frau und der Mann wussten dass der Weg nun zu Ende war und kehrten am Abend nach Hause"
    leak = "which of these seven answers is the only one that nobody in this room would ever give"
    rows = [(1, english, "en"), (2, english.upper(), "en"), (3, german, "de"), (4, f"{own} token = {SECRET}", None),
            (5, f"{english} {leak}", "en"), (6, None, "en"), (7, "12 34 !!", "en"), (8, "", None), (9, "日本語", None)]
    docs = spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    got = bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {1: english, 3: german, 4: f"{own} [secret]"}


def test_copies_with_a_few_changes_go(spark):
    words = [f"w{i}" for i in range(104)]
    changed = [f"new{i}" if i in (30, 70) else w for i, w in enumerate(words)]  # 90 of 110 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]


def test_corpus(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    kept = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert 0.5 * docs.count() < kept.count() < docs.count()
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.columns == columns
