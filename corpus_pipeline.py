"""From raw documents to token ids for language-model training.

Each stage takes what the one before it kept. `documents` has doc_id (unique),
text, lang, source and n_chars; the last stage returns doc_id and ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import benchmark_leaks, bpe, language, near_copies, secrets
from uptake.session import run_dir, table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language; drop texts that have none.

    Those are null texts, texts without letters and texts in a script unknown to
    the model. With no labelled text to learn from, nothing is known and all go."""
    found = language.identify(docs, language.train(docs), keep_text=True)
    return (found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 0))
            .withColumn("lang", F.col("lang_pred")).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id in each group of near copies, which have 80 % of their shingles in common."""
    copies = near_copies.group_near_copies(docs, percent=80).where("NOT kept")
    return near_copies.without(docs, copies.select(F.col("doc_id").alias("id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = benchmark_leaks.find_leaks(docs, benchmark).select(F.col("doc_id").alias("id")).distinct()
    return near_copies.without(docs, leaks)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = secrets.redact(docs, secrets.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, each written to the shared folder and read again."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
