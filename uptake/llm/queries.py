"""Runnable corpus jobs: fn(spark, tables_dir) over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import (
    benchmark_leaks, bpe, code_search, fill_in_middle, language, language_model, passages, secrets, sentence_pieces,
    source_terms, token_counts, token_files,
)
from uptake.llm.near_copies import group_near_copies
from uptake.session import run_dir, table_path

CONTEXT_TOKENS = 1024
NEIGHBOURS = 10
EMBEDDING_BITS = 64
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, whether it exceeds the context, and where to cut it."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                       _tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS)
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fits_chars")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and check what they hold."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder,
                                  _tokenizer("byte_bpe_50k.json"), END_ID)
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts of each rule, and all spans as text."""
    docs = _table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS[:3]),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document. A third of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = language.fold(F.col("doc_id")) == 1
    model = language.train(docs.where(~held_out))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to, and which of them stays."""
    return group_near_copies(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, also with other numbers or names."""
    return benchmark_leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign bits, of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    codes = code_search.sign_codes(vectors, EMBEDDING_BITS)
    return code_search.nearest_codes(codes, codes.where("id % 50 = 0"), NEIGHBOURS)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual each document's word order is in the corpus."""
    return language_model.score(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's sentence-piece ids and of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = sentence_pieces.decode(sentence_pieces.encode(_table(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged for infilling, and the text rebuilt from that, as digests."""
    docs = fill_in_middle.rearrange(_table(spark, tables_dir, "documents"), seed="1:")
    return fill_in_middle.restore(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from those of other sources in its language."""
    return source_terms.divergence(_table(spark, tables_dir, "documents"))
