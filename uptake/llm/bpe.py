"""Byte-level BPE encoding and decoding of whole documents.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
Where two neighbours agree on a pre-token boundary, both continue alike, so the
texts between such seams can be encoded apart. Decoding concatenates the bytes
of each token."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.batches import text_slices, texts_of

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern's `\s+(?!\S)` backtracks through a run of white space;
#: runs of this length are encoded apart.
LONG_SPACE = regex.compile(r"(\s{2000,})")
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


@lru_cache(maxsize=4)
def ranks_of(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=8)
def encoding_of(path: str, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks_of(path), special_tokens={})


def encode_text(text: str, path: str) -> list[int]:
    """Token ids of one text, without special tokens."""
    encode = encoding_of(path, PATTERN).encode_ordinary
    if len(text) < 2000 or not LONG_SPACE.search(text):
        return encode(text)
    ids: list[int] = []
    parts = LONG_SPACE.split(text)
    carried = ""
    for k, part in enumerate(parts):
        if k % 2 == 0:
            ids += encode(carried + part)
            carried = ""
        else:  # a following word takes the last character of the run, or leaves it alone
            carried = part[-1] if parts[k + 1] else ""
            ids += encoding_of(path, r"\s+").encode_ordinary(part[:len(part) - len(carried)])
    return ids


def encode(docs: DataFrame, ranks_path: str, chunk: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, ids) for each row of `docs` (doc_id, text), in any order.

    A null or empty text gives an empty list. Repeated rows and repeated or null
    doc_ids each keep their own result. Other columns are left out. `ranks_path`
    must be readable on every executor."""

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = pa.array([encode_text(t, ranks_path) for t in texts_of(batch)], pa.list_(pa.int32()))
            keep = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), ids], [*keep, "ids"])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > chunk
    schema = f"doc_id {doc_type}, ids array<int>"
    short = docs.where(~is_long).mapInArrow(encode_rows, schema)

    pieces = long_pieces(docs.where(is_long), chunk, overlap)
    parts = (pieces.select("doc_id", "row", "part", "text")
             .mapInArrow(encode_rows, f"doc_id {doc_type}, row long, part int, ids array<int>"))
    whole = (parts.groupBy("row")
             .agg(F.first("doc_id").alias("doc_id"),
                  F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
             .select("doc_id", F.flatten("parts.ids").alias("ids")))
    return short.unionByName(whole)


def long_pieces(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(doc_id, row, part, text): texts cut at seams, to be encoded apart.

    A seam is the first pre-token boundary, after a character other than white
    space, that a chunk and the next one both find where they overlap. From
    there both split alike, as a match depends only on what follows. If a text
    lacks a seam somewhere (one word longer than the overlap), the pieces after
    the last proven seam stay together."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN)
        for batch in text_slices(batches):
            for doc, row, text in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "row", "text")), strict=True):
                for part, start in enumerate(range(0, len(text), chunk)):
                    piece = text[start:start + chunk + overlap]
                    ends = [m.end() for m in split.finditer(piece) if not m[0][-1].isspace()]
                    # What follows the cut may change the last boundary.
                    last = len(piece) if start + len(piece) == len(text) else len(piece) - 1
                    head = [start + e for e in ends if e < min(overlap, last)]
                    tail = [start + e for e in ends if chunk <= e < last]
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": doc, "row": row, "part": part, "start": start, "text": piece,
                          "head": head, "tail": tail}], schema=arrow)

    doc_type = docs.schema["doc_id"].dataType
    ddl = (f"doc_id {doc_type.simpleString()}, row long, part int, start long, text string, "
           "head array<long>, tail array<long>")
    arrow = pa.schema([("doc_id", pa.string() if doc_type.typeName() == "string" else pa.int64()),
                       ("row", pa.int64()), ("part", pa.int32()), ("start", pa.int64()),
                       ("text", pa.string()), ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))])
    chunks = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, ddl)
    order = Window.partitionBy("row").orderBy("part")
    seam = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    last = F.lead("part").over(order).isNull()
    found = chunks.withColumns({"last": last, "to": seam})
    # Once a seam is missing, later ones aren't proven: all that follows is one piece.
    broken = F.coalesce(F.max(F.when(F.col("to").isNull() & ~F.col("last"), 1)).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) == 1
    cuts = found.withColumns({"broken": broken, "from": F.coalesce(F.lag("to").over(order), F.lit(0))})
    ends_here = F.col("to").isNotNull() | F.col("last")
    proven = (cuts.where(~F.col("broken") & ends_here)
              .select("doc_id", "row", "part",
                      F.substring("text", (F.col("from") - F.col("start") + 1).cast("int"),
                                  F.coalesce(F.col("to") - F.col("from"), F.lit(chunk + overlap)).cast("int"))
                      .alias("text")))
    start = F.min(F.when(~F.col("broken"), F.col("from")).otherwise(None))
    unproven = (cuts.where(F.col("broken") | ~ends_here)
                .groupBy("row")
                .agg(F.first("doc_id").alias("doc_id"), F.min("part").alias("part"), start.alias("from"),
                     F.array_sort(F.collect_list(F.struct(
                         "part", F.substring("text", 1, chunk).alias("own")))).alias("all"),
                     F.min("start").alias("start"))
                .select("doc_id", "row", "part",
                        F.expr("substring(array_join(all.own, ''), int(from - start + 1))").alias("text")))
    return proven.unionByName(unproven).repartition("row", "part")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` (doc_id, ids) with the column `decoded`: the bytes that the ids stand for."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_of(ranks_path)
        token = dict(zip(ranks.values(), ranks, strict=True)).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([b"".join(map(token, ids)) for ids in part.column("ids").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode_rows, f"doc_id {doc_type}, ids array<int>, decoded binary")
