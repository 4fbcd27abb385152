"""Token ids in directly addressable files.

An id is split into 8-bit codes, lowest first. Level 0 holds the lowest code of
every id, level 1 the next code of the ids that have one, and so on. A bitmap on
each level marks the ids that continue; a rank directory counts the marks before
every 512th bit, which gives the place of an id's next code. So any id can be
read from a few bytes, and frequent (low) ids take one byte.

Layout, little-endian, each array padded to 8 bytes: magic, number of documents,
ids and levels, codes per level; doc_ids (int64); end of each document (uint64);
per level codes (uint8), bitmap (bits from the lowest) and directory (uint64)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm.batches import text_slices, texts_of
from uptake.llm.pieces import PieceTable, WordEncoder, sums, tokenizer_of

MAGIC = 0x3130434144_4B4F54  # "TOKDAC01"
BLOCK = 512
FILE_TOKENS = 4 << 20


def _padded(array: np.ndarray) -> bytes:
    data = array.tobytes()
    return data + bytes(-len(data) % 8)


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes. `counts`: ids per document, in order."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint64) if len(more) else more
        directory = np.concatenate([[0], np.cumsum(blocks)]).astype(np.uint64)
        levels.append((len(rest), _padded((rest & 255).astype(np.uint8)) + _padded(marks) + _padded(directory)))
        rest = rest[more] >> 8
    head = np.array([MAGIC, len(doc_ids), len(ids), len(levels), *(n for n, _ in levels)], np.uint64)
    return b"".join([head.tobytes(), doc_ids.astype(np.int64).tobytes(),
                     np.cumsum(counts).astype(np.uint64).tobytes(), *(data for _, data in levels)])


class TokenFile:
    """Reads ids from an open file (anything with pyarrow's `read_at`)."""

    def __init__(self, file):
        self.file = file
        magic, self.n_docs, self.n_tokens, n_levels = (int(x) for x in self._read(0, 4, np.uint64))
        if magic != MAGIC:
            raise ValueError("not a token file")
        sizes = self._read(32, n_levels, np.uint64)
        self.docs_at = 32 + 8 * n_levels
        at, self.levels = self.docs_at + 16 * self.n_docs, []
        for n in map(int, sizes):
            marks = at + -(-n // 8) * 8
            directory = marks + -(-n // 64) * 8
            self.levels.append((at, marks, directory))
            at = directory + 8 * (1 + -(-n // BLOCK))

    def _read(self, at: int, count: int, kind: type) -> np.ndarray:
        return np.frombuffer(self.file.read_at(count * np.dtype(kind).itemsize, at), kind)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, end of each document's ids)."""
        return (self._read(self.docs_at, self.n_docs, np.int64),
                self._read(self.docs_at + 8 * self.n_docs, self.n_docs, np.uint64).astype(np.int64))

    def ids(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids `start` to `stop` (exclusive), without reading what lies before them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        codes, marks, directory = self.levels[level]
        out = self._read(codes + start, stop - start, np.uint8).astype(np.uint32)
        block = start // BLOCK * BLOCK
        bits = np.unpackbits(self._read(marks + block // 8, -(-stop // 8) - block // 8, np.uint8), bitorder="little")
        more = np.flatnonzero(bits[start - block:stop - block])
        if len(more):
            first = int(self._read(directory + block // BLOCK * 8, 1, np.uint64)[0]) + int(bits[:start - block].sum())
            out[more] |= self.ids(first, first + len(more), level + 1) << np.uint32(8)
        return out


@lru_cache(maxsize=1)
def id_table(tokenizer_path: str) -> PieceTable:
    """Kept from task to task by a Python worker."""
    encoder = WordEncoder(tokenizer_of(tokenizer_path))
    return PieceTable(lambda new: map(encoder.ids, new))


def _save(store: fs.FileSystem, path: str, data: bytes) -> None:
    """A task may run twice, so a file appears whole or not at all."""
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Encode `docs` (doc_id, text) and write their ids to `folder` by ascending doc_id.

    Each document ends with `end_id`; a null or empty text has that id only. Rows
    with a null doc_id are left out, as they can't be addressed; repeated doc_ids
    each keep their ids. `folder` must be new and on storage that all executors
    reach. It gets the files and `manifest`, a Parquet table that lists them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = id_table(tokenizer_path)
        store, root = fs.FileSystem.from_uri(folder)
        part, held, size, n = TaskContext.get().partitionId(), [], 0, 0

        def listed() -> pa.RecordBatch:
            doc_ids, counts, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            name = f"part-{part:06d}-{n:06d}.tokens"
            _save(store, f"{root}/{name}", pack(doc_ids, counts, ids))
            return pa.RecordBatch.from_pydict({"file": [name], "n_tokens": pa.array([len(ids)], pa.int64())})

        for batch in text_slices(batches):
            ids, per_piece, pieces = table.lookup(texts_of(batch))
            counts = sums(per_piece, pieces)
            held.append((batch.column("doc_id").to_numpy(), counts + 1, np.insert(ids, np.cumsum(counts), end_id)))
            size += len(ids)
            if size >= file_tokens:
                yield listed()
                held, size, n = [], 0, n + 1
        if held:
            yield listed()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "file string, n_tokens long")
     .write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in the files of `folder`.

    `start` counts the ids of all documents before it; `ids` is binary, unsigned
    32-bit little-endian."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as file:
                    tokens = TokenFile(file)
                    doc_ids, ends = tokens.documents()
                    ids = tokens.ids(0, tokens.n_tokens)
                starts = np.concatenate([[0], ends[:-1]])
                for k in range(0, len(ends), 2000):
                    own = slice(k, k + 2000)
                    offsets = np.append(starts[own], ends[own][-1])
                    data = ids[offsets[0]:offsets[-1]].astype("<u4")
                    packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
                        None, pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32)), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[own]), pa.array(starts[own] + row["before"]),
                         pa.array(ends[own] - starts[own]), packed], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return (files.repartition("file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
