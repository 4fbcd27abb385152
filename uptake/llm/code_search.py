"""Exact nearest neighbours among binary codes, by Hamming distance.

A code is cut into segments of 16 bits, each with an index. If two codes differ
in d bits, some segment differs in at most d / segments. So the search looks up
segments within radius 0, then 1, and so on, and ends as soon as the k-th
distance found is one that the radius provably covers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = 1 << 16
QUERIES_PER_PASS = 50_000
SLICE_CODES = 200_000
DISTANCES = np.bitwise_count(np.arange(KEYS, dtype=np.uint16))
#: By radius: all 16-bit numbers with so many bits.
MASKS = [np.flatnonzero(DISTANCES == r) for r in range(17)]


def sign_codes(vectors: DataFrame, bits: int) -> DataFrame:
    """(id, code) of `vectors` (id, embedding): one bit for each number, set if positive.

    Rows with a null id or with a vector that isn't `bits` long are left out."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, bits)
            codes = np.packbits(values > 0, axis=1)
            codes = np.pad(codes, ((0, 0), (0, codes.shape[1] % 2)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary())],
                                             ["id", "code"])

    return (vectors.where((F.size("embedding") == bits) & F.col("id").isNotNull())
            .select(F.col("id").cast("long").alias("id"), "embedding").mapInArrow(code, "id long, code binary"))


class SegmentIndex:
    """Codes (rows of 16-bit segments), sorted by each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(KEYS + 1))
                       for column, order in zip(codes.T, self.orders, strict=True)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, distances) of at least the k nearest codes and all that tie with the last, or all codes."""
        seen = np.zeros(len(self.codes), bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, masks in enumerate(MASKS):
            for segment, order, starts in zip(query, self.orders, self.starts, strict=True):
                keys = masks ^ int(segment)
                begin, size = starts[keys], starts[keys + 1] - starts[keys]
                at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
                new = order[at]
                new = new[~seen[new]]
                seen[new] = True
                rows = np.append(rows, new)
                distances = np.append(distances, DISTANCES[self.codes[new] ^ query].sum(1, dtype=np.int64))
            if len(rows) >= min(k, len(seen)):
                last = np.partition(distances, k - 1)[k - 1] if len(rows) > k else distances.max(initial=0)
                if last < len(query) * (radius + 1) or len(rows) == len(seen):
                    near = distances <= last
                    return rows[near], distances[near]
        return rows, distances


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, id, distance, rank): the k nearest of `codes` (id, code) to each of `queries` (id, code).

    Ties go to the lesser id. A query doesn't find its own id; one whose id
    repeats is searched once for each code. Fewer than k other codes give fewer rows."""
    # Of equal codes, only the first k + 1 ids can be among the results.
    rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    groups = (codes.distinct().withColumn("n", rank).where(F.col("n") <= k + 1)
              .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    queries = queries.distinct().checkpoint()
    passes = -(-max(queries.count(), 1) // QUERIES_PER_PASS)
    spark, parts = codes.sparkSession, []

    def search_in(asked):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE_CODES):
                    part = batch.slice(start, SLICE_CODES)
                    own = np.stack([np.frombuffer(c, np.uint16) for c in part.column("code").to_pylist()])
                    index, ids, found = SegmentIndex(own), part.column("ids"), []
                    for query_id, code in asked.value:
                        rows, distances = index.nearest(np.frombuffer(code, np.uint16), k + 1)
                        found.append((np.full(len(rows), query_id), np.full(len(rows), code, object), rows, distances))
                    if found:
                        query, code, rows, distances = (np.concatenate(x) for x in zip(*found, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(query, pa.int64()), pa.array(code, pa.binary()), ids.take(pa.array(rows)),
                             pa.array(distances, pa.int32())], ["query_id", "code", "ids", "distance"])
        return search

    for turn in range(passes):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn)
        asked = spark.sparkContext.broadcast([(r.id, bytes(r.code)) for r in block.collect()])
        parts.append(groups.mapInArrow(search_in(asked), "query_id long, code binary, ids array<long>, distance int"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id", "code").orderBy("distance", "id")
    return (found.select("query_id", "code", "distance", F.explode("ids").alias("id")).where("id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "id", "distance", "rank"))
