"""Score documents by a bigram language model of the whole corpus, with stupid back-off.

A word w after v scores c(vw) / c(v) if at least two documents hold the pair vw,
else 0.4 c(w) / N. Pairs are dealt by a hash of v, so that a task counts both vw
and v. Frequent words would overload a task: their pairs are dealt by a hash of
both words, and their counts, of which there are few, are known to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.near_copies import MIX, mixed, word_hashes

BACK_OFF = 0.4
#: A word is frequent from this share of all words on, so there are 100,000 at most.
FREQUENT = 1e-5
#: Pairs that are counted at once, at some 200 bytes each.
PAIRS_PER_TASK = 1_000_000
SLICE_WORDS = 1_000_000
#: Stands before the first word and after the last one.
EDGE = 0
HASH_BYTES = 6


def packed(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked(data: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, HASH_BYTES)
    out = np.zeros((len(short), 8), np.uint8)
    out[:, :HASH_BYTES] = short
    return out.view(np.uint64).ravel()


def looked_up(words: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each word in a sorted table; 0 if it isn't there."""
    if not len(keys):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[at] == words, counts[at], 0)


def group_sizes(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, size) of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    return starts, np.diff(np.append(starts, len(sorted_keys)))


def score(docs: DataFrame) -> DataFrame:
    """(doc_id, n_scored, log10_score) for each doc_id of `docs` (doc_id, text).

    The score is the mean over the words and the end of the text, `n_scored` their
    number. A null or blank text has 0 and a null score. Rows that repeat a doc_id count as parts of
    one document; rows with a null doc_id are left out. Words are split at white
    space, with A-Z taken as a-z. Needs a checkpoint folder."""
    mask = F.lit((1 << 8 * HASH_BYTES) - 1)
    words = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.transform(word_hashes(F.coalesce("text", F.lit(""))), lambda h: h.bitwiseAND(mask)).alias("words"))
    edge = F.array(F.lit(EDGE).cast("long"))
    texts = words.where(F.size("words") > 0).select("doc_id", F.concat(edge, "words", edge).alias("words"))
    counts = (texts.select(F.explode(F.slice("words", 2, 2**31 - 1)).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).checkpoint())
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = sorted(map(tuple, counts.where(F.col("n") >= FREQUENT * total).collect()))
    table = np.array(frequent, np.int64).reshape(-1, 2).T
    table = docs.sparkSession.sparkContext.broadcast((table[0].astype(np.uint64), table[1]))
    tasks = max(1, -(-total // PAIRS_PER_TASK))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known = table.value
        for batch in batches:
            lists = batch.column("words")
            sizes = lists.value_lengths().to_numpy()
            cuts = np.unique(np.append(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), SLICE_WORDS)), len(sizes)))
            for start, stop in zip(np.append(0, cuts), cuts, strict=False):
                if start == stop:
                    continue
                flat = lists.slice(start, stop - start).flatten().to_numpy().view(np.uint64)
                doc = np.repeat(batch.column("doc_id").to_numpy()[start:stop], sizes[start:stop])
                inner = np.ones(len(flat), bool)
                inner[np.cumsum(sizes[start:stop]) - 1] = False
                at = np.flatnonzero(inner)
                v, w, doc = flat[at], flat[at + 1], doc[at]
                task = np.where(looked_up(v, keys, known) > 0, mixed(v * MIX + w), mixed(v)) % np.uint64(tasks)
                order = np.argsort(task, kind="stable")
                v, w, doc, task = v[order], w[order], doc[order], task[order].astype(np.int64)
                begins, n = group_sizes(task)
                parts = [slice(b, b + k) for b, k in zip(begins, n, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array(task[begins]), "v": pa.array([packed(v[p]) for p in parts], pa.binary()),
                    "w": pa.array([packed(w[p]) for p in parts], pa.binary()),
                    "doc": pa.array([doc[p].tobytes() for p in parts], pa.binary())})

    def join(group: pa.Table) -> pa.Table:
        """Sums and numbers of pairs per document, and words whose count another task knows.
        The sums have a number below 0 for `word`, which no word has."""
        keys, known = table.value
        v, w = unpacked(group.column("v").to_pylist()), unpacked(group.column("w").to_pylist())
        doc = np.frombuffer(b"".join(group.column("doc").to_pylist()), np.int64)
        pair = mixed(v * MIX + w)
        order = np.argsort(pair)
        starts, sizes = group_sizes(pair[order])
        docs_of = doc[order]
        several = np.minimum.reduceat(docs_of, starts) != np.maximum.reduceat(docs_of, starts)
        together = np.zeros(len(pair), np.int64)
        together[order] = np.repeat(np.where(several, sizes, 0), sizes)
        alone = looked_up(v, keys, known)
        order = np.argsort(v)
        _, sizes = group_sizes(v[order])
        own = np.zeros(len(v), np.int64)
        own[order] = np.repeat(sizes, sizes)
        alone = np.where(alone > 0, alone, own)
        backed = looked_up(w, keys, known)
        value = np.where(together > 0, np.log10(np.maximum(together, 1) / alone),
                         np.log10(BACK_OFF * np.maximum(backed, 1) / total))
        open_ = (together == 0) & (backed == 0)
        ids, place = np.unique(doc, return_inverse=True)
        sums = np.bincount(place, np.where(open_, 0, value), len(ids))
        rest = np.flatnonzero(open_)
        return pa.table({"doc_id": np.concatenate([ids, doc[rest]]),
                         "value": np.concatenate([sums, np.full(len(rest), np.log10(BACK_OFF / total))]),
                         "n": np.concatenate([np.bincount(place, minlength=len(ids)), np.zeros(len(rest), np.int64)]),
                         "word": np.concatenate([-1 - np.abs(ids), w[rest].view(np.int64)])})

    joined = (texts.mapInArrow(deal, "task long, v binary, w binary, doc binary")
              .groupBy("task").applyInArrow(join, "doc_id long, value double, n long, word long"))
    sums = (joined.join(counts.withColumnRenamed("n", "count"), "word", "left")
            .groupBy("doc_id").agg(F.sum(F.col("value") + F.coalesce(F.log10("count"), F.lit(0.0))).alias("value"),
                                   F.sum("n").alias("n")))
    ids = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return ids.join(sums, "doc_id", "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_scored"), (F.col("value") / F.col("n")).alias("log10_score"))
