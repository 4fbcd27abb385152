"""Find long passages that documents share, also with small changes.

Seeds are runs of four words, taken at every position: a text with every fifth
word changed still has some. Each document of a seed is matched with all earlier
ones, so the work grows with the square of a seed's documents. Matches in the same
order in both documents are chained, at a cost for gaps. Along a chain the texts are
compared word by word, and the stretches that are similar enough are cut out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.batches import list_array
from uptake.llm.near_copies import MIX, mixed, of_wanted, word_hashes, words_of
from uptake.llm.steps import Steps

SEED_WORDS = 4
#: Documents of a seed that one task matches with all earlier ones.
BLOCK = 1000
#: Matches in one batch, about.
PAIRS_AT_ONCE = 100_000
#: Seeds that a chain needs. Ten changed words in fifty leave seven.
MIN_SEEDS = 4
#: Matches of one seed in two documents, each of which repeats it.
MAX_PLACES = 10_000
GAP_COST = 0.1
MIN_WORDS = 50
SIMILARITY = 0.8
#: Words around a chain that the alignment may add.
AROUND = 2 * MIN_WORDS


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, number of places of each, places) of a document's seeds."""
    n = len(words) - SEED_WORDS + 1
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        h = h * MIX + words[k:n + k]
    h = mixed(h)
    order = np.argsort(h, kind="stable")
    hashes, sizes = np.unique(h[order], return_counts=True)
    return hashes, sizes, order


def seeds(docs: DataFrame) -> DataFrame:
    """(seed, doc_id, at) for `docs` (doc_id, text), with all places of a seed in one row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [seeds_of(w) for w in words_of(part)]
                hashes, sizes, at = (np.concatenate(x) for x in zip(*found, strict=True))
                doc = np.repeat(part.column("doc_id").to_numpy(), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(doc), list_array(at.astype(np.int32), sizes)],
                    ["seed", "doc_id", "at"])

    return (docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
            .mapInArrow(find, "seed long, doc_id long, at array<int>"))


def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, source_id, at, source_at) from rows of `seeds` in the order of seed and doc_id:
    each row with all earlier ones of its seed. Holds the rows of one seed and a part of its pairs."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        old = 0 if held is None else held.num_rows
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        seed, doc, places = rows.column("seed").to_numpy(), rows.column("doc_id").to_numpy(), rows.column("at")
        starts = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
        first = np.repeat(starts, np.diff(np.append(starts, len(seed))))
        new = np.arange(old, len(seed))
        pairs = np.cumsum(new - first[new])
        for part in np.split(new, np.flatnonzero(np.diff(pairs // PAIRS_AT_ONCE)) + 1):
            n = part - first[part]
            own = np.repeat(part, n)
            source = np.arange(len(own)) - np.repeat(np.cumsum(n) - n - first[part], n)
            other = doc[own] != doc[source]
            own, source = own[other], source[other]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[own]), pa.array(doc[source]), places.take(pa.array(own)), places.take(pa.array(source))],
                ["doc_id", "source_id", "at", "source_at"])
        held = rows.slice(starts[-1])


def matches_of(found: DataFrame) -> DataFrame:
    """(doc_id, source_id, at, source_at): each document of a seed in `found`, rows of `seeds`,
    with all of lesser id. The pairs of a frequent seed are dealt over several tasks."""
    # Most seeds are in one document only, and no later step reads those.
    repeated = Steps(found.sparkSession, "passages").keep(
        found.withColumn("n", F.count("*").over(Window.partitionBy("seed"))).where("n > 1"))
    few = (repeated.where(F.col("n") <= BLOCK).select("seed", "doc_id", "at")
           .repartition("seed").sortWithinPartitions("seed", "doc_id")
           .mapInArrow(matched, "doc_id long, source_id long, at array<int>, source_at array<int>"))
    many = repeated.where(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    own = many.select("seed", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", "at")
    sources = many.select("seed", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                          F.col("doc_id").alias("source_id"), F.col("at").alias("source_at"))
    return few.unionByName(own.join(sources, ["seed", "block"]).where("source_id < doc_id").drop("seed", "block"))


def points(at: pa.ListArray, source_at: pa.ListArray) -> dict[tuple[int, int], int]:
    """{(position, position in the source): seeds} for matches of seeds (places, places in the source).

    Matches that follow each other word by word are put together, up to eight in one."""
    m, n = (x.value_lengths().to_numpy() for x in (at, source_at))
    xs, ys = at.flatten().to_numpy().astype(np.int64), source_at.flatten().to_numpy().astype(np.int64)
    if len(xs) > len(m) or len(ys) > len(n):
        found = []
        for p, q in zip(np.split(xs, np.cumsum(m)[:-1]), np.split(ys, np.cumsum(n)[:-1]), strict=True):
            if len(p) * len(q) <= MAX_PLACES:
                found.append((np.repeat(p, len(q)), np.tile(q, len(p))))
            else:  # a word or line said over and over: its places are taken in turn
                size = max(len(p), len(q))
                found.append((np.resize(p, size), np.resize(q, size)))
        xs, ys = (np.concatenate(f) for f in zip(*found, strict=True))
    order = np.lexsort((xs, xs - ys))
    xs, ys = xs[order], ys[order]
    breaks = np.concatenate([[True], (np.diff(xs) != 1) | (np.diff(ys) != 1)])
    starts = np.flatnonzero(breaks)
    within = np.arange(len(xs)) - np.repeat(starts, np.diff(np.append(starts, len(xs))))
    ends = np.append(breaks[1:], True)
    chosen = np.flatnonzero((within % 8 == 0) | ends)
    seeds_in = np.diff(np.append(chosen, len(xs)))
    return dict(zip(zip(xs[chosen].tolist(), ys[chosen].tolist(), strict=True), seeds_in.tolist(), strict=True))


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches (position, position in the source) into chains that rise in both.

    The best score of a chain that ends before a match comes from a Fenwick tree
    of maxima over source positions. Words skipped on either side cost `GAP_COST`."""
    matches = sorted(set(matches))
    rank = {y: k + 1 for k, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(matches), [-1] * len(matches)
    waiting: list[int] = []  # matches at the same position can't follow each other
    for i, (x, y) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < x:
            for j in waiting:
                value = score[j] + GAP_COST * sum(matches[j]), j
                k = rank[matches[j][1]]
                while k < len(tree):
                    tree[k] = max(tree[k], value)
                    k += k & -k
            waiting = []
        best, k = (0.0, -1), rank[y] - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (x + y)
        score[i] = SEED_WORDS + max(gain, 0)
        before[i] = best[1] if gain > 0 else -1
        waiting.append(i)
    used, out = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def columns(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align two texts along a chain: (equal, position, position in the source) of each column.

    Where a gap is longer in one text, its surplus words stand where that leaves the
    most equal words around them."""
    x, y = chain[0]
    back = min(x, y)
    x, y = x - back, y - back
    equal, own, source = [], [], []

    def pair(p: int, q: int, n: int) -> None:
        equal.append(a[p:p + n] == b[q:q + n])
        own.append(np.arange(p, p + n))
        source.append(np.arange(q, q + n))

    for to_x, to_y in [c for k, c in enumerate(chain) if k and c[0] - c[1] != chain[k - 1][0] - chain[k - 1][1]]:
        wide, high = to_x - x, to_y - y
        n = min(wide, high)
        left, right = a[x:x + n] == b[y:y + n], a[to_x - n:to_x] == b[to_y - n:to_y]
        k = int(np.argmax(np.append(0, np.cumsum(left)) - np.append(0, np.cumsum(right))))
        pair(x, y, k)
        surplus = max(wide, high) - n
        equal.append(np.zeros(surplus, bool))
        own.append(x + k + np.arange(surplus) * (wide > high))
        source.append(y + k + np.arange(surplus) * (high > wide))
        pair(to_x - n + k, to_y - n + k, n - k)
        x, y = to_x, to_y
    pair(x, y, min(len(a) - x, len(b) - y))
    return np.concatenate(equal), np.concatenate(own), np.concatenate(source)


def stretches(equal: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of separate stretches of `MIN_WORDS` columns or more, with a share of
    `SIMILARITY` equal ones. Each begins and ends with an equal one.

    An equal column counts 1 and another -4, so that a stretch is similar enough if
    its sum isn't negative. The greatest sum is taken, which leaves out unlike words
    at the ends; if that is too short, the longest stretch."""
    out, parts = [], [(0, len(equal))]
    while parts:
        start, end = parts.pop()
        if end - start < MIN_WORDS or not equal[start:end].any():
            continue
        sums = np.append(0, np.cumsum(np.where(equal[start:end], 1, -4)))
        lowest = np.minimum.accumulate(sums)
        j = len(sums) - 1 - int(np.argmax((sums - lowest)[::-1]))
        i = int(np.argmax((sums[:j + 1] == lowest[j]) & np.append(equal[start:start + j], False)))
        if j - i < MIN_WORDS:
            # The first equal column from which the sum isn't negative gives the longest stretch.
            same = equal[start:end]
            lowest = np.minimum.accumulate(np.where(np.append(same, False), sums, len(sums)))
            begins = np.searchsorted(-lowest, -sums)
            j = int(np.argmax(np.where(np.append(False, same), np.arange(len(sums)) - begins, -1)))
            i = int(begins[j])
        if j - i >= MIN_WORDS:
            out.append((start + i, start + j))
            parts += [(start, start + i), (start + j, end)]
    return out


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]]) -> list[tuple[int, int, int, int, float]]:
    """(start, end, source start, source end, similarity) of the passages along a chain."""
    equal, own, source = columns(a, b, chain)
    out = []
    for i, j in stretches(equal):
        x, end_x, y, end_y = (int(v) for v in (own[i], own[j - 1] + 1, source[i], source[j - 1] + 1))
        similarity = int(equal[i:j].sum()) / max(end_x - x, end_y - y)
        if min(end_x - x, end_y - y) >= MIN_WORDS and similarity >= SIMILARITY:
            out.append((x, end_x, y, end_y, similarity))
    return out


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, source_id, source_start, source_end, similarity) of passages of 50
    words or more that occur in two documents of `docs` (doc_id, text).

    Positions count words between white space, `end` exclusive; A-Z equal a-z. The
    source is a document of lesser id that holds the passage too. A passage within
    another one of the same document is left out, so several sources give one row.
    `similarity` is the share of equal words in the alignment, 0.8 or more. Null,
    empty and short texts share nothing. Rows with a null doc_id are left out, and
    rows that repeat a doc_id are taken as that document's versions. Needs a
    checkpoint folder."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    matches = (matches_of(seeds(docs)).groupBy("doc_id", "source_id")
               .agg(F.collect_list(F.struct("at", "source_at")).alias("matches")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, source, row in zip(*(batch.column(c) for c in ("doc_id", "source_id", "matches")), strict=True):
                weights = points(*row.values.flatten())
                if sum(weights.values()) >= MIN_SEEDS:
                    found += [(doc.as_py(), source.as_py(), c) for c in chains(list(weights))
                              if sum(weights[m] for m in c) >= MIN_SEEDS]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array([d for d, _, _ in found], pa.int64()),
                 "source_id": pa.array([s for _, s, _ in found], pa.int64()),
                 "at": pa.array([[x for x, _ in c] for _, _, c in found], pa.list_(pa.int32())),
                 "source_at": pa.array([[y for _, y in c] for _, _, c in found], pa.list_(pa.int32()))})

    found = matches.mapInArrow(
        chain, "doc_id long, source_id long, at array<int>, source_at array<int>")
    pairs = found.withColumn("pair", F.monotonically_increasing_id()).checkpoint()
    wanted = pairs.select(F.explode(F.array("doc_id", "source_id")).alias("id"))
    # 32 bits tell words apart well enough to align two passages.
    words = (of_wanted(docs, wanted, words_of)
             .select("doc_id", F.transform("hashes", lambda h: F.shiftright(h, 32).cast("int")).alias("words")))

    begin = F.greatest(F.element_at("at", 1) - AROUND, F.lit(0))
    ends = pairs.select("pair", F.explode(F.array(F.struct("doc_id", "at", F.lit(0).alias("side")), F.struct(
        F.col("source_id").alias("doc_id"), F.col("source_at").alias("at"), F.lit(1).alias("side")))).alias("end"))
    cuts = (ends.select("pair", "end.*").join(words, "doc_id")
            .select("pair", F.struct("side", "doc_id", "at", begin.alias("begin"), F.slice(
                "words", begin + 1, F.element_at("at", -1) + SEED_WORDS + AROUND - begin).alias("words")).alias("end")))
    both = cuts.groupBy("pair").agg(F.array_sort(F.collect_set("end")).alias("ends"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for start in range(0, batch.num_rows, 200):
                for r in batch.slice(start, 200).to_pylist():
                    own, source = r["ends"][0], r["ends"][-1]
                    p, q = own["begin"], source["begin"]
                    steps = [(x - p, y - q) for x, y in zip(own["at"], source["at"], strict=True)]
                    texts = (np.array(end["words"], np.int32) for end in (own, source))
                    out += [(own["doc_id"], a + p, b + p, source["doc_id"], c + q, d + q, similarity)
                            for a, b, c, d, similarity in align(*texts, steps)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[k] for o in out], t) for k, t in enumerate([*[pa.int64()] * 6, pa.float64()])], names)

    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"]
    ddl = "doc_id long, start long, end long, source_id long, source_start long, source_end long, similarity double"
    # The longest passages come first where they begin, then those of the least source.
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "source_id", "source_start")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (both.mapInArrow(compare, ddl).withColumn("covered", covered)
            .where("covered IS NULL OR covered < end").drop("covered"))
