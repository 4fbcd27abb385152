"""Groups of near-identical documents.

A document is its set of five-word shingles. One hash per shingle puts the set
into bins; the least value of each bin is one entry of its signature, and an
empty bin borrows from another by a fixed order of its own, so that similar
sets borrow alike. Documents that agree on a band of entries meet in a bucket.
There each is compared with one member, the hub, on the full sets. Members that
stay apart from the rest of their bucket meet again in finer buckets, with further
hubs, until that links no more.

What hashing missed is then found exactly. With shingles in one order for all sets,
rare ones first, linked sets share one of their first few. Documents that do, but
aren't in one group yet, are compared: first by small bitmaps that tell how much two
sets differ at least, then on the full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.batches import list_array
from uptake.llm.components import components
from uptake.llm.steps import Steps

SHINGLE = 5
BANDS, ROWS = 20, 5
#: Random members of a component that others are compared with in each pass.
DRAWS = 3
FINE_BANDS = 200
FILTER_BITS = 1 << 26
#: One document in so many tells which shingles are common, and so many of those are broadcast
#: (16 bytes each). That decides how much is compared, not what is found.
SAMPLED = 16
COMMON = 1_000_000
#: Longs of a set's bitmap, of 64 bits each.
SKETCH_LONGS = 8
#: Pairs that are broadcast (16 bytes each) to pick the sets they need.
FEW_PAIRS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_DOCS = 500
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Hashes of the words between white space, A-Z taken as a-z."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), r"[ \t-\r]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def shingle_set(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words; of the whole sequence if it is shorter."""
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    h = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        h = h * MIX + words[k:len(words) - n + 1 + k]
    return np.unique(mixed(h))


class Signer:
    """Signatures by one-permutation hashing, as band keys."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 1):
        self.bands, self.rows, bins = bands, rows, bands * rows
        rng = np.random.default_rng(seed)
        self.order = rng.permuted(np.tile(np.arange(bins, dtype=np.int32), (bins, 1)), axis=1)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """A key for each band of a sorted set, which isn't empty."""
        bins = ((hashes >> np.uint64(32)) * np.uint64(self.bands * self.rows)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(bins.astype(np.int64), prepend=-1))
        full = bins[first].astype(np.int64)
        signature = np.zeros(self.bands * self.rows, np.uint64)
        signature[full] = hashes[first]
        empty = np.setdiff1d(np.arange(len(signature)), full, assume_unique=True)
        if len(empty):
            signature[empty] = hashes[first][self.order[np.ix_(empty, full)].argmin(1)]
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in signature.reshape(self.bands, self.rows).T:
            keys = mixed(keys + column)
        return keys


def words_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The word hashes of each document."""
    words = batch.column("words")
    flat = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    for end in ends:
        yield flat[start:end]
        start = end


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return map(shingle_set, words_of(batch))


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts) of the shingles that several of the sampled documents hold, by hash."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCS):
                shingles = np.concatenate(list(_sets(batch.slice(start, SLICE_DOCS))))
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64))], ["shingle"])

    counts = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
              .select(word_hashes(F.col("text")).alias("words")).mapInArrow(each, "shingle long")
              .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
              .orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow())
    hashes, n = counts["shingle"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


def rarest(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first shingles of a sorted set, rare ones first: so many that a set with `percent` of
    similarity or more shares one of them, and it is among that set's first ones too."""
    hashes, n = common
    count = np.zeros(len(shingles), np.int64)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
        count = np.where(hashes[at] == shingles, n[at], 0)
    needed = -(-len(shingles) * percent // 100)
    return shingles[np.argsort(count, kind="stable")[:len(shingles) - needed + 1]]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit.

    Shingles that two sets share flip the same bits, so the bitmaps differ in no
    more bits than the sets in shingles."""
    bits = SKETCH_LONGS * 64
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, keys, rare, sketch): size and digest of each document's set, its
    band keys, its rarest shingles and its bitmap."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                sets = list(_sets(part))
                keys = [signer.keys(s) if len(s) else np.zeros(0, np.uint64) for s in sets]
                rare = [rarest(s, common.value, percent) for s in sets]
                digests = [[int(s.sum(dtype=np.uint64).view(np.int64)), int(mixed(s).sum(dtype=np.uint64).view(np.int64))]
                           for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.list_(pa.int64())),
                     *(list_array(np.concatenate(x).view(np.int64), np.array([len(k) for k in x]))
                       for x in (keys, rare, [sketch(s) for s in sets]))],
                    ["doc_id", "n_shingles", "digest", "keys", "rare", "sketch"])

    return (docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
            .mapInArrow(sign, "doc_id long, n_shingles long, digest array<long>, keys array<long>, rare array<long>, "
                              "sketch array<long>"))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) for the documents whose id is in `wanted` (id), and some others."""
    return of_wanted(docs, wanted, _sets).withColumnRenamed("hashes", "shingles")


def of_wanted(docs: DataFrame, wanted: DataFrame,
              make: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """(doc_id, hashes): what `make` gives for the documents whose id is in `wanted` (id), and some others.

    Texts aren't shuffled: a bitmap of hashed ids, of fixed size, tells each task
    which of its documents may be wanted, and only those are split into words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                made = list(make(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), list_array(np.concatenate(made).view(np.int64), np.array([len(m) for m in made]))],
                    ["doc_id", "hashes"])

    return (_marked(docs, wanted).where("doc_id IS NOT NULL AND marked")
            .select("doc_id", word_hashes(F.col("text")).alias("words"))
            .mapInArrow(each, "doc_id long, hashes array<long>"))


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id isn't in `gone` (id).

    Only texts that a bitmap of ids marks are shuffled; those of all others stay where they are."""
    gone = Steps(docs.sparkSession, "left-out").keep(gone)
    marked = _marked(docs, gone)
    unsure = marked.where("marked").join(gone.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
    return marked.where("NOT marked").select(docs.columns).unionByName(unsure.select(docs.columns))


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` with the column `marked`: true if doc_id is in `ids` (id), and for a few others."""

    def slot(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(FILTER_BITS))

    maps = (ids.where("id IS NOT NULL").select(slot(F.col("id")).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bit = F.bitmap_bit_position(slot(F.col("doc_id"))).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("bucket", F.bitmap_bucket_number(slot(F.col("doc_id"))))
            .join(F.broadcast(maps), "bucket", "left")
            .withColumn("marked", F.coalesce(F.getbit(byte, bit.bitwiseAND(7)) == 1, F.lit(False)))
            .drop("bucket", "bits"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """(a, b): in each bucket of `members` (key, n, id), the hub and the others. The hub is the
    member that meets the most documents in all its buckets, so the closest to a group's middle."""
    central = members.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = members.join(central, "id").groupBy("key").agg(F.max_by("id", F.struct("met", "id")).alias("hub"))
    return _pairs(members.join(hubs, "key"))


def _further_pairs(members: DataFrame, turn: int) -> DataFrame:
    """(a, b): in each bucket of `members` (key, id, component) with several components, those
    outside the largest one, each with random members of it and of the smallest."""
    draws = F.array(*(F.min_by("id", F.xxhash64("key", "id", F.lit(turn * DRAWS + k))) for k in range(DRAWS)))
    parts = members.groupBy("key", "component").agg(F.count("*").alias("size"), draws.alias("hubs"))
    part = F.struct("size", "component", "hubs")
    hubs = (parts.groupBy("key").agg(F.max(part).alias("most"), F.min(part).alias("least"))
            .where("most.component <> least.component"))
    others = members.join(hubs, "key").where("component <> most.component")
    chosen = F.when(F.col("component") == F.col("least.component"), F.col("most.hubs")).otherwise(
        F.concat("most.hubs", "least.hubs"))
    # A small part gives the same member for several draws.
    return _pairs(others.select("id", F.explode(F.array_distinct(chosen)).alias("hub")))


def _shared(buckets: DataFrame) -> DataFrame:
    """`buckets` (key, id) that hold several documents, with their number `n`."""
    return buckets.join(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")


def _fine_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """(key, n, id): documents that agree on three bands at once, among those of `members`
    whose bucket holds several components. Such buckets are small even in large groups."""
    grouped = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_keys = grouped.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    ids = grouped.join(mixed_keys, "key", "left_semi").select("id").distinct()
    rng = np.random.default_rng(2)
    triples = sorted({tuple(sorted(rng.choice(BANDS, 3, replace=False).tolist())) for _ in range(FINE_BANDS)})
    triples = [list(t) for t in triples]
    # A band whose key no other document has can't be part of an agreement.
    keys = F.map_from_entries(F.collect_list(F.struct("band", "key"))).alias("keys")
    by_id = members.join(ids, "id", "left_semi").groupBy("id").agg(keys)
    fine = by_id.select("id", "keys", F.explode(F.lit(triples)).alias("t")).select(
        "id", F.when(F.forall("t", lambda k: F.map_contains_key("keys", k)),
                     F.xxhash64(*(F.col("keys")[F.col("t")[k]] for k in range(3)))).alias("key"))
    return _shared(fine.where("key IS NOT NULL"))


def _unmet_pairs(single: DataFrame, found: DataFrame, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(a, b): all documents of different components in `found` that can be linked, by the places of
    their rarest shingles and by the bitmaps in `single` (id, n, rare, sketch).

    In a bucket, members of the largest component needn't meet each other. If the
    shared shingle is the first that two sets share, all others come after it in
    both, so there must be enough of them left."""
    grouped = single.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rare = grouped.select("id", "n", "component", F.posexplode("rare").alias("at", "key"))
    # Most shingles are in one document only. Nothing but their hashes is shuffled.
    several = keep(rare.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x <> y").select("key"))
    grouped = keep(rare.join(several, "key", "left_semi").join(single.select("id", "sketch"), "id"))
    most = (grouped.groupBy("key", "component").agg(F.count("*").alias("size"))
            .groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("most")))
    others = grouped.join(most, "key").where("component <> most").drop("most")
    a, b = (df.select("key", *(F.col(c).alias(f"{c}_{end}") for c in ("id", "n", "at", "component", "sketch")))
            for df, end in ((others, "a"), (grouped, "b")))
    sizes = F.col("n_a") + F.col("n_b")
    left = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    enough = left * (100 + percent) >= sizes * percent
    differ = sum(F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_LONGS))
    alike = differ * (100 + percent) <= sizes * (100 - percent)
    return _pairs(a.join(b, "key").where((F.col("component_a") != F.col("component_b")) & enough & alike)
                  .select(F.col("id_a").alias("id"), F.col("id_b").alias("hub")))


def _pairs(members: DataFrame) -> DataFrame:
    return (members.where("id <> hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have that similarity, in per cent, or more."""
    if pairs.count() <= FEW_PAIRS:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = sets.join(F.broadcast(ends), "doc_id", "left_semi")
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b") - both).alias("all"))
            .where(F.col("both") * 100 >= F.col("all") * percent).select("a", "b"))


def group_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Documents are linked if their sets' similarity is `percent` or more;
    `component_id` is the least doc_id that links reach, and `kept` marks the
    document of that id. A null or blank text has no shingles and no links; one
    with fewer than five words is a single shingle. Rows that repeat a doc_id get
    the same component each; a null doc_id has a null component and is kept.
    Needs a checkpoint folder."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    steps = Steps(docs.sparkSession, "near-copies")
    keep = steps.keep
    signed = keep(signatures(docs, percent).withColumn("row", F.monotonically_increasing_id()))
    # Equal sets are one class, named by its least doc_id; only one row of each class is compared.
    classes = keep(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "digest")
                   .agg(F.min(F.struct("doc_id", "row")).alias("first"))
                   .select("n_shingles", "digest", F.col("first.doc_id").alias("id"), "first.row"))
    single = keep(signed.drop("digest").join(classes.select("row"), "row", "left_semi")
                  .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "keys", "rare", "sketch"))
    named = keep(signed.select("doc_id", "n_shingles", "digest")
                 .join(classes.drop("row"), ["n_shingles", "digest"], "left").drop("digest"))
    steps.drop(signed)
    buckets = single.select("id", F.posexplode("keys").alias("band", "key"))
    members = keep(_shared(buckets))
    sets = keep(shingle_sets(docs, members))

    tried = keep(_first_pairs(members))
    found = keep(components(_linked(tried, sets, percent)))
    fine = keep(_fine_buckets(members, found))
    turn, searching = 0, True
    while searching:
        grouped = fine.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
        pairs = keep(_further_pairs(grouped, turn).join(tried, ["a", "b"], "left_anti"))
        new = keep(_linked(pairs, sets, percent))
        turn, searching = turn + 1, not new.isEmpty()
        if searching:
            tried = tried.unionByName(pairs)
            found = keep(components(found.toDF("a", "b").unionByName(new)))
    steps.drop(sets)
    pairs = keep(_unmet_pairs(single, found, percent, keep).join(tried, ["a", "b"], "left_anti"))
    if not pairs.isEmpty():
        sets = keep(shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id"))))
        found = keep(components(found.toDF("a", "b").unionByName(_linked(pairs, sets, percent))))
    named = named.join(found, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
