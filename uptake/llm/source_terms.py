"""How the words of each source differ from those of other sources in its language.

Terms are counted by fixed-width digests; their text isn't shuffled with the
counts. The least and the greatest term of each digest that may matter are looked
up afterwards. Where these two differ, several terms share the digest, and those
alone are counted again by their text. Results get their text at the very end."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.batches import text_slices
from uptake.llm.steps import Steps

#: Terms are runs of letters A to Z, in lower case, and of bytes beyond ASCII. Any other byte becomes a space.
TERM_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint8)
SLICE_BYTES = 16 << 20
#: Counting takes more memory than listing terms, some 20 times the text.
COUNTED_BYTES = 8 << 20
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
#: Size of the bitmap that tells wanted digests. It has at most 2^20 rows, however many digests there are.
FILTER_BITS = 1 << 26
TERM_KEY = ["lang", "digest", "term"]
GROUP_KEY = ["lang", "source"]


def _split(texts: pa.StringArray) -> pa.ListArray:
    """Terms of each text, with empty strings among them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = TERM_BYTES[np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]]
    return pc.split_pattern(pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)), " ")


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    starts = np.flatnonzero(np.append(np.ones(len(ordered[:1]), bool), ordered[1:] != ordered[:-1]))
    return ordered[starts], np.diff(starts, append=len(ordered))


def tally(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences and documents, to be summed over rows of equal keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=COUNTED_BYTES):
            lists = _split(batch.column("text"))
            words = lists.flatten().dictionary_encode()
            many = max(len(words.dictionary), 1)
            # One number for document and word. There are many, so it is worked on in place.
            pairs = pc.list_parent_indices(lists).to_numpy() * many
            pairs += words.indices.to_numpy()
            pairs.sort()
            groups = pa.StructArray.from_arrays([batch.column(k) for k in GROUP_KEY], GROUP_KEY).to_pylist()
            number = {g: k for k, g in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
            group = np.array([number[g["lang"], g["source"]] for g in groups], np.int64)
            held, times = _runs(pairs)
            keys = group[held // many] * many + held % many
            order = np.argsort(keys, kind="stable")
            keys, documents = _runs(keys[order])
            n = np.add.reduceat(times[order], np.cumsum(documents) - documents) if len(keys) else documents
            lang, source = (pa.array([g[k] for g in number], pa.string()).take(pa.array(keys // many)) for k in (0, 1))
            rows = pa.RecordBatch.from_arrays(
                [lang, source, words.dictionary.take(pa.array(keys % many)), pa.array(n), pa.array(documents)],
                ["lang", "source", "term", "n", "documents"])
            yield rows.filter(pc.not_equal(rows.column("term"), ""))

    return docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def vocabulary(docs: DataFrame) -> DataFrame:
    """(term) with fewer repeats than the texts have."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            terms = _split(batch.column("text")).flatten().unique()
            yield pa.RecordBatch.from_arrays([terms.filter(pc.not_equal(terms, ""))], ["term"])

    return docs.select("text").mapInArrow(distinct, "term string")


def _maybe_among(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """`rows` without most of those whose digest isn't in `digests`."""
    word = F.shiftright(F.col("digest").bitwiseAND(F.lit(FILTER_BITS - 1)), 6)
    bits = (digests.select(word.alias("word"), F.expr("shiftleft(1L, int(digest & 63))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    return (rows.withColumn("word", word).join(F.broadcast(bits), "word")
            .where("(shiftrightunsigned(bits, int(digest & 63)) & 1) = 1").drop("word", "bits"))


def frequent_terms(docs: DataFrame, steps: Steps, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, digest, term, n, total) of terms that enough documents of
    the language hold, and the text (digest, text) of each digest.

    `term` is empty unless several terms share the digest; `total` counts all sources."""
    words, terms = (rows.withColumn("digest", digest(F.col("term"))) for rows in (tally(docs), vocabulary(docs)))

    def frequent(rows: DataFrame) -> DataFrame:
        counts = steps.keep(rows.groupBy("source", *TERM_KEY).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
        kept = (counts.groupBy(TERM_KEY).agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
                .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
        return counts.drop("documents").join(kept, TERM_KEY)

    counts = steps.keep(frequent(words.withColumn("term", F.lit(""))))
    texts = steps.keep(_maybe_among(terms, counts).distinct()
                       .groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("greatest")))
    shared = texts.where("text != greatest").select("digest")
    again = frequent(_maybe_among(words, shared)).join(shared, "digest")
    return counts.join(shared, "digest", "left_anti").unionByName(again), texts.drop("greatest")


def _share(n: Column | int, size: Column, terms: Column) -> Column:
    """Smoothed share of a term, in units of 1 / SCALE; null if the language keeps no term."""
    scaled = (F.lit(n).cast("decimal(19,0)") + 1) * F.lit(SCALE)
    return 1 + F.call_function("div", scaled, F.nullif((size + terms).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(docs: DataFrame, top: int = 200, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart.

    Part `pair` compares it with each other source of its language, over all kept
    terms; part `term` lists the `top` terms that it uses more than its language does.
    `value` is the squared difference of smoothed shares over the second share. Ranks
    start at 1 for the greatest value; ties go by item. A null text, lang or source
    counts as empty. Sources without terms are compared too. `docs` needs these
    three columns; others are left out, and each row counts as a document."""
    steps = Steps(docs.sparkSession, "source-terms")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, texts = frequent_terms(docs, steps, digest)
    langs = (counts.select(*TERM_KEY, "total").distinct()
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")))
    sizes = counts.groupBy(GROUP_KEY).agg(F.sum("n").alias("size"), F.count("*").alias("held"))
    groups = steps.keep(docs.select(GROUP_KEY).distinct().join(sizes, GROUP_KEY, "left").join(langs, "lang", "left")
                        .na.fill(0, ["size", "held", "terms", "lang_size"])
                        .withColumn("unused", _share(0, F.col("size"), F.col("terms"))))
    shares = steps.keep(counts.join(groups, GROUP_KEY)
                        .select(*TERM_KEY, "source", "unused", _share(F.col("n"), F.col("size"), F.col("terms")).alias("p"),
                                _share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("q")))
    return _compared(shares, groups).unionByName(_outstanding(shares, texts, top))


def _compared(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Part `pair`. Most terms are missing from both sources or from one, and all
    those of equal counts add the same. Only terms in both are looked at singly."""
    key = ["lang", "source", "item"]
    others = groups.select("lang", F.col("source").alias("item"), F.col("held").alias("item_held"),
                           F.col("unused").alias("item_unused"))
    pairs = groups.join(others, "lang").where("source != item")
    neither = pairs.select(*key, F.coalesce((F.col("terms") - F.col("held") - F.col("item_held"))
                                            * _gap(F.col("unused"), F.col("item_unused")), F.lit(0)).alias("value"))
    levels = shares.groupBy(*GROUP_KEY, "p").agg(F.count("*").alias("many"))
    first = (levels.join(pairs, GROUP_KEY)
             .select(*key, (F.col("many") * _gap(F.col("p"), F.col("item_unused"))).alias("value")))
    second = (levels.withColumnRenamed("source", "item").join(pairs, ["lang", "item"])
              .select(*key, (F.col("many") * _gap(F.col("unused"), F.col("p"))).alias("value")))
    one = shares.select(*TERM_KEY, "source", "p", "unused")
    two = shares.select(*TERM_KEY, F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("item_unused"))

    def correction(p: str, q: str, unused: str, item_unused: str) -> Column:
        p, q, unused, item_unused = map(F.col, (p, q, unused, item_unused))
        return F.sum(_gap(p, q) - _gap(p, item_unused) - _gap(unused, q) + _gap(unused, item_unused))

    both = (one.join(two, TERM_KEY).where("source < item").groupBy(key)
            .agg(correction("p", "q", "unused", "item_unused").alias("there"),
                 correction("q", "p", "item_unused", "unused").alias("back")))
    both = both.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))))
    total = (neither.unionByName(first).unionByName(second).unionByName(both)
             .groupBy(key).agg(F.sum("value").alias("value")))
    order = Window.partitionBy(GROUP_KEY).orderBy(F.desc("value"), "item")
    return total.select(*GROUP_KEY, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _outstanding(shares: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    """Part `term`. Only terms that reach the last listed value get their text."""
    above = (shares.where("p > q")
             .select(*GROUP_KEY, "digest", "term", _gap(F.col("p"), F.col("q")).alias("value")))
    by_value = Window.partitionBy(GROUP_KEY).orderBy(F.desc("value"))
    least = (above.select(*GROUP_KEY, "value", F.row_number().over(by_value).alias("rank")).where(F.col("rank") <= top)
             .groupBy(GROUP_KEY).agg(F.min("value").alias("least")))
    listed = above.join(least, GROUP_KEY).where("value >= least").join(texts, "digest")
    item = F.when(F.col("term") == "", F.col("text")).otherwise(F.col("term"))
    order = Window.partitionBy(GROUP_KEY).orderBy(F.desc("value"), "item")
    return (listed.select(*GROUP_KEY, F.lit("term").alias("part"), item.alias("item"), "value")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
