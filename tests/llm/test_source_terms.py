"""Divergence of sources against a plain version, on made-up texts and on the corpus."""

import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from uptake.llm import queries, source_terms


def plainly(rows, top):
    count, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((x or "" for x in row) for row in rows):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        count[lang, source].update(terms)
        holders[lang].update(set(terms))
        groups.add((lang, source))
    share, total = {}, {}
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        own = sorted(g for g in groups if g[0] == lang)
        total[lang] = Counter({t: sum(count[g][t] for g in own) for t in kept})
        for g, of in [*((g, count[g]) for g in own), (lang, total[lang])]:
            size = sum(of[t] for t in kept) + len(kept)
            share[g] = {t: 1 + 10**9 * (of[t] + 1) // size for t in kept}
    for lang, source in groups:
        p, q = share[lang, source], share[lang]
        pairs = [(o, sum((p[t] - r[t]) ** 2 // r[t] for t in p)) for (other, o) in groups
                 if other == lang and o != source for r in [share[lang, o]]]
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in p if count[lang, source][t] and p[t] > q[t]]
        for part, found in ("pair", pairs), ("term", terms):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            for rank, (item, value) in enumerate(found if part == "pair" else found[:top], 1):
                yield lang, source, part, item, value, rank


WORDS = "The the THE é É Ünder under x_y x-y 12a3b ~ naïve 日本 🙂 and And of or".split()
ROWS = [*((lang, source, " ".join(WORDS[(k * j) % len(WORDS)] for j in range(k % 9)))
          for k, (lang, source) in enumerate([("en", "a"), ("en", "b"), ("en", None), ("fr", "a"), ("fr", "b")] * 12)),
        ("en", "a", None), (None, "a", "alone"), ("es", "z", ""), ("es", "y", None), ("en", "mute", "!!"),
        *[("en", "b", "same row again")] * 4]


@pytest.mark.parametrize("top", [3, 200])
@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.pmod(F.xxhash64(term), F.lit(3)), lambda term: F.lit(7).cast("long")])
def test_terms_that_share_digests_are_told_apart(spark, top, digest):
    docs = spark.createDataFrame([(*row, 1, "x") for row in ROWS], "lang string, source string, text string, n int, term string")
    got = source_terms.divergence(docs, top, digest).collect()
    assert sorted(map(tuple, got)) == sorted(plainly(ROWS, top))


def test_empty_table(spark):
    assert source_terms.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_corpus(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("lang", "source", "text").collect()
    got = queries.source_divergence(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, got)) == sorted(plainly(docs, 200))


def test_counting_takes_little_memory_at_once():
    """Texts that come together are still worked on in small parts."""

    class Texts:
        def mapInArrow(self, count, _):
            text = " ".join(f"{WORDS[k % 3]}{chr(97 + k % 26)}" for k in range(1000))
            columns = [["en"] * 3000, ["web"] * 3000, [text] * 3000]
            return count(iter([pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "text"])]))

    tracemalloc.start()
    try:
        n = sum(sum(b["n"].to_pylist()) for b in source_terms.tally(Texts()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 3_000_000 and peak < 100 << 20
