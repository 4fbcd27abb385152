"""Near-copy groups against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np

from tests.conftest import data_dir
from uptake.llm import near_copies
from uptake.llm.components import components
from uptake.llm.near_copies import group_near_copies, sketch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """{doc_id: (set size, least id reachable)}, by an inverted index of shingles."""
    sets = {i: frozenset(shingles(t)) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen, index = {}, {}
    for i in sorted(sets):
        s = sets[i]
        if not s:
            continue
        if s in seen:
            parent[i] = seen[s]
            continue
        seen[s] = i
        shared = {}
        for x in s:
            for j in index.setdefault(x, []):
                shared[j] = shared.get(j, 0) + 1
            index[x].append(i)
        for j, both in shared.items():
            if 100 * both >= 85 * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, keys string")
    got = group_near_copies(docs).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == want[r.doc_id], r.doc_id
            assert r.kept == (r.component_id == r.doc_id)


def test_odd_rows_and_chains(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE  two\n"), (6, "one two three"), (7, "É é"), (8, "é é"),
            (None, "no id"), (9, "a b c d e"), (9, "a b c d e")]
    chain = rng.choices(words, k=200)
    for k in range(30):  # each is close to the one before, the ends share nothing
        rows.append((100 + k, " ".join(chain)))
        chain = chain[10:] + rng.choices(words, k=10)
    base = rng.choices(words, k=150)
    for k in range(300):  # near copies of one text, not all of them close to each other
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(150)] = rng.choice(words)
        rows.append((1000 - k, " ".join(copy)))
    check(spark, rows)


def test_pairs_among_texts_of_one_form(spark):
    rng = random.Random(4)
    form, rows = [f"w{i}" for i in range(200)], []
    for k in range(400):  # two texts share two of four entries; all others are just too different
        for copy in range(2):
            text = list(form)
            for place, entry in ((30, f"a{k}"), (70, f"b{k}"), (110, f"c{k}-{copy}"), (150, f"d{k}-{copy}")):
                text[place] = entry
            rows.append((2 * k + copy, " ".join(text)))
    rng.shuffle(rows)
    check(spark, rows)


def test_corpus(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, rows)


def test_nothing_to_group(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    check(spark, [(1, "all alone here with some words"), (2, None)])


def test_versions_of_one_id_are_all_searched(spark):
    rng = random.Random(5)
    first, second = (rng.choices([f"w{i}" for i in range(5000)], k=200) for _ in range(2))
    rows = [(9, " ".join(first)), (9, " ".join(second)), (20, " ".join(first[:-3])), (30, " ".join(second[2:])), (40, "else")]
    got = {r.doc_id: r.component_id for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {9: 9, 20: 9, 30: 9, 40: 40}


def test_bitmaps_differ_no_more_than_sets():
    rng = np.random.default_rng(6)
    for size in (1, 5, 100, 3000):
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        b = np.union1d(a[size // 3:], rng.integers(0, 2**63, size // 4, np.uint64))
        bits = sum(int(x).bit_count() for x in sketch(a) ^ sketch(b))
        assert bits <= len(np.setxor1d(a, b)) and (size > 100 or bits % 2 == len(np.setxor1d(a, b)) % 2)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (400, 600), (7, 7)], "a long, b long")
    want = {**dict.fromkeys(range(101), 0), **dict.fromkeys((400, 500, 600), 400)}
    for task_links in (1 << 20, 7):  # all in one task, and spread over many
        assert dict(map(tuple, components(links, task_links).collect())) == want


def test_texts_stay_in_place_when_others_go(spark, tmp_path):
    rows = [(i, f"text {i}", "x") for i in range(300)] + [(7, "again", None), (None, "no id", None), (301, None, "y")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    gone = spark.createDataFrame([(7,), (7,), (150,), (9999,), (None,)], "id long")
    left = near_copies.without(docs, gone)
    assert sorted(map(repr, left.collect())) == sorted(repr(r) for r in docs.collect() if r.doc_id not in (7, 150))
    assert left.columns == docs.columns
    # The first branch of the union keeps nearly all rows, and nothing in it is shuffled but the bitmaps.
    plan = left._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" not in plan
    assert near_copies.without(docs, gone.limit(0)).count() == len(rows)
