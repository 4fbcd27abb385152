"""Ranking pages built here (made-up distributions) against the selection rules."""

import datetime as dt

import pytest

from uptake.functions.ranking_html import ranking_rows_of
from uptake.operators import ranking as R

URL = "https://rank.distros.test/index.php?dataspan=1"
ROW = ('<tr><th class="phr1">{r}</th><td class="phr2"><a href="x">{n}</a></td>'
       '<td class="phr3">{h}<img src="up.png"></td></tr>')


def page(rows, cls="News", heading="Page Hit Ranking", tbody=False, wrap=False):
    body = "".join(ROW.format(r=r, n=n, h=h) for r, n, h in rows)
    if tbody:
        body = f"<tbody>{body}</tbody>"
    table = (f'<table class="{cls}"><tr><th colspan="3">{heading}</th></tr>{body}</table>')
    if wrap:
        table = f'<table class="layout"><tr><td>{table}</td></tr></table>'
    return f"<html><body><table class='News'><tr><td>x</td></tr></table>{table}</body></html>"


SAMPLE = [(1, "Alphabet OS", "2900"), (2, "Alpha", " 410 ")]


def test_rows_in_document_order():
    rows = ranking_rows_of(page(SAMPLE))
    assert [(r["position"], r["name"], r["rank_text"], r["hits_text"]) for r in rows] == [
        (1, "Alphabet OS", "1", "2900"), (2, "Alpha", "2", " 410 ")]


@pytest.mark.parametrize("kwargs", [dict(cls="News wide"), dict(heading="Other"),
                                    dict(tbody=True)])
def test_not_a_ranking_table(kwargs):
    assert ranking_rows_of(page(SAMPLE, **kwargs)) == []


def test_nested_table_same_rows():
    assert ranking_rows_of(page(SAMPLE, wrap=True)) == ranking_rows_of(page(SAMPLE))


def test_broken_or_empty_pages():
    assert ranking_rows_of(None) == [] and ranking_rows_of("") == []
    assert ranking_rows_of("<table class='News'><tr><th>Page Hit Ranking") == []


def _stats(spark, html, queries):
    targets = spark.createDataFrame(
        [(f"t{i}", "distrowatch", "alpha", None, q) for i, q in enumerate(queries)],
        "target_id string, source string, org string, name string, query string")
    responses = spark.createDataFrame([(URL, dt.datetime(2026, 11, 1), html)],
                                      "url string, fetched_at timestamp, body string")
    got = R.page_rank_pairs(targets, responses).collect()
    return {r.target_id: (r.rank, r.hits, r.error) for r in got}


def test_page_rank_matching(spark):
    s = _stats(spark, page(SAMPLE), ["alpha", "^alpha$", "ALPHA", None, "(bad", "ghost", ""])
    assert s["t0"] == (1, 2900, None)
    assert s["t1"] == (2, 410, None)
    assert s["t2"] == (1, 2900, None)
    assert s["t3"] == (1, 2900, None)
    assert s["t4"] == (None, None, "bad_query")
    assert s["t5"] == (None, None, "not_found")
    assert s["t6"] == (1, 2900, None)


def test_page_rank_bad_hits(spark):
    s = _stats(spark, page([(1, "Alpha", "1,234")]), ["alpha"])
    assert s["t0"] == (None, None, "bad_value")


def test_table_rows_and_leaderboard(spark):
    responses = spark.createDataFrame(
        [(URL, dt.datetime(2026, 11, 1), page(SAMPLE)),
         (URL, dt.datetime(2026, 11, 2), page([(1, "Alpha", "9"), (2, "Alphabet OS", "x")])),
         (URL, dt.datetime(2026, 11, 3), "<html>no table</html>")],
        "url string, fetched_at timestamp, body string")
    rows = R.ranking_table_rows(responses).collect()
    assert len(rows) == 4
    assert {(r.name, r.hits) for r in rows if r.fetched_at.day == 2} == {
        ("Alpha", 9), ("Alphabet OS", None)}
    board = R.ranking_leaderboard(responses, 10).orderBy("position").collect()
    assert [(b.position, b.name, b.rank) for b in board] == [(1, "Alpha", 1), (2, "Alphabet OS", 2)]
    movers = {m.name: (m.pages, m.first_rank, m.last_rank, m.climb)
              for m in R.ranking_movers(responses).collect()}
    assert movers["Alpha"] == (2, 2, 1, 1) and movers["Alphabet OS"] == (2, 1, 2, -1)


def _brute_rows(html):
    """Rows of the landed pages by regular expressions: enough for their
    regular markup, and independent of the parser."""
    import re
    rows = []
    for m in re.finditer(r'<table class="News"(?: [^>]*)?>(.*?)</table>', html, re.S):
        block = m.group(1)
        if "<tbody" in block or not re.search(r"<th[^>]*>Page Hit Ranking</th>", block):
            continue
        for r in re.finditer(r'<th class="phr1">([^<]*)</th>\s*<td class="phr2"><a[^>]*>([^<]*)'
                             r'</a></td>\s*<td class="phr3"[^>]*>([^<]*)', block):
            rank, name, hits = r.groups()
            as_int = (lambda t: int(t.strip()) if re.fullmatch(r"\s*[0-9]+\s*", t) else None)
            rows.append((name, as_int(rank), as_int(hits)))
    return rows


def test_table_rows_match_brute_force_on_landed_pages(spark, tables_dir):
    from uptake.sources.tables import load
    responses = load(spark, tables_dir, "responses")
    pages = responses.where(f"url = '{URL}'").dropDuplicates().collect()
    assert pages
    got = {}
    for r in R.ranking_table_rows(responses).collect():
        got.setdefault(r.fetched_at, []).append((r.position, r.name, r.rank, r.hits))
    for p in pages:
        want = _brute_rows(p.body or "")
        mine = [(n, rk, h) for _, n, rk, h in sorted(got.get(p.fetched_at, []))]
        assert mine == want, p.fetched_at


def test_page_rank_matches_brute_force_on_landed_pages(spark, tables_dir):
    import re
    from uptake.sources.tables import load
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    pages = responses.where(f"url = '{URL}'").dropDuplicates().collect()
    want = {}
    for t in targets.where("source = 'distrowatch'").collect():
        pattern = t.query if t.query else t.org
        for p in pages:
            try:
                rx = re.compile(pattern, re.I)
            except (re.error, TypeError):
                want[(t.target_id, p.fetched_at)] = (None, None, "bad_query")
                continue
            hit = next((r for r in _brute_rows(p.body or "") if rx.search(r[0])), None)
            if hit is None:
                want[(t.target_id, p.fetched_at)] = (None, None, "not_found")
            elif hit[1] is None or hit[2] is None:
                want[(t.target_id, p.fetched_at)] = (None, None, "bad_value")
            else:
                want[(t.target_id, p.fetched_at)] = (hit[1], hit[2], None)
    got = {(r.target_id, r.fetched_at): (r.rank, r.hits, r.error)
           for r in R.page_rank_pairs(targets, responses).collect()}
    assert got == want
