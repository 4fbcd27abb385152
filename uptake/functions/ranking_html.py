"""Rows of the ranking tables of an HTML page, with the standard library only.

This module is shipped to executors by value together with the UDF that
uses it, so it imports nothing from this package.  See
``uptake.operators.ranking`` for the selection rules.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd

HEADING = "Page Hit Ranking"
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
         "meta", "param", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "cls", "parent", "texts", "children", "table_rows")

    def __init__(self, tag, cls, parent):
        self.tag, self.cls, self.parent = tag, cls, parent
        self.texts: list[str] = []
        self.children: list[_Node] = []
        self.table_rows: list[_Node] = []


class _RankingParser(HTMLParser):
    """Builds a light element tree of tables, rows and cells.

    ``html.parser`` does not close implied tags, so a ``tr`` closes an open
    row and a ``td``/``th`` an open cell of the same table, and an end tag
    closes every element opened after its match.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", None, None)
        self.cur = self.root
        self.tables: list[_Node] = []

    def _close_to(self, tags, stop=("table",)):
        node = self.cur
        while node is not self.root and node.tag not in stop:
            if node.tag in tags:
                self.cur = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_to({"td", "th"}, stop=("table", "tr"))
        elif tag == "tr":
            self._close_to({"tr"})
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v
                break
        node = _Node(tag, cls, self.cur)
        self.cur.children.append(node)
        if tag == "table":
            self.tables.append(node)
        if tag == "tr" and self.cur.tag == "table":
            self.cur.table_rows.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.cur.tag == tag:
            self.cur = self.cur.parent

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root:
            if node.tag == tag:
                self.cur = node.parent
                return
            if node.tag == "table":  # a stray end tag doesn't close what encloses the table
                return
            node = node.parent

    def handle_data(self, data):
        self.cur.texts.append(data)
        self.cur.children.append(data)


def _first_text(node: _Node):
    for child in node.children:
        if isinstance(child, str):
            return child
    return None


def _cells(row: _Node, tag: str, cls: str):
    return [c for c in row.children
            if isinstance(c, _Node) and c.tag == tag and c.cls == cls]


def _is_ranking(table: _Node) -> bool:
    if table.cls != "News":
        return False
    for row in table.table_rows:
        for th in row.children:
            if isinstance(th, _Node) and th.tag == "th" and \
                    any(t == HEADING for t in th.texts):
                return True
    return False


def ranking_rows_of(html: str | None) -> list[dict]:
    """Candidate rows of every ranking table of a page, in document order."""
    if not html:
        return []
    parser = _RankingParser()
    parser.feed(html)
    parser.close()
    rows = []
    for table in parser.tables:
        if not _is_ranking(table):
            continue
        for row in table.table_rows:
            name = None
            for cell in _cells(row, "td", "phr2"):
                for a in cell.children:
                    if isinstance(a, _Node) and a.tag == "a":
                        name = _first_text(a) or ""
                        break
                if name is not None:
                    break
            if name is None:
                continue
            ranks = _cells(row, "th", "phr1")
            hits = _cells(row, "td", "phr3")
            rows.append({
                "position": len(rows) + 1, "name": name,
                "rank_text": _first_text(ranks[0]) if ranks else None,
                "hits_text": _first_text(hits[0]) if hits else None,
            })
    # Rows are reported in document order across tables.
    return rows


def rows_of_pages(bodies: pd.Series) -> pd.Series:
    """Candidate rows of each page of a batch (the body of a pandas UDF)."""
    return bodies.map(ranking_rows_of)
