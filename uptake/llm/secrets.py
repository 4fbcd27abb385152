"""Find credentials in texts: by fixed rules, and by formats learned from what the rules find.

The rules' matches are labelled examples of each kind of credential. A
probabilistic automaton per kind learns their format; others learn what ordinary
long numbers and long words look like. Every long string that no rule caught is then
scored, and reported if a credential format explains it well and better."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.automata import Automaton, learn
from uptake.llm.batches import text_slices, texts_of

#: Kinds in order of report, with their patterns. The part that names a secret is matched in either case.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")
ORDINARY = ("digits", "letters")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
EXAMPLES = 400
#: How far below the least likely example a string may score; examples fit the automaton best.
SLACK = 0.1
REDACTED = "[secret]"

Span = tuple[int, int, int]  # start, position in KINDS, end


def rule_spans(text: str) -> list[Span]:
    """Matches of the rules by start, then kind; positions in characters, end exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Long strings apart from `spans`."""
    at = 0
    ends = []  # of the spans so far, the furthest
    for _, _, end in spans:
        ends.append(max(end, ends[-1] if ends else 0))
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and ends[at] <= m.start():
            at += 1
        if at == len(spans) or min(s[0] for s in spans[at:at + 3]) >= m.end():
            yield m


@dataclass
class Formats:
    """Learned automata by kind, with the least likelihood that a credential has."""

    credentials: dict[str, tuple[Automaton, float]]
    ordinary: list[Automaton]

    def is_credential(self, text: str) -> bool:
        usual = max((a.log_likelihood(text) for a in self.ordinary), default=float("-inf"))
        return any((score := a.log_likelihood(text)) >= least and score > usual
                   for a, least in self.credentials.values())


def labelled(docs: DataFrame) -> DataFrame:
    """(kind, value): every credential that a rule finds, and other long strings of only
    digits or only letters."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = set()
            for text in texts_of(batch):
                spans = rule_spans(text)
                for start, kind, end in spans:
                    value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                    found.add((KINDS[kind], value))
                found.update((ORDINARY[m[0].isalpha()], m[0]) for m in candidates(text, spans)
                             if m[0].isalpha() or m[0].isdigit())
            yield pa.RecordBatch.from_pydict({"kind": pa.array([k for k, _ in found], pa.string()),
                                              "value": pa.array([v for _, v in found], pa.string())})

    return docs.select("text").mapInArrow(values, "kind string, value string")


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> Formats:
    """Learn from up to `examples` distinct strings of each kind, drawn by hash from all documents."""
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample = (labelled(docs).withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= examples)
              .select("kind", F.substring("value", 1, 256).alias("value")).distinct().collect())
    by_kind: dict[str, list[str]] = {}
    for row in sample:
        by_kind.setdefault(row.kind, []).append(row.value)
    learned = {kind: learn(values) for kind, values in by_kind.items()}
    ordinary = [learned.pop(kind) for kind in ORDINARY if kind in learned]
    return Formats({kind: (a, min(map(a.log_likelihood, by_kind[kind])) - SLACK) for kind, a in learned.items()},
                   ordinary)


def all_spans(text: str, formats: Formats) -> tuple[list[Span], list[Span]]:
    """(spans of the rules, those and the strings of a learned format)."""
    base = rule_spans(text)
    more = [(m.start(), 3, m.end()) for m in candidates(text, base) if formats.is_credential(m[0])]
    return base, sorted(base + more)


SPAN_TYPE = "array<struct<start:int,kind:string,end:int>>"


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """(doc_id, base, spans) for each row of `docs` (doc_id, text).

    `base` holds the spans of the rules, `spans` those and the ones found by
    format. A null or empty text has none. Repeated and null doc_ids keep a row
    each; other columns are left out."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [all_spans(t, formats) for t in texts_of(batch)]
            columns = [pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in own[i]] for own in found], span)
                       for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    docs = docs.select("doc_id", "text")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {doc_type}, base {SPAN_TYPE}, spans {SPAN_TYPE}")


def redact(docs: DataFrame, formats: Formats) -> DataFrame:
    """`docs` with each secret in `text` replaced by a mark; null texts stay null."""

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: t if t is None else redacted(t, all_spans(t, formats)[1]))

    return docs.withColumn("text", cleaned("text"))


def redacted(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])
