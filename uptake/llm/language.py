"""Language identification by words, with back-off to character n-grams.

A word that training texts hold is scored by its log frequency in each
language. Any other word is scored by its longest character n-grams that are
known: the mean over those of length 5, else 4, and so on."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.batches import text_slices, texts_of

WORD = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
LONGEST = 5
DOCS_PER_LANGUAGE = 2000
WORDS_PER_LANGUAGE = 100_000
MEMO_WORDS = 100_000
#: Added to the cost of the rarest known unit for one that a language lacks.
ABSENT = 1.0
#: Words that count towards certainty; those of a text depend on each other.
EVIDENCE = 20


def word_counts(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE,
                words_per_language: int = WORDS_PER_LANGUAGE) -> DataFrame:
    """(lang, word, n) from about `docs_per_language` labelled documents of each language.

    `lang` has few values, whose counts are broadcast. Documents are drawn by a hash of their text; a language with fewer gives all.
    Only the `words_per_language` most frequent words are kept."""
    docs = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    share = docs.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    drawn = docs.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    words = (drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return words.withColumn("rank", rank).where(F.col("rank") <= words_per_language).drop("rank")


class LanguageModel:
    """Costs (negative log10 frequencies) of words and n-grams in each language."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]):
        """`counts` has (language, word, number) without repeats."""
        words: dict[str, tuple[list[str], list[int]]] = {}
        for lang, word, n in counts:
            own = words.setdefault(lang, ([], []))
            own[0].append(word)
            own[1].append(n)
        self.languages = sorted(words)
        #: By length (0: whole words): row numbers, and costs by row and language.
        self.costs = [self._table(words, size) for size in range(LONGEST + 1)]

    def _table(self, words: dict[str, tuple[list[str], list[int]]], size: int) -> tuple[dict[str, int], np.ndarray]:
        rows: dict[str, int] = {}
        columns = []
        for lang in self.languages:
            at, n = array("i"), array("d")
            for word, count in zip(*words[lang], strict=True):
                padded = f" {word} "
                units = [padded[i:i + size] for i in range(len(padded) - size + 1)] if size else [word]
                at.extend(rows.setdefault(u, len(rows)) for u in units)
                n.extend([count] * len(units))
            columns.append(np.bincount(np.asarray(at), np.asarray(n)) if at else np.zeros(0))
        table = np.zeros((len(rows), len(columns)), np.float32)
        for k, column in enumerate(columns):
            table[:len(column), k] = column
        with np.errstate(divide="ignore"):
            cost = -np.log10(table / np.maximum(table.sum(0), 1))
        absent = np.where(np.isinf(cost), 0, cost).max(0, initial=0) + ABSENT
        return rows, np.where(np.isinf(cost), absent, cost).astype(np.float32)

    def cost_of(self, word: str) -> np.ndarray | None:
        """Cost by language, or None if no part of the word is known."""
        rows, cost = self.costs[0]
        if (row := rows.get(word)) is not None:
            return cost[row]
        padded = f" {word} "
        for size in range(LONGEST, 0, -1):
            rows, cost = self.costs[size]
            known = [rows[g] for i in range(len(padded) - size + 1) if (g := padded[i:i + size]) in rows and g != " "]
            if known:
                return np.add.reduce(cost.take(known, 0)) / len(known)
        return None

    @cached_property
    def scorer(self) -> Scorer:
        """Kept with the model by each Python worker."""
        return Scorer(self)

    def __getstate__(self):
        return {"languages": self.languages, "costs": self.costs}


def train(docs: DataFrame, **bounds: int) -> LanguageModel:
    """Learn from `docs` (text, lang); rows without either are ignored."""
    return LanguageModel(word_counts(docs, **bounds).toLocalIterator())


class Scorer:
    """Predicts texts. Words of the model are looked up in its table; the costs of others that
    were met are remembered."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.others: dict[str, int] = {}
        #: The last column is 0 for a word of which nothing is known.
        self.costs = np.zeros((MEMO_WORDS, len(model.languages) + 1), np.float32)

    def row(self, word: str) -> int:
        """The row of a word that the model lacks."""
        if (row := self.others.get(word)) is None:
            row = self.others[word] = len(self.others)
            cost = self.model.cost_of(word)
            self.costs[row, :-1], self.costs[row, -1] = (0, 0) if cost is None else (cost, 1)
        return row

    def predict(self, text: str) -> tuple[str, float]:
        words = WORD.findall(text.lower())
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        known, cost = self.model.costs[0]
        rows = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        costs, n = np.zeros(len(self.model.languages)), len(words)
        for start in range(0, len(words), MEMO_WORDS):
            part = rows[start:start + MEMO_WORDS]
            missing = np.flatnonzero(part < 0).tolist()
            if len(self.others) + len(missing) > MEMO_WORDS:
                self.others.clear()
            found = cost.take(part, 0, mode="clip")
            if missing:
                others = self.costs.take([self.row(words[start + i]) for i in missing], 0)
                found[missing] = others[:, :-1]
                n -= len(missing) - int(others[:, -1].sum())
            costs += found.sum(0, dtype=np.float64)
        if not n:
            return self.model.languages[0], 0.0
        weight = np.exp((costs.min() - costs) / n * min(n, EVIDENCE) * math.log(10))
        best = int(np.argmin(costs))
        return self.model.languages[best], float(weight[best] / weight.sum())


def identify(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """`docs` with the columns `lang_pred` and `score`, and without `text` unless it is to be kept.

    A text that is null or has no letters is `und` with score 0. One with letters
    of which the model knows nothing also scores 0. Ties go to the first language
    by name. Repeated and null doc_ids keep a row each."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.value.scorer
        for batch in text_slices(batches):
            langs, scores = zip(*map(scorer.predict, texts_of(batch)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(langs), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    kept = [c for c in docs.columns if keep_text or c != "text"]
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.mapInArrow(predict, f"{types}lang_pred string, score double")


def fold(doc_id: Column) -> Column:
    """0, 1 or 2 by a checksum of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3
