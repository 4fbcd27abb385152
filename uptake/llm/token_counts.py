"""Exact token counts of texts and of all their prefixes.

For byte-level BPE, the encoding of a prefix ends in a token that depends only
on a shorter prefix's last token. So one pass over a piece of text gives the
token count at every prefix, and questions such as "where to cut for this
budget" need no further encoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from uptake.llm.batches import text_slices, texts_of
from uptake.llm.bpe import PATTERN
from uptake.llm.pieces import PieceTable, byte_letters, sums, tokenizer_of

PAIRS_KEPT = 2_000_000


class PrefixCounter:
    """Token counts of a piece's prefixes, one for each length in characters."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.vocab = tokenizer.get_vocab(with_added_tokens=False)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.longest = max(map(len, self.vocab))
        self.letters, self.split = byte_letters(), regex.compile(PATTERN)
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}

    def _follows(self, before: str, token: str) -> bool:
        """Whether BPE leaves the two tokens apart, and each whole."""
        key = before, token
        if (known := self.fits.get(key)) is None:
            if len(self.fits) > PAIRS_KEPT:
                self.fits.clear()
            found = [t.value for t in self.model.tokenize(before + token)]
            known = self.fits[key] = found == ([before, token] if before else [token])
        return known

    def _of_word(self, word: str) -> list[int]:
        """Counts for the prefixes of a single pre-token."""
        if (known := self.words.get(word)) is not None:
            return known
        if len(self.words) > PAIRS_KEPT // 4:
            self.words.clear()
        text = word.encode().decode("latin-1").translate(self.letters)
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if token in self.vocab and self._follows(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        if len(text) > len(word):  # only where a character ends
            ends = np.cumsum([len(c.encode()) for c in word])
            counts = [0, *(counts[e] for e in ends)]
        self.words[word] = counts[1:]
        return counts[1:]

    def of_piece(self, piece: str) -> list[int]:
        if any(s in piece for s in self.special):
            return [len(self.tokenizer.encode(piece[:k], add_special_tokens=False).ids)
                    for k in range(1, len(piece) + 1)]
        counts: list[int] = []
        for match in self.split.finditer(piece):
            word, before = match[0], counts[-1] if counts else 0
            own = self._of_word(word)
            if word in ("'re", "'ve", "'ll"):  # cut short, they split into mark and letter
                own = [1, 2, own[-1]]
            counts += [before + n for n in own]
        space = len(piece) - len(piece.lstrip())
        if space > 1:  # a run of white space at the end of a text is a single pre-token
            counts[:space] = self._of_word(piece[:space])
        return counts


@lru_cache(maxsize=1)
def prefix_table(tokenizer_path: str) -> PieceTable:
    """Kept from task to task by a Python worker."""
    counter = PrefixCounter(tokenizer_of(tokenizer_path))
    return PieceTable(lambda new: map(counter.of_piece, new))


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, fits_chars) for each row of `docs` (doc_id, text).

    `fits_chars` is the length of the longest prefix that encodes to at most
    `budget` tokens. A null or empty text counts 0. Special tokens in a text are
    taken as the tokenizer's default has it. Repeated and null doc_ids keep a row
    each; other columns are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_table(tokenizer_path)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            values, sizes, pieces = table.lookup(texts)
            last = np.where(sizes > 0, values[np.maximum(np.cumsum(sizes) - 1, 0)] if len(values) else 0, 0)
            totals = sums(last, pieces)
            fits = np.fromiter(map(len, texts), np.int64, len(texts))
            stop, piece = np.cumsum(fits), np.cumsum(pieces)
            for k in np.flatnonzero(totals > budget):
                own = slice(piece[k] - pieces[k], piece[k])
                before = np.cumsum(last[own]) - last[own]
                counts = values[stop[k] - fits[k]:stop[k]] + np.repeat(before, sizes[own])
                fits[k] = np.flatnonzero(np.append(0, counts) <= budget)[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(totals), pa.array(fits)], ["doc_id", "n_bytes", "n_tokens", "fits_chars"])

    docs = docs.select("doc_id", "text")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {doc_type}, n_bytes long, n_tokens long, fits_chars long")
