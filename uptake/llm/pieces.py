"""Tokenise a text by its space-separated pieces, each distinct one only once.

In byte-level BPE with the usual split pattern, a pre-token never spans the
place between a character and a space after it, so the pieces between such
places can be encoded apart. Natural text repeats most of its pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from uptake.llm.bpe import PATTERN

PIECES_KEPT = 1_000_000
SPACES = re.compile(r"\s ")
AT_SPACE = re.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return Tokenizer.from_file(path)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    where it prints, else the next one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + n) for n in range(256))
    return {b: chr(b) if b in prints else next(others) for b in range(256)}


class WordEncoder:
    """Ids of pieces by the tokenizer's own model, word by word, which spares
    building an encoding with offsets for each piece."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.letters, self.split = byte_letters(), regex.compile(PATTERN)
        self.known: dict[str, list[int]] = {}

    def _of_word(self, word: str) -> list[int]:
        if (ids := self.known.get(word)) is None:
            if len(self.known) > PIECES_KEPT:
                self.known.clear()
            text = word.encode().decode("latin-1").translate(self.letters)
            ids = self.known[word] = [t.id for t in self.model.tokenize(text)]
        return ids

    def ids(self, piece: str) -> list[int]:
        if any(s in piece for s in self.special):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if piece[1:].isalpha() and piece[0] == " ":
            return self._of_word(piece)
        return [i for word in self.split.findall(piece) for i in self._of_word(word)]


class _Numbers(dict):
    """Numbers keys in order of their first use; `new` lists those not yet worked on."""

    def __init__(self):
        super().__init__()
        self.new: list[str | tuple[str]] = []

    def __missing__(self, key):
        self.new.append(key)
        self[key] = n = len(self)
        return n


class PieceTable:
    """A list of numbers for each piece of text, computed at its first use.

    `compute` maps pieces to lists. The table starts anew when it holds more than
    `limit` pieces, which bounds its memory and leaves results as they are."""

    def __init__(self, compute: Callable[[list[str]], Iterable[list[int]]], limit: int = PIECES_KEPT):
        self.compute, self.limit = compute, limit
        self._start_anew()

    def _start_anew(self) -> None:
        self.numbers = _Numbers()
        self.sizes = np.zeros(1 << 10, np.int64)
        self.starts = np.zeros(1 << 10, np.int64)
        self.values = np.zeros(1 << 12, np.uint32)
        self.used = 0

    def _add_new(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        lists = list(self.compute([p[0] if type(p) is tuple else " " + p for p in new]))
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        total, first = int(sizes.sum()), len(self.numbers) - len(new)
        while len(self.numbers) > len(self.sizes):
            self.sizes, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.sizes, self.starts))
        while self.used + total > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.sizes[first:first + len(new)] = sizes
        self.starts[first:first + len(new)] = self.used + np.cumsum(sizes) - sizes
        self.values[self.used:self.used + total] = np.fromiter((v for x in lists for v in x), np.uint32, total)
        self.used += total

    def lookup(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(values of all pieces in order, values per piece, pieces per text)."""
        if len(self.numbers) > self.limit:
            self._start_anew()
        pieces: list[str | tuple[str]] = []
        counts = np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            if SPACES.search(text):
                own = [p[1:] if p[0] == " " else (p,) for p in AT_SPACE.split(text)]
                if text[0] == " ":
                    own[0] = (" " + own[0],)
            else:
                own = text.split(" ")
                own[0] = (own[0],)
            counts[k] = len(own)
            pieces += own
        codes = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        if self.numbers.new:
            self._add_new()
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[codes] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.values[at], sizes, counts


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `counts` values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
