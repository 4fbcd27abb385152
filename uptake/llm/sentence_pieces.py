"""Encoding and decoding by a sentence-piece model that was learned by merging pairs.

Each prefix of a text has an encoding of its own, and that of a longer prefix
ends in one token which depends only on the last token of the prefix before it.
So a table of last tokens, filled from left to right, holds the encodings of
all prefixes at once, and the ids of the whole are read off it backwards."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from uptake.llm.batches import lists_of, text_slices, texts_of

SPACE = "▁"
#: No token goes on over a space that follows another character.
PIECE = re.compile("▁*[^▁]+|▁+")
KEPT_PIECES, KEPT_CHARS, KEPT_PAIRS = 500_000, 64, 4_000_000


class NeighbourTests(dict):
    """Whether merging leaves two neighbouring tokens as they are, by (first * vocabulary size + second)."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self.processor, self.size = processor, processor.get_piece_size()
        self.names = [processor.id_to_piece(i) for i in range(self.size)]
        letters = set("".join(self.names))
        # A character outside the vocabulary keeps the two apart from the space that the model puts first.
        self.wall = next(c for c in map(chr, range(9, 1 << 16)) if c not in letters)
        self.before = len(processor.encode(self.wall))

    def __missing__(self, key: int) -> bool:
        if len(self) >= KEPT_PAIRS:
            self.clear()
        pair = divmod(key, self.size)
        ids = self.processor.encode(self.wall + self.names[pair[0]] + self.names[pair[1]])
        self[key] = apart = tuple(ids[self.before:]) == pair
        return apart


class PrefixEncoder(dict):
    """Ids of pieces of text, each computed at its first use."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self.processor, self.apart = processor, NeighbourTests(processor)
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.lengths = list(map(len, self.apart.names))
        self.letters: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        for token, name in enumerate(self.apart.names):
            # Special tokens and those for single bytes never come from merging.
            if processor.is_control(token) or processor.is_byte(token) or processor.is_unknown(token):
                continue
            if len(name) == 1:
                self.letters[name] = token
            else:
                self.automaton.add_word(name, (token, len(name) - 1))
        self.automaton.make_automaton()

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        size, apart, letter = self.apart.size, self.apart, self.letters.get
        # A prefix ends in its last character's token, unless a longer one fits on the prefix before it.
        last, found = [0, *[letter(c, 0) for c in piece]], -1
        for end, (token, back) in self.automaton.iter(piece):  # of those with the same end, the longest first
            if end != found:
                before = last[end - back]
                if not before or apart[before * size + token]:
                    last[end + 1], found = token, end
        ids, end = [], len(piece)
        while end:
            if token := last[end]:
                ids.append(token)
                end -= self.lengths[token]
            else:
                ids += [self.bytes[b] for b in reversed(piece[end - 1].encode())]
                end -= 1
        return tuple(reversed(ids))

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode_piece(piece)
        if len(piece) <= KEPT_CHARS:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode_text(self, text: str) -> list[int]:
        """Ids of a text, which the model starts with a space of its own."""
        return [i for piece in PIECE.findall(SPACE + text.replace(" ", SPACE) if text else "") for i in self[piece]]


@lru_cache(maxsize=2)
def encoder_of(path: str) -> PrefixEncoder:
    """Kept from task to task by a Python worker."""
    return PrefixEncoder(SentencePieceProcessor(model_file=path))


def encode(docs: DataFrame, model_path: str, end_id: bool = True) -> DataFrame:
    """(doc_id, ids) for each row of `docs` (doc_id, text), with the model's end id last if wanted.

    The model must be a pair-merging one with tokens for single bytes, as used
    for characters outside its vocabulary, and without changes of its own to the
    text. A null text counts as empty and gives the end id only. Repeated rows and
    repeated or null doc_ids each keep their own result. Other columns are left
    out. `model_path` must be readable on every executor."""

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_path)
        end = [encoder.processor.eos_id()] if end_id else []
        for batch in text_slices(batches):
            ids = [encoder.encode_text(t) + end for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode_rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """`encoded` (doc_id, ids) with the column `decoded`: the text that the ids stand for.

    Special tokens stand for nothing. Null ids count as none."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = encoder_of(model_path).processor
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [processor.decode(ids) for ids in lists_of(part.column("ids"))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode_rows, f"doc_id {doc_type}, ids array<int>, decoded string")
