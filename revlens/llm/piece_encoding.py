"""Encode texts into SentencePiece BPE ids, and decode ids into texts.

Merging pairs step by step is replaced by a table over prefixes. In a valid BPE
encoding each pair of neighbouring tokens is what merging makes of their joined
text, and only one token can end the encoding of a given prefix. So for every
prefix the table stores that last token: an automaton lists the tokens that end
there, and the one that is compatible with the last token of the prefix before
it is kept. Walking back from the end of the text gives all ids, in time that
grows with the length of the text.

Tokens of these models hold white space only at their start, so a text falls
into parts (a word with the spaces before it) whose encodings are independent,
and parts that recur are encoded once.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Encoded parts and compared pairs that a task remembers.
MAX_PARTS = 300_000
MAX_PAIRS = 600_000
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_UNKNOWN = -1


class Pieces:
    """The tokens of a model: how texts are divided into them and joined again."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(read.vocab_size())
        self.byte_ids = {int(read.id_to_piece(i)[1:-1], 16): i for i in every if read.is_byte(i)}
        self.bytes = [b"" if read.is_control(i) else " ⁇ ".encode() if read.is_unknown(i) else
                      read.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.text = {i: read.id_to_piece(i) for i in every
                     if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i))}
        self.id = {t: i for i, t in self.text.items()}
        self.score = {t: read.get_score(i) for t, i in self.id.items()}
        self.spaced_inside = any(SPACE in t.lstrip(SPACE) for t in self.id)
        self.automaton = ahocorasick.Automaton()
        for t, i in self.id.items():
            if self.merged(t) == [t]:  # some tokens are never made by merging
                self.automaton.add_word(t, (i, len(t)))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.parts = _Parts(self)

    def merged(self, text: str) -> list[str]:
        """Merge by definition: again and again the neighbours with the best joint token."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.score), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the joined text of two tokens leaves just these two."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        one, two = self.text[a], self.text[b]
        known = self.pairs[a * len(self.bytes) + b] = self.merged(one + two) == [one, two]
        return known

    def encode_part(self, text: str) -> list[int]:
        last, lengths, known, many = [_UNKNOWN] * len(text), [1] * len(text), self.pairs.get, len(self.bytes)
        found = -1
        for end, (token, length) in self.automaton.iter(text):
            if end == found:
                continue
            if length <= end and (before := last[end - length]) != _UNKNOWN:
                fits = known(before * many + token)
                if not (self.compatible(before, token) if fits is None else fits):
                    continue
            last[end] = token
            lengths[end] = length
            found = end
        ids, end = [], len(text) - 1
        while end >= 0:
            token = last[end]
            if token == _UNKNOWN:  # a character outside the vocabulary is spelled in bytes
                ids += [self.byte_ids[b] for b in reversed(text[end].encode())]
            else:
                ids.append(token)
            end -= lengths[end]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers in a row."""
        if not text:
            return b""
        if self.spaced_inside:
            return self.parts[SPACE + text.replace(" ", SPACE)]
        parts = text.split(" ")
        if "" in parts or SPACE in text:
            parts = _PART.findall(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.parts.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids))
        first = next((i for i in ids if self.bytes[i]), _UNKNOWN)
        if self.text.get(first, "").startswith(SPACE):
            text = text[1:]  # the space that encoding puts before a text
        return text.decode("utf-8", "each_byte")


codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Parts(dict):
    """Encoded parts of texts by their text, filled on demand. A single space before a part may be left out."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.pieces.encode_part(part if part[0] == SPACE else SPACE + part)).tobytes()
        if len(part) <= 64:
            if len(self) >= MAX_PARTS:
                self.clear()
            self[part] = ids
        return ids


@lru_cache(2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32k BPE model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _fields(df: DataFrame, without: str) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema if f.name != without)


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids",
                 model: str | None = None) -> DataFrame:
    """Replace the text column by the ids of the whole text, without begin or end ids.

    ``model`` is a SentencePiece BPE model file with byte fallback that keeps
    white space as it is; the driver reads it. Null and empty texts have no ids.
    """
    content = read_model(model)
    rest = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pieces(content).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [encode(t or "") for t in part.column(len(rest)).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*rest, ids_col])

    return docs.select(*rest, F.col(text_col)).mapInArrow(run, f"{_fields(docs, text_col)}`{ids_col}` array<int>")


def decode_ids(encoded: DataFrame, ids_col: str = "ids", text_col: str = "text",
               model: str | None = None) -> DataFrame:
    """Add the text of each list of ids. A null list has an empty text."""
    content = read_model(model)
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = pieces(content).decode
        at = columns.index(ids_col)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [decode(ids or []) for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*columns, text_col])

    return encoded.mapInArrow(run, f"{_fields(encoded, '')}`{text_col}` string")
