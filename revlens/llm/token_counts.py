"""Count the tokens of a byte-level BPE tokenizer without encoding every word.

Such a tokenizer splits a text into pre-tokens (a word with the space before it,
digits, punctuation, white space) and merges bytes inside each. Nearly all of its
vocabulary is made by merging exactly that string, which is proven once, before
any text is read: those strings count as one token. Only other pre-tokens are
merged, each once as long as it is remembered.

The split pattern runs here, the tokenizer's own inside its library, and they may
know different editions of Unicode. So every character beyond ASCII is compared
once, and pieces with one that the two class differently go to the library whole,
as do pieces that hold an added token such as an end-of-text mark.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split pattern of this family of tokenizers.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts are split into pieces of about this many characters, always between two pre-tokens.
PIECE_CHARS = 1 << 18
_BREAK = regex.compile(r"(?<=\S) (?=\S)")
#: Merged pre-tokens that a task remembers, and how long they may be.
MAX_REMEMBERED = 400_000
MAX_REMEMBERED_CHARS = 40


def load(content: str):
    """The library's tokenizer; raises ValueError for a kind that these counts don't fit."""
    from tokenizers import Tokenizer

    kind = json.loads(content)
    split = kind["pre_tokenizer"] or {}
    if (kind["model"]["type"] != "BPE" or kind["normalizer"] or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split.get("use_regex", True)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in kind["added_tokens"])):
        raise ValueError("not a byte-level BPE tokenizer with the usual split pattern and plain added tokens")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(content: str) -> list[str]:
    """The vocabulary's strings that are one pre-token and that merging makes into one token."""
    tokenizer = load(content)
    names = [t for t in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(t)) == 1]
    texts = [tokenizer.decoder.decode([t]) for t in names]
    # Tokens that are parts of characters decode to a replacement mark, not to themselves.
    return [t for t, name in zip(texts, names)
            if [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(t)] == [name]]


class TokenCounter(dict):
    """Tokens of each pre-token: those proven whole, and those merged so far."""

    def __init__(self, content: str, whole: Iterable[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = load(content)
        self.whole = len(self)
        self.merged: list[str] = []
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = set(map(chr, range(128)))
        self.strange: set[str] = set()

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, part: str) -> int:
        n = self.encoded(part)
        if len(part) <= MAX_REMEMBERED_CHARS:
            if len(self.merged) >= MAX_REMEMBERED:
                for old in self.merged:
                    del self[old]
                self.merged.clear()
            self[part] = n
            self.merged.append(part)
        return n

    def _compare(self, characters: set[str]) -> None:
        """Find characters that the library classes as something else than PRE_TOKEN does."""
        for c in characters:
            probe = f"a{c}1{c}!{c}\n"
            spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            if spans != [m.span() for m in PRE_TOKEN.finditer(probe)]:
                self.strange.add(c)
        self.known |= characters

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        total = at = 0
        while at < len(text):
            cut = _BREAK.search(text, at + PIECE_CHARS) if len(text) - at > PIECE_CHARS else None
            end = cut.start() if cut else len(text)
            total += self._count(text[at:end] if at or cut else text)
            at = end
        return total

    def _count(self, piece: str) -> int:
        if not piece.isascii():
            used = set(piece)
            if not used <= self.known:
                self._compare(used - self.known)
            if not self.strange.isdisjoint(used):
                return self.encoded(piece)
        if any(t in piece for t in self.added):
            return self.encoded(piece)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(piece)))


@lru_cache(1)
def counter(content: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(content, whole)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the 50k byte-level BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer`` is a tokenizer file, which the driver reads. No begin, end or
    padding tokens are added; an added token's string inside a text counts as that
    token. Null and empty texts have no bytes and no tokens. Rows with null or
    repeated ids are counted like all others, and other columns are ignored.
    """
    content = read_tokenizer(tokenizer)
    whole = tuple(whole_tokens(content))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(content, whole).count
        for batch in batches:
            column = batch.column(1)
            n_bytes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            n_tokens = pa.array([count(t.as_py() or "") for t in column], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["_id", "n_bytes", "n_tokens"])

    id_type = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"_id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("_id", id_col)
