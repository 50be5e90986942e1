"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from samples import ODD_ROWS, documents

from revlens.llm import token_counts
from revlens.llm.token_counts import TokenCounter, count_tokens, load, read_tokenizer, whole_tokens

#: Words, spaces of several kinds, contractions, added tokens and characters that
#: are new to some editions of Unicode, to be strung together at random.
PARTS = ["a", "b ", " ", "  ", "\n", "'s", "'", "1", "²", "é", "漢", "<|endoftext|>", "<|endo", "՘", " ",
         " ", "​", "﷐", "\U0001f600", "\x1c", "\x85", "the", " of", "Donaudampf", "\x00"]


def library_count(text):
    return len(load(read_tokenizer()).encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def content():
    return read_tokenizer()


def test_counts_equal_the_library(spark, odd_docs, no_docs):
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs).collect()), key=str) == sorted(
        ((r[0], len((r[1] or "").encode()), library_count(r[1])) for r in ODD_ROWS), key=str)
    assert count_tokens(no_docs).collect() == []
    clashing = documents(spark, ["two words"]).selectExpr("*", "1 AS n_tokens", "2 AS n_bytes", "3 AS _id")
    assert count_tokens(clashing).columns == ["doc_id", "n_bytes", "n_tokens"]


def test_pieces_and_forgotten_words_change_nothing(content, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 7)
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 3)
    counter, library, rng = TokenCounter(content, whole_tokens(content)), load(content), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(30)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), text


def test_whole_tokens_encode_alone(content):
    whole, library = whole_tokens(content), load(content)
    assert len(whole) == len(set(whole)) > 0.9 * library.get_vocab_size()
    assert all(len(e) == 1 for e in library.encode_batch(whole, add_special_tokens=False))


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        load(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
