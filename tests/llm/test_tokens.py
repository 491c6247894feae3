"""Tests that cached per-word encoding produces the same token IDs as the tokenizers library."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from assaylake.llm.tokens import (
    DocumentEncoder,
    _text_encoder,
    _WordEncoder,
    vocabulary_file,
)
from assaylake.llm.word_cache import WordCache
from tests.llm.corpus import make_edge_case_documents, prose

FRAGMENTS = [
    *" \n\t'.,=1aÉéİΣß漢🧿\x00\x1c\x85\xa0̸́",
    "'S",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_library(name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)]
    texts += [text or "" for _, text in make_edge_case_documents()]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(1500)
    actual = [
        ids.tolist()
        for _, ids in DocumentEncoder(vocabulary_file(name), 7).documents(batches)
    ]
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_word_encoder_matches_library_on_uppercase_with_combining_marks():
    path = vocabulary_file("word_bpe_49k.json")
    # Synthetic words. A mark also composes across an intervening mark of a lower combining class, such as U+05B0.
    marks = [
        intervening_mark + chr(code_point)
        for code_point in range(0x300, 0x370)
        for intervening_mark in ("", "ְ")
    ]
    texts = [
        f"The {capital}{mark}ab."
        for capital in string.ascii_uppercase
        for mark in marks
    ]
    tokenizer = Tokenizer.from_file(path)
    encode = _text_encoder(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts)).to_pylist() == expected
    assert encode.__func__ is _WordEncoder.encode


def test_encodes_correctly_with_full_cache_and_hash_collisions():
    word_boundaries = np.zeros((256, 256), bool)
    word_boundaries[:, ord(" ")] = True
    cache = WordCache(lambda word: list(word.encode()), word_boundaries, max_bytes=2000)
    for seed in range(20):
        texts = [
            prose(seed % 7).encode(),
            b"",
            b" samehead%02dsametail samehead--sametail" % seed,
        ]
        assert cache.encode(texts).to_pylist() == list(map(list, texts))
    assert cache.encode([]).to_pylist() == []


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert vocabulary_file("a.json", "here") == os.path.join("here", "a.json")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_file("a.json")
