"""Token ids of documents, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from assaylake.llm.arrays import list_offsets
from assaylake.llm.word_cache import ID_LIST_TYPE, WordCache

# Binary columns of ids hold little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * 6).encode(),
)
# All marks that compose with an ASCII letter lie in U+0300 to U+036F, whose UTF-8 starts with one of these bytes.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")
# Every character that the shortcuts treat specially, before, inside and after a word. Capitals with marks that compose
# only in lower case get a text of their own, so that the first one is still simplified.
_PROBE_TEXTS = [
    "".join(f"{c}It's a{c}b, {c}{c} Probe{c}.\n12{c}," for c in characters)
    for characters in (string.printable + _LETTERS, ("J̌", "H̱", "T̈", "W̊", "Y̊"))
]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, or else in the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts without the vocabulary's own special tokens, and ends each with ``end_id``.

    Every executor must be able to open ``path``.
    """

    path: str
    end_id: int

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """The ``doc_id`` and the ids of each row, in the order of the rows. Texts must not be null."""
        encode = _text_encoder(self.path)
        for batch in batches:
            lists = encode(batch["text"])
            offsets = list_offsets(lists)
            ids = np.insert(
                lists.flatten().to_numpy().astype(ID_TYPE), offsets[1:], self.end_id
            )
            edges = pairwise((offsets + np.arange(len(offsets))).tolist())
            yield from zip(
                batch["doc_id"].to_pylist(), (ids[start:stop] for start, stop in edges)
            )


@lru_cache(maxsize=1)
def _text_encoder(path: str) -> Callable[[pa.StringArray], pa.ListArray]:
    """Encode word by word if the vocabulary gives the same ids that way, and otherwise text by text."""
    # A task owns one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def by_texts(texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            ID_LIST_TYPE,
        )

    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return by_texts
    by_words = _WordEncoder(tokenizer).encode
    probe = pa.array(_PROBE_TEXTS)
    return by_words if by_words(probe).equals(by_texts(probe)) else by_texts


class _WordEncoder:
    """For vocabularies that ignore case and white space, and end a word at a full stop or a comma."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._case_sensitive = [*_COMBINING_MARK_LEAD_BYTES, *added]
        normalize = tokenizer.normalizer.normalize_str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): split(normalize(letter))[0][0] for letter in _LETTERS
        }
        cuts = np.zeros((256, 256), bool)
        cuts[:, ord(" ")] = True
        cuts[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
        self._cache = WordCache(self._encode_word, cuts)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._cache.encode(
            list(map(self._simplified, texts.cast(pa.binary()).to_pylist()))
        )

    def _simplified(self, text: bytes) -> bytes:
        """Fewer distinct words with the same ids. Added tokens and combining marks depend on case: their texts stay."""
        simple = text.translate(_NORMALIZATION_TABLE)
        return text if any(part in simple for part in self._case_sensitive) else simple

    def _encode_word(self, word: str) -> list[int]:
        letters = word.lstrip(" ")
        if letters.strip(_LETTERS):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        # Letters alone need no splitting, and the library's model is three times as fast without that step.
        return [token.id for token in self._tokenize(letters.translate(self._spelling))]
