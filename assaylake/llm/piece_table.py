"""SentencePiece BPE encoding by dynamic programming over a last-token table instead of iterative merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own text.
Each prefix therefore has a unique last token: the only piece ending there that is *compatible* with the last token
of the preceding prefix. An Aho-Corasick automaton finds the candidate pieces, and backtracking through the table
recovers the ids. The ``sentencepiece`` library is only needed to load the model and normalise text.
"""

from __future__ import annotations

import math
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from assaylake.llm.arrays import list_offsets
from assaylake.llm.word_cache import WordCache

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceEncoder:
    """Encoder that matches the ``sentencepiece`` library's output, without sampling or BOS/EOS tokens."""

    def __init__(self, path: str) -> None:
        self._model = model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(1 << 18)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        # Text can be split at any character boundary that no piece can span.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
            for byte_pair in pairwise(piece.encode()):
                can_split[byte_pair] = False
        self._automaton.make_automaton()
        self._cache = WordCache(self._encode_word, can_split)
        self._check_kind_of_model()

    def _check_kind_of_model(self) -> None:
        probe_text = "".join(list(self._ids)[::97])
        has_byte_fallback = all(map(self._model.is_byte, self._byte_ids))
        if not has_byte_fallback or self._encode_word(
            self._model.normalize(probe_text)
        ) != self._model.encode(probe_text):
            raise ValueError(
                "Only BPE models with byte fallback and without user-defined pieces are supported."
            )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._cache.encode(
            [self._model.normalize(text).encode() for text in texts.to_pylist()]
        )

    def _encode_word(self, word: str) -> list[int]:
        # last_piece[n] is the final piece of word[:n]. It is empty for n = 0 and after an out-of-vocabulary character.
        last_piece = [""] * (len(word) + 1)
        for end, piece in self._automaton.iter(word):
            if not last_piece[end + 1] and self._compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1] = piece
        ids, end = [], len(word)
        while end:
            if piece := last_piece[end]:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                )
            end -= len(piece) or 1
        return ids[::-1]

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return the BPE merge steps for a piece as (first symbol, last symbol, next merge score) tuples.

        Returns None if merging never produces the full piece, in which case it cannot appear in any encoding.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                return None
            steps.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, -math.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories and check that no merge crosses the boundary. The leftmost merge wins ties."""
        right_steps = self._history(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


class PieceDecoder:
    """Decoder that matches the output of the ``sentencepiece`` library's ``decode``."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)

        def token_to_bytes(token: int) -> bytes:
            piece = model.id_to_piece(token)
            if model.is_byte(token):
                return bytes([int(piece[1:-1], 16)])
            is_special = model.is_control(token) or model.is_unknown(token)
            return (
                model.decode([token]) if is_special else piece.replace(SPACE, " ")
            ).encode()

        self._surfaces = pa.array(map(token_to_bytes, range(len(model))), pa.binary())
        self._is_control = np.array(
            [model.is_control(token) for token in range(len(model))]
        )
        adds_dummy_prefix = model.normalize("a").startswith(SPACE)
        self._has_added_space = [
            adds_dummy_prefix and model.id_to_piece(token)[0] == SPACE
            for token in range(len(model))
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().to_numpy()
        offsets = list_offsets(id_lists)
        # Control tokens emit no text, but the bytes on either side must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(self._is_control[ids])).astype(
            np.int32
        )
        segments = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = []
        for start, stop in pairwise(np.searchsorted(boundaries, offsets)):
            text_tokens = (
                token
                for token in ids[boundaries[start] : boundaries[stop]]
                if not self._is_control[token]
            )
            prefix_length = next(
                (self._has_added_space[token] for token in text_tokens), 0
            )
            texts.append("".join(map(_as_text, segments[start:stop]))[prefix_length:])
        return pa.array(texts, pa.string())


def _as_text(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
