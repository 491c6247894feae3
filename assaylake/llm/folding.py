"""Text normalization for matching words regardless of case, homoglyphs and leetspeak.

Accents that compose into a letter are preserved, since they distinguish real words. Leftover nonspacing and enclosing
marks and invisible format characters are removed.
"""

from __future__ import annotations

import re
import unicodedata
from functools import partial

# Maps Cyrillic, Greek and phonetic letters to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx")),
    **dict(zip("авԁеѕіјкӏмнорԛстухһԝ", "abdesijklmhopqctyxhw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
    **dict(zip("ɑɡıɩ", "agii")),
}

# Maps leetspeak digits and symbols to letters. "1" and "!" can mean "i" or "l", so there is one table for each.
_LEET_TABLES = {
    letter: str.maketrans("0123456789@$!", f"o{letter}zeasgtbgas{letter}")
    for letter in "il"
}
_LEET_RUN = re.compile(r"[0-9@$!]+")


class _LazyFoldTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        self[code] = _fold_character(chr(code))
        return self[code]


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if (
        character.isalnum()
        or character in "@$!"
        or unicodedata.category(character) == "Mc"
    ):
        return _HOMOGLYPHS.get(character) or character.casefold()
    return " "


_FOLD_TABLE = _LazyFoldTable()


def _decode_leet_run(stroke: str, run: re.Match) -> str:
    """Decode a run as leetspeak if it is adjacent to a letter. Keep standalone numbers and strip outer punctuation."""
    prev_char = run.string[run.start() - 1]
    next_char = run.string[run.end()]
    run_text = run[0]
    if not prev_char.isalpha():
        run_text = run_text.lstrip("!")
    if not next_char.isalpha():
        run_text = run_text.rstrip("@$!")
    return (
        run_text.translate(_LEET_TABLES[stroke])
        if prev_char.isalpha() or next_char.isalpha()
        else run_text
    )


def folded_words(text: str, stroke: str = "i") -> list[str]:
    """Split text into normalized lowercase words: ``"Ｈ3LL0!"`` gives ``["hello"]``.

    ``stroke`` selects whether "1" and "!" within a word are decoded as "i" or "l".
    """
    normalized_text = unicodedata.normalize("NFKC", text).translate(_FOLD_TABLE)
    return _LEET_RUN.sub(
        partial(_decode_leet_run, stroke), f" {normalized_text} "
    ).split()
