"""Helpers for object keys of the form ``landing/<entity>/<file name>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

LANDING_PREFIX = "landing"


def in_landing(key: Column) -> Column:
    return key.startswith(f"{LANDING_PREFIX}/")


def entity_of(key: Column) -> Column:
    """Extract the entity from the second path segment, or return null if no file name follows it."""
    segments = split(key, "/")
    return when(size(segments) >= 3, get(segments, 1))


def file_name_of(key: Column) -> Column:
    return substring_index(key, "/", -1)


def decode_key(encoded: Column) -> Column:
    """URL-decode a key once. ``+`` becomes a space, and a ``%`` outside a valid escape sequence is preserved."""
    return url_decode(regexp_replace(encoded, r"%(?![0-9A-Fa-f]{2})", "%25"))


def sanitize_key(key: Column, max_segment_bytes: int) -> Column:
    """Hash any path segment that storage would reject or that would allow path traversal.

    Keys are untrusted input, so ``..`` must not be able to redirect a copy to another directory.
    """

    def sanitize_segment(segment: Column) -> Column:
        is_unsafe = segment.rlike(r"\A\.{0,2}\z|\x00") | (
            octet_length(segment) > max_segment_bytes
        )
        extension = regexp_extract(segment, r"\.\w{1,8}\z", 0)
        return when(is_unsafe, concat(sha2(segment, 256), extension)).otherwise(segment)

    return array_join(transform(split(key, "/"), sanitize_segment), "/")
