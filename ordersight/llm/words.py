"""Splitting texts into words, and words into 64-bit codes, inside tasks.

A text is handled as UTF-8 bytes: Python splits, lower-cases and joins bytes in
C, and only ASCII letters change case, whatever the locale.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import xxhash

#: Bytes of a word of letters and digits: 0-9, a-z (A-Z folded to it) and everything outside ASCII.
_LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Distinct words a worker remembers before it starts afresh; about 30 MB.
REMEMBERED_WORDS = 200_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(31)


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of anything but ASCII white space; none for a null text."""
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if lower else data).split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters (ASCII ones in lower case) and characters outside ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS_AND_DIGITS).split()


class WordCodes(dict):
    """XXH64 of each word, computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_T = TypeVar("_T")
_KEPT: dict[tuple, object] = {}


def kept_in_worker(make: Callable[..., _T], *given) -> _T:
    """``make(*given)``, kept by a Python worker from task to task until it is asked for something else.

    Workers outlive jobs. As each holds one such table at a time, the steps of a
    long run don't add up their memory.
    """
    key = (make, *given)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make(*given)
    return _KEPT[key]


def codes_of(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word."""
    return kept_in_worker(WordCodes).of(words)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-dependent 64-bit combination of two arrays of codes."""
    out = left * _MULTIPLIER + right
    out ^= out >> _SHIFT
    out *= _SECOND
    out ^= out >> _SHIFT
    return out


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for every ``width`` consecutive words: powers of two are doubled up and joined."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, size, level = None, 0, 1, codes
    while True:
        if width & size:
            part = level[done : done + count]
            out = part if out is None else mix(out, part)
            done += size
        if size * 2 > width:
            return out
        level = mix(level[:-size], level[size:])
        size *= 2
