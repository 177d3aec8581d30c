"""Hashes and letters of many texts at once, as arrays.

``data`` and ``bounds`` are what :func:`absentia.llm.common.text_chunks`
yields: the UTF-8 bytes of some texts and where each begins and ends.
Arithmetic on hashes is modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

#: Letters are numbered below LETTERS: 0 for what is no letter, 1 to 26 for a to z, the rest shared by all others.
LETTERS = 64


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 on."""
    out = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that each bit depends on all others."""
    out = (hashes ^ (hashes >> _HALF)) * _MIX
    out ^= out >> _HALF
    out *= _MIX
    return out ^ (out >> _HALF)


class Substrings:
    """Hashes of any substrings of ``data``; equal substrings have equal hashes, in other data too."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        size = 1 << max(12, int(n + 1).bit_length())
        powers, self._back = _powers(size)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length`` bytes, in order of their starts."""
        m = len(self._sums) - length
        if m <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:m]) * self._back[:m])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts and ends in ``data``, and each text's first word.

    The third array has one entry more than there are texts: text ``i`` has the words from ``first[i]`` to
    ``first[i + 1]``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = ord(c.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % (1 << 32) % (LETTERS - 27)
    return table


def letter_trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter trigrams of each text, and each text's first trigram (with one entry more than texts).

    Runs of other characters count as one gap; a gap also stands before and after each text.  Trigrams with a
    gap in the middle are left out.  Every text that has a letter has a trigram.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts_char = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    at = starts_char[bounds]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    line = np.zeros(len(codes) + len(bounds), np.int32)
    line[np.arange(len(codes)) + text + 1] = _letter_table()[codes]
    first = at + np.arange(len(bounds))  # the gap before each text
    # Each letter is the middle of one trigram.
    starts = np.concatenate(([0], np.cumsum(line > 0)))[first]
    keep = line > 0
    keep[1:] |= line[:-1] > 0
    keep[0] = True
    line = line[keep]
    if len(line) < 3:
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    grams = (line[:-2] * LETTERS + line[1:-1]) * LETTERS + line[2:]
    return grams[line[1:-1] > 0], starts
