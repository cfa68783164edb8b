"""Words of UTF-8 texts as numpy arrays.

A text is a ``uint8`` array, so a word is a pair of byte positions and no
Python object is made for it. Separators are ASCII, which never occurs
inside a multi-byte character, so splitting bytes equals splitting text.
"""

from __future__ import annotations

import numpy as np


def byte_table(chars: bytes) -> np.ndarray:
    """A table of 256 flags, set for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: Space and the control characters from tab to carriage return.
WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
#: Everything but ASCII letters, digits and the bytes of other characters.
NOT_ALPHANUMERIC = ~byte_table(bytes(b for b in range(256) if b > 127 or chr(b).isalnum()))
#: Bytes that begin a character.
CHARACTER_START = np.array([b & 0xC0 != 0x80 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser, a bijection)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd pseudorandom 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = constants(256, 1)
_LOWER = _VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_WINDOW = constants(64, 2)
#: Bytes that are hashed at once, so that the tables of powers stay small.
PIECE = 1 << 16
_POWERS, _INVERSES = (
    np.multiply.accumulate(np.array([1] + [base] * PIECE, dtype=np.uint64)) for base in (_BASE, _INVERSE)
)


def spans(text: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each maximal run without separators."""
    inside = np.zeros(len(text) + 2, dtype=bool)
    np.logical_not(separators[text], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; ``fold_case`` reads A-Z as a-z.

    A span's hash is a polynomial in its bytes, taken from prefix sums over
    the text, so the cost does not depend on the number of spans. They are
    sorted and do not overlap; long texts are treated piece by piece.
    """
    values = _LOWER if fold_case else _VALUES
    found, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = int(np.searchsorted(ends, first + PIECE, side="right"))
        if to <= at:
            found[at], at = _hash_long(values, text[first : ends[at]]), at + 1
            continue
        piece = text[first : ends[to - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * _POWERS[: len(piece)], out=sums[1:])
        a, b = starts[at:to] - first, ends[at:to] - first
        found[at:to] = (sums[b] - sums[a]) * _INVERSES[a]
        at = to
    return mix(found + (ends - starts).astype(np.uint64))


def _hash_long(values: np.ndarray, word: np.ndarray) -> int:
    """The polynomial of a word that is longer than a piece."""
    total = 0
    for at in range(0, len(word), PIECE):
        part = values[word[at : at + PIECE]]
        total += int((part * _POWERS[: len(part)]).sum()) * pow(_BASE, at, 1 << 64)
    return total % (1 << 64)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` successive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n] * _WINDOW[0]
    for k in range(1, size):
        total += words[k : n + k] * _WINDOW[k]
    return mix(total + np.uint64(size))
