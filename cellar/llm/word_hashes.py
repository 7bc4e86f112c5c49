"""64-bit hashes of every word of many texts at once, with numpy instead of a loop over words.

Texts are laid end to end as bytes. Prefix sums of a polynomial hash give the hash of any byte range by
one subtraction, so all words of a batch cost a few passes over its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it can be undone modulo 2^64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII other than letters and digits; bytes of other scripts belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """All words of a batch in order. ``text`` and ``start`` say where each one stands."""

    hashes: np.ndarray
    text: np.ndarray  # index of the word's text
    start: np.ndarray  # byte offset in ``data``
    end: np.ndarray
    data: np.ndarray  # the texts' bytes, one separator after each
    prefixes: np.ndarray | None  # hashes of the words' first bytes, if asked for


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums and remainders of them are as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[bytes], separators: np.ndarray, prefix: int = 0) -> Words:
    """Words between ``separators`` (a flag per byte value), with A-Z read as a-z."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    outside = separators[data]
    edges = np.flatnonzero(np.diff(outside, prepend=True))
    start, end = edges[::2], edges[1::2]  # the last byte is a separator, so every word ends
    codes = _BYTE_CODES[_LOWER[data]]
    codes *= _powers_of(_MULTIPLIER, len(data))
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=upto[1:])
    shift = _powers_of(_INVERSE, len(data))[start]
    firsts = mix_bits((upto[np.minimum(end, start + prefix)] - upto[start]) * shift) if prefix else None
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    return Words(mix_bits((upto[end] - upto[start]) * shift), np.searchsorted(text_ends, start, "right"), start, end, data, firsts)
