"""Hashed words and character n-grams of whole texts, without a Python step per word."""

from __future__ import annotations

import numpy as np

#: Bytes of text hashed at a time, which bounds the memory that long texts take.
PART = 1 << 20
WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different ones stay different."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _hash_part(part: bytes) -> np.ndarray:
    codes = np.frombuffer(part, np.uint8)
    solid = ~WHITE[codes]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    return scramble(np.add.reduceat(_CODES[codes[solid]] * powers[place], firsts))


def hash_words(text: bytes) -> np.ndarray:
    """64-bit hash of each word, a run of bytes other than ASCII white space, in order."""
    if len(text) <= PART:
        return _hash_part(text)
    parts, start = [], 0
    while start < len(text):
        end = start + PART
        while end < len(text) and not WHITE[text[end]]:
            end += 1
        parts.append(_hash_part(text[start:end]))
        start = end
    return np.concatenate(parts)


def combine(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; of all words together if there are fewer."""
    count = max(1, len(words) - length + 1) if len(words) else 0
    mixed = np.full(count, min(length, len(words)), np.uint64)
    for at in range(min(length, len(words))):
        mixed = scramble(mixed + words[at : at + count]) * _BASE
    return mixed


def char_grams(text: bytes, buckets: int) -> np.ndarray:
    """Bucket of each run of three bytes; ``buckets`` is a power of two."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(65536) + codes[1:-1] * np.uint32(256) + codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(33 - buckets.bit_length())
