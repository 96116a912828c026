"""Word and shingle hashes of whole texts, computed with array operations over their bytes."""

from __future__ import annotations

import functools
import re

import numpy as np

from flowforest.llm.text import parts

#: Words over the UTF-8 bytes of a text whose A-Z are in lower case.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
SHINGLE_WORDS = 5
IS_WORD = np.array([WORDS.match(bytes([byte])) is not None for byte in range(256)])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@functools.lru_cache(maxsize=2)
def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ..., modulo 2**64."""
    factors = np.full(size, base)
    factors[0] = 1
    return np.cumprod(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def part_hashes(part: str) -> np.ndarray:
    """One 64-bit hash for each word: a polynomial in its bytes, read off from running sums."""
    data = np.frombuffer(part.encode().lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])


def word_hashes(text: str) -> np.ndarray:
    """Hashes of all words of a text, in order."""
    return np.concatenate([part_hashes(part) for part in parts(text)])


def shingle_hashes(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text has one run, an empty one none."""
    length = min(length, len(words))
    if not length:
        return words
    total = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        total = total * BASE + words[offset : offset + len(total)]
    return mix(total)


def multipliers(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit factors; each orders hashes in its own way."""
    return np.random.default_rng(seed).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
