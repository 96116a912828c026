"""Periodic runs of words, found by block convolution.

In a run every word equals the one a period before it. For each power of two, texts are cut into
blocks of that many words. A number-theoretic transform gives the exact sum of squared
differences between a block and every placement of it in the words that follow; where the sum is
zero the block recurs, and the distance is a candidate period. Neighbouring blocks that recur at
the same distance are joined and extended word by word to the true ends of the run.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowforest.llm.text import PART_CHARS
from flowforest.llm.words import mix

#: A run repeats its period so many times and has so many words at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: A prime with roots of unity for transforms of up to 2**27 numbers, and a generator of its field.
PRIME, GENERATOR = np.uint64(15 * 2**27 + 1), 31
#: Numbers transformed at once.
TRANSFORMED = 1 << 20


@functools.lru_cache(maxsize=64)
def roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half`` - 1 of a root of unity of order 2 * ``half``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // (2 * half), int(PRIME))
    root = pow(root, -1, int(PRIME)) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), int(PRIME))) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its results in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        low, high = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * roots(half, False) % PRIME], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        low, high = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        high = high * roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def recurrences(values: np.ndarray, begins: np.ndarray, size: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) of all blocks that recur ``nearest`` to ``farthest`` words later.

    A block and the words it may recur in are correlated in one transform of twice its size.
    """
    found = [(np.zeros(0, int), np.zeros(0, int))]
    padded = np.concatenate([values, np.zeros(farthest + 2 * size, np.uint64)])
    for first in range(0, len(begins), max(1, TRANSFORMED // (2 * size))):
        start = begins[first : first + max(1, TRANSFORMED // (2 * size)), None]
        block, following = padded[start + np.arange(size)], padded[start + nearest + np.arange(2 * size)]
        mirrored = np.zeros_like(following)
        mirrored[:, -np.arange(size)] = block
        products = restore(transform(mirrored) * transform(following) % PRIME)[:, : farthest - nearest + 1]
        squares = np.zeros((len(start), 2 * size + 1), np.uint64)
        np.cumsum(following * following % PRIME, axis=1, out=squares[:, 1:])
        there = (squares[:, size:] - squares[:, :-size])[:, : products.shape[1]]
        here = (block * block % PRIME).sum(axis=1, keepdims=True)
        row, lag = np.nonzero((here + there) % PRIME == np.uint64(2) * products % PRIME)
        found.append((start[row, 0], lag + nearest))
    begin, distance = map(np.concatenate, zip(*found, strict=True))
    return begin, distance


def extended(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, size: int) -> np.ndarray:
    """Move each place on by ``step`` as long as the word ``distance`` later is the same."""
    at, moving = at.copy(), np.arange(len(at))
    while len(moving):
        place = at[moving, None] + step * np.arange(size)
        later = place + distance[moving, None]
        inside = (place >= 0) & (later < len(codes))
        same = inside & (codes[np.where(inside, place, 0)] == codes[np.where(inside, later, 0)])
        length = np.where(same.all(axis=1), size, same.argmin(axis=1))
        at[moving] += step * length
        moving = moving[length == size]
    return at


def periodic_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs in a sequence of word numbers, in order."""
    values, n = mix(codes.astype(np.uint64) + np.uint64(1)) % PRIME, len(codes)
    order = np.argsort(codes, kind="stable")
    gap = np.full(n, n)
    again = codes[order[1:]] == codes[order[:-1]]
    gap[order[:-1][again]] = np.diff(order)[again]  # words until the same word comes again

    runs = np.zeros((0, 3), int)
    covered = np.zeros(n + 1, int)  # how far runs that start here or before reach
    size = 2
    while LEAST_REPEATS * (2 * size - 1) // 3 <= n:
        # A run with a period in this range holds a whole block of this size and its next occurrence.
        nearest, farthest = (2 * size + 1) // 3, (4 * size - 2) // 3
        if len(gap) % 2:
            gap = np.append(gap, n)
        gap = np.maximum(gap[::2], gap[1::2])
        begins = np.flatnonzero(gap <= farthest) * size
        begins = begins[(begins + size + nearest <= n) & (covered[np.minimum(begins, n)] < begins + size + farthest)]
        if len(begins):
            begin, distance = recurrences(values, begins, size, nearest, farthest)
            end = begin + size + distance
            new = (covered[begin] < end) & (end <= n)  # covered ones repeat a shorter period already found
            begin, distance = begin[new], distance[new]
            block = begin[:, None] + np.arange(size)
            same = (codes[block] == codes[block + distance[:, None]]).all(axis=1)  # a sum may be zero by the prime only
            begin, distance = begin[same], distance[same]
            order = np.lexsort((begin, distance))
            begin, distance = begin[order], distance[order]
            apart = np.append(True, (np.diff(distance) != 0) | (np.diff(begin) != size))[: len(begin)]
            last, begin, distance = begin[np.roll(apart, -1)], begin[apart], distance[apart]
            start = extended(codes, begin - 1, distance, -1, size) + 1
            end = extended(codes, last + size, distance, 1, size) + distance
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * distance)
            runs = np.concatenate([runs, np.column_stack([start, end - start, distance])[long]])
            np.maximum.at(covered, start[long], end[long])
            covered = np.maximum.accumulate(covered)
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when each run keeps its first period only."""
    change = np.zeros(n + 1, int)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def runs_of_texts(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text and its runs; all texts are searched as one sequence."""
    words = [text.split() for text in texts]
    together: list = []
    for number, of_text in enumerate(words):
        together += of_text
        together.append(number)  # equals no word, so that no run crosses it
    last = dict(zip(together, range(len(together)), strict=True))
    runs = periodic_runs(np.fromiter(map(last.__getitem__, together), np.int64, len(together)))
    borders = np.cumsum([0] + [len(of_text) + 1 for of_text in words])
    cuts = np.searchsorted(runs[:, 0], borders)
    for number, of_text in enumerate(words):
        yield of_text, runs[cuts[number] : cuts[number + 1]] - [borders[number], 0, 0]


def without_repetitions(text: Column) -> Column:
    """Struct of a text's periodic ``runs`` and its words without their repeats (``text``).

    Words are separated by ASCII white space. ``runs`` lists ``start`` (word number from 0),
    ``length`` and smallest ``period`` in words, by start and period, of every run that has
    ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words or more and that no neighbouring word
    extends. Each run keeps its first period; kept words are joined by one space. Null, empty and
    blank texts have no runs and an empty ``text``.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        held: list[bytes] = []
        chars = 0
        for number, body in enumerate(texts, 1):
            held.append((body or "").encode())
            chars += len(held[-1])
            if chars >= PART_CHARS or number == len(texts):
                for words, runs in runs_of_texts(held):
                    kept = compress(words, kept_words(len(words), runs).tolist()) if len(runs) else words
                    found = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()]
                    rows.append((found, b" ".join(kept).decode()))
                held, chars = [], 0
        return pd.DataFrame(rows, columns=["runs", "text"])

    return search(text)
