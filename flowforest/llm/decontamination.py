"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every benchmark item is cut into windows of 13 consecutive words; an item with fewer words is
one window. Windows of one length form a search table. While scanning a document, the pair of
words under the end of the window selects a shift: how far the window can move on without
passing an occurrence. Where the shift is zero, the pair's bucket, split by the windows' first
words, names the few windows that can end here, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforest.llm.text import parts
from flowforest.llm.words import WORDS
from flowforest.session import cut_lineage

WINDOW_WORDS = 13
#: Benchmark text held by a task at a time; a larger benchmark is searched block by block.
BLOCK_CHARS = 32 << 20
FOUND = "struct<n_words: long, hits: array<struct<start: int, end: int>>, items: array<string>>"
Words = list[bytes]


class SearchTable:
    """Shifts and buckets for windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, dict[tuple, list[int]]]] = {}

    def add(self, words: Words, item: int) -> None:
        """Add the window ``words`` of an item."""
        window, block = tuple(words), self.block
        for end in range(block, self.length + 1):
            key = window[end - block : end]
            self.shift[key] = min(self.shift.get(key, self.length), self.length - end)
        windows = self.buckets.setdefault(window[-block:], {}).setdefault(window[0], {})
        owners = windows.setdefault(window, [])
        if not owners or owners[-1] != item:
            owners.append(item)

    def search(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """(start, owning items) of every window that occurs in ``words``."""
        length, block, shift = self.length, self.block, self.shift.get
        far, end = length - block + 1, length
        while end <= len(words):
            key = tuple(words[end - block : end])
            step = shift(key, far)
            if step == 0:
                windows = self.buckets[key].get(words[end - length])
                if windows and (owners := windows.get(tuple(words[end - length : end]))):
                    yield end - length, owners
                step = 1
            end += step


class BenchmarkIndex:
    """Search tables over a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names = [name for name, _ in items]
        self.tables: dict[int, SearchTable] = {}
        for item, (_, text) in enumerate(items):
            words = WORDS.findall(text.encode().lower())
            length = min(len(words), WINDOW_WORDS)
            if length:
                table = self.tables.setdefault(length, SearchTable(length))
                for start in range(len(words) - length + 1):
                    table.add(words[start : start + length], item)

    def search(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of the text, the merged word ranges hit, and the items that occur."""
        seen, kept = 0, []
        found: list[tuple[int, int]] = []
        items: set[int] = set()
        for part in parts(text):
            words = kept + WORDS.findall(part.encode().lower())
            offset = seen - len(kept)
            for length, table in self.tables.items():
                for start, owners in table.search(words):
                    found.append((offset + start, offset + start + length))
                    items.update(owners)
            seen = offset + len(words)
            kept = words[max(0, len(words) - WINDOW_WORDS + 1) :]
        return seen, merged(found), {self.names[item] for item in items}


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges as sorted, disjoint ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items as (id, text), streamed through the driver in blocks of bounded size.

    Items with a null id or text take no part.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    block, chars = [], 0
    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    yield block


def search_block(text: Column, before: Column, index: BenchmarkIndex) -> Column:
    """Struct (n_words, hits, items) of a text, joined with what earlier blocks found."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = []
            for body, old in zip(texts, earlier.itertuples(index=False), strict=True):
                n_words, hits, items = index.search(body or "")
                if old.hits is not None:
                    hits = merged(hits + [(hit["start"], hit["end"]) for hit in old.hits])
                    items = items.union(old.items)
                rows.append((n_words, [{"start": s, "end": e} for s, e in hits], sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search(text, before)


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Append struct ``found`` (``n_words``, ``hits``, ``items``) to rows that have a ``text``.

    ``hits`` holds the word ranges covered by benchmark windows, ``items`` the sorted ids of
    the items they belong to. Null and empty texts have no words and no hits. An item listed
    twice counts once for each distinct id. A benchmark larger than ``block_chars`` is searched
    in several passes, each over all rows; an input column named ``found`` is replaced.
    """
    docs = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block, items in enumerate(benchmark_blocks(benchmark, block_chars)):
        if block:
            docs = cut_lineage(docs, "contamination")
        docs = docs.withColumn("found", search_block(F.col("text"), F.col("found"), BenchmarkIndex(items)))
    return docs


def hit_words(found: Column) -> Column:
    """Number of a document's words inside benchmark windows."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])


def is_contaminated(found: Column) -> Column:
    """Whether benchmark windows cover a twentieth of the words or more."""
    hits = hit_words(found)
    return (hits > 0) & (20 * hits >= found["n_words"])


def items_digest(found: Column) -> Column:
    """SHA-256 of the comma-joined, sorted ids of the items found."""
    return F.sha2(F.array_join(found["items"], ","), 256)
