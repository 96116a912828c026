"""Passages that repeat across documents, found by short paragraphs cut by content.

Repeated passages start anywhere, so paragraphs are cut by content: among any 25 neighbouring
starting points, the one whose first words have the least hash opens a paragraph of 26 words.
Every passage of 50 words therefore holds the same whole paragraphs wherever it stands.
A changed word inside a paragraph changes five of its 22 shingles, so similar paragraphs differ at
their ends only and share one long run of words. Those runs are the keys that join all similar
paragraphs, and their clusters tell which copies can be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforest.llm.components import connected_components
from flowforest.llm.words import SHINGLE_WORDS, multipliers, shingle_hashes, word_hashes
from flowforest.session import cut_lineage

PASSAGE_WORDS = 50
PARAGRAPH_WORDS = 26
STARTS = PASSAGE_WORDS - PARAGRAPH_WORDS + 1
PARAGRAPH_SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
SIMILARITY = 0.8
RANK = multipliers(5, seed=7)[-1]
windows = np.lib.stride_tricks.sliding_window_view


def paragraph_starts(shingles: np.ndarray) -> np.ndarray:
    """First words of the paragraphs of a text with these five-word shingles."""
    ranks = shingles[: len(shingles) - PARAGRAPH_SHINGLES + 1] * RANK
    if len(ranks) < STARTS:
        return np.zeros(0, np.int64)
    return np.unique(windows(ranks, STARTS).argmin(axis=1) + np.arange(len(ranks) - STARTS + 1))


def spare_words(similarity: float) -> int:
    """Words at the ends in which paragraphs of this five-word similarity can differ."""
    spare = int(PARAGRAPH_SHINGLES * (1 - similarity) / (1 + similarity) + 1e-9)
    if spare >= SHINGLE_WORDS:
        raise ValueError("paragraphs this different need not share a long run of words")
    return spare


def keyed_paragraphs(text: str, spare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, content hash, hashes of the runs without ``spare`` words) of every paragraph."""
    words = word_hashes(text)
    starts = paragraph_starts(shingle_hashes(words))
    if not len(starts):
        return starts, starts, np.zeros((0, spare + 1), np.int64)
    content = shingle_hashes(words, PARAGRAPH_WORDS)[starts]
    runs = shingle_hashes(words, PARAGRAPH_WORDS - spare)[starts[:, None] + np.arange(spare + 1)]
    return starts, content.view(np.int64), runs.view(np.int64)


def run_rows(batches: Iterator[pa.RecordBatch], spare: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, start, content, run) of the paragraphs of (doc_id, text) rows."""
    for batch in batches:
        found = [keyed_paragraphs(text.as_py(), spare) for text in batch["text"]]
        sizes = [len(starts) for starts, _, _ in found]
        columns = [np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), sizes)]
        columns += [np.concatenate([paragraph[column] for paragraph in found]) for column in (0, 1)]
        runs = np.concatenate([keys for _, _, keys in found])
        columns = [np.repeat(column, spare + 1) for column in columns] + [runs.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "content", "run"])


def similar_contents(colliding: DataFrame) -> DataFrame:
    """Links (a, b) that join all contents with a common run; each run links to its least content."""
    first = cut_lineage(colliding.groupBy("run").agg(F.min("content").alias("a")), "runs")
    return colliding.join(first, "run").where("content <> a").select("a", F.col("content").alias("b")).distinct()


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of documents that also stand in another document.

    Returns ``doc_id``, ``first_word`` (from 0), ``n_words``, ``remove`` and ``kept_in``: of each
    cluster of similar passages, the document with the smallest id keeps its copy. Any passage of
    ``PASSAGE_WORDS`` words that two documents share word for word is found; a passage with
    few edits is found through the paragraphs between them. Neighbouring paragraphs that are
    kept in the same document are one row. Shorter texts, null texts and null ids have no passages; rows that
    share an id are one document, and repeats within a document are left alone.
    """
    spare = spare_words(similarity)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    paragraphs = docs.mapInArrow(lambda batches: run_rows(batches, spare), "doc_id long, start long, content long, run long")
    ends = paragraphs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = cut_lineage(ends.where("first < last").select("run"), "repeated")
    colliding = cut_lineage(paragraphs.join(repeated, "run"), "colliding")
    labels = connected_components(similar_contents(colliding))
    labels = labels.select(F.col("node").alias("content"), "component")
    places = colliding.select("doc_id", "start", "content").distinct().join(labels, "content", "left")
    places = cut_lineage(places.select("doc_id", "start", F.coalesce("component", "content").alias("cluster")), "places")
    clusters = places.groupBy("cluster").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
    clusters = cut_lineage(clusters.where("kept_in < last").drop("last"), "clusters")
    places = places.join(clusters, "cluster").withColumn("remove", F.col("doc_id") > F.col("kept_in"))

    order = Window.partitionBy("doc_id", "remove", "kept_in").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > PARAGRAPH_WORDS, F.lit(True))
    runs = places.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    runs = runs.groupBy("doc_id", "remove", "kept_in", "run").agg(
        F.min("start").alias("first_word"),
        (F.max("start") - F.min("start") + PARAGRAPH_WORDS).alias("n_words"),
    )
    return runs.select("doc_id", "first_word", "n_words", "remove", "kept_in")
