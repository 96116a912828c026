"""Ranked lexical search with Block-Max MaxScore.

Texts are turned into shards of compressed posting lists, cut into blocks that know the highest
term frequency and the shortest document inside. A query's lists are taken by their highest
possible share of a score. Lists that together can't lift a document among the best are not
essential: they are read only for documents found elsewhere, and only in blocks whose own bound
still lets one of these succeed. Shards share the best scores found so far, and their results
are merged at the end.

A document's score for a query sums, over the query's words, ``weight * (10**9 * tf // (1000 * tf
+ 8 * m))`` with ``m = 25 + 75 * n * N // L``, where the word occurs ``tf`` times among the document's
``n``, and all ``N`` documents that have words hold ``L``. A word in ``df`` documents has the weight
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforest.llm.words import word_hashes
from flowforest.session import cut_lineage

POSTINGS_PER_BLOCK = 128
#: A shard ends when it holds so many documents (places fit 16 bits) or words of queries.
SHARD_DOCUMENTS, SHARD_WORDS = 1 << 16, 4 << 20
#: Bits of a word's hash that tell whether any query may hold it.
SLOT_BITS = 22
QUERIES_PER_BLOCK = 1000
SHARD = "documents long, words long, terms array<long>, frequencies array<long>, ids binary, lengths binary, first binary, peak binary, gaps binary, counts binary"


def slot(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term, n) of each query's distinct words; a term is the hash of a word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                terms, n = np.unique(word_hashes(text), return_counts=True)
                yield pd.DataFrame({"item_id": item, "slot": slot(terms), "term": terms.view(np.int64), "n": n})

    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    return cut_lineage(queries.mapInPandas(count, "item_id long, slot long, term long, n long"), "terms")


def shards(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Posting lists of the words that queries hold, in shards of consecutive documents.

    ``terms`` reaches the tasks as a bitmap of fixed size, so some lists may belong to no query.
    """
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[terms.select("slot").distinct().toArrow()["slot"].to_numpy()] = True
    packed = np.packbits(wanted)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = np.unpackbits(packed).view(bool)
        ids, lengths, held, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text)
                if not len(words):
                    continue
                ids.append(doc)
                lengths.append(len(words))
                held.append(words[asked[slot(words)]])
                size += len(held[-1])
                if len(ids) == SHARD_DOCUMENTS or size >= SHARD_WORDS:
                    yield shard(ids, lengths, held)
                    ids, lengths, held, size = [], [], [], 0
        if ids:
            yield shard(ids, lengths, held)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    return cut_lineage(docs.mapInPandas(build, SHARD), "shards")


def shard(ids: list[int], lengths: list[int], held: list[np.ndarray]) -> pd.DataFrame:
    """One row with the posting lists of some documents, shortest document first."""
    order = np.lexsort((ids, lengths))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    terms, term = np.unique(np.concatenate(held), return_inverse=True)
    postings, count = np.unique(term * len(ids) + np.repeat(place, [len(words) for words in held]), return_counts=True)
    term, doc = np.divmod(postings, len(ids))
    frequency = np.bincount(term, minlength=len(terms))
    begins = np.arange(len(doc)) - np.repeat(np.cumsum(frequency) - frequency, frequency)
    begins = begins % POSTINGS_PER_BLOCK == 0
    gaps = np.where(begins, 0, np.diff(doc, prepend=0)).astype(np.uint16)
    peak = np.maximum.reduceat(count, np.flatnonzero(begins)) if len(doc) else count
    arrays = np.array(ids)[order], np.array(lengths)[order], doc[begins], peak, gaps, count.astype(np.min_scalar_type(count.max(initial=0)))
    columns = [len(ids), sum(lengths), terms.view(np.int64), frequency, *(array.tobytes() for array in arrays)]
    return pd.DataFrame([columns], columns=[field.split()[0] for field in SHARD.split(", ")])


class Shard:
    """Posting lists of one shard, with score bounds of lists and blocks for a whole corpus."""

    def __init__(self, row, documents: int, words: int):
        self.terms, frequency = row.terms.view(np.uint64), row.frequencies
        self.ids, self.first, self.peak = (np.frombuffer(part, np.int64) for part in (row.ids, row.first, row.peak))
        self.length = 25 + 75 * np.frombuffer(row.lengths, np.int64) * documents // words
        self.gaps = np.frombuffer(row.gaps, np.uint16)
        self.counts = np.frombuffer(row.counts, f"u{max(1, len(row.counts) // max(1, len(self.gaps)))}")
        blocks = -(-frequency // POSTINGS_PER_BLOCK)
        self.blocks = np.concatenate([[0], np.cumsum(blocks)])  # of each term
        sizes = np.full(self.blocks[-1], POSTINGS_PER_BLOCK)
        sizes[self.blocks[1:] - 1] = (frequency - 1) % POSTINGS_PER_BLOCK + 1
        self.begin = np.concatenate([[0], np.cumsum(sizes)])
        self.bound = share(self.peak, self.length[self.first])  # a block's first document is its shortest
        self.most = np.maximum.reduceat(self.bound, self.blocks[:-1]) if len(self.terms) else self.bound
        self.scores = np.zeros(len(self.ids), np.int64)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks and their shares of a score."""
        sizes = self.begin[blocks + 1] - self.begin[blocks]
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.begin[blocks] - begin, sizes)
        moved = np.cumsum(self.gaps[at], dtype=np.int64)
        doc = moved + np.repeat(self.first[blocks] - moved[begin], sizes)
        return doc, share(self.counts[at].astype(np.int64), self.length[doc])

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the documents that may be among the ``k`` best with ``least`` or more."""
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[place] == terms
        place, weights = place[here], weights[here]
        most = weights * self.most[place]
        order = np.argsort(-most)
        place, weights = place[order], weights[order]
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
        scores, at = self.scores, 0
        scores[:] = 0
        while at < len(place) and rest[at] >= least:  # essential lists are read whole
            doc, part = self.read(np.arange(self.blocks[place[at]], self.blocks[place[at] + 1]))
            scores[doc] += weights[at] * part
            if len(doc) >= k:
                least = max(least, int(np.partition(scores[doc], -k)[-k]))
            at += 1
        found = np.flatnonzero(scores)
        for at in range(at, len(place)):
            found = found[scores[found] + rest[at] >= least]
            begin, end = self.blocks[place[at]], self.blocks[place[at] + 1]
            block = begin + np.searchsorted(self.first[begin:end], found, side="right") - 1
            bound = np.where(block >= begin, weights[at] * self.bound[np.maximum(block, 0)], 0)
            hopeful = scores[found] + bound + rest[at + 1] >= least
            found, block = found[hopeful], block[hopeful]
            doc, part = self.read(np.unique(block[block >= begin]))
            scores[doc] += weights[at] * part
        found = found[scores[found] >= least]
        return scores[found], self.ids[found]


def share(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a word that stands ``count`` times in a document adds for each unit of its weight."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


def packed_queries(terms: DataFrame, frequencies: DataFrame, documents: int) -> DataFrame:
    """Blocks of queries with the weights of their words, as binary columns."""
    weight = F.floor(1000 * F.log(F.lit(2 * documents + 2) / (2 * F.col("df") + 1))) * F.col("n")
    words = terms.join(frequencies, "term").select("item_id", F.struct("term", weight.alias("weight")).alias("word"))
    queries = words.groupBy("item_id").agg(F.collect_list("word").alias("words"))
    queries = queries.select("item_id", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), QUERIES_PER_BLOCK):
                block = batch.iloc[first : first + QUERIES_PER_BLOCK]
                columns = block["item_id"], block["terms"].map(len), np.concatenate([*block["terms"]]), np.concatenate([*block["weights"]])
                yield pd.DataFrame([[np.asarray(c, np.int64).tobytes() for c in columns]], columns=["items", "sizes", "asked", "weights"])

    return queries.mapInPandas(pack, "items binary, sizes binary, asked binary, weights binary")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; ids are integers.
    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in
    lower case, told apart by 64-bit hashes. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores go to the smaller id. Rows with a null id or text take no part; of
    queries that share an id, the smallest text counts; documents that share one are ranked on their own.
    """
    terms = query_terms(queries)
    index = shards(docs, terms)
    size = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    documents, words = size["documents"] or 0, size["words"] or 1
    listed = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("list"))
    frequencies = listed.groupBy(F.col("list.terms").alias("term")).agg(F.sum("list.frequencies").alias("df"))
    asked = cut_lineage(packed_queries(terms, frequencies, documents), "queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            last, postings = None, None
            for pair in batch.itertuples(index=False):
                if pair.ids is not last:
                    last, postings = pair.ids, Shard(pair, documents, words)
                if not len(postings.terms):
                    continue
                borders = np.cumsum(np.frombuffer(pair.sizes, np.int64))[:-1]
                lists = np.split(np.frombuffer(pair.asked, np.uint64), borders), np.split(np.frombuffer(pair.weights, np.int64), borders)
                for item, *query in zip(np.frombuffer(pair.items, np.int64).tolist(), *lists, strict=True):
                    scores, ids = best.get(item, (np.zeros(0, np.int64),) * 2)
                    least = int(scores[-1]) if len(scores) == k else 1
                    found = postings.search(*query, least, k)
                    scores, ids = np.append(scores, found[0]), np.append(ids, found[1])
                    order = np.lexsort((ids, -scores))[:k]
                    best[item] = scores[order], ids[order]
        for item, (scores, ids) in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    found = index.crossJoin(asked).mapInPandas(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
