"""Near-duplicate documents by Order MinHash and banded alignment.

Every document gives several small samples of its five-word shingles. A sample takes the
shingles with the least hashes, tells repeated shingles apart by their occurrence, and keeps
them in text order, so equal samples point at texts that agree in content and order. Documents
that share a sample form a bucket. All of them are aligned with the bucket's most typical document,
which joins most families of copies; what is left in different classes is compared by
signatures, block by block, and aligned where these look alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from flowforest.llm.components import connected_components
from flowforest.llm.words import WORDS, mix, multipliers, shingle_hashes, word_hashes
from flowforest.session import cut_lineage

SIMILARITY = 0.8
#: Texts of similarity 0.8 have about a quarter of these samples in common, and one nearly always.
SAMPLES = 24
SAMPLE_SHINGLES = 6
#: Hash ranges of a signature; each holds one byte of the least hash there, or 0 without one.
SIGNATURE_BYTES = 512
#: How far the similarity of two signatures may fall short of that of the texts: 2.8 standard errors.
SIGNATURE_ERROR = 0.05
#: Documents of a bucket that one task compares with as many others.
BLOCK_ROWS = 1024
FACTORS = multipliers(SAMPLES, seed=5)
SKETCH = StructType().add("keys", ArrayType(LongType())).add("signature", BinaryType())


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Make repeated hashes distinct by the number of equal ones before them."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    place = np.arange(len(ranked))
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    labelled = np.empty_like(shingles)
    labelled[order] = mix(ranked + (place - np.maximum.accumulate(place * first)).astype(np.uint64))
    return labelled


def order_min_hash(shingles: np.ndarray, labelled: np.ndarray) -> np.ndarray:
    """One key for each sample of a text with these shingles."""
    keys = np.arange(SAMPLES, dtype=np.uint64)
    for sample, factor in enumerate(FACTORS):
        ranks = labelled * factor
        if len(ranks) > SAMPLE_SHINGLES:
            least = np.sort(np.argpartition(ranks, SAMPLE_SHINGLES)[:SAMPLE_SHINGLES])
        else:
            least = np.arange(len(ranks))
        for shingle in shingles[least]:
            keys[sample] = keys[sample] * np.uint64(0xC2B2AE3D27D4EB4F) + shingle
    return mix(keys).view(np.int64)


def signature(labelled: np.ndarray) -> np.ndarray:
    """The least shingle of every hash range, as one byte from 1 to 255; 0 for an empty range."""
    ordered = np.sort(labelled)
    ranges = (ordered >> np.uint64(64 - SIGNATURE_BYTES.bit_length() + 1)).astype(np.int64)
    first = np.concatenate([[True], ranges[1:] != ranges[:-1]])
    found = np.zeros(SIGNATURE_BYTES, np.uint8)
    found[ranges[first]] = ordered[first] % np.uint64(255) + np.uint64(1)
    return found


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Sample keys and signature; documents without words have no keys."""
    keys, signatures = [], []
    with np.errstate(over="ignore"):
        for text in texts:  # one Python string at a time, however many texts a batch holds
            shingles = shingle_hashes(word_hashes(text.as_py()))
            labelled = occurrence_labelled(shingles) if len(shingles) else None
            keys.append([] if labelled is None else order_min_hash(shingles, labelled))
            signatures.append(b"" if labelled is None else signature(labelled).tobytes())
    columns = [pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["keys", "signature"])


def edit_distance_within(a: list, b: list, limit: int) -> int | None:
    """Edits that turn ``a`` into ``b``, if there are ``limit`` at most, else None.

    A column of the alignment matrix is held as two bit vectors of its steps up and down, cut to
    the band of cells that ``limit`` edits can reach; the band slides along the diagonal.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return None
    if limit == 0 or len(a) <= limit:
        return 0 if a == b else (len(a) if limit else None)
    places: dict = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    width = 2 * limit + 1
    full = (1 << width) - 1
    up, down, distance, row = full ^ ((1 << limit) - 1), 0, limit, width - 2
    most = limit + len(b) - (len(a) - limit)
    for i, word in enumerate(b):
        match = places.get(word, 0)
        match = (match >> (i - limit) if i >= limit else match << (limit - i)) & full
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        right, left = down | (full ^ (full & (diagonal | up))), diagonal & up
        if i < len(a) - limit:
            distance += 1 - (diagonal >> (width - 1))
        else:
            distance += ((right >> row) & 1) - ((left >> row) & 1)
            row -= 1
        if distance > most:
            return None
        up, down = left | (full ^ (full & ((diagonal >> 1) | right))), (diagonal >> 1) & right
    return distance if distance <= limit else None


def shingle_similarity(a: str, b: str) -> float:
    """Jaccard similarity of the five-word shingles of two texts; repeated ones count apart."""
    with np.errstate(over="ignore"):
        ours, theirs = (occurrence_labelled(shingle_hashes(word_hashes(text))) for text in (a, b))
    common = len(np.intersect1d(ours, theirs, assume_unique=True))
    return common / (len(ours) + len(theirs) - common)


def are_similar(similarity: float) -> Column:
    """Whether ``text_a`` and ``text_b`` share enough shingles and align with few enough edits."""

    @F.arrow_udf("boolean")
    def align(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similar(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.bool_())

    def similar(*texts: str) -> bool:
        a, b = (WORDS.findall(text.encode().lower()) for text in texts)
        if not a or not b or shingle_similarity(*texts) < similarity:
            return False
        limit = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
        return edit_distance_within(a, b, limit) is not None

    return align("text_a", "text_b")


def aligned(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of document ids whose texts are similar."""
    for end in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return cut_lineage(pairs.where(are_similar(similarity)).select("a", "b"), "aligned")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: the smallest ``doc_id`` among its direct and indirect duplicates.

    Two documents are duplicates if their texts are equal, or if both hold: their five-word shingles
    have a Jaccard similarity of ``similarity`` or more, and edits to at most a share of
    ``1 - similarity`` of the longer one's words turn one into the other. Returns one row
    (``doc_id``, ``class_id``) for each distinct id. Rows sharing an id are versions of one
    document. Rows with a null id take no part; null texts stand alone.

    Equal texts are compared once. Work grows with the rows of the buckets, except where many
    documents share samples without being duplicates: those are compared pair by pair, in blocks
    spread over tasks, and only pairs with similar signatures leave a block.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    digest = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    known = docs.where("text is not null")
    sketches = cut_lineage(known.select("doc_id", *digest, sketch("text").alias("sketch")), "sketches")
    originals = cut_lineage(sketches.groupBy("h1", "h2").agg(F.min("doc_id").alias("original")), "originals")
    copies = sketches.select("doc_id", "h1", "h2", "sketch.keys").join(originals, ["h1", "h2"])
    links = copies.where("doc_id <> original").select(F.col("original").alias("a"), F.col("doc_id").alias("b"))
    buckets = shared(copies.where("doc_id = original").select("doc_id", F.explode("keys").alias("bucket")).distinct())
    texts = cut_lineage(known.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    found = aligned(typical_pairs(buckets), texts, similarity)
    signatures = sketches.select("doc_id", "sketch.signature")
    rest = unjoined_pairs(buckets, connected_components(found), signatures, similarity - SIGNATURE_ERROR)
    labels = connected_components(links.union(found).union(aligned(rest, texts, similarity)))
    ids = docs.select("doc_id").distinct()
    labelled = ids.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def shared(buckets: DataFrame) -> DataFrame:
    """The rows (doc_id, bucket) of buckets with several documents, and the bucket's ``size``."""
    buckets = cut_lineage(buckets, "buckets")
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return cut_lineage(buckets.join(cut_lineage(sizes, "sizes"), "bucket"), "shared")


def typical_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of every document and the most typical one of each of its buckets.

    That is the one that meets most others in all its buckets: in a family of edited copies, one
    close to their common source.
    """
    met = F.sum("size").over(Window.partitionBy("doc_id"))
    typical = buckets.withColumn("rank", F.struct(met.alias("met"), (-F.col("doc_id")).alias("earlier")))
    typical = typical.groupBy("bucket").agg((-F.max("rank")["earlier"]).alias("typical"))
    pairs = buckets.join(cut_lineage(typical, "typical"), "bucket").where("typical <> doc_id")
    pairs = pairs.select(F.least("typical", "doc_id").alias("a"), F.greatest("typical", "doc_id").alias("b"))
    return cut_lineage(pairs.distinct(), "pairs")


def unjoined_pairs(buckets: DataFrame, labels: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of documents that share a bucket but no class and have similar signatures.

    In each bucket, the documents outside its largest class meet all others. Both sides are cut
    into blocks, and each pair of blocks can go to a task of its own.
    """
    labels = labels.withColumnRenamed("node", "doc_id")
    rows = buckets.join(labels, "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id"))
    rows = cut_lineage(rows.select("doc_id", "bucket", "class_id", "size"), "classes")
    largest = rows.groupBy("bucket", "class_id", "size").agg(F.count("*").alias("members"))
    largest = largest.groupBy("bucket").agg(F.max(F.struct("members", "class_id")).alias("largest"))
    rows = rows.join(cut_lineage(largest, "largest"), "bucket").where("largest.members < size")
    rows = rows.join(signatures, "doc_id")

    outside = F.ceil((F.col("size") - F.col("largest.members")) / BLOCK_ROWS)
    every = F.ceil(F.col("size") / BLOCK_ROWS)

    def side(rows: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), own_blocks).alias(own)
        meets = F.explode(F.sequence(F.lit(0).cast("long"), other_blocks - 1)).alias(other)
        rows = rows.select("bucket", block, meets, F.lit(own == "first").alias("first_side"), "doc_id", "class_id", "signature")
        return rows.select("bucket", "first", "second", "first_side", "doc_id", "class_id", "signature")

    blocks = side(rows.where("class_id <> largest.class_id"), "first", outside, "second", every)
    blocks = blocks.union(side(rows, "second", every, "first", outside))
    blocks = blocks.repartition("bucket", "first", "second").sortWithinPartitions("bucket", "first", "second")
    pairs = blocks.mapInArrow(lambda batches: similar_signatures(batches, least), "a long, b long")
    return cut_lineage(pairs.distinct(), "pairs")


def similar_signatures(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs of each group of rows with the same bucket and blocks; groups follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[column].to_numpy() for column in range(3)])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            group = batch.slice(start, end - start)
            if held and any(held[0][column][0] != group[column][0] for column in range(3)):
                yield compare_blocks(pa.Table.from_batches(held), least)
                held = []
            held.append(group)
    if held:
        yield compare_blocks(pa.Table.from_batches(held), least)


def compare_blocks(group: pa.Table, least: float) -> pa.RecordBatch:
    """Pairs between the two sides of a group whose classes differ and whose signatures agree."""
    first = group["first_side"].to_numpy()
    ids, classes = group["doc_id"].to_numpy(), group["class_id"].to_numpy()
    marks = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE_BYTES)
    others, other_ids, other_classes = marks[~first], ids[~first], classes[~first]
    found = [np.zeros((2, 0), np.int64)]
    for number, own_class, mark in zip(ids[first], classes[first], marks[first], strict=True):
        equal = np.count_nonzero((others == mark) & (mark > 0), axis=1)
        near = equal >= least * np.count_nonzero(others | mark, axis=1)
        partners = other_ids[near & (other_classes != own_class)]
        found.append(np.stack([np.minimum(partners, number), np.maximum(partners, number)]))
    return pa.RecordBatch.from_arrays([pa.array(end) for end in np.concatenate(found, axis=1)], ["a", "b"])
