"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

A tree of centroids is fitted to a bounded sample; every vector is then filed under the leaf it
falls into. A query walks the tree best bin first: a priority queue holds all branches not yet
taken, and the one whose centroid is most like the query comes next. How many leaves queries have
to visit is not guessed: some of them are first answered by a full scan, and visits widen until
the leaves visited hold the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforest.session import cut_lineage

#: Numbers in the sample of vectors that the tree is fitted to, about.
SAMPLE_VALUES = 1_500_000
#: Vectors that a leaf should hold; the sample bounds the number of leaves.
LEAF_ROWS = 1000
BRANCHES = 8
#: Sampled vectors that a node needs before it is split.
SPLIT_SAMPLE = 64
#: Share of true neighbours that visited leaves have to hold, and queries used to measure it.
RECALL, MEASURED_QUERIES = 0.95, 200
BLOCK_ROWS = 4096
PLACED = "leaf int, ids binary, x binary"


class CentroidTree:
    """Unit centroids in a tree; ``leaf`` numbers the nodes without ``children``."""

    def __init__(self, sample: np.ndarray, leaves: float):
        self.centroids, self.children, self.leaf = [np.zeros(sample.shape[1])], [[]], [0]
        self.leaves = 0
        self.split(0, unit(sample), len(sample) / max(leaves, 1.0), np.random.default_rng(11))
        self.centroids = np.array(self.centroids)

    def split(self, node: int, rows: np.ndarray, enough: float, draw: np.random.Generator) -> None:
        """Divide a node's sampled rows by k-means until they would fill one leaf."""
        parts = []
        if len(rows) > max(enough, SPLIT_SAMPLE):
            centroids = k_means(rows, min(BRANCHES, int(np.ceil(len(rows) / max(enough, 1)))), draw)
            nearest = (rows @ centroids.T).argmax(axis=1)
            parts = [(c, rows[nearest == i]) for i, c in enumerate(centroids) if (nearest == i).any()]
        if len(parts) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return
        for centroid, _ in parts:
            self.children[node].append(len(self.centroids))
            self.centroids.append(centroid)
            self.children.append([])
            self.leaf.append(-1)
        for child, (_, inside) in zip(self.children[node], parts, strict=True):
            self.split(child, inside, enough, draw)

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf of every row: the most similar child at each level."""
        out = np.zeros(len(x), np.int32)
        open_ = [(0, np.arange(len(x)))]
        while open_:
            node, rows = open_.pop()
            children = self.children[node]
            if not children:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = (x[rows] @ self.centroids[children].T).argmax(axis=1)
                open_ += [(child, rows[nearest == i]) for i, child in enumerate(children)]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search from ``query`` reaches them."""
        likeness = self.centroids @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.children[node]:
                first, *others = sorted(self.children[node], key=lambda child: -likeness[child])
                for other in others:
                    heapq.heappush(queue, (-likeness[other], other))
                node = first
            yield self.leaf[node]


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def k_means(rows: np.ndarray, k: int, draw: np.random.Generator, turns: int = 10) -> np.ndarray:
    """``k`` or fewer unit centroids of unit rows."""
    centroids = np.unique(rows[draw.choice(len(rows), k, replace=False)], axis=0)
    for _ in range(turns):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centroids = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centroids)
    return centroids


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of vectors that have a direction, one for each id.

    Null, empty and zero vectors and those with null or non-finite components are left out, as
    are null ids. Of rows that share an id, the smallest vector counts.
    """
    finite = "forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    found = vectors.where(f"vec_id is not null and {finite} and exists(embedding, x -> x <> 0)")
    found = found.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return found.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(embeddings: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros. Rows are scaled by a power of two, so that squares stay in range."""
    x = np.zeros((len(embeddings), width))
    for row, embedding in enumerate(embeddings):
        x[row, : len(embedding)] = embedding[:width]
    _, exponent = np.frexp(np.abs(x).max(axis=1, initial=0.0))
    return np.ldexp(x, -exponent[:, None])


def drawn(vectors: DataFrame, rows: int, most: int) -> pd.DataFrame:
    """About ``most`` of ``rows`` vectors, or all if there are fewer, in the order of a hash of their ids.

    The hash alone selects them, so tasks return what is in the sample and nothing else. Sorting with a
    limit would have every task send ``most`` vectors to the driver.
    """
    place = F.xxhash64("vec_id")
    if rows > most:
        vectors = vectors.where(F.pmod(place, F.lit(1 << 40)) < int((1 << 40) * most / rows))
    return vectors.withColumn("place", place).toPandas().sort_values(["place", "vec_id"], ignore_index=True)


def filed(vectors: DataFrame, tree: CentroidTree, width: int, k: int) -> DataFrame:
    """Blocks of vectors by leaf.

    Of equal vectors only the ``k`` + 1 smallest ids are filed: ties go to the smaller id, so no
    other copy can be among the ``k`` nearest of any query. A leaf may fill many blocks.
    """
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")

    @F.pandas_udf("int")
    def leaf(embeddings: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(matrix(embeddings, width)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rows in batch.groupby("leaf"):
                for first in range(0, len(rows), BLOCK_ROWS):
                    block = rows.iloc[first : first + BLOCK_ROWS]
                    x = matrix(block["embedding"], width)
                    yield pd.DataFrame({"leaf": [number], "ids": [block["vec_id"].to_numpy().tobytes()], "x": [x.tobytes()]})

    placed = vectors.withColumn("leaf", leaf("embedding"))
    placed = placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id")
    return cut_lineage(placed.mapInPandas(pack, PLACED), "leaves")


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of a block and all that tie with the last of them."""
    size = np.sqrt((queries * queries).sum(axis=1)), np.sqrt((x * x).sum(axis=1))
    cosine = queries @ x.T / size[0][:, None] / size[1]
    cosine[query_ids[:, None] == ids] = -np.inf
    least = -np.partition(-cosine, k - 1, axis=1)[:, k - 1 : k] if k < len(ids) else np.full((len(queries), 1), -2.0)
    # Matrix products round equal vectors differently by their place, so close ones are measured anew.
    query, row = np.nonzero((cosine >= least - 1e-9) & (cosine > -np.inf))
    score = (queries[query] * x[row]).sum(axis=1) / (size[0][query] * size[1][row])
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": score})


def unpack(ids: bytes, x: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(x).reshape(-1, width)


def best(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def needed_visits(index: DataFrame, queries: DataFrame, tree: CentroidTree, width: int, k: int, recall: float) -> int:
    """Leaves to visit so that those of a few queries hold ``recall`` of their true neighbours."""
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).toPandas()
    if tree.leaves < 2 or chosen.empty:
        return 1
    query_ids, asked = chosen["vec_id"].to_numpy(), matrix(chosen["embedding"], width)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                yield nearest_in_block(query_ids, asked, *unpack(block.ids, block.x, width), k).assign(leaf=block.leaf)

    true = best(index.mapInPandas(scan, "query_id long, vec_id long, score double, leaf int"), k)
    leaves = true.select("query_id", "leaf").toPandas().groupby("query_id")["leaf"].apply(list)
    places = []
    for query_id, query in zip(query_ids, asked, strict=True):
        place = {leaf: number for number, leaf in enumerate(tree.visits(query))}
        places += [place[leaf] for leaf in leaves.get(query_id, [])]
    places.sort()
    return places[max(0, int(np.ceil(recall * len(places))) - 1)] + 1 if places else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, out of all but its own id.

    Both inputs have ``vec_id`` and ``embedding``; see ``usable`` for the rows that count. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision; equal
    scores go to the smaller id. Shorter vectors count as ending in zeros. The tree is fitted
    to a sample of about ``SAMPLE_VALUES`` numbers, every vector is indexed, and about
    ``recall`` of the true neighbours are found. A query short of ``k`` results, because the
    leaves it visited hold too few vectors, visits all of them.
    """
    known, asked = usable(vectors), usable(queries)
    size = known.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    width = size["width"] or 1
    sample = drawn(known, size["rows"], max(BRANCHES, SAMPLE_VALUES // width))
    tree = CentroidTree(matrix(sample["embedding"], width), size["rows"] / LEAF_ROWS)
    index = filed(known, tree, width, k)
    asked = cut_lineage(asked, "queries")
    visits = needed_visits(index, asked, tree, width, k, recall)
    found = cut_lineage(best(searched(index, asked, tree, width, k, visits), k), "nearest")
    if visits < tree.leaves:
        full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
        short = asked.join(full, "vec_id", "left_anti")
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
        found = found.unionByName(best(searched(index, short, tree, width, k, tree.leaves), k))
    return found.select("query_id", "rank", "vec_id", "score")


def searched(index: DataFrame, queries: DataFrame, tree: CentroidTree, width: int, k: int, visits: int) -> DataFrame:
    """Candidates (query_id, vec_id, score) from the first ``visits`` leaves of each query."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, x = batch["vec_id"].to_numpy(), matrix(batch["embedding"], width)
            by_leaf: dict[int, list[int]] = {}
            for row, query in enumerate(x):
                for _, leaf in zip(range(visits), tree.visits(query), strict=False):
                    by_leaf.setdefault(leaf, []).append(row)
            for leaf, rows in by_leaf.items():
                yield pd.DataFrame({"leaf": [leaf], "query_ids": [ids[rows].tobytes()], "query_x": [x[rows].tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                asked = unpack(pair.query_ids, pair.query_x, width)
                yield nearest_in_block(*asked, *unpack(pair.ids, pair.x, width), k)

    asked = queries.mapInPandas(ask, "leaf int, query_ids binary, query_x binary")
    # Each query stands under every leaf it visits, which Spark's size estimate misses: never broadcast them.
    pairs = index.join(asked.hint("merge"), "leaf").select("ids", "x", "query_ids", "query_x")
    return pairs.mapInPandas(search, "query_id long, vec_id long, score double")
