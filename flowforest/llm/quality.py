"""Document quality by Bradley-Terry ranking.

A document's quality is a weighted sum of simple features of its text. The weights are learned
from pairs of a good and a poor document: the chance that the good one wins is a logistic
function of the difference of their features. Scores are then placed so that the quantile which
matches the share of poor documents becomes the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforest.llm.text import parts
from flowforest.llm.words import part_hashes
from flowforest.session import cut_lineage

#: Pairs to learn from, at least.
PAIRS = 20_000
#: Groups in which labelled documents are numbered.
BUCKETS = 4096
#: The threshold's rank among all scores is exact to one part in so many.
RANKS = 100_000
THRESHOLD = 0.3
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*+=<>@^_~\\/{}[]", b".,;:", b" \t", b"\n"]
KIND_OF = np.full(256, len(KINDS))
for number, characters in enumerate(KINDS):
    KIND_OF[list(characters)] = number


def features(text: str) -> np.ndarray:
    """Roots of shares of kinds of characters and of repeated words, and the text's length."""
    kinds = np.zeros(len(KINDS) + 1)
    words = repeated = 0
    for part in parts(text):
        kinds += np.bincount(KIND_OF[np.frombuffer(part.encode(), np.uint8)], minlength=len(KINDS) + 1)
        hashes = part_hashes(part)
        words += len(hashes)
        repeated += int((hashes[1:] == hashes[:-1]).sum())
    shares = [*(kinds[:-1] / max(kinds.sum(), 1)), repeated / max(words, 1)]
    return np.array([*np.sqrt(shares), math.log1p(words) / 10])


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the score that becomes ``THRESHOLD``."""

    weights: np.ndarray
    threshold: float = 0.0
    spread: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        centred = (rows @ self.weights - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(centred + math.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, pairs: int = PAIRS) -> QualityModel:
    """Learn from all documents labelled in ``labels.quality``, in at least ``pairs`` pairs of them.

    Every labelled document stands in a pair, and the threshold is a quantile of all their scores.
    Without both labels, all documents score the threshold.
    """
    rows = cut_lineage(labelled_features(docs, labels), "features")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(len(features(""))))
    won = compared(rows, counts, pairs)
    # The penalty belongs to the sum over all pairs, Spark's loss is their mean.
    learner = LogisticRegression(
        labelCol="won", featuresCol="difference", fitIntercept=False, standardization=False,
        regParam=1 / max(pairs, *counts.values()), tol=1e-9,
    )
    weights = learner.fit(won).coefficients.toArray()
    score = sum(F.col("x")[place] * float(weight) for place, weight in enumerate(weights))
    total, poor = sum(counts.values()), counts[0]
    around = [(poor - 0.5) / total, (poor + 0.5) / total]
    below, above = rows.select(F.percentile_approx(score, around, RANKS)).first()[0]
    return QualityModel(weights, below + (above - below) * (1 - poor / total))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``label``, features ``x``) of documents labelled 0 or 1 in ``labels.quality``.

    Texts are described where they are read, so that the join moves only their features. Documents
    with a null text or id take no part.
    """

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    described = docs.select("doc_id", "text").dropna().select("doc_id", describe("text").alias("x"))
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    return described.join(labels, "doc_id").select("doc_id", "label", "x")


def compared(rows: DataFrame, counts: dict[int, int], pairs: int) -> DataFrame:
    """Pairs of a good and a poor document: the ``difference`` of their features and whether the first one ``won``.

    Documents of each label are numbered in the order of a hash. Each one of the more frequent label
    meets the same number of the others, in turn, so that all take part about equally.
    """
    place = F.xxhash64("doc_id")
    rows = rows.withColumn("bucket", F.pmod(place, F.lit(BUCKETS)))
    before = F.sum("count").over(Window.partitionBy("label").orderBy("bucket")) - F.col("count")
    starts = rows.groupBy("label", "bucket").count().select("label", "bucket", before.alias("start"))
    inside = F.row_number().over(Window.partitionBy("label", "bucket").orderBy(place, "x"))
    rows = rows.withColumn("inside", inside).join(F.broadcast(starts), ["label", "bucket"])
    rows = rows.select("label", "x", (F.col("start") + F.col("inside") - 1).alias("number"))

    many, few = (1, 0) if counts[1] >= counts[0] else (0, 1)
    turns = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(pairs / counts[many]) - 1)))
    asked = rows.where(F.col("label") == many).select("x", "number", turns.alias("turn"))
    asked = asked.withColumn("partner", (F.col("number") + F.col("turn")) % counts[few])
    others = rows.where(F.col("label") == few).select(F.col("x").alias("other"), F.col("number").alias("partner"))
    won = (F.col("number") + F.col("turn")) % 2
    sign = F.when(won == many, 1.0).otherwise(-1.0)
    difference = F.transform(F.arrays_zip("x", "other"), lambda pair: (pair["x"] - pair["other"]) * sign)
    return asked.join(others, "partner").select(array_to_vector(difference).alias("difference"), won.cast("double").alias("won"))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Quality from 0 to 1 of a whole text; null texts are scored like empty ones."""

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(text or "") for text in texts]))) if len(texts) else texts

    return rate(text)
