"""Toxic passages by maximum-scoring segment search.

Every word has a score: the log-odds of standing in a toxic document, smoothed by a Dirichlet
prior taken from the whole sample and lowered by its uncertainty; ordinary words score below zero.
A single scan then finds all segments that cannot gain by growing or shrinking. The best segment
of harmless documents follows an extreme-value distribution, which tells how surprising each
segment would be in harmless text of that length; a document's surprises are added up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforest.llm.text import parts
from flowforest.session import cut_lineage

#: Labelled documents used to learn from, at most.
SAMPLE_DOCUMENTS = 20_000
PRIOR_CONTEXTS = 5.0
HALVES = ("first", "second")
ORDINARY_WORD = -0.7
#: Standard errors by which a score is lowered.
CERTAINTY = 3.0
STEM_CHARS = 6
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def stem(word: str) -> str:
    """The first characters of a word, which stand for words that are rare themselves."""
    return word[:STEM_CHARS] + "*"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and stems that point at toxic text, and the calibration of segment scores.

    ``scale`` and ``rate`` are the extreme-value parameters; ``slope`` and ``offset`` turn a
    document's surprise into the probability of the label.
    """

    tokens: dict[str, float]
    scale: float = 1.0
    rate: float = 1e-3
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and all maximal segments (first word, end, score) of a text."""
        scores, n = self.tokens.get, 0
        found: list[tuple[int, int, float, float, int]] = []
        total = 0.0
        for part in parts(text):
            for word in WORDS.findall(part.lower()):
                score = scores(word) or scores(stem(word), ORDINARY_WORD)
                n += 1
                if score > 0:
                    join(found, n - 1, n, total, total + score)
                total += score
        return n, [(start, end, after - before) for start, end, before, after, _ in found]

    def surprise(self, n: int, segments: list[tuple[int, int, float]]) -> float:
        """Summed over segments, the log of how seldom harmless text of ``n`` words has one as good."""
        usual = math.log(self.rate * n + 1)
        return sum(max(0.0, self.scale * score - usual) for _, _, score in segments)

    def probability(self, surprise: float) -> float:
        """Chance of the label; further surprises add ever less to it."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(surprise) + self.offset))))


def join(found: list, start: int, end: int, before: float, after: float) -> None:
    """Add a positive word to the maximal segments, merging those that it extends.

    ``before`` and ``after`` are the running totals of all scores around a segment. A new
    segment absorbs the nearest earlier one that starts lower, if it also ends higher. Each
    segment keeps the place of that earlier one, so the whole scan takes linear time.
    """
    place = len(found) - 1
    while True:
        while place >= 0 and found[place][2] >= before:
            place = found[place][4]
        if place < 0 or found[place][3] >= after:
            break
        start, _, before, _, lower = found[place]
        del found[place:]
        place = lower
    found.append((start, end, before, after, place))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int | None = None) -> DataFrame:
    """(``doc_id``, ``text``, ``label``) of labelled documents: all, or about ``limit`` chosen by a hash of the id.

    Documents with a null text, id or label take no part. Labels are 0 or 1.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if limit is not None:
        share = min(1.0, limit / max(1, labels.count()))
        labels = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003))
    return docs.select("doc_id", "text").dropna().join(labels, "doc_id").select("doc_id", "text", "label")


def token_counts(sample: DataFrame) -> DataFrame:
    """Distinct contexts of each token by label, in either half of the sample and in ``all``.

    A context is the words before and after. Copies and near copies of a document repeat contexts,
    so a large family of them counts little more than one document.
    """

    def list_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, half, label in zip(batch["text"], batch["half"], batch["label"], strict=True):
                for part in parts(text):
                    words = ["", *WORDS.findall(part.lower()), ""]
                    rows = {"token": words[1:-1], "before": words[:-2], "after": words[2:], "half": half, "label": label}
                    yield pd.DataFrame(rows)

    listed = sample.mapInPandas(list_contexts, "token string, before string, after string, half int, label int")
    seen = [F.max((F.col("half") == half).cast("int")).alias(name) for half, name in enumerate(HALVES)]
    contexts = listed.groupBy("token", "label", F.xxhash64("before", "after").alias("context")).agg(*seen)
    contexts = contexts.withColumn("all", F.lit(1))
    sums = [
        F.sum(F.when(F.col("label") == label, F.col(part)).otherwise(0)).alias(f"{part}_{label}")
        for part in (*HALVES, "all") for label in (0, 1)
    ]
    words = cut_lineage(contexts.groupBy("token").agg(*sums), "words")
    stems = words.groupBy(F.concat(F.substring("token", 1, STEM_CHARS), F.lit("*")).alias("token"))
    return words.unionByName(stems.agg(*(F.sum(name).alias(name) for name in words.columns[1:])))


def token_scores(counts: DataFrame, part: str = "all", certainty: float = CERTAINTY) -> dict[str, float]:
    """Log-odds of tokens in toxic contexts, less ``certainty`` standard errors.

    The Dirichlet prior gives every token ``PRIOR_CONTEXTS``, divided between toxic and harmless text as
    all words are. Tokens that may be as frequent elsewhere are ordinary; the others reach the driver.
    """
    harmless, toxic = F.col(f"{part}_0"), F.col(f"{part}_1")
    words = counts.where(~F.col("token").endswith("*"))
    size = words.agg(F.sum(harmless).alias("harmless"), F.sum(toxic).alias("toxic")).first()
    share = ((size["toxic"] or 0) + 1) / ((size["toxic"] or 0) + (size["harmless"] or 0) + 2)
    in_toxic, elsewhere = toxic + PRIOR_CONTEXTS * share, harmless + PRIOR_CONTEXTS * (1 - share)
    odds = F.log(in_toxic / elsewhere) - math.log(share / (1 - share))
    score = odds - certainty * F.sqrt(1 / in_toxic + 1 / elsewhere)
    return {row["token"]: row["score"] for row in counts.select("token", score.alias("score")).where("score > 0").collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn word scores and calibration from up to ``limit`` documents labelled in ``labels.toxic``.

    The calibration sees each document's segments as scored by the other half of the sample, since
    words look more telling in the documents that they were learned from.
    """
    sample = labelled_documents(docs, labels, "toxic", limit)
    sample = cut_lineage(sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")), "labelled")
    counts = cut_lineage(token_counts(sample), "tokens")
    model = ToxicityModel(token_scores(counts))
    if sample.select("label").distinct().count() < 2:
        return model

    halves = []
    for half in (0, 1):
        other = ToxicityModel(token_scores(counts, HALVES[1 - half]))
        halves.append(sample.where(F.col("half") == half).select("label", segment_scores(other).alias("found")))
    rows = halves[0].union(halves[1]).select("label", "found.*").toPandas()
    rows["best"] = [max(scores, default=0.0) for scores in rows["scores"]]
    harmless = rows[rows["label"] == 0]
    spread = max(harmless["best"].std(ddof=0), 1e-3)
    scale = math.pi / (spread * math.sqrt(6))
    rate = math.exp(min(700.0, scale * harmless["best"].mean() - np.euler_gamma)) / max(harmless["n"].mean(), 1.0)
    model = replace(model, scale=scale, rate=rate)
    surprise = [model.surprise(n, [(0, 0, score) for score in scores]) for n, scores in zip(rows["n"], rows["scores"], strict=True)]
    features = np.column_stack([np.log1p(surprise), np.ones(len(rows))])
    slope, offset = logistic_weights(features, rows["label"].to_numpy(float))
    return replace(model, slope=slope, offset=offset)


def segment_scores(model: ToxicityModel) -> Column:
    """Number of words and segment scores of ``text``."""

    @F.pandas_udf("n long, scores array<double>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [model.segments(text) for text in texts]
        return pd.DataFrame({"n": [n for n, _ in found], "scores": [[score for _, _, score in segments] for _, segments in found]})

    return scan("text")


def logistic_weights(features: np.ndarray, target: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - chance) - penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return weights


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct (``score`` from 0 to 1, ``passages`` as first word, number of words and score).

    Passages are the maximal segments that harmless text of that length would hold less than
    once in ``e`` texts. Null texts are scored like empty ones and have no passages.
    """

    @F.pandas_udf("score double, passages array<struct<first: int, words: int, score: double>>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, segments = model.segments(text or "")
            notable = [s for s in segments if model.surprise(n, [s]) > 1]
            passages = [{"first": start, "words": end - start, "score": score} for start, end, score in notable]
            rows.append((model.probability(model.surprise(n, segments)), passages))
        return pd.DataFrame(rows, columns=["score", "passages"])

    return rate(text)
