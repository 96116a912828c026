"""Nearest vectors, ranked texts and periodic runs against brute force on small tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, normalise, spark_rows
from flowforest.llm import queries, ranking, repetitions, vector_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VECTORS = "vec_id long, embedding array<float>, leaf string, copy string"


def vectors(spark, rows):
    """Vectors with further columns whose names the search uses itself."""
    return spark.createDataFrame([(i, v, "own", "own") for i, v in rows], VECTORS)


def cosines(table: np.ndarray, query: np.ndarray) -> np.ndarray:
    return table @ query / np.linalg.norm(table, axis=1) / np.linalg.norm(query)


def test_nearest_neighbours_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "LEAF_ROWS", 100)
    table = np.random.default_rng(2).normal(size=(3000, 16)).astype(np.float32)
    docs = vectors(spark, [(i, v.tolist()) for i, v in enumerate(table)])
    found = vector_tree.nearest_neighbours(docs, docs.where("vec_id % 50 = 0")).collect()
    assert len(found) == 60 * 5
    hits = 0
    for row in found:
        scores = cosines(table.astype(float), table[row["query_id"]].astype(float))
        assert row["score"] == pytest.approx(scores[row["vec_id"]], abs=1e-12)
        scores[row["query_id"]] = -2
        hits += row["vec_id"] in np.argsort(-scores)[:5]
    assert hits >= 0.9 * len(found)


def test_tasks_send_no_more_than_the_sample_to_the_driver(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "SAMPLE_VALUES", 4000)
    monkeypatch.setattr(vector_tree, "LEAF_ROWS", 100)
    table = np.random.default_rng(3).normal(size=(3000, 4))
    docs = vectors(spark, [(i, v.tolist()) for i, v in enumerate(table)])
    plans, rows, collect = [], [], type(docs).toPandas

    def watched(frame):
        plans.append(frame._jdf.queryExecution().toString())
        found = collect(frame)
        rows.append(len(found))
        return found

    monkeypatch.setattr(type(docs), "toPandas", watched)
    assert vector_tree.nearest_neighbours(docs, docs.where("vec_id % 50 = 0")).count() == 60 * 5
    assert 850 < rows[0] < 1150
    # A sort with a limit returns that many rows from every task.
    limits = [int(limit) for plan in plans for limit in re.findall(r"TakeOrderedAndProject\(limit=(\d+)", plan)]
    assert limits and max(limits) <= vector_tree.MEASURED_QUERIES


def test_vectors_that_tie_or_take_no_part(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(40, [0.0, 1.0]), (41, [-1.0, 0.0]), (42, [0.0, 0.0]), (43, None)]
    rows += [(44, []), (45, [None, 1.0]), (46, [math.nan, 1.0]), (47, [math.inf, 1.0]), (None, [1.0, 0.0]), (7, [1.0, 0.0])]
    docs = vectors(spark, rows)
    found = vector_tree.nearest_neighbours(docs, docs.where("vec_id in (0, 3, 29, 42, 43)"), k=4)
    best = {q: [r["vec_id"] for r in sorted(found.collect(), key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 3, 29, 42, 43)}
    assert best == {0: [1, 2, 3, 4], 3: [0, 1, 2, 4], 29: [0, 1, 2, 3], 42: [], 43: []}
    few = vectors(spark, [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [3.0])])
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_tree.nearest_neighbours(few, few).collect()}
    assert found[1, 1] == (3, 1.0) and found[1, 2] == (2, 0.0) and len(found) == 6
    assert vector_tree.nearest_neighbours(docs.where("false"), docs).count() == 0
    assert vector_tree.nearest_neighbours(docs, docs.where("false")).count() == 0


def ranked(docs, queries, k):
    """The scoring rule, computed for every document."""
    counts = {i: Counter(w.translate(LOWER) for w in TERM.findall(t)) for i, t in docs if i is not None and t is not None}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(map(Counter.total, counts.values()))
    df = Counter(w for c in counts.values() for w in c)
    out = {}
    for item, text in queries:
        scores = []
        for doc, words in counts.items():
            m = 25 + 75 * words.total() * n // total
            score = 0
            for w in TERM.findall(text or ""):
                w = w.translate(LOWER)
                if words[w]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 8 * m))
            if score:
                scores.append((-score, doc))
        out |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("small", [False, True])
def test_ranked_documents_match_the_rule(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(ranking, "SHARD_DOCUMENTS", 90)
        monkeypatch.setattr(ranking, "POSTINGS_PER_BLOCK", 4)
        monkeypatch.setattr(ranking, "QUERIES_PER_BLOCK", 3)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(200)] + ["Über", "ÉTÉ", "été", "语言"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 300])))) for i in range(500)]
    docs += [(900, None), (901, ""), (902, " .;! "), (903, "w3 " * 5000), (904, docs[3][1]), (905, docs[3][1].upper())]
    asked_for = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 3, 30])))) for i in range(20)]
    asked_for += [(50, None), (51, ""), (52, "absent"), (53, docs[3][1]), (54, "w199 w199 absent w198")]
    frame = spark.createDataFrame([(i, t, "own") for i, t in [*docs, (None, "w1")]], "doc_id long, text string, ids string")
    asked = spark.createDataFrame([(i, t, "own") for i, t in asked_for], "item_id long, text string, score string")
    found = ranking.ranked_documents(frame.repartition(3), asked, k=7).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == ranked(docs, asked_for, 7)
    assert len(found) == len({(r["item_id"], r["rank"]) for r in found})
    assert ranking.ranked_documents(frame.where("false"), asked).count() == 0
    assert ranking.ranked_documents(frame, asked.where("false")).count() == 0


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, trying each period at each word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def test_periodic_runs_match_their_definition(spark):
    draw = random.Random(6)
    texts: list[str | None] = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "x " * 70_000, "á b c " * 9]
    for _ in range(300):
        words: list[str] = []
        for _ in range(draw.randint(1, 4)):
            period = draw.choices("abcde"[: draw.randint(1, 5)], k=draw.choice([1, 2, 3, 7, 12, 25]))
            words += (period * 8)[: draw.randint(1, 8 * len(period))]
        texts.append("\t\n ".join(words))
    rows = spark.createDataFrame([*enumerate(texts), (3, "one")], "doc_id long, text string")
    for row in rows.select("text", repetitions.without_repetitions(F.col("text")).alias("found")).collect():
        words = [word.decode() for word in (row["text"] or "").encode().split()]
        runs = [(run["start"], run["length"], run["period"]) for run in row["found"]["runs"]]
        assert runs == (runs_by_definition(words) if len(words) < 60_000 else [(0, len(words), 1)])
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["found"]["text"] == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert rows.where("false").select(repetitions.without_repetitions(F.col("text"))).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01"])
def test_ranking_matches_reference_sql(spark, data_dir, table_set):
    tables = os.path.join(data_dir, table_set)
    _, rows = duckdb_rows(tables, queries.reference_sql("documents_like_benchmark"), ("documents", "benchmark"))
    got, want = normalise(spark_rows(queries.documents_like_benchmark(spark, tables))), normalise(rows)
    assert got == want, diff(got, want)
