"""The stages of the corpus pipeline on small tables with nulls, repeated ids and no rows at all."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw: random.Random, count: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "xx", "web", len(text or "")) for i, text in rows], SCHEMA)


def test_one_of_each_class_stays(spark):
    draw = random.Random(1)
    copied, edited, own, other = (words(draw, 80) for _ in range(4))
    rows = [(1, copied), (2, copied), (3, edited), (4, edited + " end"), (5, own), (5, own), (5, other), (6, None), (None, words(draw, 80))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, rows), "").collect()
    ids = [row["doc_id"] for row in kept]
    assert len({1, 2} & set(ids)) == len({3, 4} & set(ids)) == 1 and len(ids) == 6
    assert {row["text"] for row in kept if row["doc_id"] == 5} == {own, other}
    assert 6 in ids and None in ids


@pytest.fixture()
def folder(spark, tmp_dir):
    draw = random.Random(2)
    passage = words(draw, 30)
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    line = "a line of more than forty characters that many documents hold"
    rows = [(i, f"{words(draw, 60)}\n{line}") for i in range(6)] + [(7, passage), (8, None), (9, "12 !?"), (10, "")]
    table(spark, rows).write.parquet(f"{tmp_dir}/documents.parquet")
    return tmp_dir


def test_all_stages(spark, folder):
    """Clean documents come out encoded; benchmark passages and texts without a letter do not."""
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(6))
    assert all(row["decodes"] and row["samples"] for row in rows)


def test_stages_take_empty_tables(spark, folder):
    docs = table(spark, [(1, "x")]).where("false")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.isEmpty(), name
        if name != "encoding":
            assert found.columns == docs.columns, name
