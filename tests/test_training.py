"""The training table and the job over capture files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flows import COLUMNS, flow, flows_frame
from flowforest.plans import jobs
from flowforest.schema import MODEL_FEATURES


def labelled(count: int) -> list[dict]:
    """Made-up flows whose ``sttl`` nearly tells attacks from normal traffic."""
    draw = random.Random(8)
    return [
        flow(i, label=i % 4 == 0, sttl=draw.randint(0, 60) + 40 * (i % 4 == 0), dur=draw.random(), sbytes=draw.randint(0, 9999),
             proto=draw.choice(["tcp", "udp", "arp"]))
        for i in range(count)
    ]


def test_training_table_is_narrow_and_shuffled_once(spark):
    flows = flows_frame(spark, [r | {"label": int(r["label"])} for r in labelled(400)])
    data = jobs.training_table(flows)
    assert set(data.table.columns) == {"flow_id", "label", "split", "weight", "_copies", *MODEL_FEATURES}
    plan = data.train._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_equal_forests_whatever_the_number_of_shuffle_partitions(spark):
    flows = flows_frame(spark, [r | {"label": int(r["label"])} for r in labelled(400)])
    before, votes = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("8", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            run = jobs.fit_ranked_forests(jobs.training_table(flows), top_k=5, num_trees=10)
            scored = jobs.score(run.model_top, run.data.test)
            votes.append(sorted(tuple(map(str, r)) for r in scored.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert votes[0] == votes[1] and votes[0]


def test_large_training_tables_keep_all_cores_busy():
    assert jobs.training_partitions(56_000) == 8
    for rows in (1_000_000, 5_000_000, 30_000_000):
        assert rows / jobs.training_partitions(rows) <= 200_000


def test_rows_remember_their_nodes_and_the_forest_is_the_same(spark):
    flows = flows_frame(spark, [r | {"label": int(r["label"])} for r in labelled(400)])
    train = jobs.training_table(flows).train
    indexer = jobs.fit_category_indexer(train)
    kept, walked = (
        jobs.fit_forest(train, indexer, weight_col="weight", num_trees=10, **params).stages[-1]
        for params in ({}, {"cacheNodeIds": False})
    )
    assert kept.getCacheNodeIds() and not walked.getCacheNodeIds()
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in walked.trees]


@pytest.mark.parametrize("random_split", [False, True])
def test_training_from_capture_lines(spark, tmp_dir, random_split):
    fields = [c for c in COLUMNS if c not in ("flow_id", "loaded_at")]
    rows = flows_frame(spark, [r | {"label": int(r["label"])} for r in labelled(400)])
    typed = rows.select(F.lit("a.csv").alias("shard"), F.col("flow_id").alias("line_no"), *fields)
    again = typed.withColumn("shard", F.lit("a")).where("line_no < 50")  # sorts before a.csv
    other = typed.where("line_no < 9").withColumns({"label": F.lit(7).cast("bigint"), "shard": F.lit("b.csv")})
    result = jobs.train_from_capture(
        typed.union(again).union(other), collection_path=f"{tmp_dir}/stored", csv_path=f"{tmp_dir}/csv",
        format="json", options={"compression": "gzip"}, random_split=random_split,
    )
    stored = result.predictions.collect()
    assert result.counts["rows"] == 400 and result.counts["complete"] == 450
    assert {r["shard"] for r in stored if r["line_no"] < 50} <= {"a"} and {r["shard"] for r in stored if r["line_no"] >= 50} == {"a.csv"}
    assert spark.read.json(f"{tmp_dir}/stored").count() == len(stored) > 40
    assert all(len(r["features"]) == 20 and abs(sum(r["probability"]) - 1) < 1e-9 for r in stored)
    if not random_split:
        u = F.conv(F.substring(F.md5(F.concat(F.lit("12345:"), "shard", F.lit(":"), F.col("line_no").cast("string"))), 1, 8), 16, 10)
        assert result.predictions.where(u.cast("long") / 2**32 < 0.8).count() == 0
    assert result.metrics.count() and result.ranking.count() == 20
