"""Forests: an exact one-split oracle, invariants of full forests, save and load."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from flowforest.operators import model as mdl
from flowforest.plans import jobs
from flowforest.schema import MODEL_FEATURES


def test_single_stump_picks_best_weighted_gini_split(spark):
    # x in 0..15; labels 1 for x >= 6 except two flipped rows, with class weights.
    rows = []
    for x in range(16):
        y = 1.0 if x >= 6 else 0.0
        if x in (3, 12):
            y = 1.0 - y
        rows.append((float(x), y, 2.0 if y == 1.0 else 1.0))
    df = spark.createDataFrame(rows, "x double, label double, weight double")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    rf = RandomForestClassifier(numTrees=1, maxDepth=1, bootstrap=False, featureSubsetStrategy="all",
                                weightCol="weight", seed=1, maxBins=32)
    tree = rf.fit(df).trees[0]
    threshold = float(tree.toDebugString.split("feature 0 <= ")[1].split(")")[0])

    def gini(ws):
        total = sum(ws.values())
        return 1 - sum((w / total) ** 2 for w in ws.values()) if total else 0.0

    def split_score(t):
        left = {0: 0.0, 1: 0.0}
        right = {0: 0.0, 1: 0.0}
        for x, y, w in rows:
            (left if x <= t else right)[int(y)] += w
        n = sum(left.values()) + sum(right.values())
        return (sum(left.values()) * gini(left) + sum(right.values()) * gini(right)) / n

    best = min((x + 0.5 for x in range(15)), key=lambda t: (split_score(t), t))
    assert threshold == pytest.approx(best)


@pytest.fixture(scope="module")
def run(spark, data_dir):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet")
    return jobs.fit_ranked_forests(jobs.training_table(flows), top_k=20, num_trees=20)


def test_importances_sum_to_one_and_rank(run):
    imp = run.importances
    assert len(imp) == len(MODEL_FEATURES)
    assert min(imp) >= 0 and sum(imp) == pytest.approx(1.0, abs=1e-9)
    assert len(run.top) == 20 and len(set(run.top)) == 20
    assert imp[run.top[0]] == max(imp)


def test_scores_obey_forest_laws(run):
    scored = mdl.score(run.model_top, run.data.test, keep=("flow_id", "label"), features_out="features")
    rows = scored.collect()
    assert rows
    for r in rows:
        assert len(r.probability) == 2 and sum(r.probability) == pytest.approx(1.0)
        assert sum(r.rawPrediction) == pytest.approx(20.0)
        assert r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0)
        assert len(r.features) == 20
    correct = sum(1 for r in rows if r.prediction == r.label)
    majority = max(sum(1 for r in rows if r.label == c) for c in (0.0, 1.0))
    assert correct >= majority


def test_fixed_seed_gives_identical_model(spark, data_dir, run):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet")
    again = jobs.fit_ranked_forests(jobs.training_table(flows), top_k=20, num_trees=20)
    assert again.importances == run.importances
    assert again.top == run.top


def test_saved_model_scores_identically(spark, run, tmp_dir):
    mdl.save_model(run.model_top, f"{tmp_dir}/m")
    mdl.save_model(run.model_top, f"{tmp_dir}/m")
    loaded = mdl.load_model(f"{tmp_dir}/m")
    a = mdl.score(run.model_top, run.data.test).orderBy("flow_id").collect()
    b = mdl.score(loaded, run.data.test).orderBy("flow_id").collect()
    assert a == b


def test_cleaning_that_leaves_one_class_is_an_error(spark, data_dir):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet").where(F.col("label") == 0)
    with pytest.raises(jobs.CleaningError):
        jobs.training_table(flows)


def test_cleaning_that_leaves_no_rows_is_an_error(spark, data_dir):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet").withColumn("proto", F.lit(None).cast("string"))
    with pytest.raises(jobs.CleaningError, match="no rows"):
        jobs.training_table(flows)


def test_labels_other_than_binary_are_an_error(spark, data_dir):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet")
    # Made-up third class on a few flows.
    relabelled = flows.withColumn("label", F.when(F.col("flow_id") < 20, F.lit(2)).otherwise(F.col("label")))
    with pytest.raises(jobs.CleaningError, match="0 .normal. or 1"):
        jobs.training_table(relabelled)
