"""Reports without an exact SQL answer, checked by their laws, brute force or round trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from flowforest.plans import catalog
from flowforest.schema import NUMERIC_FEATURES


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _forest_laws(rows, trees=100):
    for r in rows:
        assert len(r.probability) == 2 and sum(r.probability) == pytest.approx(1.0)
        if "rawPrediction" in r.__fields__:
            assert len(r.rawPrediction) == 2 and sum(r.rawPrediction) == pytest.approx(trees)
        expected = 1.0 if r.probability[1] > r.probability[0] else 0.0
        assert r.prediction == expected


def _beats_majority(rows):
    correct = sum(1 for r in rows if r.prediction == r.label)
    majority = max(sum(1 for r in rows if r.label == c) for c in (0.0, 1.0))
    assert correct >= majority


def _test_ids(spark, tables):
    prepared = catalog.split_class_counts(spark, tables)
    return prepared.where(F.col("split") == "test").agg(F.sum("rows")).first()[0]


def test_full_job_predictions(spark, tables):
    rows = catalog.full_job(spark, tables).collect()
    assert len(rows) == _test_ids(spark, tables)
    assert len({r.flow_id for r in rows}) == len(rows)
    assert all(len(r.features) == 20 for r in rows)
    _forest_laws(rows)
    _beats_majority(rows)


def test_retrained_features_are_ranked_slots(spark, tables):
    ranked = [r.feature_index for r in catalog.forest_feature_importances(spark, tables)
              .orderBy(F.desc("importance"), "feature_index").collect()][:20]
    arrays = {r.flow_id: r.features for r in catalog.assemble_feature_array(spark, tables).collect()}
    for r in catalog.retrain_on_top_features(spark, tables).collect():
        assert r.features == [arrays[r.flow_id][i] for i in ranked]


def test_importances_laws(spark, tables):
    rows = catalog.forest_feature_importances(spark, tables).collect()
    imp = {r.feature: r.importance for r in rows}
    assert len(rows) == 40 and min(imp.values()) >= 0
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert imp["sttl"] > imp["is_sm_ips_ports"]


def test_unweighted_and_weighted_forests(spark, tables):
    for report in (catalog.train_forest, catalog.train_weighted_forest):
        rows = report(spark, tables).collect()
        _forest_laws(rows)
        _beats_majority(rows)
    a = catalog.train_forest(spark, tables).orderBy("flow_id").collect()
    b = catalog.train_forest(spark, tables).orderBy("flow_id").collect()
    assert a == b


def test_baseline_job(spark, tables):
    rows = catalog.baseline_job(spark, tables).collect()
    assert rows and all(len(r.features) == 40 for r in rows)
    _forest_laws(rows)
    _beats_majority(rows)


def test_score_flows_covers_complete_rows(spark, tables):
    scored = catalog.score_flows(spark, tables)
    complete = catalog.drop_incomplete_flows(spark, tables)
    assert scored.count() == complete.count()
    _forest_laws(scored.collect())
    rounded = catalog.round_features(spark, tables).join(complete.select("flow_id", "proto", "state"), "flow_id")
    by_content = rounded.join(scored, "flow_id").groupBy(*NUMERIC_FEATURES, "proto", "state").agg(
        F.count_distinct("prediction", "probability").alias("n"))
    assert by_content.where(F.col("n") > 1).count() == 0


def test_save_and_reload_is_identical(spark, tables):
    rows = catalog.save_and_reload_model(spark, tables).collect()
    assert rows and all(r.same for r in rows)


def test_feature_elimination_sweep(spark, tables):
    rows = {r.k: r for r in catalog.feature_elimination_sweep(spark, tables).collect()}
    assert sorted(rows) == [5, 10, 20, 40]
    counts = {r.label: r.rows for r in catalog.split_class_counts(spark, tables).where(F.col("split") == "test").collect()}
    majority_share = max(counts.values()) / sum(counts.values())
    for r in rows.values():
        for v in (r.accuracy, r.weighted_f1, r.attack_recall, r.attack_precision):
            assert 0.0 <= v <= 1.0
        assert r.accuracy >= majority_share


def test_quantiles_within_rank_bound(spark, tables):
    prepared = catalog.publish_processed_flows(spark, tables)
    values = {c: sorted(r[0] for r in prepared.select(c).collect()) for c in NUMERIC_FEATURES}
    for r in catalog.approx_feature_quantiles(spark, tables).collect():
        col = values[r.feature]
        n = len(col)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(col) if v == r.value]
        assert ranks, (r.feature, r.value)
        assert min(abs(k - target) for k in ranks) <= 0.001 * n + 1e-9


def test_csv_export_round_trip(spark, tables):
    back = {(int(r.run_id), int(r.flow_id)): r for r in catalog.export_predictions_csv(spark, tables).collect()}
    latest = catalog.latest_verdict_per_flow(spark, tables).collect()
    assert len(back) == len(latest)
    for v in latest:
        r = back[(v.run_id, v.flow_id)]
        assert (None if r.prediction is None else float(r.prediction)) == v.prediction
        if v.probability is None:
            assert r.probability_str is None
        else:
            assert [float(x) for x in r.probability_str.split(",")] == v.probability
            assert " " not in r.probability_str


def test_stream_scores_equal_batch_scores(spark, tables):
    streamed = catalog.stream_score_flows(spark, tables)
    assert streamed.count() == streamed.select("flow_id").distinct().count()
    batch = catalog.score_flows(spark, tables)
    complete_scorable = streamed.count()
    assert complete_scorable >= batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), "flow_id")
    assert joined.where(F.col("s.prediction") != F.col("b.prediction")).count() == 0
    assert joined.count() == batch.count()


def test_full_job_reports_every_step(spark, tables, tmp_dir):
    import glob

    from flowforest.plans import jobs

    flows = spark.read.parquet(os.path.join(tables, "flow_records.parquet"))
    paths = dict(collection_path=f"{tmp_dir}/c", csv_path=f"{tmp_dir}/csv", single_csv=True, model_path=f"{tmp_dir}/m")
    jobs.full_job(flows, **paths, cache_key=tables)
    result = jobs.full_job(flows, **paths, cache_key=tables)
    preds = result.predictions.collect()
    counts = result.counts
    assert counts["complete"] >= counts["rows"] == counts["train_rows"] + counts["test_rows"]
    assert len(preds) == counts["test_rows"]
    weights = result.class_weights.collect()
    assert {r.label for r in weights} == {0.0, 1.0}
    for r in weights:
        assert r.rows * r.weight == pytest.approx(counts["rows"] / 2)
    ranking = result.ranking.orderBy("rank").collect()
    assert [r.rank for r in ranking] == list(range(1, 21))
    assert all(a.importance >= b.importance for a, b in zip(ranking, ranking[1:]))
    metrics = {(r.metric, r["class"]): r.value for r in result.metrics.collect()}
    correct = sum(1 for r in preds if r.prediction == r.label)
    assert metrics[("accuracy", "all")] == pytest.approx(correct / len(preds))
    assert metrics[("tp", "all")] + metrics[("tn", "all")] == correct
    per_class = result.per_class.first()
    assert per_class.recall_1 == pytest.approx(metrics[("recall", "1")])
    parts = glob.glob(f"{tmp_dir}/csv/part-*.csv")
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "prediction,label,features_str,probability_str,rawPrediction_str"
    assert len(lines) == len(preds) + 1
    assert glob.glob(f"{tmp_dir}/m/stages/*")


def test_baseline_job_reports_f1_and_accuracy(spark, tables, tmp_dir):
    from flowforest.plans import jobs

    flows = spark.read.parquet(os.path.join(tables, "flow_records.parquet"))
    for _ in range(2):
        result = jobs.baseline_job(flows, collection_path=f"{tmp_dir}/c", cache_key=tables)
    preds = result.predictions.collect()
    assert len(preds) == result.counts["test_rows"]
    m = result.metrics.first()
    correct = sum(1 for r in preds if r.prediction == r.label)
    assert m.accuracy == pytest.approx(correct / len(preds))
    assert 0.0 <= m.weighted_f1 <= 1.0
    assert spark.read.parquet(f"{tmp_dir}/c").count() == len(preds)
