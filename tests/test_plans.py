"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import os

import pytest

from flowforest.plans import catalog

# Reports that train forests, run streams or write outputs before returning are left out:
# their plans are checked through their parts.
SKIP = {
    "train_forest", "train_weighted_forest", "forest_feature_importances", "retrain_on_top_features",
    "score_flows", "save_and_reload_model", "feature_elimination_sweep", "full_job", "baseline_job",
    "write_prediction_collection", "export_predictions_csv", "publish_processed_flows", "ingest_csv_shards",
}
REPORTS = sorted(
    n for n in dir(catalog)
    if not n.startswith("_") and callable(getattr(catalog, n)) and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
    and n not in SKIP and n != "table" and not n.startswith("stream_")
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_batch_reports_stay_in_the_jvm_without_cross_joins(spark, tables, name):
    text = plan(getattr(catalog, name)(spark, tables))
    for marker in ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text, marker


def test_projection_reaches_the_scan(spark, tables):
    text = plan(catalog.cast_label(spark, tables))
    assert "ReadSchema: struct<flow_id:bigint,label:bigint>" in text


def test_run_filter_is_pushed_to_the_scan(spark, tables):
    text = plan(catalog.run_agreement(spark, tables))
    assert "run_id" in text.split("DataFilters: [", 1)[1].split("]", 1)[0]


def test_latest_verdict_keeps_one_row_per_key_before_the_shuffle(spark, tables):
    text = plan(catalog.latest_verdict_per_flow(spark, tables))
    assert "row_number(), 1, Partial" in text


def test_top_sources_are_cut_per_task_before_the_run_shuffle(spark, tables):
    text = plan(catalog.missed_attacks_by_source(spark, tables))
    assert "row_number(), 20, Partial" in text


def test_deduplication_aggregates_before_the_shuffle(spark, tables):
    text = plan(catalog.deduplicate_flows(spark, tables))
    assert "partial_min" in text and "partial_count" in text
