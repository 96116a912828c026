"""Streams survive stops and restarts and end equal to the batch reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flows import BASE_TIME, flow, flows_frame
from flowforest.operators import metrics as met
from flowforest.operators import prepare as prep
from flowforest.plans import jobs
from flowforest.operators.model import score
from flowforest.sources import capture as cap
from flowforest.streaming import jobs as sj
from flowforest.streaming.sources import read_stream, run_until_caught_up


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_dedup_stream_keeps_earliest_copy_across_restarts(spark, tmp_dir):
    later = BASE_TIME + dt.timedelta(hours=5)
    first = [flow(1, dur=1.0), flow(2, dur=2.0), flow(3, dur=float("nan")), flow(4, dur=1.0, attack_cat=None),
             flow(6, dur=5.0, loaded_at=later), flow(5, dur=5.0, loaded_at=BASE_TIME)]
    second = [flow(7, dur=1.0), flow(8, dur=float("nan")), flow(9, dur=9.0), flow(10, dur=9.0),
              flow(11, dur=2.0, loaded_at=BASE_TIME - dt.timedelta(days=1))]
    landing = f"{tmp_dir}/landing"
    schema = flows_frame(spark, first).schema
    _land(flows_frame(spark, first), landing)
    stream = read_stream(spark, landing, schema)
    run_until_caught_up(sj.dedup_flow_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
    _land(flows_frame(spark, second), landing)
    for _ in range(2):
        run_until_caught_up(sj.dedup_flow_stream(read_stream(spark, landing, schema), f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
    out = sj.read_earliest_copies(spark, f"{tmp_dir}/out", schema.names)
    assert sorted(r.flow_id for r in out.collect()) == [1, 3, 5, 9, 11]
    nan_row = [r for r in out.collect() if r.flow_id == 3][0]
    assert nan_row.dur != nan_row.dur


@pytest.mark.parametrize("store", ["default", "rocksdb"])
def test_confusion_stream_retracts_rescored_verdicts(spark, tmp_dir, store):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    if store == "rocksdb":
        spark.conf.set(key, sj.ROCKSDB_PROVIDER)
    try:
        _confusion_stream_scenario(spark, tmp_dir)
    finally:
        spark.conf.set(key, before)


def _confusion_stream_scenario(spark, tmp_dir):
    t0 = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    schema = ("verdict_id bigint, run_id bigint, flow_id bigint, scored_at timestamp, prediction double, "
              "Label double, probability array<double>, rawPrediction array<double>")
    first = [(1, 101, 1, t0, 1.0, 1.0, [0.2, 0.8], [20.0, 80.0]), (2, 101, 2, t0, 0.0, 0.0, [0.9, 0.1], [90.0, 10.0]),
             (3, 102, 1, t0, 0.0, 1.0, [0.6, 0.4], [60.0, 40.0])]
    second = [(4, 101, 1, t0 + dt.timedelta(hours=1), 0.0, 1.0, [0.6, 0.4], [60.0, 40.0]),
              (5, 101, 2, t0 - dt.timedelta(hours=1), 1.0, 0.0, [0.1, 0.9], [10.0, 90.0]),
              (6, 102, 1, t0 + dt.timedelta(hours=2), None, 1.0, None, None)]
    landing = f"{tmp_dir}/verdicts"
    _land(spark.createDataFrame(first, schema), landing)
    sch = spark.createDataFrame(first, schema).schema
    run = lambda: run_until_caught_up(sj.confusion_count_stream(
        read_stream(spark, landing, sch), f"{tmp_dir}/deltas", f"{tmp_dir}/counts", f"{tmp_dir}/ckpt"))
    run()
    _land(spark.createDataFrame(second, schema), landing)
    run()
    run()
    got = {r.run_id: (r.tp, r.tn, r.fp, r.fn, r.n) for r in spark.read.parquet(f"{tmp_dir}/counts").collect()}
    batch = met.confusion_matrix(spark.createDataFrame(first + second, schema))
    want = {r.run_id: (r.tp, r.tn, r.fp, r.fn, r.tp + r.tn + r.fp + r.fn) for r in batch.collect()}
    assert got == want == {101: (0, 1, 0, 1, 2)}


def test_confusion_stream_keeps_many_flows_in_one_state(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(sj, "STATE_GROUPS", 4)
    verdicts = spark.range(600).select(
        F.col("id").alias("verdict_id"), F.lit(101).cast("long").alias("run_id"), F.expr("nullif(id % 300, 7)").alias("flow_id"),
        F.expr("timestamp_seconds(id)").alias("scored_at"), F.expr("double(id % 2)").alias("prediction"),
        F.expr("double(id % 3 = 0)").alias("Label"))
    _land(verdicts, f"{tmp_dir}/verdicts")
    stream = read_stream(spark, f"{tmp_dir}/verdicts", verdicts.schema)
    query = sj.confusion_count_stream(stream, f"{tmp_dir}/totals", f"{tmp_dir}/counts", f"{tmp_dir}/ckpt")
    run_until_caught_up(query)
    states = [progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress if progress["stateOperators"]]
    assert 0 < max(states) <= 4
    columns = ["run_id", "tp", "tn", "fp", "fn"]
    assert _rows(spark.read.parquet(f"{tmp_dir}/counts"), columns) == _rows(met.confusion_matrix(verdicts), columns)


def test_window_stream_counts_late_rows(spark, tmp_dir):
    first = [flow(1, stime=600, srcip="a"), flow(2, stime=650, srcip="b", label=1), flow(3, stime=None)]
    second = [flow(4, stime=899, srcip="a", label=None), flow(5, stime=901, srcip="a")]
    landing = f"{tmp_dir}/flows"
    schema = flows_frame(spark, first).schema
    _land(flows_frame(spark, first), landing)
    run = lambda: run_until_caught_up(sj.window_attack_count_stream(
        read_stream(spark, landing, schema), f"{tmp_dir}/p", f"{tmp_dir}/c", f"{tmp_dir}/ckpt"))
    run()
    _land(flows_frame(spark, second), landing)
    run()
    got = {r.window_start.timestamp(): (r.flows, r.attacks, r.unlabelled, r.sources)
           for r in sj.read_window_counts(spark, f"{tmp_dir}/c").collect()}
    assert got == {600.0: (3, 1, 1, 2), 900.0: (1, 0, 0, 1)}


def test_ingest_stream_ignores_redelivered_files(spark, tmp_dir):
    manifest = spark.createDataFrame(
        [(1, "srcip", "nominal", ""), (2, "sport", "integer", ""), (3, "label", "binary", "")],
        "position int, name string, type string, description string")
    schema = "shard string, line_no bigint, line string"
    first = [("a.csv", 1, "x,1,0"), ("a.csv", 2, "y,2")]
    second = [("a.csv", 1, "x,1,0"), ("a.csv", 2, "y,2"), ("b.csv", 1, "z,0x10,1")]
    landing = f"{tmp_dir}/lines"
    _land(spark.createDataFrame(first, schema), landing)
    sch = spark.createDataFrame(first, schema).schema
    run = lambda: run_until_caught_up(sj.ingest_capture_stream(
        read_stream(spark, landing, sch), manifest, f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
    run()
    _land(spark.createDataFrame(second, schema), landing)
    run()
    fields = cap.manifest_fields(manifest)
    stored = spark.read.parquet(f"{tmp_dir}/out")
    assert _rows(cap.typed_rows(stored, fields)) == [("a.csv", 1, "x", 1, 0), ("b.csv", 1, "z", 16, 1)]
    assert _rows(cap.quarantine_rows(stored)) == [("a.csv", 2, "field_count", "y,2")]


def test_score_stream_matches_batch_scores(spark, data_dir, tmp_dir):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet")
    run = jobs.fit_ranked_forests(jobs.training_table(flows), top_k=20, num_trees=10)
    landing = f"{tmp_dir}/flows"
    _land(flows.where(F.col("flow_id") % 2 == 0), landing)
    go = lambda: run_until_caught_up(sj.score_flow_stream(
        read_stream(spark, landing, flows.schema), run.model_top, f"{tmp_dir}/scores", f"{tmp_dir}/ckpt"))
    go()
    _land(flows.where(F.col("flow_id") % 2 == 1), landing)
    go()
    go()
    streamed = spark.read.parquet(f"{tmp_dir}/scores")
    batch = score(run.model_top, sj.scorable_flows(flows), keep=("flow_id",))
    assert streamed.count() == streamed.select("flow_id").distinct().count()
    assert _rows(streamed) == _rows(batch)
