"""Named reports over a folder of flow tables.

Every function here takes a session and the folder holding the tables (one Parquet file
or folder per table: flow_records, capture_lines, feature_manifest, verdicts,
feature_scores) and returns a DataFrame. Outputs a report must write (collections, CSV
exports, models, ingested lines) go to a new folder under the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.operators import connections
from flowforest.operators import features as feat
from flowforest.operators import incidents
from flowforest.operators import metrics as met
from flowforest.operators import prepare as prep
from flowforest.operators import profile as prof
from flowforest.operators import sampling as samp
from flowforest.operators import verdicts as verd
from flowforest.operators.model import load_model, save_model, score
from flowforest.plans import jobs
from flowforest.schema import FLOW_ID, LABEL, NUMERIC_FEATURES, TOP_K
from flowforest.session import scratch_path
from flowforest.sources import capture as cap
from flowforest.streaming import jobs as sj
from flowforest.streaming.sources import read_stream, run_until_caught_up
from flowforest.sources.collections import (
    csv_columns,
    read_collection,
    read_csv_export,
    write_collection,
    write_csv,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _flows(spark, d):
    return table(spark, d, "flow_records")


def _verdicts(spark, d):
    return table(spark, d, "verdicts")


def _prepared_split(spark, d) -> DataFrame:
    return samp.train_test_split(prep.prepare_flows(_flows(spark, d)))


# Sources and sinks.

def read_flow_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow collection, unchanged, with its stored schema."""
    return read_collection(spark, f"{tables_dir.rstrip('/')}/flow_records.parquet")


def latest_verdict_per_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current verdict of every (run, flow): latest written, then largest id."""
    return verd.latest_verdicts(_verdicts(spark, tables_dir)).select(
        "verdict_id", "run_id", "flow_id", "scored_at", "prediction", "Label",
        "probability", "rawPrediction",
    )


def _latest_for_output(spark, d) -> DataFrame:
    return verd.latest_verdicts(_verdicts(spark, d))


def write_prediction_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current verdicts to a prediction collection twice and read it back."""
    out = _latest_for_output(spark, tables_dir).select(
        "prediction", "Label", "probability", "rawPrediction", "run_id", "flow_id"
    )
    path = scratch_path(spark, "prediction_collection")
    write_collection(out, path)
    write_collection(out, path)
    return spark.read.parquet(path)


def export_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current verdicts as CSV with a header, twice into one folder, and read back."""
    out = _latest_for_output(spark, tables_dir).select(
        "run_id", "flow_id", "prediction", "Label", "probability", "rawPrediction"
    )
    path = scratch_path(spark, "predictions_csv")
    text = csv_columns(out)
    write_csv(text, path)
    write_csv(text, path)
    return read_csv_export(spark, path)


# Cleaning.

def cast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric model feature read as a double; non-numbers are null."""
    return prep.cast_features(_flows(spark, tables_dir)).select(FLOW_ID, *NUMERIC_FEATURES)


def cast_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label as a double class value."""
    return prep.cast_label(_flows(spark, tables_dir)).select(FLOW_ID, LABEL)


def drop_incomplete_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with every numeric feature readable and proto, state and label set."""
    kept = prep.drop_incomplete(_flows(spark, tables_dir))
    return kept.select(FLOW_ID, *NUMERIC_FEATURES, "proto", "state",
                       F.col(LABEL).cast("double").alias(LABEL))


def round_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric feature read as a number and rounded half up to three decimals."""
    return prep.round_features(_flows(spark, tables_dir)).select(FLOW_ID, *NUMERIC_FEATURES)


def deduplicate_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw content: the smallest flow id and the number of copies."""
    return prep.duplicate_groups(_flows(spark, tables_dir))


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, rounded flows before and after removing repeated content."""
    return prep.dedup_counts(prep.rounded_complete(_flows(spark, tables_dir)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents that become identical only after rounding, with their raw variants."""
    return prep.near_duplicate_groups(_flows(spark, tables_dir))


def publish_processed_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the prepared flows as a processed collection, twice, and read it back."""
    stored, _ = jobs.publish_processed_flows(_flows(spark, tables_dir), scratch_path(spark, "processed_flows"))
    return stored


def cleaning_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, classes, weights and split sizes at each preparation stage, in one row."""
    flows = _flows(spark, tables_dir)
    raw = flows.select(F.count(F.lit(1))).scalar()
    split = samp.train_test_split(prep.prepare_flows(flows, copies_col="_copies"))
    y = F.col(LABEL)
    one = split.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("complete"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(y == 0).alias("class0"),
        F.count_if(y == 1).alias("class1"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
    )
    d = F.col("deduplicated").cast("double")
    return one.select(
        raw.alias("raw"), "complete", "deduplicated", "class0", "class1",
        F.when(F.col("class0") > 0, d / (2 * F.col("class0"))).alias("weight0"),
        F.when(F.col("class1") > 0, d / (2 * F.col("class1"))).alias("weight1"),
        "test_rows", "train_rows",
    )


# Classes and split.

def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared flows per class."""
    return samp.class_counts(prep.prepare_flows(_flows(spark, tables_dir)))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights over all prepared flows."""
    return samp.class_weights(prep.prepare_flows(_flows(spark, tables_dir)))


def attach_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared flow with the weight of its class."""
    prepared = prep.prepare_flows(_flows(spark, tables_dir))
    weights = samp.collect_class_weights(prepared)
    out = samp.attach_class_weights(prepared, weights)
    return out.select(FLOW_ID, F.col(LABEL).cast("double").alias(LABEL), "weight")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow's split value u and part, from an MD5 bucket of its id."""
    out = samp.train_test_split(_flows(spark, tables_dir).select(FLOW_ID), keep_u=True)
    return out.select(FLOW_ID, "u", "split")


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of the train and test parts of the prepared flows."""
    return samp.split_class_counts(_prepared_split(spark, tables_dir))


# Features.

def _indexer(spark, d):
    ps = _prepared_split(spark, d)
    train = ps.where(F.col("split") == "train")
    return ps, train, feat.fit_category_indexer(train)


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protocol and state texts with their training counts and forest indices."""
    _, train, indexer = _indexer(spark, tables_dir)
    return feat.category_index_table(spark, indexer, train)


def unseen_category_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out flows whose protocol or state text never occurs in training."""
    return feat.unseen_category_rate(_prepared_split(spark, tables_dir))


def assemble_feature_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared flow's 40 model features as one ordered array."""
    ps, _, indexer = _indexer(spark, tables_dir)
    return feat.assemble_feature_array(ps, indexer)


def top_k_features(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most important features of every logged training run."""
    return feat.top_k_features(table(spark, tables_dir, "feature_scores"), k)


def feature_selection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each feature reaches the top 20 of logged runs, with mean importance and rank."""
    return feat.feature_selection_frequency(table(spark, tables_dir, "feature_scores"))


def feature_importance_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each feature's logged importance and rank across runs of one tree count."""
    return feat.feature_importance_stability(table(spark, tables_dir, "feature_scores"))


def slice_top_features(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Feature arrays cut to a logged run's 20 most important slots, in rank order."""
    scores = table(spark, tables_dir, "feature_scores")
    if run_id is None:
        run_id = scores.select(F.min("run_id")).first()[0]
    ranked = feat.top_k_features(scores.where(F.col("run_id") == run_id), TOP_K)
    slots = [r["feature_index"] for r in ranked.orderBy("rank").collect()]
    arrays = assemble_feature_array(spark, tables_dir)
    return arrays.select(FLOW_ID, feat.slice_array("features", slots).alias("features"))


# Forests.

def _run(spark, d, *, clean="prepared", weighted=True, top_k=TOP_K) -> jobs.ForestRun:
    return jobs.fitted_run(_flows(spark, d), d, clean=clean, weighted=weighted, top_k=top_k)


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unweighted forest on the 40 features of training flows, scoring held-out flows."""
    run = _run(spark, tables_dir, weighted=False, top_k=None)
    scored = score(run.model_all, run.data.test, keep=(FLOW_ID, LABEL))
    return scored.select(FLOW_ID, LABEL, "prediction", "probability", "rawPrediction")


def train_weighted_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A class-weighted forest on the 40 features, scoring held-out flows."""
    run = _run(spark, tables_dir)
    scored = score(run.model_all, run.data.test, keep=(FLOW_ID, LABEL))
    return scored.select(FLOW_ID, LABEL, "prediction", "probability", "rawPrediction")


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted forest's importance of each of the 40 features, with names."""
    run = _run(spark, tables_dir)
    return jobs.ranking_table(spark, run).select("feature_index", "feature", "importance")


def retrain_on_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weighted forest on the 20 top-ranked features, scoring held-out flows."""
    run = _run(spark, tables_dir)
    scored = score(run.model_top, run.data.test, keep=(FLOW_ID, LABEL), features_out="features")
    return scored.select(FLOW_ID, LABEL, "features", "prediction", "probability", "rawPrediction")


def score_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete, rounded flow (repeats included) scored by the top-20 forest."""
    run = _run(spark, tables_dir)
    rows = prep.rounded_complete(_flows(spark, tables_dir))
    return score(run.model_top, rows, keep=(FLOW_ID,))


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the top-20 model, load it back, and compare its scores on held-out flows."""
    run = _run(spark, tables_dir)
    path = scratch_path(spark, "model")
    save_model(run.model_top, path)
    save_model(run.model_top, path)
    loaded = load_model(path)
    test = run.data.test
    before = score(run.model_top, test, keep=(FLOW_ID,)).select(
        FLOW_ID, F.col("prediction").alias("p0"), F.col("probability").alias("q0"),
        F.col("rawPrediction").alias("r0"))
    after = score(loaded, test, keep=(FLOW_ID,)).select(
        FLOW_ID, F.col("prediction").alias("p1"), F.col("probability").alias("q1"),
        F.col("rawPrediction").alias("r1"))
    joined = before.join(after, FLOW_ID)
    same = (F.col("p0") == F.col("p1")) & (F.col("q0") == F.col("q1")) & (F.col("r0") == F.col("r1"))
    return joined.select(
        FLOW_ID, F.col("p0").alias("prediction_before"), F.col("p1").alias("prediction_after"),
        F.coalesce(same, F.lit(False)).alias("same"),
    )


def feature_elimination_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of weighted forests on the top 5, 10, 20 and 40 features."""
    return jobs.feature_elimination_sweep(_flows(spark, tables_dir), cache_key=tables_dir)


def full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full job's stored predictions of the held-out flows."""
    result = jobs.full_job(
        _flows(spark, tables_dir),
        collection_path=scratch_path(spark, "model_outputs"),
        csv_path=scratch_path(spark, "model_outputs_csv"),
        cache_key=tables_dir,
    )
    return result.predictions.select(
        FLOW_ID, "prediction", LABEL, "features", "probability", "rawPrediction"
    )


def baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline job's stored predictions of the held-out flows."""
    result = jobs.baseline_job(
        _flows(spark, tables_dir),
        collection_path=scratch_path(spark, "model_output"),
        cache_key=tables_dir,
    )
    return result.predictions.select(FLOW_ID, "prediction", "probability", LABEL, "features")


# Distributions and quality of flows.

def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of every numeric feature of the prepared flows."""
    return prof.approx_feature_quantiles(prep.prepare_flows(_flows(spark, tables_dir)))


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature and class: count, min, max, mean, stddev and zeros."""
    return prof.feature_summary_stats(prep.prepare_flows(_flows(spark, tables_dir)))


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature, the values cleaning would lose and why."""
    return prof.field_quality_profile(_flows(spark, tables_dir))


def attack_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flows per attack family and label."""
    return prof.attack_category_counts(_flows(spark, tables_dir))


def label_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows whose label is missing or disagrees with the attack family."""
    return prof.label_consistency_check(_flows(spark, tables_dir))


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature and UTC day of flow start, the prepared flows' distribution."""
    return prof.feature_drift_by_day(prep.prepare_flows(_flows(spark, tables_dir)))


def flow_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with missing or impossible start, end or load times."""
    return prof.flow_time_anomalies(_flows(spark, tables_dir))


def load_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late flows are stored after they end, per hour of flow start."""
    return prof.load_lateness_profile(_flows(spark, tables_dir))


def normalise_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and destination ports as numbers."""
    return prof.normalise_ports(_flows(spark, tables_dir))


# Capture files.

def _lines(spark, d):
    return table(spark, d, "capture_lines")


def _manifest(spark, d):
    return table(spark, d, "feature_manifest")


def manifest_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest as a typed field list."""
    return cap.manifest_schema(spark, _manifest(spark, tables_dir))


def ingest_csv_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lines parsed into typed flow rows; malformed lines go to quarantine."""
    result = cap.ingest_capture(
        spark, _lines(spark, tables_dir), _manifest(spark, tables_dir),
        scratch_path(spark, "capture_ingest"),
    )
    return result.typed


def ingest_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture line's outcome, counted per file."""
    return cap.quarantine_report(_lines(spark, tables_dir), _manifest(spark, tables_dir))


def shard_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: repeat delivery, header, byte-order mark and CRLF lines."""
    return cap.shard_delivery_report(_lines(spark, tables_dir))


def infer_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest type of every capture field's values, next to the manifest type."""
    return cap.infer_field_types(_lines(spark, tables_dir), _manifest(spark, tables_dir))


# Stored predictions.

def trace_verdicts_to_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every verdict with the host, protocol and time of the flow it scored."""
    return verd.trace_verdicts(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


def verdict_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how long after loading flows were first and last scored."""
    return verd.verdict_latency_profile(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


def outcome_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluated verdicts tagged TP, TN, FP or FN."""
    return verd.outcome_rows(_verdicts(spark, tables_dir))


def verdict_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: repeats, conflicting rescorings, nulls and verdicts for unknown flows."""
    return verd.verdict_quality_report(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


def run_agreement(spark: SparkSession, tables_dir: str, run_a: int = 102, run_b: int = 103) -> DataFrame:
    """Agreement of two scoring runs on the flows both evaluated."""
    return verd.run_agreement(_verdicts(spark, tables_dir), run_a, run_b)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per scoring run."""
    return met.confusion_matrix(_verdicts(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 per scoring run."""
    return met.per_class_metrics(_verdicts(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per scoring run."""
    return met.accuracy(_verdicts(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 per scoring run."""
    return met.weighted_metric(_verdicts(spark, tables_dir), "weighted_f1")


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision per scoring run."""
    return met.weighted_metric(_verdicts(spark, tables_dir), "weighted_precision")


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted recall per scoring run (equal to accuracy)."""
    return met.weighted_metric(_verdicts(spark, tables_dir), "weighted_recall")


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All overall and per-class metrics per scoring run, in long form."""
    return met.evaluation_report(_verdicts(spark, tables_dir))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored attack probability per scoring run."""
    return met.area_under_roc(_verdicts(spark, tables_dir))


def precision_recall_at_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack precision and recall at alarm thresholds 0.05 to 0.95 per run."""
    return met.precision_recall_at_thresholds(_verdicts(spark, tables_dir))


def calibration_by_score_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored attack score against the observed attack share, per run and score bin."""
    return met.calibration_by_score_bin(_verdicts(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the stored attack probability by true class per run."""
    return met.score_histogram(_verdicts(spark, tables_dir))


def confusion_by_proto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per run and protocol of the scored flow."""
    return met.confusion_by_proto(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


def recall_by_attack_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rate of each attack family per run."""
    return met.recall_by_attack_category(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


def alert_volume_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and true attacks per run, source address and hour of flow start."""
    return met.alert_volume_by_source(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


def missed_attacks_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 sources with the most missed attacks per run."""
    return met.missed_attacks_by_source(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


# Streams. Each report runs its stream over the stored table until caught up, stops it,
def train_from_capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full job over capture files: stored predictions of held-out lines."""
    manifest = table(spark, tables_dir, "feature_manifest")
    lines = table(spark, tables_dir, "capture_lines")
    loaded = cap.ingest_capture(spark, lines, manifest, scratch_path(spark, "capture"))
    return jobs.train_from_capture(
        loaded.typed,
        collection_path=scratch_path(spark, "capture_predictions"),
        csv_path=scratch_path(spark, "capture_predictions_csv"),
    ).predictions


# Recent connections and incidents.

def recent_connection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven recent-connection features of every flow, counted from the flows themselves."""
    return connections.recent_connection_counts(_flows(spark, tables_dir))


def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged flows of each run and source, grouped where less than five minutes part them."""
    return incidents.attack_incidents(_verdicts(spark, tables_dir), _flows(spark, tables_dir))


# starts it again on the same checkpoint (which must add nothing), and reads the sink.

def _table_path(d: str, name: str) -> str:
    return f"{d.rstrip('/')}/{name}.parquet"


def _run_twice(start) -> None:
    for _ in range(2):
        run_until_caught_up(start())


def stream_ingest_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lines ingested as a stream into typed rows (and a quarantine)."""
    base = scratch_path(spark, "capture_stream")
    manifest = _manifest(spark, tables_dir)
    fields = cap.manifest_fields(manifest)
    schema = _lines(spark, tables_dir).schema
    lines = read_stream(spark, _table_path(tables_dir, "capture_lines"), schema)
    _run_twice(lambda: sj.ingest_capture_stream(lines, manifest, f"{base}/lines", f"{base}/checkpoint"))
    return cap.typed_rows(spark.read.parquet(f"{base}/lines"), fields)


def stream_score_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded flows scored as a stream by the full job's saved top-20 model."""
    run = _run(spark, tables_dir)
    base = scratch_path(spark, "score_stream")
    save_model(run.model_top, f"{base}/model")
    model = load_model(f"{base}/model")
    flows = read_stream(spark, _table_path(tables_dir, "flow_records"), _flows(spark, tables_dir).schema)
    _run_twice(lambda: sj.score_flow_stream(flows, model, f"{base}/scores", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/scores")


def stream_window_attack_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows, attacks, unlabelled rows and sources per five-minute window, from the flow stream."""
    base = scratch_path(spark, "window_stream")
    flows = read_stream(spark, _table_path(tables_dir, "flow_records"), _flows(spark, tables_dir).schema)
    _run_twice(lambda: sj.window_attack_count_stream(
        flows, f"{base}/partials", f"{base}/counts", f"{base}/checkpoint"))
    return sj.read_window_counts(spark, f"{base}/counts")


def stream_dedup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of every flow content, from the flow stream."""
    base = scratch_path(spark, "dedup_stream")
    stored = _flows(spark, tables_dir)
    flows = read_stream(spark, _table_path(tables_dir, "flow_records"), stored.schema)
    _run_twice(lambda: sj.dedup_flow_stream(flows, f"{base}/flows", f"{base}/checkpoint"))
    return sj.read_earliest_copies(spark, f"{base}/flows", stored.columns)


def stream_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per run over each flow's latest verdict, from the verdict stream."""
    base = scratch_path(spark, "confusion_stream")
    verdicts = read_stream(spark, _table_path(tables_dir, "verdicts"), _verdicts(spark, tables_dir).schema)
    _run_twice(lambda: sj.confusion_count_stream(
        verdicts, f"{base}/totals", f"{base}/counts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/counts").select("run_id", "tp", "tn", "fp", "fn", "n")
