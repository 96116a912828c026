"""Confusion counts and the metrics derived from them, against fixed tables and MLlib."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from flowforest.operators import metrics as met
from flowforest.operators import verdicts as verd

# (tp, tn, fp, fn) and the expected accuracy, weighted precision, weighted F1 and per-class
# precision / recall / F1 of class 0 then class 1.
CASES = [
    ((3, 4, 1, 2), 0.7, 0.708333, 0.696970, (0.666667, 0.8, 0.727273), (0.75, 0.6, 0.666667)),
    ((2, 14, 3, 1), 0.8, 0.853333, 0.818750, (0.933333, 0.823529, 0.875), (0.4, 0.666667, 0.5)),
    ((0, 8, 0, 2), 0.8, 0.64, 0.711111, (0.8, 1.0, 0.888889), (0.0, 0.0, 0.0)),
]


def _predictions(spark, cells):
    tp, tn, fp, fn = cells
    rows = [(1.0, 1.0)] * tp + [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn
    return spark.createDataFrame(rows, "Label double, prediction double")


@pytest.mark.parametrize("cells, acc, wp, wf1, c0, c1", CASES)
def test_metrics_of_fixed_confusions(spark, cells, acc, wp, wf1, c0, c1):
    m = met.with_metrics(met.confusion_counts(_predictions(spark, cells))).first()
    assert (m.tp, m.tn, m.fp, m.fn) == cells
    assert m.accuracy == pytest.approx(acc, abs=1e-6)
    assert m.weighted_recall == pytest.approx(acc, abs=1e-6)
    assert m.weighted_precision == pytest.approx(wp, abs=1e-6)
    assert m.weighted_f1 == pytest.approx(wf1, abs=1e-6)
    assert (m.precision_0, m.recall_0, m.f1_0) == pytest.approx(c0, abs=1e-6)
    assert (m.precision_1, m.recall_1, m.f1_1) == pytest.approx(c1, abs=1e-6)


@pytest.mark.parametrize("cells", [c[0] for c in CASES])
def test_weighted_metrics_equal_mllib(spark, cells):
    df = _predictions(spark, cells)
    m = met.with_metrics(met.confusion_counts(df)).first()
    for name, value in [("accuracy", m.accuracy), ("weightedPrecision", m.weighted_precision),
                        ("weightedRecall", m.weighted_recall), ("f1", m.weighted_f1)]:
        ev = MulticlassClassificationEvaluator(labelCol="Label", predictionCol="prediction", metricName=name)
        assert value == pytest.approx(ev.evaluate(df), abs=1e-12), name


T0 = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
VERDICT_SCHEMA = ("verdict_id bigint, run_id bigint, flow_id bigint, scored_at timestamp, prediction double, "
                  "Label double, probability array<double>, rawPrediction array<double>")


def _verdicts(spark, rows):
    return spark.createDataFrame(
        [(v, r, f, T0 + dt.timedelta(seconds=s), p, y, q, None if q is None else [x * 100 for x in q])
         for v, r, f, s, p, y, q in rows],
        VERDICT_SCHEMA,
    )


def test_latest_verdict_wins_and_nulls_are_kept(spark):
    # Made-up verdict documents: flow 1 rescored, flow 2 tied in time, flow 3 rescored to null.
    rows = [
        (1, 101, 1, 0, 0.0, 1.0, [0.9, 0.1]),
        (2, 101, 1, 5, 1.0, 1.0, [0.2, 0.8]),
        (3, 101, 2, 7, 0.0, 0.0, [0.7, 0.3]),
        (4, 101, 2, 7, 1.0, 0.0, [0.4, 0.6]),
        (5, 101, 3, 1, 1.0, 1.0, [0.1, 0.9]),
        (6, 101, 3, 9, None, 1.0, None),
        (7, 102, 1, 0, 0.0, 1.0, [0.6, 0.4]),
    ]
    v = _verdicts(spark, rows)
    latest = {(r.run_id, r.flow_id): r.verdict_id for r in verd.latest_verdicts(v).collect()}
    assert latest == {(101, 1): 2, (101, 2): 4, (101, 3): 6, (102, 1): 7}
    again = verd.latest_verdicts(verd.latest_verdicts(v))
    assert sorted(r.verdict_id for r in again.collect()) == [2, 4, 6, 7]
    cm = {r.run_id: (r.tp, r.tn, r.fp, r.fn) for r in met.confusion_matrix(v).collect()}
    assert cm == {101: (1, 0, 1, 0), 102: (0, 0, 0, 1)}


def test_auc_counts_ties_as_half(spark):
    # Made-up scores: attacks 0.9, 0.5; normals 0.5, 0.1 -> pairs 1 + 1 + 0.5 + 1 = 3.5 of 4.
    rows = [
        (1, 101, 1, 0, 1.0, 1.0, [0.1, 0.9]),
        (2, 101, 2, 0, 1.0, 1.0, [0.5, 0.5]),
        (3, 101, 3, 0, 1.0, 0.0, [0.5, 0.5]),
        (4, 101, 4, 0, 0.0, 0.0, [0.9, 0.1]),
        (5, 102, 5, 0, 0.0, 0.0, [0.9, 0.1]),
    ]
    out = {r.run_id: r for r in met.area_under_roc(_verdicts(spark, rows)).collect()}
    assert out[101].auc == pytest.approx(3.5 / 4)
    assert (out[101].positives, out[101].negatives) == (2, 2)
    assert out[102].auc is None


def test_auc_matches_brute_force_across_buckets(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        s = round(rng.random(), rng.choice([1, 2, 6]))
        rows.append((i, 101, i, 0, 1.0, float(rng.random() < 0.3 + 0.4 * s), [1 - s, s]))
    out = met.area_under_roc(_verdicts(spark, rows), buckets=16).first()
    pos = [r[6][1] for r in rows if r[5] == 1.0]
    neg = [r[6][1] for r in rows if r[5] == 0.0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert out.auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)


def test_thresholds_flag_at_or_above(spark):
    rows = [(1, 101, 1, 0, 1.0, 1.0, [0.5, 0.5]), (2, 101, 2, 0, 0.0, 0.0, [0.95, 0.05])]
    out = {round(r.threshold, 2): r for r in met.precision_recall_at_thresholds(_verdicts(spark, rows)).collect()}
    assert len(out) == 19
    assert (out[0.5].tp, out[0.5].fp, out[0.55].tp, out[0.05].fp) == (1, 0, 0, 1)
    assert out[0.55].recall == 0.0 and out[0.55].precision == 0.0


def test_filter_outcomes_pulls_missed_attacks(spark):
    df = _predictions(spark, (3, 4, 1, 2))
    assert verd.filter_outcomes(df, "FN").count() == 2
    assert verd.filter_outcomes(df, "FP", "TP").count() == 4
