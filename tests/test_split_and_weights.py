"""The hash split and the class weights."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from flows import flow, flows_frame
from flowforest.operators import sampling as samp


def _u(flow_id: int) -> float:
    return int(hashlib.md5(f"12345:{flow_id}".encode()).hexdigest()[:8], 16) / 2**32


def test_split_value_is_md5_bucket(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "flow_id")
    got = {r.flow_id: (r.u, r.split) for r in samp.train_test_split(df, keep_u=True).collect()}
    for i in range(500):
        assert got[i][0] == pytest.approx(_u(i), abs=0)
        assert got[i][1] == ("test" if _u(i) >= 0.8 else "train")


def test_split_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "flow_id")
    a = samp.train_test_split(df.repartition(1)).where(F.col("split") == "test")
    b = samp.train_test_split(df.repartition(7)).where(F.col("split") == "test")
    assert sorted(r.flow_id for r in a.collect()) == sorted(r.flow_id for r in b.collect())
    share = a.count() / 2000
    assert 0.15 < share < 0.25


def test_class_weights_balance_classes(spark):
    rows = [flow(i, label=0) for i in range(1, 9)] + [flow(i, label=1) for i in range(9, 11)]
    df = flows_frame(spark, rows)
    w = {r.label: (r.rows, r.weight) for r in samp.class_weights(df).collect()}
    assert w == {0.0: (8, 10 / 16), 1.0: (2, 10 / 4)}
    for rows_c, weight in w.values():
        assert rows_c * weight == pytest.approx(10 / 2)
    weights = samp.collect_class_weights(df)
    attached = {r.flow_id: r.weight for r in samp.attach_class_weights(df, weights).collect()}
    assert attached[1] == 10 / 16 and attached[10] == 10 / 4


def test_class_weights_of_empty_table(spark):
    df = flows_frame(spark, [flow(1)]).where(F.lit(False))
    assert samp.class_weights(df).collect() == []
