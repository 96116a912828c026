"""Collections are replaced, not appended; CSV exports use Java number text."""

from __future__ import annotations

import glob

import pytest

from flows import flow, flows_frame
from flowforest.sources import collections as coll


def test_write_collection_replaces(spark, tmp_dir):
    df = spark.createDataFrame([(1.0, [0.25, 0.75]), (0.0, None)], "prediction double, probability array<double>")
    path = f"{tmp_dir}/preds"
    coll.write_collection(df, path)
    coll.write_collection(df, path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_read_collection_checks_required_columns(spark, tmp_dir):
    path = f"{tmp_dir}/flows"
    flows = flows_frame(spark, [flow(1)])
    flows.drop("dur").write.parquet(path)
    with pytest.raises(ValueError, match="dur"):
        coll.read_collection(spark, path)


def test_read_collection_with_supplied_schema(spark, tmp_dir):
    path = f"{tmp_dir}/flows"
    flows = flows_frame(spark, [flow(1, dur=float("nan")), flow(2)])
    flows.write.parquet(path)
    back = coll.read_collection(spark, path, schema=flows.schema)
    assert back.schema == flows.schema and back.count() == 2


def test_csv_export_text(spark, tmp_dir):
    rows = [(101, 9, 1.0, 0.0, [0.25, 0.75], [25.0, 75.0]), (101, 10, 0.0, None, [5e-4, 0.9995], [1e7, 86.05]),
            (102, 11, None, 1.0, None, None)]
    df = spark.createDataFrame(rows, "run_id bigint, flow_id bigint, prediction double, Label double, "
                                     "probability array<double>, rawPrediction array<double>")
    path = f"{tmp_dir}/csv"
    coll.write_csv(coll.csv_columns(df), path, single_file=True)
    coll.write_csv(coll.csv_columns(df), path, single_file=True)
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    text = open(parts[0]).read().splitlines()
    assert text[0] == "run_id,flow_id,prediction,Label,probability_str,rawPrediction_str"
    assert '101,9,1.0,0.0,"0.25,0.75","25.0,75.0"' in text
    assert '101,10,0.0,,"5.0E-4,0.9995","1.0E7,86.05"' in text
    back = {r.flow_id: r for r in coll.read_csv_export(spark, path).collect()}
    assert back["10"].probability_str == "5.0E-4,0.9995"
    assert back["11"].prediction is None and back["11"].probability_str is None


def test_json_lines_collection_infers_mixed_documents(spark, tmp_dir):
    # Made-up documents: x is a number, then a blank; z appears in one document only.
    path = f"{tmp_dir}/docs"
    import os
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write('{"x": 1, "y": "a"}\n{"x": " ", "y": "b", "z": 7}\n')
    df = coll.read_collection(spark, path, format="json", required=("x", "y"))
    types = dict(df.dtypes)
    assert types["x"] == "string" and types["z"] == "bigint"
    assert df.count() == 2
