"""Category indexing, feature vectors, ranking and slicing."""

from __future__ import annotations

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from flows import flow, flows_frame
from flowforest.operators import features as feat
from flowforest.operators import prepare as prep
from flowforest.schema import MODEL_FEATURES


def test_top_indices_break_ties_by_position():
    imp = [0.1, 0.4, 0.1, 0.4, 0.0]
    assert feat.top_indices(imp, 3) == [1, 3, 0]
    assert feat.top_indices(imp, 20) == [1, 3, 0, 2, 4]


def test_slicer_keeps_given_order_for_dense_and_sparse(spark):
    df = spark.createDataFrame(
        [(Vectors.dense([1.0, 2.0, 3.0, 4.0]),), (Vectors.sparse(4, [0, 3], [1.0, 4.0]),)], ["features"]
    )
    out = VectorSlicer(inputCol="features", outputCol="s", indices=[3, 0]).transform(df)
    assert [r.s for r in out.select(vector_to_array("s").alias("s")).collect()] == [[4.0, 1.0], [4.0, 1.0]]


def test_indexer_orders_by_count_then_text_and_keeps_unseen(spark):
    protos = ["udp", "tcp", "arp", "tcp", "udp", "TCP"]
    rows = [flow(i + 1, proto=p, state="FIN", dur=float(i)) for i, p in enumerate(protos)]
    train = prep.prepare_flows(flows_frame(spark, rows))
    indexer = feat.fit_category_indexer(train)
    table = {(r.column, r.value): (r.rows, r.idx) for r in feat.category_index_table(spark, indexer, train).collect()}
    assert table[("proto", "tcp")] == (2, 0.0)
    assert table[("proto", "udp")] == (2, 1.0)
    assert table[("proto", "TCP")] == (1, 2.0)
    assert table[("proto", "arp")] == (1, 3.0)
    unseen = prep.prepare_flows(flows_frame(spark, [flow(99, proto="icmp", state="FIN")]))
    arr = feat.assemble_feature_array(unseen, indexer).first().features
    assert arr[0] == 4.0 and len(arr) == len(MODEL_FEATURES)
    assert arr[MODEL_FEATURES.index("dur")] == 1.0  # the default duration


def test_logged_rankings_collapse_repeated_runs(spark):
    rows = []
    for run, repeat in ((1, 1), (2, 2)):
        for _ in range(repeat):
            for i, imp in enumerate([0.1, 0.4, 0.1, 0.4, 0.0]):
                rows.append((run, "all_features", i, f"f{i}", imp))
    rows.append((1, "top_features", 0, "f1", 1.0))
    scores = spark.createDataFrame(rows, "run_id bigint, model_stage string, feature_index int, feature string, importance double")
    top = feat.top_k_features(scores, k=3).orderBy("run_id", "rank").collect()
    assert [(r.run_id, r.rank, r.feature_index) for r in top] == [
        (1, 1, 1), (1, 2, 3), (1, 3, 0), (2, 1, 1), (2, 2, 3), (2, 3, 0)
    ]
    freq = {r.feature: r for r in feat.feature_selection_frequency(scores, k=3).collect()}
    assert freq["f1"].runs == 2 and freq["f1"].top20_runs == 2 and freq["f1"].mean_rank == 1.0
    assert freq["f4"].top20_runs == 0 and freq["f4"].mean_rank == 5.0
