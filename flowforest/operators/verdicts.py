"""Stored predictions ("verdicts"): the current verdict per run and flow, and their checks.

A verdict collection is append-only: rescoring writes a new document. The current verdict
of a (run, flow) pair is the latest written, ties broken by the larger document id, as an
upsert keyed by run and flow would keep it. Spark plans the reduction as a per-key top-1:
a partial top-1 per map task, one shuffle on (run_id, flow_id), a final top-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_verdicts(verdicts: DataFrame, cluster_by_flow: bool = False) -> DataFrame:
    """One row per (run_id, flow_id): the verdict with the latest scored_at, then largest id.

    Nulls are kept: a later document with a null prediction still wins. With
    ``cluster_by_flow`` the rows are first hash-partitioned by flow_id, which also satisfies
    the per-(run, flow) window, so a later join or aggregation on flow_id needs no second
    shuffle.
    """
    src = verdicts.repartition("flow_id") if cluster_by_flow else verdicts
    w = Window.partitionBy("run_id", "flow_id").orderBy(
        F.desc("scored_at"), F.desc("verdict_id")
    )
    return (
        src.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def evaluated_verdicts(verdicts: DataFrame, cluster_by_flow: bool = False) -> DataFrame:
    """Current verdicts with both a prediction and a label: the rows metrics are computed on."""
    return latest_verdicts(verdicts, cluster_by_flow).where(
        F.col("prediction").isNotNull() & F.col("Label").isNotNull()
    )


def outcome(label: str = "Label", prediction: str = "prediction"):
    """'TP', 'TN', 'FP' or 'FN' with class 1 (attack) positive."""
    y, p = F.col(label), F.col(prediction)
    return (
        F.when((y == 1) & (p == 1), "TP")
        .when((y == 0) & (p == 0), "TN")
        .when((y == 0) & (p == 1), "FP")
        .when((y == 1) & (p == 0), "FN")
    )


def filter_outcomes(df: DataFrame, *outcomes: str, label: str = "Label",
                    prediction: str = "prediction") -> DataFrame:
    """Keep rows whose outcome is one of ``outcomes`` ('TP', 'TN', 'FP', 'FN').

    ``filter_outcomes(df, "FN")`` gives the missed attacks, ``"FP"`` the false alarms.
    """
    return df.where(outcome(label, prediction).isin(*outcomes))


def outcome_rows(verdicts: DataFrame) -> DataFrame:
    """Each evaluated verdict tagged TP, TN, FP or FN."""
    ev = evaluated_verdicts(verdicts)
    return ev.select(
        "verdict_id", "run_id", "flow_id", "Label", "prediction", outcome().alias("outcome")
    )


def verdict_latency_profile(verdicts: DataFrame, flows: DataFrame) -> DataFrame:
    """Per run: scored flows and the seconds from a flow's load to its first and latest verdict.

    Verdicts are reduced per (run, flow) to their first and last scoring time on the flow-id
    partitioning they are joined on; verdicts of unknown flows are left out.
    """
    per_pair = verdicts.repartition("flow_id").groupBy("run_id", "flow_id").agg(
        F.min("scored_at").alias("_first"), F.max("scored_at").alias("_last")
    )
    joined = per_pair.join(flows.select("flow_id", "loaded_at"), "flow_id")
    loaded = F.unix_micros("loaded_at")
    first = (F.unix_micros("_first") - loaded) / F.lit(1e6)
    last = (F.unix_micros("_last") - loaded) / F.lit(1e6)
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("flows"),
        F.avg(first).alias("mean_first_seconds"),
        F.max(first).alias("max_first_seconds"),
        F.avg(last).alias("mean_latest_seconds"),
        F.max(last).alias("max_latest_seconds"),
        F.count_if(first < 0).alias("scored_before_load"),
    )


def trace_verdicts(verdicts: DataFrame, flows: DataFrame) -> DataFrame:
    """Every verdict, repeats included, with the host, protocol and time of its flow."""
    f = flows.select(
        "flow_id", "srcip", "dstip", "proto", "stime", "attack_cat",
        F.lit(True).alias("_found"),
    )
    joined = verdicts.join(f, "flow_id", "left")
    return joined.select(
        "verdict_id", "run_id", "flow_id", "prediction", "Label",
        "srcip", "dstip", "proto", "stime", "attack_cat",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
    )


def verdict_quality_report(verdicts: DataFrame, flows: DataFrame) -> DataFrame:
    """Per run: documents, pairs, repeats, conflicting rescorings, nulls, unknown flows.

    Verdicts are hash-partitioned by flow_id once; the per-(run, flow) reduction and the
    join with the flow ids then reuse that partitioning.
    """
    p = F.col("probability")
    bad_probability = p.isNotNull() & (
        (F.size(p) != 2) | (F.abs(F.aggregate(p, F.lit(0.0), lambda a, x: a + x) - 1.0) > 1e-6)
        | F.exists(p, lambda x: x.isNull())
    )
    per_pair = verdicts.repartition("flow_id").groupBy("run_id", "flow_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("prediction").alias("predictions"),
        F.count_if(F.col("prediction").isNull()).alias("null_prediction"),
        F.count_if(F.col("Label").isNull()).alias("null_label"),
        F.count_if(p.isNull()).alias("null_probability"),
        F.count_if(bad_probability).alias("bad_probability"),
    )
    known = flows.select("flow_id", F.lit(True).alias("_known"))
    joined = per_pair.join(known, "flow_id", "left")
    return joined.groupBy("run_id").agg(
        F.sum("documents").cast("bigint").alias("documents"),
        F.count(F.lit(1)).alias("pairs"),
        (F.sum("documents") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.count_if(F.col("predictions") >= 2).alias("conflicting"),
        F.sum("null_prediction").cast("bigint").alias("null_prediction"),
        F.sum("null_label").cast("bigint").alias("null_label"),
        F.sum("null_probability").cast("bigint").alias("null_probability"),
        F.sum(F.when(F.col("_known").isNull(), F.col("documents")).otherwise(0))
        .cast("bigint").alias("unknown_flow"),
        F.sum("bad_probability").cast("bigint").alias("bad_probability"),
    )


def run_agreement(verdicts: DataFrame, run_a: int = 102, run_b: int = 103) -> DataFrame:
    """Pair two runs' evaluated verdicts by flow: agreement and who is right where they differ."""
    two = verdicts.where(F.col("run_id").isin(run_a, run_b))
    ev = evaluated_verdicts(two, cluster_by_flow=True)
    a = F.col("run_id") == run_a
    b = F.col("run_id") == run_b
    per_flow = ev.groupBy("flow_id").agg(
        F.max(F.when(a, F.col("prediction"))).alias("pa"),
        F.max(F.when(a, F.col("Label"))).alias("la"),
        F.max(F.when(b, F.col("prediction"))).alias("pb"),
        F.max(F.when(b, F.col("Label"))).alias("lb"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") == 2)
    a_right = F.col("pa") == F.col("la")
    b_right = F.col("pb") == F.col("lb")
    return per_flow.agg(
        F.lit(run_a).cast("bigint").alias("run_a"),
        F.lit(run_b).cast("bigint").alias("run_b"),
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("pa") == F.col("pb")).alias("agree"),
        F.count_if(a_right & ~b_right).alias("a_right_b_wrong"),
        F.count_if(b_right & ~a_right).alias("b_right_a_wrong"),
    )
