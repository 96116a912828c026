"""Classification metrics as DataFrames, all derived from one confusion aggregation.

Every metric of a group (a scoring run, a protocol, a job's held-out rows) comes from the
four confusion cells of that group, counted in a single partially-aggregated pass. Class 1
(attack) is positive. Every 0/0 is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforest.operators.verdicts import evaluated_verdicts
from flowforest.functions import attack_category


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str | Column] = (),
    label: str = "Label",
    prediction: str = "prediction",
) -> DataFrame:
    """tp, tn, fp, fn per group; a cell with no rows is 0."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def class_metric_columns() -> dict[str, Column]:
    """Per-class and weighted metric expressions over a row holding tp, tn, fp, fn."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    n1, n0 = tp + fn, tn + fp
    n = n0 + n1
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, n1)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, n0)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    return {
        "precision_0": p0, "recall_0": r0, "f1_0": f0,
        "precision_1": p1, "recall_1": r1, "f1_1": f1,
        "accuracy": _ratio(tp + tn, n),
        "weighted_precision": _ratio(n0 * p0 + n1 * p1, n),
        "weighted_recall": _ratio(n0 * r0 + n1 * r1, n),
        "weighted_f1": _ratio(n0 * f0 + n1 * f1, n),
    }


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add per-class and weighted metrics to a confusion table."""
    return confusion.withColumns(class_metric_columns())


def per_class_table(confusion: DataFrame, keys: Sequence[str], label_col: str = "Label") -> DataFrame:
    """One row per group and class (0 and 1): support, precision, recall, F1."""
    m = with_metrics(confusion)
    rows = F.inline(F.array(
        F.struct(F.lit(0.0).alias(label_col), (F.col("tn") + F.col("fp")).alias("support"),
                 F.col("precision_0").alias("precision"), F.col("recall_0").alias("recall"),
                 F.col("f1_0").alias("f1")),
        F.struct(F.lit(1.0).alias(label_col), (F.col("tp") + F.col("fn")).alias("support"),
                 F.col("precision_1").alias("precision"), F.col("recall_1").alias("recall"),
                 F.col("f1_1").alias("f1")),
    ))
    return m.select(*keys, rows)


def evaluation_table(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long form (keys, metric, class, value) of all overall and per-class metrics."""
    m = with_metrics(confusion)
    entries = []
    for cls in ("0", "1"):
        for metric in ("precision", "recall", "f1"):
            entries.append((metric, cls, F.col(f"{metric}_{cls}")))
    for metric in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
        entries.append((metric, "all", F.col(metric)))
    for cell in ("tp", "tn", "fp", "fn"):
        entries.append((cell, "all", F.col(cell).cast("double")))
    structs = [
        F.struct(F.lit(name).alias("metric"), F.lit(cls).alias("class"), v.alias("value"))
        for name, cls, v in entries
    ]
    return m.select(*keys, F.inline(F.array(*structs)))


# Stored-prediction metrics, one row per scoring run.

def confusion_matrix(verdicts: DataFrame) -> DataFrame:
    """tp, tn, fp, fn per scoring run over the evaluated verdicts."""
    return confusion_counts(evaluated_verdicts(verdicts), ["run_id"])


def per_class_metrics(verdicts: DataFrame) -> DataFrame:
    """Support, precision, recall and F1 of classes 0 and 1 per run."""
    return per_class_table(confusion_matrix(verdicts), ["run_id"])


def accuracy(verdicts: DataFrame) -> DataFrame:
    """Evaluated verdicts, correct ones and their share per run."""
    c = confusion_matrix(verdicts)
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    correct = F.col("tp") + F.col("tn")
    return c.select("run_id", n.alias("n"), correct.alias("correct"), _ratio(correct, n).alias("accuracy"))


def weighted_metric(verdicts: DataFrame, metric: str) -> DataFrame:
    """One support-weighted metric per run: weighted_precision, weighted_recall or weighted_f1."""
    return with_metrics(confusion_matrix(verdicts)).select("run_id", metric)


def evaluation_report(verdicts: DataFrame) -> DataFrame:
    """Every overall and per-class metric per run in long form (run_id, metric, class, value)."""
    return evaluation_table(confusion_matrix(verdicts), ["run_id"])


def confusion_by_proto(verdicts: DataFrame, flows: DataFrame) -> DataFrame:
    """Confusion cells per run and the scored flow's protocol text, exactly as stored."""
    ev = evaluated_verdicts(verdicts, cluster_by_flow=True)
    joined = ev.join(flows.select("flow_id", "proto"), "flow_id")
    return confusion_counts(joined, ["run_id", "proto"])


def recall_by_attack_category(verdicts: DataFrame, flows: DataFrame) -> DataFrame:
    """Per run and attack family: attacks, detected attacks and their share."""
    ev = evaluated_verdicts(verdicts, cluster_by_flow=True).where(F.col("Label") == 1)
    joined = ev.join(flows.select("flow_id", "attack_cat"), "flow_id")
    return joined.groupBy("run_id", attack_category("attack_cat").alias("category")).agg(
        F.count(F.lit(1)).alias("attacks"),
        F.count_if(F.col("prediction") == 1).alias("detected"),
    ).withColumn("recall", F.col("detected") / F.col("attacks"))


def missed_attacks_by_source(verdicts: DataFrame, flows: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` sources with the most missed attacks per run, ties by address.

    Sources are aggregated per run first (partially, so a source sending a tenth of all
    flows is combined map-side); the per-run ranking then keeps ``top`` rows per task before
    its shuffle, so no run's full source list meets in one task.
    """
    ev = evaluated_verdicts(verdicts, cluster_by_flow=True).where(F.col("Label") == 1)
    joined = ev.join(flows.select("flow_id", "srcip"), "flow_id")
    per_source = joined.groupBy("run_id", "srcip").agg(
        F.count_if(F.col("prediction") == 0).alias("missed"),
        F.count(F.lit(1)).alias("attacks"),
    ).where(F.col("missed") > 0)
    w = Window.partitionBy("run_id").orderBy(F.desc("missed"), F.asc("srcip"))
    ranked = per_source.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("run_id", "rank", "srcip", "missed", "attacks")


def alert_volume_by_source(verdicts: DataFrame, flows: DataFrame) -> DataFrame:
    """Per run, source address and hour of flow start: flows, alerts, attacks, true alerts.

    Sizes analyst follow-up: how many alarms each source raises per hour and how many of
    them are real. Aggregated per (run, source, hour); a source sending a large share of
    all flows is combined map-side before the shuffle.
    """
    ev = evaluated_verdicts(verdicts, cluster_by_flow=True)
    joined = ev.join(flows.select("flow_id", "srcip", "stime"), "flow_id").where(
        F.col("stime").isNotNull()
    )
    hour = F.timestamp_seconds(F.col("stime") - F.pmod(F.col("stime"), F.lit(3600)))
    alert = F.col("prediction") == 1
    attack = F.col("Label") == 1
    return joined.groupBy("run_id", "srcip", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(alert).alias("alerts"),
        F.count_if(attack).alias("attacks"),
        F.count_if(alert & attack).alias("true_alerts"),
    )


def attack_score(probability: str = "probability") -> Column:
    """The stored attack probability: the second entry of the probability array."""
    return F.try_element_at(F.col(probability), F.lit(2))


def scored_verdicts(verdicts: DataFrame) -> DataFrame:
    """Evaluated verdicts with a probability, with the attack score ``s``."""
    ev = evaluated_verdicts(verdicts).where(F.col("probability").isNotNull())
    return ev.select("run_id", "Label", attack_score().alias("s"))


def score_histogram(verdicts: DataFrame, bins: int = 10) -> DataFrame:
    """Rows per run, label and score bin floor(bins * s); s = 1 goes to the top bin."""
    s = scored_verdicts(verdicts)
    b = F.least(F.floor(F.col("s") * bins), F.lit(bins - 1)).cast("int")
    return s.groupBy("run_id", "Label", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("run_id", "Label", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"), "rows")


def calibration_by_score_bin(verdicts: DataFrame, bins: int = 10) -> DataFrame:
    """Per run and score bin: rows, mean attack score and observed attack share.

    Next to the histogram this shows whether a stored score of 0.8 means that about 80% of
    such flows are attacks.
    """
    s = scored_verdicts(verdicts)
    b = F.least(F.floor(F.col("s") * bins), F.lit(bins - 1)).cast("int")
    return s.groupBy("run_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("s").alias("mean_score"),
        F.avg(F.when(F.col("Label") == 1, 1.0).otherwise(0.0)).alias("attack_rate"),
    ).select(
        "run_id", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
        "rows", "mean_score", "attack_rate",
    )


def precision_recall_at_thresholds(verdicts: DataFrame, steps: int = 20) -> DataFrame:
    """Attack precision and recall if the alarm fired at s >= i/steps, for i in 1..steps-1.

    All thresholds are counted in one aggregation per run (two conditional counts each),
    so the rows are read once and never multiplied by the number of thresholds.
    """
    thresholds = [i / steps for i in range(1, steps)]
    s, y = F.col("s"), F.col("Label")
    per_run = scored_verdicts(verdicts).groupBy("run_id").agg(
        *[F.count_if((y == 1) & (s >= F.lit(t))).alias(f"tp_{i}") for i, t in enumerate(thresholds)],
        *[F.count_if((y == 0) & (s >= F.lit(t))).alias(f"fp_{i}") for i, t in enumerate(thresholds)],
        F.count_if(y == 1).alias("P"),
        F.count_if(y == 0).alias("Q"),
    )
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(t).alias("threshold"),
            F.col(f"tp_{i}").alias("tp"),
            F.col(f"fp_{i}").alias("fp"),
            (F.col("P") - F.col(f"tp_{i}")).alias("fn"),
            (F.col("Q") - F.col(f"fp_{i}")).alias("tn"),
        )
        for i, t in enumerate(thresholds)
    ]))
    out = per_run.select("run_id", rows)
    return out.select(
        "run_id", "threshold", "tp", "fp", "fn", "tn",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def area_under_roc(verdicts: DataFrame, buckets: int = 1 << 16) -> DataFrame:
    """Exact ROC AUC per run: P(attack score > normal score) + half the ties.

    Scores are grouped per run and distinct value first. The pairs count is split in two:
    pairs in different coarse score buckets come from a per-run prefix sum over at most
    ``buckets`` bucket totals; pairs inside one bucket come from a prefix sum over that
    bucket's distinct scores, computed per (run, bucket). No task ever holds a whole run.
    """
    s = scored_verdicts(verdicts)
    per_score = s.groupBy("run_id", "s").agg(
        F.count_if(F.col("Label") == 1).alias("pos"),
        F.count_if(F.col("Label") == 0).alias("neg"),
    )
    bucket = (
        F.when(F.isnan("s"), F.lit(buckets - 1))
        .otherwise(F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(0)), F.lit(buckets - 1)))
        .cast("int")
    )
    per_score = per_score.withColumn("b", bucket)
    inner_w = Window.partitionBy("run_id", "b").orderBy("s").rowsBetween(
        Window.unboundedPreceding, -1
    )
    inner = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(inner_w), F.lit(0)))
    per_bucket = inner.groupBy("run_id", "b").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("inner_pairs"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    )
    outer_w = Window.partitionBy("run_id").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross = per_bucket.withColumn(
        "pairs",
        F.col("inner_pairs") + F.col("pos").cast("double") * F.coalesce(F.sum("neg").over(outer_w), F.lit(0)),
    )
    per_run = cross.groupBy("run_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
    )
    pq = F.col("positives").cast("double") * F.col("negatives")
    return per_run.select(
        "run_id", "positives", "negatives",
        F.when(pq > 0, F.col("pairs") / pq).alias("auc"),
    )
