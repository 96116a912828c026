"""Data-quality and distribution reports over raw or prepared flows.

Each report is one scan with conditional aggregates, then an unpivot of the one-row (or
one-row-per-group) result into long form, so adding a feature never adds a pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, FloatType, DoubleType

from flowforest.functions import DECIMAL_PATTERN, attack_category, port_number
from flowforest.schema import NUMERIC_FEATURES


def attack_category_counts(flows: DataFrame) -> DataFrame:
    """Rows per normalised attack family and label, with their share of all rows."""
    total = flows.select(F.count(F.lit(1))).scalar()
    counts = flows.groupBy(attack_category("attack_cat").alias("category"), "label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("share", F.col("rows") / total)


def label_consistency_check(flows: DataFrame) -> DataFrame:
    """Flows whose label is missing, invalid, or disagrees with the attack family field."""
    has_category = F.coalesce(F.col("attack_cat").rlike(r"\S"), F.lit(False))
    y = F.col("label")
    problem = (
        F.when(y.isNull(), "missing_label")
        .when((y == 1) & ~has_category, "attack_without_category")
        .when((y == 0) & has_category, "normal_with_category")
        .when(~y.isin(0, 1), "bad_label")
    )
    return flows.select("flow_id", "label", "attack_cat", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def _unpivot_structs(one: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Turn one struct column per feature into one row per feature: ids, feature, fields."""
    long = one.unpivot(list(ids), list(features), "feature", "_s")
    return long.select(*ids, "feature", "_s.*")


def field_quality_profile(flows: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature: rows, stored nulls, NaN, blank text, unreadable text, usable."""
    types = {f.name: f.dataType for f in flows.schema.fields}
    aggs = []
    for c in features:
        col, t = F.col(c), types[c]
        if isinstance(t, StringType):
            trimmed = F.trim(col)
            nan = col.isNotNull() & (trimmed == "NaN")
            blank = col.isNotNull() & col.rlike(r"^\s*$")
            unreadable = col.isNotNull() & ~blank & ~nan & ~trimmed.rlike(DECIMAL_PATTERN)
        elif isinstance(t, (FloatType, DoubleType)):
            nan = col.isNotNull() & F.isnan(col)
            blank = unreadable = F.lit(False)
        else:
            nan = blank = unreadable = F.lit(False)
        aggs.append(F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(col.isNull()).alias("nulls"),
            F.count_if(nan).alias("nans"),
            F.count_if(blank).alias("blanks"),
            F.count_if(unreadable).alias("unreadable"),
        ).alias(c))
    long = _unpivot_structs(flows.agg(*aggs), [], features)
    return long.withColumn(
        "usable", F.col("rows") - F.col("nulls") - F.col("nans") - F.col("blanks") - F.col("unreadable")
    )


def feature_summary_stats(prepared: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature and label: rows, min, max, mean, sample stddev and zero count."""
    aggs = [
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("stddev"),
            F.count_if(F.col(c) == 0).alias("zeros"),
        ).alias(c)
        for c in features
    ]
    per_label = prepared.groupBy(F.col("label").cast("double").alias("label")).agg(*aggs)
    return _unpivot_structs(per_label, ["label"], features).select(
        "feature", "label", "rows", "min", "max", "mean", "stddev", "zeros"
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_feature_quantiles(
    prepared: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of every numeric feature in one pass of mergeable sketches.

    ``accuracy`` bounds the rank error by N / accuracy; every value returned is a value of
    the feature.
    """
    one = prepared.agg(
        *[F.percentile_approx(c, list(quantiles), accuracy).alias(c) for c in features]
    )
    long = one.unpivot([], list(features), "feature", "_values")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))
    return long.select("feature", F.inline(pairs))


def feature_drift_by_day(prepared: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature and UTC day of flow start: rows, mean, sample stddev, min and max.

    Comparing days shows whether scored traffic drifts away from the days a model was
    trained on. One aggregation per day over all features, then an unpivot.
    """
    timed = prepared.where(F.col("stime").isNotNull())
    day = F.floor(F.col("stime") / 86400).cast("int")
    aggs = [
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("stddev"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        ).alias(c)
        for c in features
    ]
    per_day = timed.groupBy(day.alias("_day")).agg(*aggs)
    return _unpivot_structs(per_day, ["_day"], features).select(
        "feature", F.date_from_unix_date("_day").alias("day"), "rows", "mean", "stddev", "min", "max"
    )


def flow_time_anomalies(flows: DataFrame) -> DataFrame:
    """One row per flow and time problem: missing time, end before start, loaded before end."""
    stime, ltime = F.col("stime"), F.col("ltime")
    problems = F.filter(
        F.array(
            F.when(stime.isNull() | ltime.isNull(), F.lit("missing_time")),
            F.when(ltime < stime, F.lit("end_before_start")),
            F.when(F.col("loaded_at") < F.timestamp_seconds(ltime), F.lit("loaded_before_end")),
        ),
        lambda p: p.isNotNull(),
    )
    return flows.select(
        "flow_id", F.explode(problems).alias("problem"), "stime", "ltime", "loaded_at"
    )


def load_lateness_profile(flows: DataFrame) -> DataFrame:
    """Per UTC hour of flow start: flows, flows stored over an hour late, max and mean lateness."""
    timed = flows.where(F.col("stime").isNotNull() & F.col("ltime").isNotNull())
    lateness = F.unix_micros("loaded_at") / F.lit(1e6) - F.col("ltime")
    hour = F.timestamp_seconds(F.col("stime") - F.pmod(F.col("stime"), F.lit(3600)))
    return timed.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(lateness > 3600).alias("late_over_hour"),
        F.max(lateness).alias("max_lateness"),
        F.avg(lateness).alias("mean_lateness"),
    )


def normalise_ports(flows: DataFrame) -> DataFrame:
    """Source and destination ports as numbers; placeholders and junk become null."""
    return flows.select(
        "flow_id",
        port_number("sport").alias("sport_num"),
        port_number("dsport").alias("dsport_num"),
    )
