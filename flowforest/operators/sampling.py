"""Class balance and the reproducible train/test split.

The split is a pure function of each row's id (an MD5 bucket of the seed and the id), so it
needs no shuffle, ignores partitioning, and sends a flow to the same part in every job.
Class weights come from one grouped count whose result has one row per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforest.schema import FLOW_ID, LABEL, SPLIT_SEED, TEST_FRACTION

# The labels that classifiers are trained on.
TRAINED_LABELS = (0.0, 1.0)


def split_value(id_col: str | Column = FLOW_ID, seed: int = SPLIT_SEED) -> Column:
    """u in [0, 1): the first 32 bits of md5('<seed>:<id>') divided by 2^32."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def train_test_split(
    df: DataFrame,
    id_col: str = FLOW_ID,
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
    split_col: str = "split",
    keep_u: bool = False,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): test when u >= 1 - test_fraction."""
    u = split_value(id_col, seed)
    out = df.withColumn("u", u) if keep_u else df
    u_ref = F.col("u") if keep_u else u
    return out.withColumn(
        split_col, F.when(u_ref >= F.lit(1.0 - test_fraction), "test").otherwise("train")
    )


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, the label as a double."""
    return df.groupBy(F.col(label).cast("double").alias(label)).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights ``N / (K * n_c)``: every class then weighs N / K in total.

    The class table is counted in one pass; N and K follow from it without another pass over
    the rows.
    """
    counts = class_counts(df, label)
    whole = Window.partitionBy()
    weight = F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))
    return counts.select(label, "rows", weight.alias("weight"))


def collect_class_weights(df: DataFrame, label: str = LABEL) -> dict[float, tuple[int, float]]:
    """``{label: (rows, weight)}`` of the trained labels on the driver."""
    trained = class_weights(df, label).where(F.col(label).isin(*TRAINED_LABELS))
    return {r[label]: (r["rows"], r["weight"]) for r in trained.collect()}


def weight_column(weights: dict[float, tuple[int, float]], label: str = LABEL) -> Column:
    """The weight of class 0 for label 0, and that of class 1 for every other label.

    A class that ``weights`` lacks gives a null weight.
    """
    normal, attack = (F.lit(weights[c][1] if c in weights else None).cast("double") for c in TRAINED_LABELS)
    return F.when(F.col(label).cast("double") == 0, normal).otherwise(attack)


def attach_class_weights(
    df: DataFrame, weights: dict[float, tuple[int, float]], label: str = LABEL,
    weight_col: str = "weight",
) -> DataFrame:
    """Give every row the weight of its class as a literal expression, without a join."""
    return df.withColumn(weight_col, weight_column(weights, label))


def split_class_counts(df: DataFrame, label: str = LABEL, split_col: str = "split") -> DataFrame:
    """Rows per split and label, with each label's share of its split."""
    counts = df.groupBy(split_col, F.col(label).cast("double").alias(label)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    sizes = df.groupBy(split_col).agg(F.count(F.lit(1)).alias("_split_rows"))
    return counts.join(F.broadcast(sizes), split_col).select(
        split_col, label, "rows", (F.col("rows") / F.col("_split_rows")).alias("share")
    )
