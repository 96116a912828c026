"""Cleaning flow documents: read features as numbers, drop incomplete rows, round, deduplicate.

All steps are projections and filters that Spark fuses into one scan stage, except
deduplication, which is one hash aggregation on the row content. Its partial (map-side)
aggregation collapses repeated content before the shuffle, so a content repeated across a
third of all rows still moves at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flowforest.functions import quote, read_number_sql, round_half_up_sql
from flowforest.schema import (
    CATEGORICAL_FEATURES,
    FLOW_ID,
    LABEL,
    LOADED_AT,
    NUMERIC_FEATURES,
    ROUND_DECIMALS,
)


def _replace_numeric(df: DataFrame, features: Sequence[str], decimals: int | None) -> DataFrame:
    """Select every column, numeric features read as numbers (and rounded), in one projection.

    Values read from integer columns are whole numbers, which rounding leaves unchanged, so
    only features stored as fractional numbers or text are rounded (exact decimal rounding
    is the costly part of cleaning).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(features)
    exprs = []
    for c in df.columns:
        if c in wanted:
            e = read_number_sql(c, types[c])
            if decimals is not None and not isinstance(types[c], IntegralType):
                e = round_half_up_sql(e, decimals)
            exprs.append(f"{e} AS {quote(c)}")
        else:
            exprs.append(quote(c))
    return df.selectExpr(*exprs)


def cast_features(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Replace each numeric feature with its value as a double; non-numbers become null."""
    return _replace_numeric(df, features, None)


def cast_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Replace the label with the same value as a double; null stays null."""
    return df.withColumn(label, F.col(label).cast("double"))


def complete_condition(
    features: Sequence[str] = NUMERIC_FEATURES,
    required: Sequence[str] = (*CATEGORICAL_FEATURES, LABEL),
):
    """True when every listed feature and required column is non-null."""
    return F.expr(" AND ".join(f"{quote(c)} IS NOT NULL" for c in (*features, *required)))


def drop_incomplete(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    required: Sequence[str] = (*CATEGORICAL_FEATURES, LABEL),
) -> DataFrame:
    """Keep rows whose numeric features read as numbers and whose required columns are set.

    Features are read with :func:`cast_features` first. Columns outside the model (such as
    the attack family, null on normal traffic) never drop a row.
    """
    return cast_features(df, features).where(complete_condition(features, required))


def round_features(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    decimals: int = ROUND_DECIMALS,
) -> DataFrame:
    """Read each numeric feature as a number and round it half up to ``decimals`` places."""
    return _replace_numeric(df, features, decimals)


def content_columns(df: DataFrame, ignore: Sequence[str] = (FLOW_ID, LOADED_AT)) -> list[str]:
    """The columns that define a document's content: all but its id and load time."""
    return [c for c in df.columns if c not in ignore]


def deduplicate(
    df: DataFrame,
    id_col: str = FLOW_ID,
    ignore: Sequence[str] = (LOADED_AT,),
    copies_col: str | None = None,
) -> DataFrame:
    """Collapse rows equal in content to the one with the smallest id.

    Content is every column except ``id_col`` and ``ignore``; nulls equal nulls and NaN
    equals NaN, as in Spark grouping. The ignored columns come from the kept row. With
    ``copies_col`` the number of collapsed rows is added. Column order is kept.
    """
    content = content_columns(df, (id_col, *ignore))
    keep = [F.min(id_col).alias(id_col), *(F.min_by(c, id_col).alias(c) for c in ignore)]
    counted = [F.count(F.lit(1)).alias(copies_col)] if copies_col else []
    grouped = df.groupBy(*content).agg(*keep, *counted)
    return grouped.select(*df.columns, *([copies_col] if copies_col else []))


def duplicate_groups(df: DataFrame, id_col: str = FLOW_ID, ignore: Sequence[str] = (LOADED_AT,)) -> DataFrame:
    """One row per content: the smallest id and the number of rows sharing that content."""
    content = content_columns(df, (id_col, *ignore))
    return df.groupBy(*content).agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")
    ).select(id_col, "copies")


def dedup_counts(
    df: DataFrame, id_col: str = FLOW_ID, ignore: Sequence[str] = (LOADED_AT,)
) -> DataFrame:
    """Rows before and after deduplication, rows removed and the largest group, in one row."""
    content = content_columns(df, (id_col, *ignore))
    groups = df.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("removed"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest_group"),
    )


def rounded_complete(flows: DataFrame, decimals: int = ROUND_DECIMALS) -> DataFrame:
    """Complete flows with numeric features read as doubles and rounded; nothing collapsed.

    Rounding keeps nulls null, so reading, rounding and the completeness filter fuse into
    one projection and one filter.
    """
    return round_features(flows, NUMERIC_FEATURES, decimals).where(complete_condition())


def prepare_flows(
    flows: DataFrame, decimals: int = ROUND_DECIMALS, copies_col: str | None = None
) -> DataFrame:
    """Prepared flows: complete, rounded and deduplicated, with every flow column kept.

    Rows whose 38 numeric features all read as numbers and whose proto, state and label
    are set are rounded to ``decimals`` places; rows then equal in all capture fields
    collapse to the one with the smallest flow id. Running it on its own output changes
    nothing.
    """
    return deduplicate(rounded_complete(flows, decimals), copies_col=copies_col)


def near_duplicate_groups(flows: DataFrame, decimals: int = ROUND_DECIMALS) -> DataFrame:
    """Contents that only become equal after rounding: smallest id, rows and raw variants.

    Two aggregations: first per raw content (collapsing exact copies map-side), then per
    rounded content, counting the raw variants that merged into it.
    """
    complete = drop_incomplete(flows)
    content = content_columns(complete)
    integral = {f.name for f in flows.schema.fields if isinstance(f.dataType, IntegralType)}
    rounded = {
        c: F.expr(round_half_up_sql(quote(c), decimals))
        for c in NUMERIC_FEATURES
        if c not in integral
    }
    raw_groups = complete.groupBy(*content).agg(
        F.min(FLOW_ID).alias(FLOW_ID), F.count(F.lit(1)).alias("rows")
    )
    merged = raw_groups.withColumns(rounded).groupBy(*content).agg(
        F.min(FLOW_ID).alias(FLOW_ID),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("raw_variants"),
    )
    return merged.where(F.col("raw_variants") >= 2).select(FLOW_ID, "rows", "raw_variants")
