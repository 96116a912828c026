"""Feature stages: category indexing, the 40-slot feature vector, ranking and slicing.

Categorical text is indexed by Spark ML's ``StringIndexer`` fitted on training rows: the
most frequent text gets 0, ties go to the smaller text, and texts unseen at fit time get
the next index. The vector keeps one slot per model feature, so importances map to names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforest.schema import CATEGORICAL_FEATURES, MODEL_FEATURES, TOP_K

INDEX_SUFFIX = "_idx"


def index_column(name: str, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> str:
    """The vector input column of a feature: its index column when it is categorical."""
    return f"{name}{INDEX_SUFFIX}" if name in categorical else name


def category_indexer(categorical: Sequence[str] = CATEGORICAL_FEATURES) -> StringIndexer:
    """An indexer of the categorical features: frequency order, unseen texts kept."""
    return StringIndexer(
        inputCols=list(categorical),
        outputCols=[index_column(c, categorical) for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def fit_category_indexer(
    train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES
) -> StringIndexerModel:
    """Fit the category indexer on training rows."""
    return category_indexer(categorical).fit(train.select(*categorical))


def category_levels(model: StringIndexerModel) -> int:
    """The largest number of index values of any categorical feature, unseen slot included."""
    return max(len(labels) for labels in model.labelsArray) + 1


def category_index_table(
    spark: SparkSession,
    model: StringIndexerModel,
    train: DataFrame,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """One row per categorical column and fitted text: column, value, rows, idx.

    The fitted labels are the model itself and live on the driver already, so they are
    broadcast to the grouped training counts.
    """
    labels = [
        (col, value, float(i))
        for col, values in zip(categorical, model.labelsArray)
        for i, value in enumerate(values)
    ]
    index = spark.createDataFrame(labels, "column string, value string, idx double")
    long = train.select(*categorical).unpivot([], list(categorical), "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.join(F.broadcast(index), ["column", "value"]).select(
        "column", "value", "rows", "idx"
    )


def feature_assembler(
    features: Sequence[str] = MODEL_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    output_col: str = "features",
) -> VectorAssembler:
    """Pack the model features, categorical ones by index, into one vector in list order."""
    return VectorAssembler(
        inputCols=[index_column(c, categorical) for c in features],
        outputCol=output_col,
        handleInvalid="error",
    )


def feature_slicer(indices: Sequence[int], input_col: str = "features",
                   output_col: str = "top_features") -> VectorSlicer:
    """Keep the given vector slots, in the given order."""
    return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=list(indices))


def assemble_feature_array(
    df: DataFrame,
    indexer: StringIndexerModel,
    features: Sequence[str] = MODEL_FEATURES,
    keep: Sequence[str] = ("flow_id",),
) -> DataFrame:
    """Each row's model features as one ordered double array (categorical slots by index)."""
    indexed = indexer.transform(df)
    assembled = feature_assembler(features).transform(indexed)
    return assembled.select(*keep, vector_to_array("features").alias("features"))


def rank_importances(
    spark: SparkSession,
    importances: Sequence[float],
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """A forest's importances with names and ranks (descending, ties by smaller index)."""
    order = sorted(range(len(importances)), key=lambda i: (-importances[i], i))
    rows = [
        (i, features[i], float(importances[i]), rank + 1) for rank, i in enumerate(order)
    ]
    return spark.createDataFrame(
        rows, "feature_index int, feature string, importance double, rank int"
    )


def top_indices(importances: Sequence[float], k: int = TOP_K) -> list[int]:
    """The ``min(k, n)`` slots of largest importance, ties by smaller index, in rank order."""
    order = sorted(range(len(importances)), key=lambda i: (-importances[i], i))
    return order[: min(k, len(order))]


def logged_rankings(scores: DataFrame, stage: str = "all_features") -> DataFrame:
    """Rank every logged run's features: importance descending, ties by smaller index.

    Runs logged twice are collapsed first (their rows are identical per run, stage and
    slot). Each run holds one row per feature, so the per-run window is small.
    """
    rows = scores.where(F.col("model_stage") == stage).dropDuplicates(
        ["run_id", "model_stage", "feature_index"]
    )
    w = Window.partitionBy("run_id").orderBy(F.desc("importance"), F.asc("feature_index"))
    return rows.withColumn("rank", F.row_number().over(w))


def top_k_features(scores: DataFrame, k: int = TOP_K, stage: str = "all_features") -> DataFrame:
    """The k most important features of every logged run with names and ranks."""
    ranked = logged_rankings(scores, stage).where(F.col("rank") <= k)
    return ranked.select("run_id", "rank", "feature_index", "feature", "importance")


def feature_selection_frequency(
    scores: DataFrame, k: int = TOP_K, stage: str = "all_features"
) -> DataFrame:
    """Per feature: runs listing it, runs ranking it in the top k, mean importance and rank."""
    ranked = logged_rankings(scores, stage)
    return ranked.groupBy("feature").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count_if(F.col("rank") <= k).alias("top20_runs"),
        F.avg("importance").alias("mean_importance"),
        F.avg("rank").alias("mean_rank"),
    )


def feature_importance_stability(scores: DataFrame, stage: str = "all_features") -> DataFrame:
    """Per feature and tree count: how much its importance and rank vary across logged runs."""
    ranked = logged_rankings(scores, stage)
    return ranked.groupBy("feature", "num_trees").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("importance").alias("mean_importance"),
        F.stddev_samp("importance").alias("stddev_importance"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
    )


def slice_array(features_col: str, slots: Sequence[int]):
    """Pick array slots (0-based) in the given order."""
    return F.array(*[F.col(features_col)[i] for i in slots])


def unseen_category_rate(
    prepared_split: DataFrame,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    split_col: str = "split",
) -> DataFrame:
    """Per categorical column: test rows whose text never occurs in a training row.

    One scan unpivots the categorical columns, one partially aggregated count per (column,
    text) puts train and test counts side by side, and a small aggregation per column
    adds them up; texts with no training row are the unseen ones.
    """
    long = prepared_split.select(split_col, *categorical).unpivot(
        [split_col], list(categorical), "column", "value"
    )
    per_value = long.groupBy("column", "value").agg(
        F.count_if(F.col(split_col) == "test").alias("test"),
        F.count_if(F.col(split_col) == "train").alias("train"),
    )
    every_column = F.explode(F.array(*map(F.lit, categorical))).alias("column")
    none = prepared_split.sparkSession.range(1).select(every_column)
    per_value = per_value.unionByName(none.withColumns({"test": F.lit(0), "train": F.lit(0)}), allowMissingColumns=True)
    unseen = (F.col("train") == 0) & (F.col("test") > 0)
    per_column = per_value.groupBy("column").agg(
        F.sum("test").cast("bigint").alias("test_rows"),
        F.sum(F.when(unseen, F.col("test")).otherwise(0)).cast("bigint").alias("unseen_rows"),
        F.count_if(unseen).alias("unseen_values"),
    )
    return per_column.select(
        "column", "test_rows", "unseen_rows", "unseen_values",
        F.when(F.col("test_rows") > 0, F.col("unseen_rows") / F.col("test_rows")).alias("share"),
    )
