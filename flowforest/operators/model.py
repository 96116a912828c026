"""Random forests: fit, rank features, retrain on the top ones, score, save and load.

Training is Spark ML's distributed tree induction: tasks build split histograms over the
cached training rows and the driver grows the trees level by level, so driver memory
depends on the tree size (depth, bins, features), not on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforest.operators.features import feature_assembler, feature_slicer, category_levels
from flowforest.schema import LABEL, MAX_DEPTH, MODEL_FEATURES, NUM_TREES

DEFAULT_SEED = 12345


def forest(
    features_col: str = "features",
    label: str = LABEL,
    weight_col: str | None = None,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
    **params,
) -> RandomForestClassifier:
    """A random forest classifier with the jobs' settings; MLlib defaults otherwise.

    ``params`` passes other MLlib settings through, e.g. ``subsamplingRate`` to bag a
    fraction of a very large training table per tree, ``checkpointInterval`` for deep trees, or
    ``maxMemoryInMB`` to split more nodes per pass. ``cacheNodeIds`` is on unless given: each row
    keeps its node in every tree, which gives the same forest without walking all trees from
    their roots at every level.
    """
    rf = RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        predictionCol="prediction",
        probabilityCol="probability",
        rawPredictionCol="rawPrediction",
        **{"cacheNodeIds": True, **params},
    )
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def fit_forest(
    train: DataFrame,
    indexer: StringIndexerModel,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    slots: Sequence[int] | None = None,
    label: str = LABEL,
    weight_col: str | None = None,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
    **params,
) -> PipelineModel:
    """Fit indexer, assembler, optional slicer and forest as one pipeline model.

    ``slots`` keeps only those vector slots, in that order (the ranked top features).
    ``maxBins`` is raised to cover every category plus the unseen slot, since the indexed
    columns carry nominal metadata and the forest splits them as categories.
    """
    stages = [indexer, feature_assembler(features)]
    features_col = "features"
    if slots is not None:
        stages.append(feature_slicer(slots, "features", "top_features"))
        features_col = "top_features"
    max_bins = max(32, category_levels(indexer))
    stages.append(
        forest(features_col, label, weight_col, num_trees, max_depth, max_bins, seed, **params)
    )
    return Pipeline(stages=stages).fit(train)


def forest_stage(model: PipelineModel) -> RandomForestClassificationModel:
    """The fitted forest inside a pipeline model."""
    return model.stages[-1]


def feature_importances(model: PipelineModel) -> list[float]:
    """Impurity importances of the forest's input slots; they sum to 1."""
    return [float(x) for x in forest_stage(model).featureImportances.toArray()]


def score(
    model: PipelineModel,
    df: DataFrame,
    keep: Sequence[str] = ("flow_id",),
    features_out: str | None = None,
) -> DataFrame:
    """Score rows: prediction plus probability and raw votes as double arrays.

    ``features_out`` adds the model's input vector (sliced when the model slices) as an
    array under that name.
    """
    scored = model.transform(df)
    cols = [F.col(c) for c in keep]
    if features_out:
        vec = "top_features" if "top_features" in scored.columns else "features"
        cols.append(vector_to_array(vec).alias(features_out))
    cols += [
        F.col("prediction"),
        vector_to_array("probability").alias("probability"),
        vector_to_array("rawPrediction").alias("rawPrediction"),
    ]
    return scored.select(*cols)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing any model saved at ``path`` before."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)
