"""The flow classifier jobs.

``full_job``: clean, round and deduplicate flows, weight classes, split 80/20, fit a
weighted forest on the 40 model features, rank them, refit on the top 20, score the
held-out flows, evaluate, store predictions and export them as CSV.

``baseline_job``: the simpler variant: no rounding or deduplication, an unweighted forest on
all 40 features, F1 and accuracy, stored predictions.

``train_from_capture``: the full job over typed lines of capture files.

All jobs build one training table: the ids, features, class and split of prepared rows,
hash-partitioned and sorted by id in as many partitions as its rows ask for, so a fixed seed
gives the same forest whatever the session's settings. It is checkpointed in that form. Every later pass (the forests'
several passes, counts, scoring) reads that table instead of re-running the cleaning
shuffle, and a lost executor only costs the stage it was running.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.operators.features import (
    fit_category_indexer,
    rank_importances,
    top_indices,
)
from flowforest.operators.metrics import confusion_counts, evaluation_table, with_metrics
from flowforest.operators.model import DEFAULT_SEED, feature_importances, fit_forest, score
from flowforest.operators.prepare import drop_incomplete, prepare_flows
from flowforest.operators.sampling import attach_class_weights, split_value
from flowforest.schema import (
    FLOW_ID,
    LABEL,
    LOADED_AT,
    MAX_DEPTH,
    MODEL_FEATURES,
    NUM_TREES,
    SPLIT_SEED,
    TEST_FRACTION,
    TOP_K,
)
from flowforest.session import checkpoint_root, cut_lineage
from flowforest.sources.collections import csv_columns, write_collection, write_csv


#: The training table has this many partitions, and one more for every so many rows. A forest visits
#: each row about once a level and tree, so partitions must be small enough to keep all cores busy.
TRAINING_PARTITIONS, TRAINING_PARTITION_ROWS = 8, 200_000


def training_partitions(rows: int) -> int:
    """Partitions of a training table: they follow from its rows alone, not from the cluster."""
    return TRAINING_PARTITIONS + rows // TRAINING_PARTITION_ROWS


class CleaningError(ValueError):
    """Cleaning left too little data to train a two-class model."""


@dataclass
class TrainingTable:
    """Prepared rows with split and class weight, written once, partitioned by flow id."""

    table: DataFrame
    weights: dict[float, tuple[int, float]]
    counts: dict[str, int]

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


def training_table(
    flows: DataFrame,
    *,
    clean: str = "prepared",
    partitions: int | None = None,
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
    split_id: Column | None = None,
    random: bool = False,
) -> TrainingTable:
    """Build the training table and write it to the shared checkpoint folder.

    Rows are split by a hash of ``split_id`` (default: the flow id), or with ``random`` by a
    seeded random number, which depends on how the rows are partitioned.

    ``clean="prepared"`` rounds and deduplicates (the full job); ``clean="complete"`` only
    drops incomplete rows (the baseline job). Row counts per stage, class and split come
    from one aggregation over the written table, and the class table (one row per label) is
    the only thing collected. Raises :class:`CleaningError` when no rows or only one class
    remain, or when a label is neither 0 nor 1.
    """
    spark = flows.sparkSession
    if clean == "prepared":
        rows = prepare_flows(flows, copies_col="_copies")
    elif clean == "complete":
        rows = drop_incomplete(flows).withColumn("_copies", F.lit(1).cast("bigint"))
    else:
        raise ValueError(f"unknown cleaning {clean!r}")
    u = F.rand(seed) if random else split_value(FLOW_ID if split_id is None else split_id, seed)
    part = F.when(u >= 1.0 - test_fraction, "test").otherwise("train").alias("split")
    needed = rows.select(FLOW_ID, F.col(LABEL).cast("double").alias(LABEL), *MODEL_FEATURES, "_copies", part)
    table = cut_lineage(needed, "training_table")
    known = F.when(F.col(LABEL).isin(0.0, 1.0), F.col(LABEL)).otherwise(-1.0).alias(LABEL)
    stats = table.groupBy(known, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_copies").alias("copies")
    ).collect()
    counts = {
        "complete": int(sum(r["copies"] for r in stats)),
        "rows": int(sum(r["rows"] for r in stats)),
        "train_rows": int(sum(r["rows"] for r in stats if r["split"] == "train")),
        "test_rows": int(sum(r["rows"] for r in stats if r["split"] == "test")),
    }
    per_class: dict[float, int] = {}
    for r in stats:
        per_class[r[LABEL]] = per_class.get(r[LABEL], 0) + r["rows"]
    if counts["rows"] == 0:
        raise CleaningError("cleaning left no rows")
    # A forest samples rows by partition and order, so both must follow from the rows alone.
    n = partitions or training_partitions(counts["rows"])
    if len(per_class) < 2:
        raise CleaningError(f"cleaning left one class only: {sorted(per_class)}")
    if not set(per_class) <= {0.0, 1.0}:
        raise CleaningError("labels must be 0 (normal) or 1 (attack)")
    checkpoint_root(spark)
    # A checkpoint keeps partitions and their order, so that no later pass shuffles or sorts.
    table = table.repartition(n, FLOW_ID).sortWithinPartitions(FLOW_ID).checkpoint()
    total, k = counts["rows"], len(per_class)
    weights = {c: (m, total / (k * m)) for c, m in per_class.items()}
    for c, (m, _) in weights.items():
        counts[f"class{int(c)}" if float(c).is_integer() else f"class{c}"] = m
    return TrainingTable(attach_class_weights(table, weights), weights, counts)


@dataclass
class ForestRun:
    """Fitted models of one training table and their feature ranking."""

    data: TrainingTable
    indexer: StringIndexerModel
    model_all: PipelineModel
    importances: list[float]
    top: list[int]
    model_top: PipelineModel | None = None
    extra: dict = field(default_factory=dict)


def fit_ranked_forests(
    data: TrainingTable,
    *,
    weighted: bool = True,
    top_k: int | None = TOP_K,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
    **forest_params,
) -> ForestRun:
    """Fit the indexer and a forest on all 40 features, rank them, refit on the top k.

    ``forest_params`` go to both forests (see :func:`flowforest.operators.model.forest`).
    """
    train = data.train
    indexer = fit_category_indexer(train)
    weight_col = "weight" if weighted else None
    model_all = fit_forest(
        train, indexer, weight_col=weight_col, num_trees=num_trees, max_depth=max_depth, seed=seed,
        **forest_params,
    )
    importances = feature_importances(model_all)
    top = top_indices(importances, top_k) if top_k else list(range(len(importances)))
    model_top = None
    if top_k:
        model_top = fit_forest(
            train, indexer, slots=top, weight_col=weight_col,
            num_trees=num_trees, max_depth=max_depth, seed=seed, **forest_params,
        )
    return ForestRun(data, indexer, model_all, importances, top, model_top)


# Training tables and fitted runs shared by the reports of one session, keyed by
# application, input and settings.
_TABLES: dict[tuple, TrainingTable] = {}
_FITTED: dict[tuple, ForestRun] = {}


def fitted_run(
    flows: DataFrame, key: str, *, clean: str, weighted: bool, top_k: int | None,
    seed: int = DEFAULT_SEED,
) -> ForestRun:
    """Fit (once per session and input) the forests a report needs."""
    spark = flows.sparkSession
    cache_key = (spark.sparkContext.applicationId, key, clean, weighted, top_k, seed)
    run = _FITTED.get(cache_key)
    if run is None:
        table_key = (spark.sparkContext.applicationId, key, clean)
        data = _TABLES.get(table_key)
        if data is None:
            data = _TABLES[table_key] = training_table(flows, clean=clean)
        run = fit_ranked_forests(data, weighted=weighted, top_k=top_k, seed=seed)
        _FITTED[cache_key] = run
    return run


def ranking_table(spark: SparkSession, run: ForestRun, k: int | None = None) -> DataFrame:
    """The ranked importances of the all-features forest, optionally cut to the top k."""
    ranked = rank_importances(spark, run.importances, MODEL_FEATURES)
    return ranked.where(F.col("rank") <= k) if k else ranked


@dataclass
class JobResult:
    """What a job returns: stored predictions and the tables it reports.

    ``predictions``: the written prediction collection, read back. ``metrics``: the full
    job's evaluation in long form (metric, class, value), the baseline job's weighted F1
    and accuracy. ``counts``: rows after cleaning (``complete``), after deduplication
    (``rows``), per class and per split. ``class_weights``: label, rows, weight.
    ``ranking``: the kept features with importance and rank. ``per_class``: confusion
    counts with per-class and weighted metrics in one row. ``run``: the fitted models.
    ``paths``: where the collection, CSV export and model were written.
    """

    predictions: DataFrame
    metrics: DataFrame
    counts: dict[str, int]
    class_weights: DataFrame | None = None
    ranking: DataFrame | None = None
    per_class: DataFrame | None = None
    run: ForestRun | None = None
    paths: dict[str, str] = field(default_factory=dict)


def _class_weight_frame(spark: SparkSession, data: TrainingTable) -> DataFrame:
    rows = [(float(c), int(m), float(w)) for c, (m, w) in sorted(data.weights.items())]
    return spark.createDataFrame(rows, "label double, rows bigint, weight double")


def full_job(
    flows: DataFrame,
    *,
    collection_path: str,
    csv_path: str,
    single_csv: bool = False,
    model_path: str | None = None,
    top_k: int = TOP_K,
    cache_key: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    random_split: bool = False,
) -> JobResult:
    """Run the full job and return its stored predictions and reports.

    Predictions of the held-out rows are written once to ``collection_path`` (replacing
    it), in any ``format`` and with any ``options`` that Spark's writers take, and every later
    step (metrics, CSV export, the returned frame) reads them back, so scoring runs once.
    ``random_split`` holds out random rows instead of those that their id selects.
    """
    if cache_key is None or random_split:
        run = fit_ranked_forests(training_table(flows, random=random_split), top_k=top_k)
    else:
        run = fitted_run(flows, cache_key, clean="prepared", weighted=True, top_k=top_k)
    scored = score(run.model_top, run.data.test, keep=(FLOW_ID, LABEL), features_out="features")
    stored = scored.select(FLOW_ID, "prediction", LABEL, "features", "probability", "rawPrediction")
    return stored_result(run, stored, collection_path, csv_path, single_csv, model_path, top_k, format, options)


def stored_result(
    run: ForestRun, predictions: DataFrame, collection_path: str, csv_path: str, single_csv: bool,
    model_path: str | None, top_k: int, format: str, options: Mapping[str, str] | None,
) -> JobResult:
    """Store predictions and the model, and report on what was stored."""
    spark, schema = predictions.sparkSession, predictions.schema
    write_collection(predictions, collection_path, format=format, options=options)
    predictions = spark.read.format(format).options(**dict(options or {})).schema(schema).load(collection_path)
    if model_path:
        run.model_top.write().overwrite().save(model_path)
    write_csv(
        csv_columns(predictions.select("prediction", LABEL, "features", "probability", "rawPrediction")),
        csv_path,
        single_file=single_csv,
    )
    confusion = confusion_counts(predictions, [], label=LABEL)
    return JobResult(
        predictions=predictions,
        metrics=evaluation_table(confusion, []),
        counts=run.data.counts,
        class_weights=_class_weight_frame(spark, run.data),
        ranking=ranking_table(spark, run, top_k),
        per_class=with_metrics(confusion),
        run=run,
        paths={"collection": collection_path, "csv": csv_path, **({"model": model_path} if model_path else {})},
    )


def train_from_capture(
    typed: DataFrame,
    *,
    collection_path: str,
    csv_path: str,
    single_csv: bool = False,
    model_path: str | None = None,
    top_k: int = TOP_K,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    random_split: bool = False,
) -> JobResult:
    """The full job over typed capture lines, which have a shard and a line number but no flow id.

    Lines labelled 0 or 1 take part. Of lines equal in all fields the one with the smallest shard,
    then line number, stays, and a hash of ``<shard>:<line_no>`` holds out a fifth. Predictions are
    stored and reported as in :func:`full_job`, by shard and line.
    """
    key = F.concat("shard", F.lit("\0"), F.lpad(F.col("line_no").cast("string"), 19, "0"))  # sorts like both columns
    flows = typed.where(F.col(LABEL).isin(0, 1)).select(
        key.alias(FLOW_ID), F.lit(None).cast("timestamp").alias(LOADED_AT), *[c for c in typed.columns if c not in ("shard", "line_no")]
    )
    shard = F.substring_index(FLOW_ID, "\0", 1)
    line_no = F.substring_index(FLOW_ID, "\0", -1).cast("bigint")
    data = training_table(flows, split_id=F.concat_ws(":", shard, line_no), random=random_split)
    run = fit_ranked_forests(data, top_k=top_k)
    scored = score(run.model_top, data.test, keep=(FLOW_ID, LABEL), features_out="features")
    stored = scored.select(
        shard.alias("shard"), line_no.alias("line_no"), LABEL, "features", "prediction", "probability", "rawPrediction"
    )
    return stored_result(run, stored, collection_path, csv_path, single_csv, model_path, top_k, format, options)


def baseline_job(
    flows: DataFrame,
    *,
    collection_path: str,
    cache_key: str | None = None,
) -> JobResult:
    """Run the baseline job: unweighted forest on all 40 features of complete rows."""
    spark = flows.sparkSession
    if cache_key is None:
        run = fit_ranked_forests(training_table(flows, clean="complete"), weighted=False, top_k=None)
    else:
        run = fitted_run(flows, cache_key, clean="complete", weighted=False, top_k=None)
    data = run.data
    scored = score(run.model_all, data.test, keep=(FLOW_ID, LABEL), features_out="features")
    write_collection(
        scored.select(FLOW_ID, "prediction", "probability", LABEL, "features"), collection_path
    )
    predictions = spark.read.parquet(collection_path)
    confusion = confusion_counts(predictions, [], label=LABEL)
    metrics = with_metrics(confusion).select("weighted_f1", "accuracy")
    return JobResult(predictions=predictions, metrics=metrics, counts=data.counts, run=run,
                     paths={"collection": collection_path})


def feature_elimination_sweep(
    flows: DataFrame,
    ks: Sequence[int] = (5, 10, 20, 40),
    cache_key: str | None = None,
) -> DataFrame:
    """Held-out quality of weighted forests on the top k ranked features, for each k."""
    spark = flows.sparkSession
    if cache_key is None:
        run = fit_ranked_forests(training_table(flows, clean="prepared"), top_k=None)
    else:
        run = fitted_run(flows, cache_key, clean="prepared", weighted=True, top_k=TOP_K)
    data = run.data
    order = top_indices(run.importances, len(run.importances))
    rows = []
    for k in ks:
        slots = order[: min(k, len(order))]
        if cache_key is not None and k == TOP_K and run.model_top is not None:
            model = run.model_top
        else:
            model = fit_forest(data.train, run.indexer, slots=slots, weight_col="weight")
        scored = score(model, data.test, keep=(LABEL,))
        m = with_metrics(confusion_counts(scored, [], label=LABEL)).select(
            F.lit(k).alias("k"), "accuracy", "weighted_f1",
            F.col("recall_1").alias("attack_recall"),
            F.col("precision_1").alias("attack_precision"),
        )
        rows.append(m)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def publish_processed_flows(flows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store prepared flows as a processed collection (replacing it) and read it back.

    Returns the stored collection and a one-row table of the row counts before cleaning
    (raw), after dropping incomplete rows (complete) and after deduplication; the counts
    are computed only when that table is used.
    """
    spark = flows.sparkSession
    prepared = prepare_flows(flows, copies_col="_copies")
    write_collection(prepared, path)
    stored = spark.read.parquet(path)
    raw = flows.select(F.count(F.lit(1))).scalar()
    counts = stored.agg(
        raw.alias("raw"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("complete"),
        F.count(F.lit(1)).alias("deduplicated"),
    )
    return stored.drop("_copies"), counts
