"""The streaming flow jobs.

* :func:`ingest_capture_stream`: capture lines to typed rows and a quarantine.
* :func:`score_flow_stream`: arriving flows scored by a saved forest.
* :func:`window_attack_count_stream`: flows and attacks per five-minute window of start time.
* :func:`dedup_flow_stream`: the earliest loaded copy of every flow content.
* :func:`confusion_count_stream`: confusion counts over each flow's latest verdict.

Each job takes a streaming DataFrame and output folders, starts the query and returns it.
The ``trigger`` argument defaults to processing what is available and stopping, which is
how batch schedulers run streams; pass ``{"processingTime": "1 minute"}`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from flowforest.operators.model import score
from flowforest.operators.prepare import complete_condition, content_columns, round_features
from flowforest.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, ROUND_DECIMALS
from flowforest.sources import capture as cap

AVAILABLE_NOW = {"availableNow": True}

# The state functions below run in Python workers. Pickling this module's functions by
# value ships them with the query, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


# Capture ingest.

def ingest_capture_stream(
    lines: DataFrame,
    manifest: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
):
    """Parse arriving capture lines into ``output_path``, partitioned by outcome.

    A repeated (shard, line_no), such as a file delivered again later, is dropped by
    streaming deduplication, whose state survives restarts in the checkpoint. The file
    sink commits each micro-batch once, so a restart neither loses nor repeats rows.
    """
    fields = cap.manifest_fields(manifest)
    parsed = cap.parse_lines(lines.dropDuplicates(["shard", "line_no"]), fields)
    writer = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("outcome")
        .outputMode("append")
    )
    return _start(writer.option("path", output_path), trigger)


# Scoring.

def scorable_flows(flows: DataFrame, decimals: int = ROUND_DECIMALS) -> DataFrame:
    """Flows a forest can score: numeric features readable (then rounded), proto and state set."""
    rounded = round_features(flows, NUMERIC_FEATURES, decimals)
    return rounded.where(complete_condition(NUMERIC_FEATURES, CATEGORICAL_FEATURES))


def score_flow_stream(
    flows: DataFrame,
    model: PipelineModel,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
):
    """Score arriving flows with a loaded pipeline and append the predictions."""
    scored = score(model, scorable_flows(flows), keep=("flow_id",))
    writer = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _start(writer.option("path", output_path), trigger)


# Windowed counts.

def window_partials(batch: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per five-minute window of flow start and source: flows, attacks and unlabelled rows."""
    start = F.timestamp_seconds(F.col("stime"))
    timed = batch.where(F.col("stime").isNotNull())
    return timed.groupBy(
        F.window(start, window).start.alias("window_start"), "srcip"
    ).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("label") == 1).alias("attacks"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    ).withColumn(
        # Days since 1970 (UTC), independent of the session time zone.
        "window_day", F.floor(F.unix_seconds("window_start") / 86400).cast("bigint")
    )


def window_counts(partials: DataFrame) -> DataFrame:
    """Final per-window counts from any number of per-batch partials."""
    per_source = partials.groupBy("window_day", "window_start", "srcip").agg(
        F.sum("flows").alias("flows"),
        F.sum("attacks").alias("attacks"),
        F.sum("unlabelled").alias("unlabelled"),
    )
    return per_source.groupBy("window_day", "window_start").agg(
        F.sum("flows").cast("bigint").alias("flows"),
        F.sum("attacks").cast("bigint").alias("attacks"),
        F.sum("unlabelled").cast("bigint").alias("unlabelled"),
        F.count(F.lit(1)).alias("sources"),
    )


def window_attack_count_stream(
    flows: DataFrame,
    partials_path: str,
    counts_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
):
    """Count flows, attacks and distinct sources per five-minute window of start time.

    Every row counts however late it arrives: each micro-batch stores its per-(window,
    source) partial counts under its batch id (a replay replaces them), then rebuilds the
    counts of the days it touched from all partials of those days and overwrites just
    those day partitions of the counts table.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = window_partials(batch)
        partials.write.mode("overwrite").partitionBy("window_day").parquet(
            f"{partials_path}/batch_id={batch_id}"
        )
        schema = StructType([*partials.schema.fields, StructField("batch_id", LongType())])
        stored = spark.read.schema(schema).parquet(partials_path)
        days = [r[0] for r in stored.where(F.col("batch_id") == batch_id)
                .select("window_day").distinct().collect()]
        if not days:
            return
        counts = window_counts(stored.where(F.col("window_day").isin(days)))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_day").parquet(counts_path))

    writer = flows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return _start(writer, trigger)


def read_window_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The per-window counts table."""
    return spark.read.parquet(counts_path).select(
        "window_start", "flows", "attacks", "unlabelled", "sources"
    )


# Deduplication.

# Arrival order of a row packed into one orderable number: load time in microseconds, then
# document id (which stays below 10^20).
_ORDER_SCALE = 10**20


def _arrival_order():
    return F.expr(
        f"CAST(unix_micros(loaded_at) AS DECIMAL(38,0)) * CAST('{_ORDER_SCALE}' AS DECIMAL(38,0))"
        " + CAST(flow_id AS DECIMAL(38,0))"
    )


def dedup_flow_stream(
    flows: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
):
    """Keep the earliest loaded copy of each flow content, in whatever order copies arrive.

    A streaming aggregation keyed by the content columns (nulls equal, NaN equal, text
    exact, as in batch grouping) holds each content's earliest (loaded_at, flow_id), the
    timestamp of the micro-batch that brought it, and that of the latest micro-batch with a
    copy. ``current_timestamp`` is fixed per micro-batch and replayed unchanged after a
    failure, so where both are equal this micro-batch brought a new earliest copy; only those
    rows are written, under the batch id (a replay replaces its own folder). Partial
    aggregation before the shuffle collapses a content repeated across many rows of one task.
    """
    content = content_columns(flows)
    keyed = flows.select(
        *content, _arrival_order().alias("_order"), F.current_timestamp().alias("_batch")
    )
    best = keyed.groupBy(*content).agg(
        F.min("_order").alias("_order"), F.min_by("_batch", "_order").alias("_seen"), F.max("_batch").alias("_last")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_seen") == F.col("_last")).select(*_rebuilt(flows.columns))
        new.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start(writer, trigger)


def _rebuilt(columns: Sequence[str]) -> list:
    """Flow columns from content columns and the arrival order ``_order``."""
    scale = F.expr(f"CAST('{_ORDER_SCALE}' AS DECIMAL(38,0))")
    own = {
        "flow_id": F.pmod(F.col("_order"), scale).cast("bigint"),
        "loaded_at": F.timestamp_micros(F.floor(F.col("_order") / scale).cast("bigint")),
    }
    return [own.get(c, F.col(c)).alias(c) for c in columns]


def read_earliest_copies(spark: SparkSession, output_path: str, columns: Sequence[str]) -> DataFrame:
    """One row per content from what :func:`dedup_flow_stream` wrote, in the flow column order.

    A copy that was loaded earlier but arrived in a later micro-batch takes the place of the one
    written before.
    """
    stored = spark.read.parquet(output_path).select(*columns)
    content = content_columns(stored)
    first = stored.select(*content, _arrival_order().alias("_order")).groupBy(*content).agg(F.min("_order").alias("_order"))
    return first.select(*_rebuilt(columns))


# Confusion counts over the latest verdicts.

_CELLS = ("tp", "tn", "fp", "fn")

#: Flows of a run share this many states, since each state costs a call into Python. A
#: checkpoint belongs to the number it was started with.
STATE_GROUPS = 2048

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_VERDICT_STATE = StructType([StructField("verdicts", BinaryType())])
#: ``cell`` is a position in ``_CELLS``, or their number for a verdict that is not evaluated.
_VERDICT = np.dtype([("flow_id", "i8"), ("no_flow", "i1"), ("t", "i8"), ("verdict_id", "i8"), ("cell", "i1")])
_DELTA_SCHEMA = "run_id long, cell string, delta long"


def _cell():
    """Position of a verdict's confusion cell."""
    label, prediction = F.col("Label"), F.col("prediction")
    return (
        F.when((label == 1) & (prediction == 1), 0).when((label == 0) & (prediction == 0), 1)
        .when((label == 0) & (prediction == 1), 2).when((label == 1) & (prediction == 0), 3).otherwise(len(_CELLS))
    )


def _advance(stored: np.ndarray, arrived: np.ndarray) -> tuple[np.ndarray, dict[str, int]]:
    """The latest verdict of each flow, and how that changes the number of flows in each cell.

    Of verdicts with equal time and id the stored one stays.
    """
    rows = np.concatenate([arrived[::-1], stored])
    rows = rows[np.lexsort([rows[name] for name in ("verdict_id", "t", "no_flow", "flow_id")])]
    last = np.ones(len(rows), bool)
    last[:-1] = (rows["flow_id"][1:] != rows["flow_id"][:-1]) | (rows["no_flow"][1:] != rows["no_flow"][:-1])
    latest = rows[last]
    before, after = (np.bincount(part["cell"], minlength=len(_CELLS) + 1) for part in (stored, latest))
    return latest, {cell: int(n) for cell, n in zip(_CELLS, after - before) if n}


def _change(key, batches: Iterator[pd.DataFrame], stored: bytes) -> tuple[bytes, pd.DataFrame]:
    """New state of one group of flows of a run, and its rows for the totals."""
    latest, changes = np.frombuffer(stored, _VERDICT), {}
    for batch in batches:
        arrived = np.empty(len(batch), _VERDICT)
        for name in _VERDICT.names:
            arrived[name] = batch[name]
        latest, changed = _advance(latest, arrived)
        for cell, n in changed.items():
            changes[cell] = changes.get(cell, 0) + n
    run, cell = pd.array([key[0]] * len(changes), "Int64"), pd.Series(list(changes), dtype=object)
    return latest.tobytes(), pd.DataFrame({"run_id": run, "cell": cell, "delta": pd.Series(list(changes.values()), dtype="int64")})


def _latest_verdict_delta(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """:func:`_change` for ``applyInPandasWithState``."""
    latest, changes = _change(key, batches, bytes(state.get[0]) if state.exists else b"")
    state.update((latest,))
    yield changes


class LatestVerdictProcessor(StatefulProcessor):
    """:func:`_change` for ``transformWithStateInPandas`` (RocksDB state store)."""

    def init(self, handle) -> None:
        self.latest = handle.getValueState("latest", _VERDICT_STATE)

    def handleInputRows(self, key, rows, timerValues):
        stored = self.latest.get()
        latest, changes = _change(key, rows, bytes(stored[0]) if stored else b"")
        self.latest.update((latest,))
        yield changes

    def close(self) -> None:
        pass


def _uses_rocksdb(spark: SparkSession) -> bool:
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") or ""
    return provider.endswith("RocksDBStateStoreProvider")


def _previous_totals(spark: SparkSession, totals_path: str, batch_id: int) -> DataFrame | None:
    """The running totals written by the latest micro-batch before ``batch_id``, if any."""
    try:
        stored = spark.read.parquet(totals_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    before = stored.where(F.col("batch_id") < batch_id)
    previous = before.agg(F.max("batch_id")).first()[0]
    if previous is None:
        return None
    return before.where(F.col("batch_id") == previous).drop("batch_id")


def confusion_count_stream(
    verdicts: DataFrame,
    totals_path: str,
    counts_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
):
    """Maintain tp, tn, fp, fn per run over each (run, flow)'s latest evaluated verdict.

    The state holds the current verdict of every (run, flow), many flows to an entry; a newer
    verdict retracts the old cell and adds the new one. With the RocksDB state store
    (recommended on a cluster) the state lives in ``transformWithStateInPandas``; otherwise in
    ``applyInPandasWithState``. Each
    micro-batch adds its summed changes to the running totals of the previous micro-batch
    and stores the result under its own batch id, so a replay rebuilds the same version and
    a batch reads a few rows, not the whole history; the small per-run counts table is then
    rewritten from the newest version.
    """
    # Without nulls, whole numbers reach pandas as such.
    none = F.lit(-(2**63))
    keyed = verdicts.select(
        "run_id", F.pmod(F.xxhash64("flow_id"), F.lit(STATE_GROUPS)).alias("group"),
        F.coalesce("flow_id", F.lit(0)).cast("long").alias("flow_id"), F.col("flow_id").isNull().cast("int").alias("no_flow"),
        F.coalesce(F.unix_micros("scored_at"), none).alias("t"),
        F.coalesce("verdict_id", none).cast("long").alias("verdict_id"), _cell().alias("cell"),
    )
    grouped = keyed.groupBy("run_id", "group")
    if _uses_rocksdb(verdicts.sparkSession):
        deltas = grouped.transformWithStateInPandas(LatestVerdictProcessor(), _DELTA_SCHEMA, "Append", "None")
    else:
        deltas = grouped.applyInPandasWithState(
            _latest_verdict_delta,
            outputStructType=_DELTA_SCHEMA,
            stateStructType=_VERDICT_STATE,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = batch.select("run_id", "cell", "delta")
        previous = _previous_totals(spark, totals_path, batch_id)
        if previous is not None:
            changes = changes.unionByName(previous)
        totals = changes.groupBy("run_id", "cell").agg(F.sum("delta").cast("bigint").alias("delta"))
        version = f"{totals_path}/batch_id={batch_id}"
        totals.write.mode("overwrite").parquet(version)
        confusion_totals(spark.read.parquet(version)).write.mode("overwrite").parquet(counts_path)

    writer = deltas.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return _start(writer, trigger)


def confusion_totals(deltas: DataFrame) -> DataFrame:
    """Per-run confusion counts from (run_id, cell, delta) rows; runs with nothing evaluated are absent."""
    per_run = deltas.groupBy("run_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("cell") == c, F.col("delta"))), F.lit(0)).cast("bigint").alias(c)
          for c in ("tp", "tn", "fp", "fn")]
    )
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return per_run.withColumn("n", n).where(F.col("n") > 0)
