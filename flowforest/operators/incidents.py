"""Attack incidents: flagged flows of one source that follow each other closely.

A source that sends most of the alerts must not go to one task. Its flows are divided by hour of
their start, incidents are first found within each hour, and those that touch a border are then
joined, which takes one row for each incident and hour instead of one for each flow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforest.operators.verdicts import latest_verdicts

GAP_SECONDS = 300
SLICE_SECONDS = 3600


def begins_group(time: str, previous: Column, gap: int) -> Column:
    """Whether a row starts more than ``gap`` after the one before it, or is the first."""
    return F.coalesce(F.col(time) - previous > gap, F.lit(True))


def group_by_gaps(
    rows: DataFrame, keys: list[str], time: str, gap: int = GAP_SECONDS, time_slice: int = SLICE_SECONDS
) -> DataFrame:
    """Add ``group_start`` to rows: the first ``time`` of the group that they belong to.

    Rows with equal ``keys`` are in one group as long as each ``time`` (a whole number) is at most
    ``gap`` after the one before it. One task sorts the rows of a key within one ``time_slice``.
    Rows with a null in ``keys`` or ``time`` have no group and are left out.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(time) / time_slice))
    within = Window.partitionBy(*keys, "_slice").orderBy(time)
    begins = begins_group(time, F.lag(time).over(within), gap)
    sliced = sliced.withColumn("_begin", F.when(begins, F.col(time)))
    sliced = sliced.withColumn("_part", F.max("_begin").over(within)).drop("_begin", "_slice")

    parts = sliced.groupBy(*keys, "_part").agg(F.max(time).alias("_end"))
    along = Window.partitionBy(*keys).orderBy("_part")
    first = F.when(begins_group("_part", F.lag("_end").over(along), gap), F.col("_part"))
    parts = parts.withColumn("_first", first).withColumn("group_start", F.max("_first").over(along))
    return sliced.join(parts.select(*keys, "_part", "group_start"), [*keys, "_part"]).drop("_part")


def attack_incidents(verdicts: DataFrame, flows: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Incidents per run and source address: start, end, flagged flows, targets and true attacks.

    A flow is flagged if its current verdict in the run predicts an attack. Flows that are not in
    ``flows`` or have no start time are left out. Flagged flows of a source are counted per
    second and target before they are grouped.
    """
    flagged = latest_verdicts(verdicts, cluster_by_flow=True).where("prediction = 1").select("run_id", "flow_id", "Label")
    started = flows.where("stime IS NOT NULL").select("flow_id", "srcip", "dstip", "stime")
    seconds = flagged.join(started, "flow_id").groupBy("run_id", "srcip", "stime", "dstip").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("Label") == 1).alias("true_attacks")
    )
    grouped = group_by_gaps(seconds, ["run_id", "srcip"], "stime", gap)
    per_target = grouped.groupBy("run_id", "srcip", "group_start", "dstip").agg(
        F.max("stime").alias("ended"), F.sum("flows").alias("flows"), F.sum("true_attacks").alias("true_attacks")
    )
    return per_target.groupBy("run_id", "srcip", "group_start").agg(
        F.max("ended").alias("ended"),
        F.sum("flows").alias("flows"),
        F.count("dstip").alias("targets"),
        F.sum("true_attacks").alias("true_attacks"),
    ).select(
        "run_id", "srcip", F.timestamp_seconds("group_start").alias("started"),
        F.timestamp_seconds("ended").alias("ended"), "flows", "targets", "true_attacks",
    )
