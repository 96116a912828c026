"""Counts of recent connections: how often a flow's hosts and ports occurred just before it.

The window runs over one order of all flows, whatever their hosts, so neither the whole table
nor one busy host may go to a single task. Flows are range-partitioned by time and written with
their place in that order; stretches of equal length, each with the last flows of the one
before, are then counted on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforest.schema import FLOW_ID
from flowforest.session import cut_lineage

#: The feature that counts recent flows equal in these fields.
CONNECTION_COUNTS: dict[str, tuple[str, ...]] = {
    "ct_srv_src": ("service", "srcip"),
    "ct_srv_dst": ("service", "dstip"),
    "ct_dst_ltm": ("dstip",),
    "ct_src_ltm": ("srcip",),
    "ct_src_dport_ltm": ("srcip", "dsport"),
    "ct_dst_sport_ltm": ("dstip", "sport"),
    "ct_dst_src_ltm": ("srcip", "dstip"),
}
RECENT_FLOWS = 100
STRETCH_FLOWS = 100_000


def numbered_by_time(flows: DataFrame) -> DataFrame:
    """Add ``place``, each flow's number from 0 in the order of ``ltime`` and id; flows without ``ltime`` go.

    The sorted partitions are written once, so that the numbers cannot change when a task runs
    again. Only the size of each partition is added up in one place.
    """
    ordered = flows.where("ltime IS NOT NULL").repartitionByRange("ltime", FLOW_ID).sortWithinPartitions("ltime", FLOW_ID)
    written = cut_lineage(ordered.withColumn("_position", F.monotonically_increasing_id()), "flows_by_time")
    partition = F.shiftright("_position", 33)
    sizes = written.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_partition")) - F.col("_size")
    placed = written.withColumn("_partition", partition).join(F.broadcast(sizes.withColumn("_before", before)), "_partition")
    number = F.col("_before") + F.col("_position") - F.shiftleft("_partition", 33)
    return placed.withColumn("place", number).drop("_position", "_partition", "_size", "_before")


def recent_connection_counts(
    flows: DataFrame, recent: int = RECENT_FLOWS, stretch: int = STRETCH_FLOWS
) -> DataFrame:
    """The seven recent-connection features of every flow that has an ``ltime``.

    A flow's recent flows are itself and the ``recent`` - 1 before it by ``ltime``, then id. Each
    feature counts those that equal it in the fields of ``CONNECTION_COUNTS``; nulls equal nulls.
    ``stretch`` flows are counted by one task, in one shuffle for all features.
    """
    fields = sorted({field for fields in CONNECTION_COUNTS.values() for field in fields})
    placed = numbered_by_time(flows.select(FLOW_ID, "ltime", *fields))
    own = F.floor(F.col("place") / stretch)
    last = F.floor((F.col("place") + recent - 1) / stretch)  # a later stretch looks back at this flow
    copies = placed.withColumn("_stretch", F.explode(F.sequence(own, last))).repartition("_stretch")
    counts = {
        name: F.count(F.lit(1)).over(
            Window.partitionBy("_stretch", *equal).orderBy("place").rangeBetween(1 - recent, 0)
        ).cast("int")
        for name, equal in CONNECTION_COUNTS.items()
    }
    counted = copies.select(FLOW_ID, (F.col("_stretch") == own).alias("_own"), *(c.alias(n) for n, c in counts.items()))
    return counted.where("_own").drop("_own")
