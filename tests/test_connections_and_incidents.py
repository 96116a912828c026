"""Recent-connection counts and incidents against plain Python, across the borders of tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flows import flow, flows_frame
from flowforest.operators.connections import CONNECTION_COUNTS, numbered_by_time, recent_connection_counts
from flowforest.operators.incidents import attack_incidents, group_by_gaps

VERDICTS = "verdict_id long, run_id long, flow_id long, scored_at timestamp, prediction double, Label double"


@pytest.mark.parametrize("stretch", [40, 1000])
def test_recent_connections_across_stretches(spark, stretch):
    draw = random.Random(stretch)
    hosts, ports = ["h0"] * 5 + ["h1", "h2", "H1"], ["80", "443", "-", None]
    rows = [
        flow(i, ltime=draw.choice([None, *range(200)]), srcip=draw.choice(hosts), dstip=draw.choice(hosts),
             sport=draw.choice(ports), dsport=draw.choice(ports), service=draw.choice(["dns", None]))
        for i in range(700)
    ]
    flows = flows_frame(spark, rows).repartition(7)
    assert numbered_by_time(flows).selectExpr("max(place) + 1 = count(distinct place)").first()[0]
    got = {r["flow_id"]: r for r in recent_connection_counts(flows, recent=30, stretch=stretch).collect()}
    timed = sorted((r for r in rows if r["ltime"] is not None), key=lambda r: (r["ltime"], r["flow_id"]))
    assert len(got) == len(timed)
    for place, row in enumerate(timed):
        recent = timed[max(0, place - 29) : place + 1]
        for name, fields in CONNECTION_COUNTS.items():
            assert got[row["flow_id"]][name] == sum(all(r[f] == row[f] for f in fields) for r in recent)


def test_incidents_of_a_busy_source(spark):
    starts = [0, 300, 600, 901, 3599, 3600, 3900, 7300, 7300, 7200, 7600, 7901]
    flows = flows_frame(spark, [flow(i, stime=s, dstip=f"t{i % 2}") for i, s in enumerate(starts)] + [flow(50, stime=None)])
    verdicts = spark.createDataFrame(
        [(i, 1, i, None, 1.0, float(i % 3 == 0)) for i in [*range(len(starts)), 50, 99]] + [(100, 1, 3, None, 0.0, 0.0), (101, 2, 0, None, 1.0, None)],
        VERDICTS,
    )
    rows = attack_incidents(verdicts, flows).select(
        "run_id", F.unix_timestamp("started"), F.unix_timestamp("ended"), "flows", "targets", "true_attacks"
    )
    assert sorted(map(tuple, rows.collect())) == [
        (1, 0, 600, 3, 2, 1), (1, 3599, 3900, 3, 2, 1), (1, 7200, 7600, 4, 2, 1), (1, 7901, 7901, 1, 1, 0), (2, 0, 0, 1, 1, 0),
    ]


def test_one_source_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("busy").alias("source"), (F.col("id") * 20).alias("time"))
    grouped = group_by_gaps(rows, ["source"], "time", gap=20)
    assert [tuple(r) for r in grouped.groupBy("group_start").count().collect()] == [(0, 20_000)]
    plan = grouped._jdf.queryExecution().optimizedPlan().toString()
    assert "_slice" in plan[plan.index("lag(") :]
