"""Reading features as numbers, dropping incomplete flows, rounding and deduplication."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flows import flow, flows_frame
from flowforest.operators import prepare as prep


def _dirty(spark):
    # Made-up flows exercising each cleaning rule; ids 1-9 follow the rules in order.
    rows = [
        flow(1, dur=0.5005, ct_ftp_cmd="1"),                    # rounds half up to 0.501
        flow(2, dur=0.5014, ct_ftp_cmd="1"),                    # equal to 1 after rounding
        flow(3, dur=1.5, ct_ftp_cmd=" 2 ", label=1, attack_cat="Generic"),  # padded number
        flow(4, dur=2.0, ct_ftp_cmd="-", label=1, attack_cat="Generic"),    # unparseable
        flow(5, dur=float("nan"), ct_ftp_cmd="3"),              # NaN
        flow(6, dur=1e3, ct_ftp_cmd=" "),                       # blank
        flow(7, dur=2.0, ct_ftp_cmd="4"),                       # clean
        flow(8, dur=3.0, ct_ftp_cmd="5", label=None),           # missing label
        flow(9, dur=4.0005, ct_ftp_cmd="1e0"),                  # E-notation, rounds to 4.001
    ]
    return flows_frame(spark, rows)


def test_cast_features_reads_text_and_drops_junk(spark):
    out = {r.flow_id: r for r in prep.cast_features(_dirty(spark)).collect()}
    assert out[3].ct_ftp_cmd == 2.0
    assert out[4].ct_ftp_cmd is None
    assert out[6].ct_ftp_cmd is None
    assert out[9].ct_ftp_cmd == 1.0
    assert out[5].dur is None
    assert out[1].sbytes == 100.0 and isinstance(out[1].sbytes, float)


def test_cast_features_is_idempotent(spark):
    once = prep.cast_features(_dirty(spark))
    twice = prep.cast_features(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_drop_incomplete_keeps_rows_with_null_attack_family(spark):
    kept = sorted(r.flow_id for r in prep.drop_incomplete(_dirty(spark)).collect())
    assert kept == [1, 2, 3, 7, 9]


def test_rounding_is_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(0.5005,), (4.0005,), (-0.0005,), (1.2345,), (None,)], "x double")
    out = [r.x for r in prep.round_features(df, ["x"]).collect()]
    assert out == [0.501, 4.001, -0.001, 1.235, None]


def test_rounding_twice_equals_once(spark):
    once = prep.round_features(_dirty(spark))
    twice = prep.round_features(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_prepare_collapses_rounded_copies_to_smallest_id(spark):
    prepared = prep.prepare_flows(_dirty(spark), copies_col="copies")
    rows = {r.flow_id: r for r in prepared.collect()}
    assert sorted(rows) == [1, 3, 7, 9]
    assert rows[1].copies == 2 and rows[1].dur == 0.501
    assert rows[9].dur == 4.001


def test_prepare_is_idempotent(spark):
    once = prep.prepare_flows(_dirty(spark))
    twice = prep.prepare_flows(once)
    assert sorted(r.flow_id for r in once.collect()) == sorted(r.flow_id for r in twice.collect())


def test_deduplicate_treats_nulls_and_nan_as_equal_and_text_exactly(spark):
    rows = [
        flow(1, dur=float("nan"), attack_cat=None),
        flow(2, dur=float("nan"), attack_cat=None),
        flow(3, proto="TCP"),
        flow(4, proto=" tcp"),
        flow(5),
    ]
    groups = {r.flow_id: r.copies for r in prep.duplicate_groups(flows_frame(spark, rows)).collect()}
    assert groups == {1: 2, 3: 1, 4: 1, 5: 1}


def test_dedup_counts(spark):
    counts = prep.dedup_counts(prep.rounded_complete(_dirty(spark))).first()
    assert (counts.rows_before, counts.rows_after, counts.removed, counts.largest_group) == (5, 4, 1, 2)


def test_dedup_counts_of_empty_table(spark):
    empty = prep.rounded_complete(_dirty(spark)).where(F.lit(False))
    counts = prep.dedup_counts(empty).first()
    assert (counts.rows_before, counts.rows_after, counts.removed, counts.largest_group) == (0, 0, 0, 0)


def test_near_duplicate_groups_count_raw_variants(spark):
    out = prep.near_duplicate_groups(_dirty(spark)).collect()
    assert [(r.flow_id, r.rows, r.raw_variants) for r in out] == [(1, 2, 2)]


def test_one_content_holding_most_rows_is_collapsed(spark):
    # A hot content repeated many times, as when one source floods the collection.
    rows = [flow(i, srcip="198.51.100.23") for i in range(1, 301)] + [flow(1000, dur=9.0)]
    prepared = prep.prepare_flows(flows_frame(spark, rows), copies_col="copies")
    got = {r.flow_id: r.copies for r in prepared.collect()}
    assert got == {1: 300, 1000: 1}
    assert not math.isnan(sum(got.values()))


def test_publish_replaces_collection_and_counts_rows(spark, tmp_dir):
    from flowforest.plans import jobs

    flows = _dirty(spark)
    for _ in range(2):
        stored, counts = jobs.publish_processed_flows(flows, f"{tmp_dir}/processed")
    assert sorted(r.flow_id for r in stored.collect()) == [1, 3, 7, 9]
    assert stored.columns == flows.columns
    c = counts.first()
    assert (c.raw, c.complete, c.deduplicated) == (9, 5, 4)
