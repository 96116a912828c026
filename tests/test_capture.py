"""Turning the manifest into a schema and parsing capture lines."""

from __future__ import annotations

import pytest

from flowforest.sources import capture as cap

MANIFEST_SCHEMA = "position int, name string, type string, description string"
# A made-up four-field manifest in the stored layout.
MANIFEST = [(1, "srcip", "nominal", "a"), (2, "sport", "integer", "b"), (3, "dur", " Float", "c"),
            (4, "label", "Binary ", "d")]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "shard string, line_no bigint, line string")


def test_manifest_types_are_trimmed_and_case_folded(spark):
    fields = cap.manifest_fields(spark.createDataFrame(MANIFEST, MANIFEST_SCHEMA))
    assert [(f.position, f.name, f.column_type) for f in fields] == [
        (1, "srcip", "string"), (2, "sport", "bigint"), (3, "dur", "double"), (4, "label", "bigint")
    ]


@pytest.mark.parametrize("bad, message", [
    ([(1, "a", "nominal", ""), (2, "b", "decimal", "")], "unknown type"),
    ([(1, "a", "nominal", ""), (2, " A ", "integer", "")], "repeats"),
    ([(1, "a", "nominal", ""), (3, "b", "integer", "")], "position 3"),
])
def test_manifest_errors_name_the_row(spark, bad, message):
    with pytest.raises(cap.ManifestError, match=message):
        cap.manifest_fields(spark.createDataFrame(bad, MANIFEST_SCHEMA))


def test_lines_are_classified_and_typed(spark):
    manifest = spark.createDataFrame(MANIFEST, MANIFEST_SCHEMA)
    # Made-up capture lines: header with a byte-order mark, CRLF endings, junk and repeats.
    rows = [
        ("a.csv", 1, "﻿srcip,sport,dur,label\r"),
        ("a.csv", 2, "10.0.0.1,0x00b1,1.5,0\r"),
        ("a.csv", 3, "10.0.0.2,-, 2e3 ,1"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "10.0.0.3,80,1.2.3,0"),
        ("a.csv", 6, "10.0.0.4,80"),
        ("a.csv", 7, "10.0.0.5,80,NaN,0"),
        ("a.csv", 8, ",+7,.5,"),
        ("a.csv", 8, ",+7,.5,"),
        ("b.csv", 1, "10.0.0.6,n/a,1,0,junk"),
    ]
    parsed = cap.parse_lines(cap.distinct_lines(_lines(spark, rows)), cap.manifest_fields(manifest))
    out = {(r.shard, r.line_no): r for r in parsed.collect()}
    assert len(out) == 9
    assert out[("a.csv", 1)].outcome == "header"
    assert (out[("a.csv", 2)].outcome, out[("a.csv", 2)].sport, out[("a.csv", 2)].dur) == ("ok", 177, 1.5)
    assert (out[("a.csv", 3)].outcome, out[("a.csv", 3)].sport, out[("a.csv", 3)].dur) == ("ok", None, 2000.0)
    assert out[("a.csv", 4)].outcome == "empty"
    assert out[("a.csv", 5)].outcome == "bad_number" and out[("a.csv", 5)].line == "10.0.0.3,80,1.2.3,0"
    assert out[("a.csv", 6)].outcome == "field_count"
    assert out[("a.csv", 7)].outcome == "bad_number"
    r8 = out[("a.csv", 8)]
    assert (r8.outcome, r8.srcip, r8.sport, r8.dur, r8.label) == ("ok", None, 7, 0.5, None)
    assert out[("b.csv", 1)].outcome == "field_count"
    report = {(r.shard, r.outcome): r.lines for r in cap.quarantine_report(_lines(spark, rows), manifest).collect()}
    assert sum(v for (s, _), v in report.items() if s == "a.csv") == 8


def test_ingest_writes_once_and_replaces(spark, tmp_dir):
    manifest = spark.createDataFrame(MANIFEST, MANIFEST_SCHEMA)
    lines = _lines(spark, [("a.csv", 1, "10.0.0.1,1,1.0,0"), ("a.csv", 2, "x,y")])
    for _ in range(2):
        result = cap.ingest_capture(spark, lines, manifest, f"{tmp_dir}/ingest")
    assert result.typed.count() == 1
    assert [(r.line_no, r.reason) for r in result.quarantine.collect()] == [(2, "field_count")]
    c = result.counts.first()
    assert (c.read, c.skipped, c.kept, c.quarantined) == (2, 0, 1, 1)


def test_shard_delivery_report(spark):
    rows = [("a.csv", 1, "﻿srcip,sport,x\r"), ("a.csv", 1, "﻿srcip,sport,x\r"),
            ("a.csv", 2, "1,2,3\r"), ("a.csv", 2, "1,2,3\r"), ("b.csv", 1, "1,2,3")]
    out = {r.shard: r for r in cap.shard_delivery_report(_lines(spark, rows)).collect()}
    a = out["a.csv"]
    assert (a.rows, a.lines, a.deliveries, a.header, a.bom, a.crlf_lines) == (4, 2, 2, True, True, 2)
    b = out["b.csv"]
    assert (b.rows, b.lines, b.deliveries, b.header, b.bom, b.crlf_lines) == (1, 1, 1, False, False, 0)


def test_capture_files_become_numbered_lines(spark, tmp_dir):
    import os

    folder = f"{tmp_dir}/shards"
    os.makedirs(folder)
    # Made-up capture files: one with CRLF endings and a byte-order mark, one without a final newline.
    with open(f"{folder}/s1.csv", "w", newline="") as f:
        f.write("﻿10.0.0.1,1,1.0,0\r\n10.0.0.2,2,2.0,1\r\n")
    with open(f"{folder}/s2.csv", "w", newline="") as f:
        f.write("10.0.0.3,3,3.0,0\n\n10.0.0.4,4")
    lines = cap.capture_lines_from_files(spark, folder)
    got = sorted((r.shard, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("s1.csv", 1, "﻿10.0.0.1,1,1.0,0\r"), ("s1.csv", 2, "10.0.0.2,2,2.0,1\r"),
        ("s2.csv", 1, "10.0.0.3,3,3.0,0"), ("s2.csv", 2, ""), ("s2.csv", 3, "10.0.0.4,4"),
    ]
    manifest = spark.createDataFrame(MANIFEST, MANIFEST_SCHEMA)
    report = {(r.shard, r.outcome): r.lines for r in cap.quarantine_report(lines, manifest).collect()}
    assert report == {("s1.csv", "ok"): 2, ("s2.csv", "ok"): 1, ("s2.csv", "empty"): 1, ("s2.csv", "field_count"): 1}


def test_padded_hexadecimal_fields(spark):
    """Leading zeros do not make a number too large; digits beyond 64 bits do."""
    manifest = spark.createDataFrame(MANIFEST, MANIFEST_SCHEMA)
    texts = ["0x" + "0" * 30 + "b1", "0x0", "0x7fffffffffffffff", "0x8000000000000000", "0x1" + "0" * 16]
    lines = _lines(spark, [("a.csv", i, f"h,{text},1.0,0") for i, text in enumerate(texts)])
    parsed = cap.parse_lines(lines, cap.manifest_fields(manifest))
    got = {r["line_no"]: (r["outcome"], r["sport"]) for r in parsed.collect()}
    assert got == {0: ("ok", 177), 1: ("ok", 0), 2: ("ok", 2**63 - 1), 3: ("bad_number", None), 4: ("bad_number", None)}
