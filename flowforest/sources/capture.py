"""Capture files: headerless comma-separated flow lines typed by a features manifest.

Capture lines arrive as rows of (shard, line_no, line). Parsing is a projection over the
lines: split on commas, map each field to its manifest position and type, and classify the
line as empty, header, field_count, bad_number or ok. Good lines become typed flow rows;
bad ones go to a quarantine with their reason and text. A file delivered twice repeats its
(shard, line_no) keys, and each key counts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.functions import DECIMAL_PATTERN, HEX_PATTERN, INTEGER_PATTERN, quote, sql_string, strip_line
from flowforest.functions.text import WHITE_SPACE

# Manifest type words, trimmed and lower-cased, and the column type each one gives.
MANIFEST_TYPES = {
    "nominal": "string",
    "integer": "bigint",
    "binary": "bigint",
    "timestamp": "bigint",
    "float": "double",
}



@dataclass(frozen=True)
class ManifestField:
    position: int
    name: str
    column_type: str


#: Hexadecimal digits of 64 bits, without leading zeros; longer numbers do not fit a bigint.
HEX_DIGITS = 16


class ManifestError(ValueError):
    """The features manifest cannot be turned into a schema."""


def manifest_fields(manifest: DataFrame) -> list[ManifestField]:
    """Validate the manifest and return its fields in position order.

    Types are trimmed and case-folded; unknown types, names repeated (ignoring case and
    surrounding space) and gaps in positions 1..n raise :class:`ManifestError` naming the
    offending row.
    """
    rows = manifest.select("position", "name", "type").collect()
    rows = sorted(rows, key=lambda r: (r["position"] is None, r["position"]))
    fields: list[ManifestField] = []
    seen: dict[str, int] = {}
    for expected, r in enumerate(rows, start=1):
        position, name, kind = r["position"], r["name"], r["type"]
        if position != expected:
            raise ManifestError(
                f"manifest row {tuple(r)}: position {position} where {expected} was expected"
            )
        column_type = MANIFEST_TYPES.get((kind or "").strip().lower())
        if column_type is None:
            raise ManifestError(f"manifest row {tuple(r)}: unknown type {kind!r}")
        clean = (name or "").strip()
        if not clean:
            raise ManifestError(f"manifest row {tuple(r)}: empty name")
        key = clean.lower()
        if key in seen:
            raise ManifestError(
                f"manifest row {tuple(r)}: name {clean!r} repeats position {seen[key]}"
            )
        seen[key] = position
        fields.append(ManifestField(position, clean, column_type))
    return fields


def manifest_schema(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The typed field list of the manifest: position, name, column_type."""
    fields = manifest_fields(manifest)
    return spark.createDataFrame(
        [(f.position, f.name, f.column_type) for f in fields],
        "position int, name string, column_type string",
    )


def _field_values_sql(fields: Sequence[ManifestField]) -> str:
    """SQL text typing every field of ``_parts`` in one pass.

    One ``transform`` over the split fields gives, per position, the value read as a
    bigint or a double (whichever the manifest asks for) and whether a present numeric
    field failed to parse. A single lambda keeps the generated code small however many
    fields the manifest has.
    """
    kinds = "array(" + ", ".join(sql_string(f.column_type) for f in fields) + ")"
    t = f"trim(BOTH {sql_string(WHITE_SPACE)} FROM x)"
    present = f"(x IS NOT NULL AND {t} <> '' AND {t} <> '-')"
    hex_digits = f"ltrim('0', substring({t}, 3))"
    as_bigint = (
        f"CASE WHEN {t} RLIKE '{INTEGER_PATTERN}' THEN try_cast({t} AS BIGINT) "
        f"WHEN {t} RLIKE '{HEX_PATTERN}' AND length({hex_digits}) <= {HEX_DIGITS} "
        f"THEN try_cast(conv(concat('0', {hex_digits}), 16, 10) AS BIGINT) END"
    )
    as_double = f"CASE WHEN {t} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({t} AS DOUBLE) END"
    kind = f"try_element_at({kinds}, i + 1)"
    return (
        "transform(_parts, (x, i) -> named_struct("
        f"'b', CASE WHEN {kind} = 'bigint' AND {present} THEN {as_bigint} END, "
        f"'d', CASE WHEN {kind} = 'double' AND {present} THEN {as_double} END, "
        f"'p', {kind} <> 'string' AND {present}))"
    )


def parse_lines(lines: DataFrame, fields: Sequence[ManifestField]) -> DataFrame:
    """Classify and type every line.

    Output columns: shard, line_no, outcome ('empty', 'header', 'field_count',
    'bad_number' or 'ok'), line (the raw text, kept for quarantined lines only), then one
    typed column per manifest field (null unless the line is ok).
    """
    n = len(fields)
    header = sql_string(",".join(f.name for f in fields))
    staged = lines.select(
        "shard", "line_no", "line", strip_line("line").alias("_text")
    ).withColumn("_parts", F.split("_text", ",", -1))
    valued = staged.selectExpr("*", f"{_field_values_sql(fields)} AS _values")
    outcome = (
        "CASE WHEN _text = '' THEN 'empty' "
        f"WHEN _text = {header} THEN 'header' "
        f"WHEN size(_parts) <> {n} THEN 'field_count' "
        "WHEN exists(_values, v -> v.p AND v.b IS NULL AND v.d IS NULL) THEN 'bad_number' "
        "ELSE 'ok' END"
    )
    classified = valued.selectExpr("*", f"{outcome} AS outcome")
    typed = []
    for i, f in enumerate(fields):
        if f.column_type == "string":
            value = f"CASE WHEN try_element_at(_parts, {i + 1}) <> '' THEN try_element_at(_parts, {i + 1}) END"
        else:
            value = f"try_element_at(_values, {i + 1}).{'b' if f.column_type == 'bigint' else 'd'}"
        typed.append(f"CASE WHEN outcome = 'ok' THEN {value} END AS {quote(f.name)}")
    return classified.selectExpr(
        "shard",
        "line_no",
        "outcome",
        "CASE WHEN outcome IN ('field_count', 'bad_number') THEN line END AS line",
        *typed,
    )


def capture_lines_from_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read capture files from storage as (shard, line_no, line) rows.

    Each file is read whole, as bytes, by one task (capture files are written in shards of
    bounded size) and split on line feeds, which numbers its lines exactly; a byte-order
    mark and a carriage return before the line feed stay in the line, as stored. The shard
    is the file name. A final line feed does not add an empty line.
    """
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    named = files.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("shard"),
        F.regexp_replace(F.decode("content", "UTF-8"), "\n$", "").alias("_text"),
    )
    return named.select("shard", F.posexplode(F.split("_text", "\n", -1)).alias("_pos", "line")).select(
        "shard", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (shard, line_no): repeated deliveries of a file collapse."""
    return lines.dropDuplicates(["shard", "line_no"])


def typed_rows(parsed: DataFrame, fields: Sequence[ManifestField]) -> DataFrame:
    """The good lines as typed flow rows: shard, line_no and the manifest fields."""
    return parsed.where(F.col("outcome") == "ok").select(
        "shard", "line_no", *[f.name for f in fields]
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """The malformed lines: shard, line_no, reason and raw text."""
    return parsed.where(F.col("outcome").isin("field_count", "bad_number")).select(
        "shard", "line_no", F.col("outcome").alias("reason"), "line"
    )


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Lines read, skipped (empty or header), kept and quarantined, in one row."""
    o = F.col("outcome")
    return parsed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(o.isin("empty", "header")).alias("skipped"),
        F.count_if(o == "ok").alias("kept"),
        F.count_if(o.isin("field_count", "bad_number")).alias("quarantined"),
    )


@dataclass
class IngestResult:
    """Where an ingest wrote its lines, and readers over them."""

    path: str
    typed: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_capture(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, path: str
) -> IngestResult:
    """Parse capture lines and store them once, partitioned by outcome, replacing ``path``.

    The typed table is the ``outcome=ok`` partition and the quarantine the
    ``field_count`` and ``bad_number`` partitions, so a single pass over the lines writes
    both and later reads prune to the part they need.
    """
    fields = manifest_fields(manifest)
    parsed = parse_lines(distinct_lines(lines), fields)
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = spark.read.parquet(path)
    return IngestResult(
        path=path,
        typed=typed_rows(stored, fields),
        quarantine=quarantine_rows(stored),
        counts=outcome_counts(stored),
    )


def quarantine_report(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines per shard and outcome; per shard they add up to its distinct line numbers."""
    parsed = parse_lines(distinct_lines(lines), manifest_fields(manifest))
    return parsed.groupBy("shard", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def shard_delivery_report(lines: DataFrame) -> DataFrame:
    """Per shard: stored rows, distinct lines, deliveries, header, byte-order mark, CRLF lines."""
    first = F.col("line_no") == 1
    per_line = lines.groupBy("shard", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("crlf"),
        F.max(F.when(first, strip_line("line").startswith("srcip,sport,"))).alias("header"),
        F.max(F.when(first, F.col("line").startswith("﻿"))).alias("bom"),
    )
    return per_line.groupBy("shard").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.max("copies").cast("bigint").alias("deliveries"),
        F.coalesce(F.max("header"), F.lit(False)).alias("header"),
        F.coalesce(F.max("bom"), F.lit(False)).alias("bom"),
        F.sum("crlf").cast("bigint").alias("crlf_lines"),
    )


def infer_field_types(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The narrowest type each field's values fit, next to the manifest's type.

    Only data lines with the full field count take part. Per position, trimmed non-empty
    values are checked against the integer and number patterns in one aggregation.
    """
    fields = manifest_fields(manifest)
    n = len(fields)
    header = ",".join(f.name for f in fields)
    text = strip_line("line")
    data = distinct_lines(lines).select(text.alias("_text")).where(
        (F.col("_text") != "") & (F.col("_text") != header)
    ).select(F.split("_text", ",", -1).alias("_parts")).where(F.size("_parts") == n)
    aggs = []
    for i, f in enumerate(fields, start=1):
        v = f"trim(try_element_at(_parts, {i}))"
        is_int = f"({v} RLIKE '{INTEGER_PATTERN}' AND try_cast({v} AS BIGINT) IS NOT NULL)"
        is_num = f"{v} RLIKE '{DECIMAL_PATTERN}'"
        aggs.append(
            f"named_struct('position', {i}, 'name', {sql_string(f.name)}, "
            f"'values', count_if({v} <> ''), "
            f"'not_int', count_if({v} <> '' AND NOT {is_int}), "
            f"'not_num', count_if({v} <> '' AND NOT {is_num})) AS f{i}"
        )
    one = data.selectExpr(*aggs)
    long = one.unpivot([], [f"f{i}" for i in range(1, n + 1)], "_slot", "_s").select("_s.*")
    types = manifest.select(F.col("position"), F.col("type").alias("manifest_type"))
    inferred = (
        F.when(F.col("values") == 0, "string")
        .when(F.col("not_int") == 0, "bigint")
        .when(F.col("not_num") == 0, "double")
        .otherwise("string")
    )
    return long.join(F.broadcast(types), "position").select(
        "position", "name", "manifest_type", "values", inferred.alias("inferred")
    )
