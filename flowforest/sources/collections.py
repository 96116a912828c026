"""Document collections: read whole, write by replacement, export as CSV.

A collection is a folder of files in any format Spark reads (Parquet by default, JSON Lines
for document stores exported as text, or a connector's format name with its options). Writes
replace the whole collection, so a rerun never leaves two copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowforest.functions import array_text, double_text
from flowforest.schema import MODEL_FEATURES


def read_collection(
    spark: SparkSession,
    path: str,
    *,
    format: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    required: Iterable[str] = (*MODEL_FEATURES, "label"),
) -> DataFrame:
    """Scan a whole collection, unchanged, with a supplied or stored schema.

    Nothing is filtered, cast or deduplicated. ``required`` names columns every flow job
    needs; a collection missing one is rejected before any job runs.
    """
    reader = spark.read.format(format).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"collection {path} lacks columns {missing}")
    return df


def write_collection(
    df: DataFrame,
    path: str,
    *,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace the collection at ``path`` with the rows of ``df``; arrays are kept as arrays."""
    df.write.format(format).mode("overwrite").options(**dict(options or {})).save(path)


def csv_columns(df: DataFrame) -> DataFrame:
    """Make every column CSV-safe text: doubles in Java notation, arrays joined by commas.

    An array column ``x`` becomes ``x_str``; other columns keep their names.
    """
    cols = []
    for field in df.schema.fields:
        type_name = field.dataType.typeName()
        if type_name == "array":
            cols.append(array_text(field.name).alias(f"{field.name}_str"))
        elif type_name in ("double", "float"):
            cols.append(double_text(field.name).alias(field.name))
        else:
            cols.append(df[field.name].cast("string").alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Overwrite a CSV export with a header line, written in parallel by default.

    ``single_file`` gathers the rows into one part file; it runs the last stage in one
    task, so it is for small exports only.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export back with its header, every column as text."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
