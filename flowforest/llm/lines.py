"""Line deduplication that returns which lines of a document stay, not their text.

Hashes of long lines are range-partitioned together with their document and position, so a
line shared by a third of all documents spreads over many tasks. Sorted, they stream into one
row per line and document, then into the document that keeps each repeated line. The answer is
a run-length compressed keep bitmap for every document that loses lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforest.session import cut_lineage

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows without a doc_id count as one document that comes before all others.
NO_ID = -(2**63)


def lines_of(text: Column) -> Column:
    """A text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def identity(docs: DataFrame) -> list[Column]:
    """Columns that tell rows apart: the id, and the text's hash for rows that share an id."""
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("version"),
    ]


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (h1, h2, id, version, line) for each line whose key has ``min_chars`` or more."""
    key = F.btrim(F.col("line_text"), F.lit(BLANKS))
    lines = docs.select(*identity(docs), F.posexplode(lines_of(docs["text"])).alias("line", "line_text"))
    lines = lines.where(F.length(key) >= min_chars)
    folded = F.translate(key, CAPITALS, CAPITALS.lower())
    lines = lines.select("id", "version", "line", folded.alias("key"))
    return lines.select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "version", "line"
    )


def kept_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Keep bitmaps (``id``, ``version``, ``n_dropped``, ``kept``) of documents that lose lines.

    A line's key is the line without blanks at its ends and with A-Z in lower case. A key of at
    least ``min_chars`` characters found in ``min_documents`` documents stays only in the
    document with the largest id. ``kept`` holds runs (``first`` line from 1, number of
    ``lines``); the last run is open-ended and has no number. Documents absent from the result
    keep every line. Copies of a row get one bitmap that holds for all of them.
    """
    lines = long_lines(docs, min_chars).repartitionByRange("h1", "h2", "id")
    lines = lines.sortWithinPartitions("h1", "h2", "id", "version", "line")
    in_document = Window.partitionBy("h1", "h2", "id").orderBy("version", "line")
    ranged = cut_lineage(lines.withColumn("first", F.row_number().over(in_document) == 1), "lines")
    repeated = ranged.where("first").groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
    repeated = cut_lineage(repeated.where(F.col("documents") >= min_documents).drop("documents"), "repeated")
    dropped = ranged.join(repeated, ["h1", "h2"]).where("id < keeper")
    dropped = dropped.groupBy("id", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    return dropped.select("id", "version", F.size("dropped").alias("n_dropped"), runs_between("dropped").alias("kept"))


def runs_between(dropped: str) -> Column:
    """Runs of kept lines around the sorted, 0-based ``dropped`` ones."""
    return F.expr(f"""
        filter(
            transform(
                concat({dropped}, array(cast(null as int))),
                (line, i) -> named_struct(
                    'first', if(i = 0, 0, {dropped}[i - 1] + 1) + 1,
                    'lines', line - if(i = 0, 0, {dropped}[i - 1] + 1))),
            run -> run.lines is null or run.lines > 0)""")


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Append struct ``lines`` (``n_lines``, ``n_dropped``, ``text``) to documents.

    ``text`` is the document's remaining lines joined by a newline. See ``kept_lines`` for the
    rule. An input column named ``lines`` is replaced.
    """
    docs = docs.drop("lines")
    bitmaps = kept_lines(docs, min_chars, min_documents).select(F.struct("*").alias("bitmap"))
    own = F.struct(*identity(docs))
    joined = docs.join(bitmaps, (own["id"] == F.col("bitmap.id")) & (own["version"] == F.col("bitmap.version")), "left")
    every = lines_of(docs["text"])
    remaining = F.flatten(
        F.transform("bitmap.kept", lambda run: F.slice(every, run["first"], F.coalesce(run["lines"], F.size(every))))
    )
    kept = F.when(F.col("bitmap.kept").isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(
        F.array_join(remaining, "\n")
    )
    lines = F.struct(
        F.size(every).cast("long").alias("n_lines"),
        F.coalesce("bitmap.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("text"),
    )
    return joined.select(*(docs[name] for name in docs.columns), lines.alias("lines"))
