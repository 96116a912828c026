"""The corpus pipeline: from raw documents to tokens.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder of tables) and returns the
documents that go on, with the same columns; the last returns encodings. ``run`` applies them to
the documents table and writes every stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.llm.decontamination import find_contamination, is_contaminated
from flowforest.llm.languages import UNDETERMINED, fit_languages, language_of
from flowforest.llm.lines import deduplicate_lines
from flowforest.llm.near_duplicates import near_duplicate_classes
from flowforest.llm.queries import segmented
from flowforest.session import cut_lineage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in one of the known languages; texts without a letter go."""
    model = fit_languages(docs)
    return docs.where(language_of(docs["text"], model)["lang"] != UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents share; a null text stays null."""
    found = deduplicate_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    text = F.when(F.col("row.text").isNotNull(), F.col("lines.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates.

    Rows are told apart by id and text together: different texts under one id, or without an id,
    are documents of their own, and rows that repeat both are one. Null texts have no duplicates.
    """
    version = F.xxhash64(docs["doc_id"], docs["text"])
    classes = near_duplicate_classes(docs.select(version.alias("doc_id"), "text"))
    copies = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, version == copies["doc_id"], "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_contamination(docs.select("text", F.struct("*").alias("row")), benchmark)
    return found.where(~is_contaminated(F.col("found"))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled piece encodings of every document."""
    return segmented(docs)


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
