"""Corpus reports over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.llm import decontamination, languages, lines, near_duplicates, passages, quality, ranking
from flowforest.llm import segmentations, toxicity, vector_tree
from flowforest.llm.vocabulary import read_vocabulary


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document by its id; one fold is held out from everything that learns."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and its posterior probability for every document."""
    docs = read(spark, folder, "documents")
    model = languages.fit_languages(docs.where(fold(3) != 1))
    found = docs.select(
        "doc_id", (fold(3) == 1).alias("held_out"), languages.language_of(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = decontamination.find_contamination(docs, read(spark, folder, "benchmark"))
    found = F.col("found")
    return docs.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        decontamination.hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        decontamination.items_digest(found).alias("items_sha256"),
        decontamination.is_contaminated(found).alias("contaminated"),
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its lines, those dropped as repeated elsewhere, and a digest of the rest."""
    docs = lines.deduplicate_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents, and which copies to remove."""
    return passages.repeated_passages(read(spark, folder, "documents"))


def neighbouring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors found nearest to every fiftieth one by cosine, through a tree of centroids."""
    vectors = read(spark, folder, "embeddings")
    return vector_tree.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return ranking.ranked_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, as the labels mark it."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").where(fold(3) != 1))
    rated = docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("found"))
    flagged = (F.col("found.score") >= 0.7).cast("int").alias("predicted")
    return rated.select("doc_id", "held_out", "found.score", flagged, "found.passages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, as the labels mark it."""
    docs = read(spark, folder, "documents")
    model = quality.fit_quality(docs, read(spark, folder, "labels").where(fold(5) != 0))
    rated = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled encodings of every document, and whether the first decodes to its text."""
    return segmented(read(spark, folder, "documents"))


def segmented(docs: DataFrame) -> DataFrame:
    """``doc_id``, sampled encodings and a round-trip check of documents."""
    vocabulary = read_vocabulary()
    samples = segmentations.encode(F.col("text"), F.xxhash64("doc_id"), vocabulary)
    encoded = docs.select("doc_id", "text", samples.alias("samples"))
    decoded = segmentations.decode(F.col("samples")[0]["tokens"], vocabulary)
    return encoded.select("doc_id", "samples", decoded.eqNullSafe(F.col("text")).alias("decodes"))


def reference_sql(name: str) -> str:
    """DuckDB SQL that returns what the report ``name`` of this module returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
