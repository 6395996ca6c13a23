"""The corpus operators applied to whole tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import centroids, decontamination, language_model, near_duplicates, packing, pages, personal_data, pieces, quality, repeats, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(doc_id: str, divisor: int) -> Column:
    """A document's fold: the checksum of its doc_id as text, modulo ``divisor``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % divisor, F.lit(0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the doc_ids is held out from learning."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.where(remainder("doc_id", 3) != 1))
    scores = toxicity.toxicity(documents, model)
    return scores.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and which one of each is kept."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark text, and whose."""
    found = decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data or words that reveal it."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    base = personal_data.joined_spans(F.col("spans"), lambda s: F.element_at(kinds, s["kind"] + 1))
    terms = personal_data.joined_spans(F.col("terms"), lambda s: F.lit(personal_data.TERM))
    counts = [personal_data.span_count(F.col("spans"), k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(terms, F.lit(""))).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces, cut with merge-dropout, and whether they decode to its text."""
    found = pieces.encoded(table(spark, folder, "documents"), pieces.model_path())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "lossless")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur anywhere else."""
    return repeats.without_repeated_bytes(table(spark, folder, "documents"), digest=True)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without windows of 20 words that an earlier place has."""
    return repeats.without_repeated_words(table(spark, folder, "documents"), digest=True)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that tell junk from prose, distance from known languages, and the verdict."""
    return quality.judged(table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model; a seventh of the doc_ids is held out from it."""
    documents = table(spark, folder, "documents")
    model = language_model.fit(documents.where(remainder("doc_id", 7) != 2))
    scores = language_model.scored(documents, model)
    return scores.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return pages.extracted(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences, and a checksum of each piece."""
    pieces = packing.packed(table(spark, folder, "documents"), packing.vocabulary_path())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector, and how close together each cluster is."""
    found = centroids.clustered(table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
