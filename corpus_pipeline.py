"""Training documents from raw ones: five stages, each on all that the one before kept.

Every stage takes (spark, documents, folder of tables) and returns a DataFrame,
which is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, near_duplicates, personal_data, pieces, toxicity
from vigil.llm.queries import table
from vigil.llm.scratch import stored


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't call toxic."""
    return toxicity.without_toxic(documents, toxicity.fit(documents, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its shingles."""
    return near_duplicates.without_near_duplicates(documents, percent=80)


def drop_benchmark_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark."""
    return decontamination.without_benchmark_texts(documents, table(spark, folder, "benchmark"))


def remove_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The same documents, personal data and the words that reveal it taken out."""
    clean = personal_data.sanitised(documents)
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """doc_id and the numbers of the text's pieces, as training reads them."""
    return pieces.encoded(documents, pieces.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("personal_data", remove_personal_data),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
