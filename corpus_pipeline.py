"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and stores its result. With a
folder to store them in, a run that stopped goes on after the last whole stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourlake.llm import exact_dedup, language, near_dedup, packing, personal_data, queries
from tourlake.llm.frames import is_stored, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store each document's language in ``lang``; drop null texts and texts without letters, which have none."""
    return language.drop_unidentified(docs, queries.language_profiles(spark, sf_dir))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the last one's rows.

    Stages are stored under ``folder``, and those that an earlier run stored
    there are read instead of computed. Give each corpus a folder of its own.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        label = name.replace(" ", "-")
        path = folder and f"{folder}/{number}-{label}"
        if path and is_stored(spark, path):
            docs = spark.read.parquet(path)
        else:
            docs = stored(stage(spark, docs, sf_dir), label, path)
    return docs
