"""Each corpus operator applied to the tables of a folder.

Tables are read from ``<folder>/<name>.parquet``. Tokenizer vocabularies come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import (
    bpe,
    divergence,
    exact_dedup,
    language,
    licences,
    near_dedup,
    neighbours,
    packing,
    personal_data,
    search,
    secrets,
    sharding,
    toxicity,
)
from tourlake.llm.frames import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """JSON text of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by hash, on which models are judged and never trained."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    return licences.licences(_table(spark, folder, "documents"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.token_digests(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, directly or through others."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    found = exact_dedup.duplicate_groups(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256"))


def language_profiles(spark: SparkSession, folder: str) -> language.Profiles:
    """Profiles learned from the documents of the folder that are not held out."""
    return language.train(_table(spark, folder, "documents").where(~held_out(F.col("doc_id"))))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    found = language.identify(_table(spark, folder, "documents"), language_profiles(spark, folder))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.secrets(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs, labels = (_table(spark, folder, name) for name in ("documents", "labels"))
    classifier = toxicity.train(docs, labels, ~held_out(F.col("doc_id")))
    scored = toxicity.toxicity(docs, classifier)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    found = divergence.divergence(_table(spark, folder, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Documents in shards of near equal bytes, by a slot map made for them."""
    slot_map = sharding.SlotMap(spark, scratch_path(spark, "slot-map"))
    found = sharding.sharded(_table(spark, folder, "documents"), slot_map, shards)
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
