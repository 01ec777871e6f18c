"""Exact duplicates by keyed state in a stream.

A stream of digests runs through a keyed state without expiry that lives on
disk (RocksDB). Per digest the state holds the document to keep, its locator
and the size of the group, so a new delivery of documents costs one pass over
the new rows. Documents that hit a known digest are then compared byte for
byte with the rest of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import located, on_files, restored, scratch_path, stored, texts

_STATE = "spark.sql.streaming.stateStore"
#: State on disk; small stores neither reserve disk space nor upload whole snapshots per batch.
_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    """``text`` without ASCII white space, the form in which texts are compared."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _keeper() -> Column:
    """Orders a group: longest text first, then the smallest id, then the locator."""
    return F.struct((-F.col("n_chars")).alias("shortness"), "doc_id", "file", "row")


def keyed_state(digests: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """Per digest, the row to keep and the number of rows, from a streamed aggregation.

    Each micro-batch adds the rows of ``files_per_batch`` files to the state
    and writes the digests it changed under its batch number; a batch that
    runs again after a failure replaces its own folder.
    """
    spark = digests.sparkSession
    source, out, checkpoint = (scratch_path(spark, f"dedup-{x}") for x in ("digests", "groups", "state"))
    digests.write.parquet(source)
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        seen = (
            spark.readStream.schema(digests.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source)
            .groupBy("digest")
            .agg(F.min(_keeper()).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        )
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{out}/batch={n}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # A digest occurs once per batch that changed it; its last state is the largest.
    updates = spark.read.schema(seen.schema).parquet(out)
    return updates.groupBy("digest").agg(F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size"))


def duplicate_groups(docs: DataFrame, digest=sha256, files_per_batch: int = 1000) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row per document: ``file``, ``row``, ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_digest``. Of each group the longest
    original text stays, then the smallest ``doc_id``, then the first of
    repeated rows. Null and empty texts are equal to each other. An empty
    table gives no rows. ``digest`` may be weak: groups are confirmed on the
    full texts, and split where they differ.
    """
    docs = on_files(docs)
    text = without_space(F.col("text"))
    rows = stored(
        texts(docs).select("file", "row", "doc_id", F.length("text").cast("long").alias("n_chars"), digest(text).alias("digest")),
        "dedup-digests",
    )
    hits = stored(keyed_state(rows, files_per_batch).where("group_size > 1"), "dedup-hits")
    suspects = rows.join(hits.select("digest"), "digest", "left_semi").select("file", "row", "digest")
    full = suspects.join(texts(docs).select("file", "row", text.alias("body")), ["file", "row"])
    differing = stored(
        full.groupBy("digest").agg(F.min("body").alias("a"), F.max("body").alias("b")).where("a <> b").select("digest"),
        "dedup-collisions",
    )
    if not differing.isEmpty():
        collided = full.join(differing, "digest").select("file", "row", F.concat("digest", F.encode("body", "UTF-8")).alias("exact"))
        rows = stored(
            rows.join(collided, ["file", "row"], "left").withColumn("digest", F.coalesce("exact", "digest")).drop("exact"), "dedup-digests"
        )
        hits = keyed_state(rows, files_per_batch).where("group_size > 1")
    mine = F.struct("file", "row")
    return rows.join(hits, "digest", "left").select(
        "file",
        "row",
        "doc_id",
        F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("keeper").isNull() | (mine == F.struct("keeper.file", "keeper.row"))).alias("kept"),
        F.col("digest").alias("text_digest"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    docs = on_files(docs)
    dropped = duplicate_groups(docs).where("NOT kept").select("file", "row")
    return restored(located(docs).join(dropped, ["file", "row"], "left_anti"), docs.columns)
