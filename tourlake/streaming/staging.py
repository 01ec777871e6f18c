"""Staging tables maintained from the exports read as a stream.

The export folder is read as a file stream with the declared schema. Each
row is projected by its staging model first, so for persons neither the raw
JSON nor the exact birth date enters the state. A streaming aggregation
keeps, per key, the greatest (change time, extraction time, row) seen so
far; that state lives in the checkpoint, so the result does not depend on
how rows are split into batches or in which order they arrive, and late
versions are applied instead of missed. In update mode each micro-batch
emits the keys it changed, and ``foreachBatch`` stores just their rows as a new
version of the staging table. Replaying a batch after a
failure emits the same rows again, so the upsert is idempotent. The state
holds one row per key, the size of the staging table itself, so no
watermark bounds it; the RocksDB state store keeps it off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tourlake.plans.staging import CHANGED, EXTRACTED, VersionedModel
from tourlake.schemas import RAW_SCHEMAS
from tourlake.settings import DEFAULT, Settings
from tourlake.sources.tables import RunStamp, SnapshotTable


def current_rows(stream: DataFrame, model: VersionedModel, s: Settings = DEFAULT) -> DataFrame:
    """Per key, the latest version seen so far, as a stateful streaming aggregate."""
    rows = model.versions(stream, s)
    payload = [c for c in rows.columns if c not in (model.key, CHANGED, EXTRACTED)]
    best = F.max(F.struct(F.col(CHANGED), F.col(EXTRACTED), *[F.col(c) for c in payload])).alias("_best")
    return rows.groupBy(model.key).agg(best).select(
        model.key, *[F.col(f"_best.{c}").alias(c) for c in payload]
    )


def start_staging_stream(
    spark: SparkSession,
    source: str,
    model: VersionedModel,
    table: SnapshotTable,
    checkpoint: str,
    s: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the export path ``source`` into ``table``.

    ``checkpoint`` must be on shared storage; a restart with the same
    checkpoint resumes after the last committed batch. With
    ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[model.source])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Whether the batch is empty is known only once it is computed. Storing it in the
        # shared checkpoint folder keeps the stateful aggregate from running twice.
        changed = batch.checkpoint(eager=True)
        if not changed.isEmpty():
            table.upsert(RunStamp.new().apply(changed), model.key, sort_by=[model.key])

    writer = (
        current_rows(stream, model, s)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .queryName(f"{model.name}_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_staging_stream(
    spark: SparkSession,
    source: str,
    model: VersionedModel,
    table: SnapshotTable,
    checkpoint: str,
    s: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything available at ``source``, wait for it and return the published table."""
    query = start_staging_stream(spark, source, model, table, checkpoint, s, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not table.exists():
        # No rows have arrived yet: publish an empty table with the model's columns.
        empty = spark.createDataFrame([], RAW_SCHEMAS[model.source])
        table.publish(RunStamp.new().apply(model.latest(empty, s)))
    return table.read()
