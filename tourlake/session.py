"""A Spark session configured for the tourlake jobs.

On a cluster the session comes from ``spark-submit``; these settings are the
ones the jobs are tuned for and can be passed there instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Wall-clock conversions are explicit; UTC keeps instants and zone-less
    # values aligned when they are displayed or cast.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at runtime: coalesce small shuffle partitions, switch joins to
    # broadcast when a side turns out small, and split skewed partitions
    # (a hot trip holds a large share of the bookings).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only when its measured size is below this bound;
    # larger sides fall back to a sort-merge join.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    # The streaming staging loads keep one row per key in state; RocksDB
    # keeps that state off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove a run's checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "tourlake", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
