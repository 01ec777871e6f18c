"""Shards of near equal size through a fixed number of virtual slots.

Each record belongs to one of several thousand slots by a hash of its id, for
good. A small stored table says which shard holds which slot. When records or
shards are added, a new version of that table moves some slots; the records of
all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import stored
from tourlake.sources.tables import SnapshotTable

SLOTS = 8192


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every row.

    A record takes the UTF-8 bytes of its text and 8 bytes more. A null text
    has no bytes. Rows with the same id, null included, share a slot.
    """
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    return docs.select(
        docs["doc_id"],
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(docs["doc_id"]), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def measured(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Number of records and their bytes in every virtual slot, empty ones included."""
    found = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["n", "bytes"])


def _placed(moving: Column, loads: Column) -> Column:
    """For each slot in ``moving``, in order, the shard that is the least loaded by then."""

    def place(state: Column, slot: Column) -> Column:
        least = F.array_min(state["loads"])
        grown = F.struct((least["bytes"] + slot["bytes"]).alias("bytes"), least["shard"].alias("shard"))
        return F.struct(
            F.array_append(F.array_except(state["loads"], F.array(least)), grown).alias("loads"),
            F.array_append(state["shards"], least["shard"]).alias("shards"),
        )

    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))
    return F.aggregate(moving, start, place, lambda state: state["shards"])


def assigned(sizes: DataFrame, current: DataFrame | None, shards: int) -> DataFrame:
    """A shard for every slot, changing as little of the ``current`` map as equal sizes allow.

    A shard keeps its slots, largest first, up to an equal share of all
    bytes. The rest, and the slots of shards that no longer exist, go one by
    one to the least loaded shard, largest first. Adds ``first_place``, the
    number of records in the shard's earlier slots. All this is over one row
    a slot, whose number is fixed.
    """
    if current is None:
        known = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = sizes.join(current.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard")), "virtual_slot", "left")
    largest_first = Window.partitionBy("shard").orderBy(F.col("bytes").desc(), "virtual_slot")
    share = F.ceil(F.sum("bytes").over(Window.partitionBy()) / shards)
    kept = known.withColumn("shard", F.when(F.sum("bytes").over(largest_first) <= share, F.col("shard")))

    slot = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "n", "shard")
    every = kept.agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    staying, moving = (F.filter("slots", test) for test in (lambda s: s["shard"].isNotNull(), lambda s: s["shard"].isNull()))
    parts = every.select(staying.alias("staying"), moving.alias("moving"))
    load = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.struct(
            F.aggregate(F.filter("staying", lambda s: s["shard"] == i), F.lit(0).cast("long"), lambda total, s: total + s["bytes"]).alias("bytes"),
            i.alias("shard"),
        ),
    )
    moved = F.transform(F.arrays_zip("moving", _placed(F.col("moving"), load).alias("to")), lambda pair: pair["moving"].withField("shard", pair["to"]))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.select(F.inline(F.concat("staying", moved)))
        .select("virtual_slot", "shard", "n", "bytes")
        .withColumn("first_place", F.coalesce(F.sum("n").over(before), F.lit(0)))
    )


class SlotMap:
    """The stored slot-to-shard map; every rebalancing publishes a new version of it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def rebalance(self, sizes: DataFrame, shards: int) -> int:
        """Edit the newest map for the slots' present sizes; returns the version's number."""
        return self.table.publish(assigned(sizes, self.table.read(), shards).coalesce(1))

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)


def sharded(docs: DataFrame, slot_map: SlotMap, shards: int) -> DataFrame:
    """Every row's shard and its ``slot``, its place there, without gaps from 0.

    Rebalances the map for these rows first. Shards differ by about the size
    of the largest slot at most. Within a shard, rows stand by virtual slot
    and then by id, so that numbering them needs no task with a whole shard.
    An empty table gives no rows.
    """
    rows = stored(records(docs), "records")
    version = slot_map.rebalance(measured(rows), shards)
    # The map has a row for each virtual slot, whatever the size of the corpus.
    places = F.broadcast(slot_map.read(version).select("virtual_slot", "shard", "first_place"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("_in_slot", in_slot)
        .join(places, "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("first_place") + F.col("_in_slot") - 1).alias("slot"),
            "virtual_slot",
            F.lit(version).alias("map_version"),
        )
    )
