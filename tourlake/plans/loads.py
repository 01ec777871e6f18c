"""Loading the versioned staging tables: full refresh and incremental loads.

A full refresh keeps the latest version of every key over all exported
rows. An incremental load reads only rows changed at or after the target's
high-water mark, keeps the latest version per key among them and stores those
beside the target's other rows; each load is published as a whole. A booking version that arrives after the mark has passed it is never read by
later loads; ``missed_late_changes`` lists such versions and a full refresh
applies them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.functions import ntz_literal, utc_wall_clock
from tourlake.operators.incremental import changed_since, high_water_mark
from tourlake.plans.staging import STG_RESERVATION, VersionedModel, reservation_versions
from tourlake.settings import DEFAULT, Settings
from tourlake.sources.tables import RunStamp, SnapshotTable


@dataclass(frozen=True)
class LoadResult:
    model: str
    version: int
    mark: datetime | None


def visible_at(raw: DataFrame, cutoff: datetime | None) -> DataFrame:
    """The raw rows that had reached the lake before ``cutoff`` (all when None).

    Used to replay the lake's history load by load, e.g. to rebuild a
    target exactly as the scheduled loads produced it.
    """
    if cutoff is None:
        return raw
    return raw.where(F.col("extractedat") < ntz_literal(cutoff))


def full_refresh(
    raw: DataFrame,
    model: VersionedModel,
    table: SnapshotTable,
    stamp: RunStamp,
    s: Settings = DEFAULT,
    watch: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadResult:
    """Replace the whole target with the latest version of every key, as one new snapshot."""
    rows = stamp.apply(model.latest(raw, s))
    version = table.publish(rows, sort_by=[model.key], watch=watch)
    return LoadResult(model.name, version, None)


def incremental_delta(
    raw: DataFrame, model: VersionedModel, target: DataFrame | None, s: Settings = DEFAULT
) -> tuple[DataFrame, datetime | None]:
    """The latest version per key among rows changed at or after the target's mark.

    The first load (no target) reads every row. A target without any change
    time uses ``Settings.empty_mark``.
    """
    mark = None
    if target is not None:
        mark = high_water_mark(target, model.mark_column) or s.empty_mark
    extract = changed_since(raw, mark, model.change_column, model.change_fallback)
    return model.latest(extract, s), mark


def incremental_load(
    raw: DataFrame,
    model: VersionedModel,
    table: SnapshotTable,
    stamp: RunStamp,
    s: Settings = DEFAULT,
) -> LoadResult:
    """Load the rows changed since the target's mark, writing only those.

    The mark is always recomputed from the newest published version, so a
    load that stopped before publishing is simply run again. Rows at the
    mark are read again and replace themselves, so a replay changes only
    the stamps. Untouched rows keep their stamps; the target's columns
    follow the model's.
    """
    delta, mark = incremental_delta(raw, model, table.read(), s)
    version = table.upsert(stamp.apply(delta), model.key, sort_by=[model.key])
    return LoadResult(model.name, version, mark)


def incremental_extract(raw: DataFrame, target: DataFrame | None, s: Settings = DEFAULT) -> DataFrame:
    """The raw booking rows the next incremental reservation load reads.

    All columns as given, before the staging filter and deduplication;
    rows at the mark are included.
    """
    mark = None
    if target is not None:
        mark = high_water_mark(target, STG_RESERVATION.mark_column) or s.empty_mark
    return changed_since(raw, mark, STG_RESERVATION.change_column, None)


def missed_late_changes(
    raw: DataFrame, loaded: DataFrame, mark: datetime, cutoff: datetime, s: Settings = DEFAULT
) -> DataFrame:
    """Booking versions the incremental loads never applied.

    Rows extracted at or after ``cutoff`` that pass the staging filter but
    changed before ``mark`` (or have no change time), and are newer than
    the loaded version of their booking or belong to a booking that was
    never loaded. One row per (reservationid, modifytime), with the
    earliest extraction of identical copies and the loaded row's change
    time as a zone-less UTC value.
    """
    late = reservation_versions(raw.where(F.col("extractedat") >= ntz_literal(cutoff)), s).where(
        (F.col("_changed") < ntz_literal(mark)) | F.col("_changed").isNull()
    )
    versions = late.groupBy("reservationid", F.col("_changed").alias("modifytime")).agg(
        F.min("_extracted").alias("extractedat")
    )
    current = loaded.select(
        "reservationid", utc_wall_clock("modifytime").alias("loaded_modifytime"), F.lit(True).alias("_loaded")
    )
    joined = versions.join(current, "reservationid", "left")
    # A version with a change time is newer than a loaded version without one.
    newer = F.coalesce(
        F.col("modifytime") > F.col("loaded_modifytime"),
        F.col("modifytime").isNotNull() & F.col("loaded_modifytime").isNull(),
    )
    kept = joined.where(F.col("_loaded").isNull() | newer)
    return kept.select("reservationid", "modifytime", "extractedat", "loaded_modifytime")
