"""Incremental loading: high-water mark, change extract, upsert and column sync.

A staging target is refreshed by reading only the raw rows changed at or
after the newest change already loaded (the high-water mark), keeping the
latest version of each key among them, and upserting those rows by key.
Nothing is deleted. Rows at the mark are read again on every load, so the
upsert is idempotent: replaying a load changes only the audit stamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions import ntz_literal

_EPOCH = datetime(1970, 1, 1)


def high_water_mark(target: DataFrame | None, column: str) -> datetime | None:
    """Greatest value of ``column`` in the target as a zone-less UTC datetime.

    None when there is no target or the column holds no value. Works for
    zone-less columns and for instants; only one value reaches the driver.
    """
    if target is None:
        return None
    data_type = target.schema[column].dataType
    if isinstance(data_type, T.TimestampType):
        micros = target.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first().m
        return None if micros is None else _EPOCH + timedelta(microseconds=micros)
    value = target.agg(F.max(F.col(column)).alias("m")).first().m
    return value


def changed_since(raw: DataFrame, mark: datetime | None, changed: str, fallback: str | None = None) -> DataFrame:
    """Rows whose change time is at or after ``mark``; every row when ``mark`` is None.

    The change time is ``changed``, or ``coalesce(changed, fallback)`` when a
    fallback column is given. The coalesce is spelt out as
    ``changed >= m OR (changed IS NULL AND fallback >= m)`` with a literal
    ``m`` so that the predicate reaches the Parquet scan. A NULL change
    time never qualifies.
    """
    if mark is None:
        return raw
    m = ntz_literal(mark)
    condition = F.col(changed) >= m
    if fallback is not None:
        condition = condition | (F.col(changed).isNull() & (F.col(fallback) >= m))
    return raw.where(condition)


def align_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Make ``df`` follow ``schema``: add missing columns as typed NULLs,
    drop columns the schema lacks, cast retyped ones, and use its order."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def merge_upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest; delete nothing.

    The target is first aligned to ``delta``'s columns, so a model change
    adds, drops or retypes columns while existing rows are kept. ``delta``
    must hold one row per key.
    """
    if target is None:
        return delta
    kept = align_columns(target, delta.schema).join(delta.select(*keys), list(keys), "left_anti")
    return kept.unionByName(delta)


def changed_time(modify: str = "modifytime", create: str = "createtime") -> Column:
    """``coalesce(modifytime, createtime)``: the change time of a passenger or person."""
    return F.coalesce(F.col(modify), F.col(create))
