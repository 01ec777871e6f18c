"""Relational building blocks: versions, rule lookups, ranking and report shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` (NULLs lowest).

    Ties on ``order`` are broken by the whole row, so identical copies
    collapse and the choice is deterministic. This is an aggregation, not a
    window: each task first reduces its own rows per key, so a key holding a
    large share of the rows (or a file delivered many times over) is cut
    down before the shuffle instead of landing whole on one task.
    """
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[_col(o).alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def first_match(rules: Sequence[tuple[Column, str]], default=None) -> Column:
    """Label by the first rule whose condition holds; ``default`` otherwise."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def map_values(c, mapping: Sequence[tuple[str, object]], default) -> Column:
    """Map exact values of ``c`` to weights, with a default for anything else (NULL included)."""
    expr = None
    for k, v in mapping:
        cond = _col(c) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default))


def number_of(df: DataFrame, condition: Column | None = None, weight: str = "reservations") -> Column:
    """How many of ``df``'s rows satisfy a condition; rows that are counts themselves add their ``weight``."""
    each = F.col(weight) if weight in df.columns else F.lit(1)
    return F.sum(each if condition is None else F.when(condition, each).otherwise(0))


def year_counts(df: DataFrame, year_col: str, years: Sequence[int], extra: dict[str, Column] | None = None) -> list[Column]:
    """``res_<year>`` per year, plus ``<name>_<year>`` for each extra predicate."""
    aggs = [number_of(df, F.col(year_col) == F.lit(y)).alias(f"res_{y}") for y in years]
    for name, condition in (extra or {}).items():
        aggs += [number_of(df, (F.col(year_col) == F.lit(y)) & condition).alias(f"{name}_{y}") for y in years]
    return aggs


def top_k_labels(df: DataFrame, label: str, measure: Column, k: int) -> DataFrame:
    """The ``k`` labels with the largest summed measure, ties by label ascending.

    ``orderBy().limit(k)`` plans as a top-k: every task keeps only its best
    ``k`` rows, so no task ever holds the whole label list.
    """
    totals = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.sum(measure).alias("_total"))
    return totals.orderBy(F.col("_total").desc(), F.col(label).asc()).limit(k)


def top_k_with_others(df: DataFrame, label: str, measure: Column, k: int, others: str, out: str) -> DataFrame:
    """Add column ``out``: the label if it is among the top ``k``, else ``others``.

    The top-k list holds at most ``k`` rows, so the lookup join is a
    broadcast of a bounded table. ``df`` is read twice (ranking and
    relabelling), so pass a stored or checkpointed table.
    """
    top = top_k_labels(df, label, measure, k).select(F.col(label).alias("_top"))
    joined = df.join(F.broadcast(top), df[label] == top["_top"], "left")
    return joined.withColumn(out, F.when(F.col("_top").isNotNull(), F.col(label)).otherwise(F.lit(others))).drop("_top")


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of ``df``'s rows; at most ``1 / share`` of them.

    Two small jobs: a row count, and a grouped count (combined on the map
    side) filtered to the hot keys. Only those keys reach the driver.
    """
    total = df.count()
    if total == 0:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.where(F.col("_n") >= F.lit(max(1.0, share * total))).limit(int(1 / share) + 1).collect()
    return [r[key] for r in rows]


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot: Sequence, buckets: int, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key`` with the rows of ``hot`` keys spread over ``buckets``.

    ``right`` holds at most one row per key. Left rows of a hot key get a
    bucket from a hash of ``spread_by``; the right row of each hot key is
    repeated once per bucket, so a key with a large share of the left rows
    is joined by ``buckets`` tasks instead of one. Other keys use bucket 0.
    The join key is one struct column so the optimizer keeps the bucket in
    the shuffle partitioning.
    """
    if not hot:
        return left.join(right, key, how)
    is_hot_left = F.col(key).isin(*hot)
    bucket = F.when(is_hot_left, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))).otherwise(F.lit(0).cast(T.LongType()))
    salted_left = left.withColumn("_jk", F.struct(F.col(key).alias("k"), bucket.alias("b")))
    replicas = F.when(
        F.col("_rk").isin(*hot), F.sequence(F.lit(0).cast(T.LongType()), F.lit(buckets - 1).cast(T.LongType()))
    ).otherwise(F.array(F.lit(0).cast(T.LongType())))
    salted_right = (
        right.withColumnRenamed(key, "_rk")
        .withColumn("_b", F.explode(replicas))
        .withColumn("_jk", F.struct(F.col("_rk").alias("k"), F.col("_b").alias("b")))
        .drop("_rk", "_b")
    )
    return salted_left.join(salted_right, "_jk", how).drop("_jk")
