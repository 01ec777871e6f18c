"""Nearest neighbours by counting collisions of projections.

Every vector is projected on random directions, and each direction keeps its
values in sorted order. A query opens a window around its own projection in
every order; vectors that fall into enough windows are verified with their
true distance. The windows widen (virtual rehashing: nothing is hashed again)
until the k-th verified distance lies within the radius they cover.
"""

from __future__ import annotations

from functools import partial
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import located, stored

_WINDOW = 1.0  # half-width over radius
_GROWTH = 1.25


class ProjectionIndex:
    """Sorted single projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, directions: int = 64, deviations: float = 2.0):
        self.vectors = vectors
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], directions))
        projected = (vectors @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.order, axis=1)
        # A vector at the edge of the radius collides on each direction with this probability.
        p = erf(_WINDOW / sqrt(2))
        self.threshold = int(directions * p - deviations * sqrt(directions * p * (1 - p)))

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of all vectors verified for ``query``; the ``k`` nearest are among them."""
        n = len(self.vectors)
        centre = query @ self.directions
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre, strict=True)])
        collisions, distance = np.zeros(n, np.int32), np.full(n, np.inf)
        spread = np.sqrt(((self.vectors[:: max(1, n // 32)] - query) ** 2).sum(axis=1))
        radius = max(float(np.median(spread)) / 2, 1e-9)
        while True:
            windows = [
                (np.searchsorted(v, c - _WINDOW * radius), np.searchsorted(v, c + _WINDOW * radius, "right"))
                for v, c in zip(self.values, centre, strict=True)
            ]
            for order, a, b, (c, d) in zip(self.order, low, high, windows, strict=True):
                collisions[order[c:a]] += 1
                collisions[order[b:d]] += 1
            low, high = np.array(windows).T
            fresh = np.flatnonzero((collisions >= self.threshold) & np.isinf(distance))
            distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            verified = np.flatnonzero(np.isfinite(distance))
            if len(verified) == n or (len(verified) >= k and np.partition(distance[verified], k - 1)[k - 1] <= radius):
                return verified, distance[verified]
            radius *= _GROWTH


_FOUND = "file long, row long, query_id long, vec_id long, score double"


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    parts = []
    if len(vectors) and len(queries):
        index = ProjectionIndex(np.stack(vectors["vector"]).astype(np.float64))
        ids, files, rows = (vectors[c].to_numpy() for c in ("vec_id", "file", "row"))
        for q in queries.itertuples(index=False):
            at, distance = index.nearest(np.asarray(q.query_vector, np.float64), k + 1)
            other = ~((files[at] == q.query_file) & (rows[at] == q.query_row))
            at, distance = at[other], distance[other]
            best = np.lexsort((ids[at], distance))[:k]
            parts.append(pd.DataFrame({"file": q.query_file, "row": q.query_row, "query_id": q.query_vec_id, "vec_id": ids[at[best]], "score": distance[best]}))
    empty = pd.DataFrame({c.split()[0]: [] for c in _FOUND.split(", ")})
    return pd.concat(parts) if parts else empty


def nearest_neighbours(
    embeddings: DataFrame, every: int = 100, k: int = 10, vectors_per_block: int = 8_192, queries_per_block: int = 4_096
) -> DataFrame:
    """The ``k`` nearest rows (Euclidean) of every row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), ties by smaller ``vec_id``. Vectors that are null, zero or
    hold null or non-finite components take no part, nor do rows without an
    id. All vectors are indexed, in blocks; every block of queries meets
    every block of vectors, and only the best ``k`` of each meeting go on.
    """
    vector = F.transform("record.embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = located(embeddings).select("file", "row", F.col("record.vec_id").alias("vec_id"), vector.alias("vector"))
    usable = stored(usable.where("vec_id IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0)), "vectors")
    queries = usable.where(F.col("vec_id") % every == 0).select(*[F.col(c).alias(f"query_{c}") for c in usable.columns])
    blocks = max(1, -(-usable.count() // vectors_per_block))
    rounds = max(1, -(-queries.count() // queries_per_block))
    drawn = F.xxhash64("file", "row")

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = usable.withColumn("block", F.pmod(drawn, F.lit(blocks)).cast("int")).withColumn("round", numbers(rounds))
    asked = queries.withColumn("round", F.pmod(F.xxhash64("query_file", "query_row"), F.lit(rounds)).cast("int")).withColumn("block", numbers(blocks))
    found = held.groupBy("block", "round").cogroup(asked.groupBy("block", "round")).applyInPandas(partial(_search, k=k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("file", "row").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
