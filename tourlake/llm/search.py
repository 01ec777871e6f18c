"""The best documents for each query text, ranked by their words.

The score of a document depends on its length only through a whole number,
its normaliser. Documents with the same normaliser form a stratum, and within
it a term adds the same score to all documents in which it is equally often.
So scores are worked out once for each term and number of occurrences, and
the best that a stratum could hold for a query is known before any of its
documents is looked at: strata are visited from the most promising on, until
none can hold a better document than those already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import stored, workers_can_import
from tourlake.llm.terms import WORDS_AND_NUMBERS, terms

_POSTINGS = "doc_id long, n long, terms array<int>, tf array<int>"


@dataclass(frozen=True)
class Queries:
    """A set of queries: ids, and for each the numbers of its terms and how often it has them."""

    ids: list
    terms: dict[bytes, int]
    found: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[tuple]) -> Queries:
        number: dict[bytes, int] = {}
        ids, found = [], []
        for item, text in texts:
            counts = Counter(terms(text, WORDS_AND_NUMBERS))
            ids.append(item)
            found.append((np.array([number.setdefault(t, len(number)) for t in counts], np.int64), np.array([*counts.values()], np.int64)))
        return cls(ids, number, found)


def _query_sets(items: DataFrame, most_bytes: int) -> Iterator[Queries]:
    """The queries in sets whose texts have ``most_bytes`` together (or a single text more)."""
    # Different texts with one id are one query.
    text = F.concat_ws(" ", F.array_sort(F.collect_set("text"))).cast("binary")
    held, size = [], 0
    for item, text in items.groupBy("item_id").agg(text.alias("text")).toLocalIterator():
        if held and size + len(text) > most_bytes:
            yield Queries.of(held)
            held, size = [], 0
        held.append((item, bytes(text)))
        size += len(text)
    if held:
        yield Queries.of(held)


def _postings(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document, the number of all its terms, and those of the queries with their counts."""
    for batch in batches:
        sizes, found, tf = [], [], []
        for text in batch.column("text").to_pylist():
            words = terms(text, WORDS_AND_NUMBERS)
            counts = Counter(words)
            known = counts.keys() & number.keys()
            sizes.append(len(words))
            found.append([number[t] for t in known])
            tf.append([counts[t] for t in known])
        arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "terms", "tf"])


class _Best:
    """The best documents so far, for each query."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.doc = [np.zeros(0, np.int64)] * queries
        self.score = [np.zeros(0, np.int64)] * queries
        #: A document needs this score to be among the best.
        self.needed = np.ones(queries, np.int64)

    def add(self, query: int, doc: np.ndarray, score: np.ndarray) -> None:
        doc, score = np.append(self.doc[query], doc), np.append(self.score[query], score)
        order = np.lexsort((doc, -score))[: self.k]
        self.doc[query], self.score[query] = doc[order], score[order]
        if len(order) == self.k:
            self.needed[query] = score[order[-1]]


class _Stratum:
    """Documents of one normaliser, with their postings by term and number of occurrences."""

    def __init__(self, m: int, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, weight: np.ndarray):
        order = np.lexsort((tf, term))
        self.docs, self.doc, term, tf = docs, doc[order], term[order], tf[order].astype(np.int64)
        new = np.append(True, (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])) if len(term) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        impact = weight[term[first]] * (1_000_000_000 * tf[first] // (1000 * tf[first] + 12 * m))
        self.impact = np.repeat(impact, np.diff(np.append(first, len(term))))
        self.start = np.searchsorted(term, np.arange(len(weight) + 1))
        #: What each term adds at most: its last posting has the most occurrences.
        self.most = np.where(self.start[1:] > self.start[:-1], np.append(self.impact, 0)[self.start[1:] - 1], 0)

    def visit(self, query: int, found: np.ndarray, repeats: np.ndarray, best: _Best) -> None:
        """Score the documents that hold any term of a query."""
        held = self.most[found] > 0
        start, size = self.start[found[held]], self.start[found[held] + 1] - self.start[found[held]]
        if not size.sum():
            return
        at = np.arange(size.sum()) + np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size)
        # Scores are whole numbers that a 64-bit float holds exactly.
        score = np.bincount(self.doc[at], self.impact[at] * np.repeat(repeats[held], size), len(self.docs)).astype(np.int64)
        good = np.flatnonzero(score >= best.needed[query])
        if len(good):
            best.add(query, self.docs[good], score[good])


def _ranked(batches: Iterator[pa.RecordBatch], queries: Queries, weight: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task's strata for each query."""
    best = _Best(len(queries.ids), k)
    for batch in batches:
        m, docs = batch.column("m").to_numpy(), batch.column("doc_id").to_numpy()
        lists = batch.column("terms")
        size = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(m)), size)
        term, tf = lists.flatten().to_numpy(), batch.column("tf").flatten().to_numpy()
        strata = []
        for value in np.unique(m):
            inside = m == value
            place, here = np.cumsum(inside) - 1, inside[row]
            strata.append(_Stratum(int(value), docs[inside], place[row[here]], term[here], tf[here], weight))
        for query, (found, repeats) in enumerate(queries.found):
            bounds = np.array([(s.most[found] * repeats).sum() for s in strata], np.int64)
            for s in np.argsort(-bounds, kind="stable"):
                if bounds[s] < best.needed[query]:
                    break
                strata[s].visit(query, found, repeats, best)
    for query, item in enumerate(queries.ids):
        doc, score = best.doc[query], best.score[query]
        yield pa.RecordBatch.from_arrays([pa.array([item] * len(doc), pa.int64()), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])


def _searched(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    postings = stored(docs.mapInArrow(partial(_postings, number=queries.terms), _POSTINGS), "postings")
    total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(queries.terms))], np.int64)
    length = F.expr(f"cast(25 * n AS decimal(20, 0)) * {total[0]} div greatest({total[1]}, 1)")
    # Neighbouring strata share a task, and a stratum with many documents takes several.
    strata = (
        postings.where(F.size("terms") > 0)
        .withColumn("m", 75 + length)
        .repartitionByRange("m", F.xxhash64("doc_id"))
        .sortWithinPartitions("m")
        .select("m", "doc_id", "terms", "tf")
    )
    return strata.mapInArrow(partial(_ranked, queries=queries, weight=weight, k=k), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, query_bytes: int = 16_000_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores are ranked by ``doc_id``. Every document is searched. Null
    and empty texts hold no terms, so they neither find nor are found. Rows
    with the same ``item_id`` are one query, each different text counted
    once. Repeated documents are ranked each. Queries are held in memory up
    to ``query_bytes`` of their texts; more are searched in several passes.
    Either table may be empty.
    """
    workers_can_import(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = [_searched(rows, queries, k) for queries in _query_sets(items, query_bytes)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.union, found, empty).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
