"""How far the sources of each language differ in their words.

Per language, terms are the rows of a matrix with one 0/1 column for each
source and number of occurrences ("level"). The product of its transpose with
itself counts, for each two sources, the terms at each pair of levels. Pricing
those counts gives the divergence of all pairs of sources without pairing them
term by term. The product is made in blocks of terms, whose prices add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import stored, workers_can_import
from tourlake.llm.terms import WORDS, terms

#: Distinct terms that a task counts before it passes them on.
_HELD = 750_000
#: Terms in a block, and columns multiplied at a time. Counts in a block stay exact in 32-bit floats.
_BLOCK, _PANEL = 1_024, 1_024
_COUNTS = "lang string, source string, term string, n long, docs long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; a null term for each source seen."""
    names = [part.split()[0] for part in _COUNTS.split(", ")]
    totals: dict = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in totals.items():
            found = [pa.array([*n, None], pa.binary()).cast(pa.string()), pa.array([*n.values(), 0], pa.int64()), pa.array([*(docs[t] for t in n), 0], pa.int64())]
            group = [pa.array([value] * (len(n) + 1), pa.string()) for value in (lang, source)]
            yield pa.RecordBatch.from_arrays(group + found, names)
        totals.clear()

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
            n, docs = totals[lang, source]
            found = terms(text, WORDS)
            n.update(found)
            docs.update(set(found))
        if sum(len(n) for n, _ in totals.values()) > _HELD:
            yield from rows()
    yield from rows()


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / total)``, three decimal places at a time so that nothing overflows."""
    digits, rest = np.zeros_like(count), count + 2
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + rest // total, rest % total
    return digits + 1


def _priced(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def divergences(counts: np.ndarray, totals: np.ndarray, panel: int = _PANEL) -> np.ndarray:
    """Summed divergence of each two columns of ``counts`` (a row for each term, a column for each source)."""
    n, columns, at = counts.shape[1], 0, np.zeros(counts.shape, np.int64)
    source, share = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for g in range(n):
        levels, place = np.unique(counts[:, g], return_inverse=True)
        at[:, g] = place + columns
        columns += len(levels)
        source.append(np.full(len(levels), g))
        share.append(_shares(levels, totals[g]))
    source, share = np.concatenate(source), np.concatenate(share)

    def indicators(start: int) -> np.ndarray:
        rows, groups = np.nonzero((at >= start) & (at < start + panel))
        ones = np.zeros((len(counts), min(panel, columns - start)), np.float32)
        ones[rows, at[rows, groups] - start] = 1
        return ones

    found = np.zeros(n * n)  # sums of whole numbers that a 64-bit float holds exactly
    for i in range(0, columns, panel):
        left = indicators(i)
        for j in range(i, columns, panel):
            joint = left.T @ (left if i == j else indicators(j))
            a, b = np.nonzero(joint)
            value = joint[a, b].astype(np.int64) * _priced(share[i + a], share[j + b])
            found += np.bincount(source[i + a] * n + source[j + b], value, n * n)
    upper = np.triu(found.reshape(n, n), 1).astype(np.int64)
    return upper + upper.T


def _block(matrix: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What one block of terms adds to all pairs of sources, and its most telling terms for each source."""
    # The language as a whole is the first column: its source is null here.
    total = dict(zip(groups["source"].to_pylist(), groups["total"].to_pylist()))
    names = [None, *sorted(total.keys() - {None})]
    totals = np.array([total[name] for name in names], np.int64)
    matrix = matrix.sort_by("term").combine_chunks()
    counts = np.zeros((matrix.num_rows, len(names)), np.int64)
    if matrix.num_rows:
        lists = matrix["sources"].combine_chunks()
        row = pc.list_parent_indices(lists).to_numpy()
        column = pc.index_in(lists.flatten(), pa.array(names[1:], pa.string())).to_numpy() + 1
        counts[row, column] = matrix["counts"].combine_chunks().flatten().to_numpy()
        counts[:, 0] = matrix["n"].to_numpy()

    between = divergences(counts[:, 1:], totals[1:])
    a, b = np.nonzero(~np.eye(len(names) - 1, dtype=bool))
    rows = [(names[i + 1], "pair", names[j + 1], int(between[i, j])) for i, j in zip(a, b)]
    q = _shares(counts[:, 0], totals[0])
    items = matrix["term"].to_pylist()
    for g in range(1, len(names)):
        p = _shares(counts[:, g], totals[g])
        telling = np.flatnonzero((counts[:, g] > 0) & (p > q))
        value = _priced(p[telling], q[telling])
        rows += [(names[g], "term", items[telling[k]], int(value[k])) for k in np.argsort(-value, kind="stable")[:top]]
    source, part, item, value = zip(*rows) if rows else ((), (), (), ())
    lang = groups["lang"][0].as_py()
    strings = [pa.array(column, pa.string()) for column in ([lang] * len(rows), source, part, item)]
    return pa.Table.from_arrays([*strings, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the language.

    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1,
    highest value first). Part ``pair`` has a row for each other source; part
    ``term`` has the ``top`` terms that the source uses more than its language
    does. Only terms in at least ``least_docs`` documents of the language
    count. Null text, lang and source are empty strings. Repeated rows count
    each time. A source whose documents have no terms still has its pairs. An
    empty table gives no rows.
    """
    workers_can_import(docs.sparkSession)
    text, lang, source = (F.coalesce(docs[c], F.lit("")) for c in ("text", "lang", "source"))
    rows = docs.select(text.cast("binary").alias("text"), lang.alias("lang"), source.alias("source"))
    counts = rows.mapInArrow(_counted, _COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    entries = F.collect_list(F.struct("source", "n"))
    matrix = stored(
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), entries.alias("entries"))
        .where(F.col("term").isNull() | (F.col("docs") >= least_docs))
        .select("lang", "term", "n", F.col("entries.source").alias("sources"), F.col("entries.n").alias("counts")),
        "term-counts",
    )
    # Terms of similar frequency share a block: its columns are then few.
    kept = matrix.where("term IS NOT NULL").withColumn("frequency", F.floor(F.log2("n")).cast("int"))
    sizes = kept.groupBy("lang", "frequency").agg(F.count("*").alias("terms"), F.sum("n").alias("n"))
    blocks = sizes.select("lang", "frequency", F.ceil(F.col("terms") / _BLOCK).cast("int").alias("blocks"))
    blocked = kept.join(blocks, ["lang", "frequency"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))

    whole = sizes.groupBy("lang").agg(F.sum("terms").alias("terms"), F.sum("n").alias("n"))
    seen = matrix.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e")).groupBy("lang", "e.sources").agg(F.sum("e.counts").alias("n"))
    groups = seen.join(whole.select("lang", "terms"), "lang", "left").select(
        "lang", F.col("sources").alias("source"), (F.col("n") + 2 * F.coalesce("terms", F.lit(0))).alias("total")
    )
    languages = seen.select("lang").distinct().join(whole, "lang", "left").select(
        "lang", F.lit(None).cast("string").alias("source"), F.coalesce(F.col("n") + 2 * F.col("terms"), F.lit(0)).alias("total")
    )
    # Each block needs the totals of its language's sources; a language without terms gets one empty block.
    places = blocks.select("lang", "frequency", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    places = places.union(seen.select("lang", F.lit(-1), F.lit(-1)).distinct())
    columns = groups.union(languages).join(places, "lang")
    columns = columns.toDF(*columns.columns)  # columns of its own, so that Spark can tell both sides apart

    key = ["lang", "frequency", "block"]
    found = (
        blocked.select(*key, "term", "n", "sources", "counts")
        .groupBy(*key)
        .cogroup(columns.groupBy(*key))
        .applyInArrow(partial(_block, top=top), "lang string, source string, part string, item string, value long")
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= top))
