"""Near duplicates by min-max hashing.

Every permutation of a document's shingles gives two signature values, its
minimum and its maximum, so a signature of 2k values costs k hash evaluations
per shingle. Bands of the signature bring similar documents into one bucket;
links are then confirmed on the full shingle sets and joined to components.

Documents with equal sets form one class. Classes that share a bucket are
listed again under their rarest shingles, which splits groups of loosely
similar texts without losing a link. A large group is not expanded into its
pairs: its members are compared with the text in its middle first, which joins
most of them. Then small lists have the pairs compared that still lie in
different components. Large ones meet further leaders until these find no new
link, and then have such pairs compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import located, on_files, restored, stored, texts

BANDS, PERMUTATIONS_PER_BAND = 24, 3
#: Larger buckets have their pairs across components compared only after leaders have joined most members.
SMALL_BUCKET = 128
SKETCH_BITS = 256


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _seeds(label: int, n: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(label))


_BYTE = _seeds(1, 256)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each UTF-8 text, with the sets' bounds.

    A-Z count as a-z; words are split at ASCII white space. Fewer words than
    ``width`` make one shingle; no words make an empty set. Set ``i`` is
    ``hashes[bounds[i]:bounds[i + 1]]``, in ascending order.
    """
    data = _LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    word = ~_IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    # A word's hash is its polynomial in _BASE, from prefix sums over all texts.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    words = _mix((total[end] - total[start]) * _powers(_BASE_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))
    text_end = np.cumsum([len(t) + 1 for t in texts])
    first = np.searchsorted(start, np.concatenate([[0], text_end]))
    n_words = np.diff(first)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(width):
        hashes[: len(words) - k] = _mix(hashes[: len(words) - k] * np.uint64(_BASE) + words[k:])
    sets = []
    for i, n in enumerate(n_words):
        at = first[i]
        if n >= width:
            sets.append(np.unique(hashes[at : at + n - width + 1]))
        else:
            one = np.zeros(min(n, 1), np.uint64)
            for w in words[at : at + n]:
                one = _mix(one * np.uint64(_BASE) + w)
            sets.append(one)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds


def signatures(hashes: np.ndarray, starts: np.ndarray, permutations: int) -> np.ndarray:
    """Minimum and maximum of each non-empty set under each permutation, side by side."""
    factors, shifts = _seeds(2, permutations) | np.uint64(1), _seeds(3, permutations)
    out = np.empty((len(starts), 2 * permutations), np.uint64)
    for p in range(permutations):
        order = hashes * factors[p] + shifts[p]
        out[:, 2 * p] = np.minimum.reduceat(order, starts)
        out[:, 2 * p + 1] = np.maximum.reduceat(order, starts)
    return out


def _in_blocks(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as bytes, in blocks of about ``limit`` bytes, so that memory follows the block and not the batch."""
    block, at, size = [], 0, 0
    for i, text in enumerate(column.cast(pa.binary())):
        block.append(text.as_py())
        size += len(block[-1])
        if size >= limit:
            yield at, block
            block, at, size = [], i + 1, 0
    if block:
        yield at, block


def _features(batches: Iterator[pa.RecordBatch], width: int, bands: int, per_band: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, block in _in_blocks(batch.column("text")):
            hashes, bounds = shingle_sets(block, width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            keys, digest = np.zeros((len(block), bands), np.uint64), np.zeros(len(block), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                rows = signatures(hashes, starts, bands * per_band).reshape(len(full), bands, 2 * per_band)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands)).copy()
                for k in range(2 * per_band):
                    key = _mix(key * np.uint64(_BASE) + rows[:, :, k])
                keys[full] = key
                digest[full] = _mix(np.add.reduceat(_mix(hashes + np.uint64(7)), starts))
            here = batch.slice(at, len(block))
            ends = np.arange(0, len(block) * bands + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    here.column("file"),
                    here.column("row"),
                    here.column("doc_id"),
                    pa.array(sizes),
                    pa.array(digest.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["file", "row", "doc_id", "n_shingles", "node", "bands"],
            )


def parity_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per set, whether each of ``SKETCH_BITS`` classes of shingles has an odd number of members, as 64-bit words.

    Two sketches differ in at most as many bits as the sets have shingles
    that are not in both.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bit = (_mix(hashes + np.uint64(11)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(owner * SKETCH_BITS + bit, minlength=(len(bounds) - 1) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_BITS // 64)


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, block in _in_blocks(batch.column("text")):
            hashes, bounds = shingle_sets(block, width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").slice(at, len(block)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64))),
                    pa.array(list(parity_sketches(hashes, bounds)), pa.list_(pa.int64())),
                ],
                ["node", "shingles", "sketch"],
            )


def connected(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (columns ``a`` and ``b``): the smallest node it reaches.

    Every step takes the smallest label among the neighbours and then the
    label of that label, so paths halve each time. Labels stay in stored
    tables; only the number of changes reaches the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component"))
    labels = stored(labels, "components")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        lower = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        following = lower.join(roots, "component", "left").select("node", F.least("component", "root").alias("component"))
        following = stored(following, "components")
        changed = following.join(labels.withColumnRenamed("component", "old"), "node").where("component <> old")
        if changed.isEmpty():
            return following
        labels = following


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets have ``100 * intersection >= percent * union``."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(b, "b").join(a, "a").where(100 * shared >= percent * union).select("a", "b")


def _rare_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (``key``, ``node``, ``n``, ``own``) that put every linked pair in one bucket.

    Shingles are ordered from rare to frequent. Sets alike enough to be
    linked share one of the first ``n - ceil(n * percent / 100) + 1`` of
    theirs, so a class is listed under these only, and not under those that
    no other class has. ``own`` is the share of the latter: small for texts
    in the middle of a group, large for its stragglers.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    frequency = each.groupBy("key").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    shared = each.join(frequency, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("classes", "key"))).alias("keys"))
    unshared = F.col("n") - F.size("keys")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - unshared
    listed = shared.where(first > 0).select("node", "n", (unshared / F.col("n")).alias("own"), F.explode(F.slice("keys", F.lit(1), first.cast("int"))).alias("k"))
    return listed.select(F.col("k.key").alias("key"), "node", "n", "own")


def _star(members: DataFrame, order: Column) -> DataFrame:
    """Pairs of the first member of every bucket, by ``order``, with all members of other components."""
    first = members.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node", "n", "component")).alias("first"))
    pairs = members.join(first, "key").where("component <> first.component")
    return pairs.select(F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.n").alias("n_a"), F.col("n").alias("n_b"))


def _within(members: DataFrame) -> DataFrame:
    """Pairs of members of one bucket that are in different components."""
    a, b = ([F.col("key"), *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "component")]] for side in "ab")
    pairs = members.select(*a).join(members.select(*b), "key").where("node_a < node_b AND component_a <> component_b")
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "n_a", "n_b")


def _left_over(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one bucket that are in different components and may be linked.

    One of such a pair is outside the bucket's largest component, so members
    of that one are not compared among themselves. Sketches rule out most
    other pairs without reading the sets, and never a linked one.
    """
    counts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("members"))
    largest = counts.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    members = members.join(sets.select("node", "sketch"), "node").join(largest, "key")
    a, b = ([F.col("key"), *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "component", "sketch")]] for side in "ab")
    pairs = members.where("component <> largest").select(*a).join(members.select(*b), "key").where("component_a <> component_b")
    words = range(SKETCH_BITS // 64)
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in words), F.lit(0))
    pairs = pairs.where((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "n_a", "n_b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, per_band: int = PERMUTATIONS_PER_BAND) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: ``file``, ``row``, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` it reaches) and
    ``kept`` (true for one row of each component). Texts without words are
    never linked. A pair at the threshold is missed with a probability of
    about ``(1 - similarity ** (2 * per_band)) ** bands``.
    """
    docs = on_files(docs)
    features = stored(
        texts(docs).mapInArrow(
            partial(_features, width=width, bands=bands, per_band=per_band),
            "file long, row long, doc_id long, n_shingles long, node long, bands array<long>",
        ),
        "shingle-features",
    )
    keyed = features.where("n_shingles > 0").select("node", F.explode("bands").alias("key")).distinct()
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    candidates = keyed.join(crowded, "key").select("node").distinct()
    first = features.join(candidates, "node").groupBy("node").agg(F.min(F.struct("file", "row")).alias("at"))
    sets = texts(docs).join(first.select("node", "at.file", "at.row"), ["file", "row"]).select("node", "text")
    sets = stored(sets.mapInArrow(partial(_full_sets, width=width), "node long, shingles array<long>, sketch array<long>"), "shingle-sets")

    buckets = _rare_buckets(sets, percent)
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(sizes, "key").withColumn("component", F.col("node")), "buckets")
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return stored(_confirmed(pairs, sets, percent), "links")

    links = linked(_star(members, F.col("own")))
    components, attempt = connected(links), 0
    while True:
        attempt += 1
        labelled = members.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        members = stored(labelled.join(mixed.select("key"), "key", "left_semi"), "buckets")
        pairs = _star(members.where(F.col("size") > SMALL_BUCKET), F.xxhash64("node", F.lit(attempt)))
        if attempt == 1:
            pairs = pairs.union(_within(members.where(F.col("size") <= SMALL_BUCKET)))
        more = linked(pairs)
        settled = more.isEmpty()
        if settled:
            more = linked(_left_over(members.where(F.col("size") > SMALL_BUCKET), sets, percent))
        if not more.isEmpty():
            links = links.union(more)
            components = connected(links)
        if settled:
            break
    found = features.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = found.withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
    lowest = found.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct("doc_id", "file", "row")).alias("keeper"), F.count(F.lit(1)).alias("size")
    )
    grouped = found.join(lowest.where("size > 1"), "component", "left")
    alone = F.col("keeper").isNull()
    return grouped.select(
        "file",
        "row",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (alone | (F.struct("file", "row") == F.struct("keeper.file", "keeper.row"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component, all columns kept."""
    docs = on_files(docs)
    dropped = near_duplicates(docs, width, percent).where("NOT kept").select("file", "row")
    return restored(located(docs).join(dropped, ["file", "row"], "left_anti"), docs.columns)
