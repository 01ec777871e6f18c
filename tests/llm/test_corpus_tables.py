"""Search, source divergence and sharding against plain versions of themselves."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tourlake.llm import divergence, search, sharding

SCHEMA = "doc_id long, text string, lang string, source string, term string, score double, bytes long"
WORDS = ["the", "Sea", "über", "a1", "x", "Hotel", "ship", "ñ", "中文", "cabin", "port", "42"]


def documents(spark, n=400, seed=3):
    """Made-up documents: null and empty texts, repeated rows, one very long text, one source with a third of the rows."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        text = draw.choice(["", None, "?! --"]) if i % 23 == 0 else " ".join(draw.choices(WORDS, range(1, 13), k=draw.randint(1, 60)))
        source = "big" if i % 3 == 0 else draw.choice([None, "", "s1", "s2", "é"])
        rows.append((i, text, draw.choice(["en", "de", None]), source, "t", 1.0, 5))
    rows += [(n, "Sea-ship,PORT " * 20_000, "en", "s1", "t", 1.0, 5), (n + 1, "lone words here", "fi", "s3", "t", 1.0, 5), (n + 2, None, "fi", "s4", "t", 1.0, 5)]
    rows += [(n + 3 + i, "cabin port port", "en", "big", "t", 1.0, 5) for i in range(50)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def expected_ranking(rows, items, k):
    found = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(r[1]))) for r in rows]
    n, length = sum(bool(c) for c in found), sum(sum(c.values()) for c in found)
    df = Counter(t for c in found for t in c)
    result = []
    for item, text in items:
        scores = []
        query = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        for row, c in zip(rows, found):
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in query if c[t]
            )
            if score > 0:
                scores.append((-score, row[0]))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_ranking_equals_the_scores_of_all_documents(spark):
    rows, docs = documents(spark)
    items = [(1, "The sea, the SEA and a ship"), (2, "中文 ñ port 42"), (3, None), (4, "nowhere"), (5, "cabin Cabin hotel x"), (6, "lone")]
    table = spark.createDataFrame(items + [items[0]], "item_id long, text string")
    for query_bytes in (1_000_000, 20):  # one pass, and one for each query
        found = search.best_documents(docs, table, 7, query_bytes)
        assert sorted(map(tuple, found.collect())) == expected_ranking(rows, items, 7)
    assert search.best_documents(docs, table.limit(0)).count() == 0
    assert search.best_documents(docs.limit(0), table).count() == 0


def expected_divergence(rows, least, top):
    groups, df = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        groups[lang or "", source or ""].update(found)
        df[lang or ""].update(set(found))
    result = []
    for lang in df:
        kept = [t for t, n in df[lang].items() if n >= least]
        counts = {s: c for (l, s), c in groups.items() if l == lang}
        counts[None] = sum(counts.values(), Counter())
        p = {}
        for s, c in counts.items():
            total = sum(c[t] for t in kept) + 2 * len(kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}
        price = lambda a, b: (a - b) ** 2 // (a + b)
        for s in counts.keys() - {None}:
            pairs = [(-sum(price(p[s][t], p[o][t]) for t in kept), o) for o in counts.keys() - {None, s}]
            telling = [(-price(p[s][t], p[None][t]), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                result += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def test_divergence_equals_that_of_single_terms(spark, monkeypatch):
    rows, docs = documents(spark)
    monkeypatch.setattr(divergence, "_BLOCK", 3)
    found = divergence.divergence(docs, least_docs=10, top=4).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, 10, 4)
    assert divergence.divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("panel", [1_024, 7])
def test_products_of_indicators_price_every_pair_of_columns(panel):
    draw = np.random.default_rng(5)
    counts = draw.poisson(draw.gamma(0.3, 20, (3_000, 1)), (3_000, 6))
    totals = counts.sum(0) + 6_000
    p = 1 + 10**9 * (counts + 2) // totals
    expected = [[((p[:, a] - p[:, b]) ** 2 // (p[:, a] + p[:, b])).sum() for b in range(6)] for a in range(6)]
    assert divergence.divergences(counts, totals, panel).tolist() == np.array(expected).tolist()


def test_shares_of_large_counts_do_not_overflow():
    count, total = 60_000_000_000, 9_000_000_000_000
    assert divergence._shares(np.array([count]), np.int64(total)).tolist() == [1 + 10**9 * (count + 2) // total]


def test_shards_have_equal_sizes_and_no_gaps(spark, scratch):
    rows, docs = documents(spark, 3_000)
    rows[3_000:3_001] = []  # a text larger than a shard
    docs = docs.where("doc_id != 3000")
    found = sharding.sharded(docs, sharding.SlotMap(spark, f"{scratch}/map"), 5).toPandas()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert dict(zip(found["doc_id"], found["size"])) == {i: len(t) + 8 for i, t in texts.items()}
    assert dict(zip(found["doc_id"], found["text_crc32"])) == {i: zlib.crc32(t) for i, t in texts.items()}
    sizes = found.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == [0, 1, 2, 3, 4]
    assert sizes.max() - sizes.min() <= found.groupby("virtual_slot")["size"].sum().max()
    for _, places in found.groupby("shard")["slot"]:
        assert sorted(places) == list(range(len(places)))


def test_a_new_shard_takes_slots_and_leaves_the_others(spark, scratch):
    _, docs = documents(spark, 3_000)
    slot_map = sharding.SlotMap(spark, f"{scratch}/map")
    sizes = sharding.measured(sharding.records(docs.where("doc_id != 3000"))).cache()
    versions = [slot_map.rebalance(sizes, shards) for shards in (4, 4, 5, 3)]
    first, again, grown, shrunk = (dict(slot_map.read(v).select("virtual_slot", "shard").collect()) for v in versions)
    assert first == again
    moved = {s for s in first if first[s] != grown[s]}
    bytes_of = dict(sizes.select("virtual_slot", "bytes").collect())
    assert sum(bytes_of[s] for s in moved) < 1.1 * sum(bytes_of.values()) / 5
    assert sum(bytes_of[s] for s in moved if grown[s] != 4) < 0.03 * sum(bytes_of.values())
    assert all(shrunk[s] == grown[s] for s in grown if grown[s] < 3) and set(shrunk.values()) == {0, 1, 2}


def test_repeated_and_missing_ids_are_placed_once_each(spark, scratch):
    docs = spark.createDataFrame([(1, "a")] * 30 + [(None, None)] * 20, "doc_id long, text string")
    found = sharding.sharded(docs, sharding.SlotMap(spark, f"{scratch}/map"), 2)
    assert found.select("shard", "slot").distinct().count() == 50
    assert sharding.sharded(docs.limit(0), sharding.SlotMap(spark, f"{scratch}/empty"), 2).count() == 0
