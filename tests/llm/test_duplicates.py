import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tourlake.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tourlake.llm.near_dedup import SMALL_BUCKET, drop_near_duplicates, near_duplicates, parity_sketches, shingle_sets

SCHEMA = "doc_id long, text string, lang string, keep_id string, file string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], SCHEMA)


def brute_components(rows, width, percent):
    """Component of every row number, by comparing all pairs that share a shingle."""
    sets, holders = [], defaultdict(list)
    for n, (_, text) in enumerate(rows):
        words = (text or "").encode().lower().split()
        whole = {tuple(words)} if words else set()
        sets.append({tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if len(words) >= width else whole)
        for shingle in sets[-1]:
            holders[shingle].append(n)
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, own in enumerate(sets):
        for other, shared in Counter(m for s in own for m in holders[s] if m < n).items():
            if 100 * shared >= percent * (len(own) + len(sets[other]) - shared):
                parent[root(n)] = root(other)
    lowest = {}
    for n, (doc_id, _) in enumerate(rows):
        lowest[root(n)] = min(lowest.get(root(n), doc_id), doc_id)
    return [(doc_id, len(sets[n]), lowest[root(n)]) for n, (doc_id, _) in enumerate(rows)]


def edited_copies(n_groups, copies, seed=5):
    """Made-up texts in groups: a base text, and copies with a few words changed each."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    rows = []
    for _ in range(n_groups):
        base = [word() for _ in range(120)]
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randint(0, 7)):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    draw.shuffle(rows)
    return rows


ODD = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE "), (905, "one two"), (905, "one two"), (906, "x " * 50_000)]


def test_near_duplicates_match_brute_force(spark):
    rows = edited_copies(6, 40) + ODD
    found = near_duplicates(table(spark, rows), width=3, percent=85).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == Counter(brute_components(rows, 3, 85))
    assert sum(r["kept"] for r in found) == sum(1 for r in set(brute_components(rows, 3, 85)) if r[0] == r[2])


def test_groups_beyond_a_small_bucket_lose_no_link(spark):
    rows = edited_copies(2, SMALL_BUCKET * 2, seed=6)
    found = near_duplicates(table(spark, rows), width=3, percent=85).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == Counter(brute_components(rows, 3, 85))


def test_sketches_never_differ_more_than_the_sets():
    hashes, bounds = shingle_sets([text.encode() for _, text in edited_copies(3, 10)] + [b"", b"one"], 3)
    sketches = parity_sketches(hashes, bounds)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    for a, sketch_a in zip(sets, sketches, strict=True):
        for b, sketch_b in zip(sets, sketches, strict=True):
            assert np.bitwise_count((sketch_a ^ sketch_b).view(np.uint64)).sum() <= len(a ^ b)


def test_near_duplicates_of_a_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = near_duplicates(docs, width=5, percent=80).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter(brute_components(rows, 5, 80))


def test_one_document_of_each_near_group_stays_with_all_columns(spark):
    docs = table(spark, edited_copies(2, 10) + ODD)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {900, 901, 902, 903, 905, 906} <= {r["doc_id"] for r in kept.collect()}
    assert kept.where("doc_id = 905").count() == 1


EXACT = [(5, "a b"), (3, "ab"), (4, "a\tb "), (9, None), (8, ""), (7, " "), (1, "AB"), (2, "é"), (2, "é"), (6, "y" * 200_000)]


def expected_groups():
    groups = defaultdict(list)
    for doc_id, text in EXACT:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    return Counter((doc_id, min(g)[1], len(g)) for g in groups.values() for _, doc_id in g)


def test_exact_groups(spark):
    found = duplicate_groups(table(spark, EXACT)).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected_groups()
    assert sum(r["kept"] for r in found) == 5


def test_full_texts_settle_colliding_digests(spark):
    """With a digest that is the same for every text, only the full comparison tells groups apart."""
    found = duplicate_groups(table(spark, EXACT), digest=lambda text: F.lit(b"same")).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected_groups()


def test_state_carries_over_between_batches(spark):
    docs = table(spark, EXACT).repartition(5)
    found = duplicate_groups(docs, files_per_batch=1).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected_groups()


def test_empty_tables(spark):
    docs = table(spark, [])
    assert duplicate_groups(docs).count() == 0
    assert drop_exact_duplicates(docs).schema == docs.schema
    assert near_duplicates(docs).count() == 0
