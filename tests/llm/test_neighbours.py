import numpy as np

from tourlake.llm.neighbours import nearest_neighbours


def brute(rows, every, k):
    usable = [(n, i, np.array(v, float)) for n, (i, v) in enumerate(rows) if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for n, i, v in usable:
        if i % every == 0:
            near = sorted((float(np.sqrt(((w - v) ** 2).sum())), j) for m, j, w in usable if m != n)
            found.setdefault(i, []).append([j for _, j in near[:k]])
    return found


def test_recall_against_brute_force(spark):
    """Made-up vectors, a third of them equal, in several blocks."""
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1_500, 16))
    vectors[::3] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(10_000, None), (10_010, [0.0] * 16), (10_020, [float("nan")] * 16), (10_030, [None] + [1.0] * 15), (None, [1.0] * 16)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    found = {}
    for r in nearest_neighbours(docs, every=50, vectors_per_block=400, queries_per_block=20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    expected = {i: lists[0] for i, lists in brute(rows, 50, 10).items()}
    assert found.keys() == expected.keys()
    assert sum(len(set(found[i]) & set(expected[i])) for i in found) >= 0.95 * sum(map(len, expected.values()))
    assert found[0] == expected[0]  # nearest are equal vectors: ties by id


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    three = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0])], schema)
    assert [(r["rank"], r["vec_id"]) for r in nearest_neighbours(three).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_neighbours(spark.createDataFrame([], schema)).count() == 0
