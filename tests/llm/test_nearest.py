import numpy as np
import pytest
from pyspark.sql import functions as F

from newsriver.llm import nearest
from newsriver.sources.tables import read_table


def product(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += float(x) * float(y)
    return total


def exact(rows, k):
    """The k nearest by comparing each query with every row."""
    out = {}
    for q, a, is_query in rows:
        if is_query:
            scores = sorted((-product(a, b), v) for v, b, _ in rows if v != q)
            out[q] = [(v, -s) for s, v in scores[:k]]
    return out


def test_recall_on_the_whole_table(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    expected = exact([(r.vec_id, r.embedding, r.vec_id % 20 == 0) for r in table.collect()], 20)
    found = {}
    for r in nearest.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(expected) and all(len(v) == 20 for v in found.values())
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)


@pytest.mark.parametrize("spread", ["one long", "all differ"])
def test_recall_with_unequal_lengths(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "FEW", 50)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 1500)] + 0.7 * rng.normal(size=(1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors *= np.where(np.arange(1500) == 7, 10, 1)[:, None] if spread == "one long" else np.exp(rng.normal(0, 0.5, 1500))[:, None]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.search(frame, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    expected = np.argsort(-scores, axis=1)[:, :20]
    assert all(len(found[20 * i]) == 20 for i in range(75))
    assert sum(len(found[20 * i] & set(e.tolist())) for i, e in enumerate(expected)) >= 0.9 * 20 * 75


@pytest.mark.parametrize("few", [0, 2000])
@pytest.mark.parametrize("n", [15, 60])
def test_every_query_gets_its_neighbours(spark, monkeypatch, few, n):
    monkeypatch.setattr(nearest, "FEW", few)
    monkeypatch.setattr(nearest, "PART", 7)
    # All but the first lie on the far side of it, where it doesn't look.
    rng = np.random.default_rng(6)
    rows = [(i, (np.eye(64)[0] * (-1 if i else 1) + rng.normal(size=64) * 0.01).tolist()) for i in range(n)]
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 3).collect()
    expected = exact([(i, v, i < 3) for i, v in rows], 20)
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == expected[0]
    assert len(found) == 3 * min(20, n - 1)


def test_odd_vectors_and_large_groups_of_copies(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART", 7)
    rng = np.random.default_rng(2)
    one = rng.normal(size=5)
    rows = [(i, (one if i % 3 else one + rng.normal(size=5) * 0.01).tolist()) for i in range(60)]
    rows += [(100, None), (101, [0.0] * 5), (102, [1.0, None, 0.0, 0.0, 0.0]), (103, [float("nan")] * 5), (104, [float("inf")] * 5), (105, [1.0]),
             (None, one.tolist()), (1, one.tolist())]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, rank int")
    found = nearest.search(frame, F.col("vec_id").isin(1, 3, 100, 103), k=4).collect()
    expected = exact([(i, v, i in (1, 3)) for i, v in rows[:60]], 4)
    assert {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (1, 3)} == expected
    assert len(found) == 8
    assert nearest.search(frame.limit(0), F.col("vec_id") == 1).count() == 0
    assert nearest.search(frame.filter("vec_id = 1"), F.col("vec_id") == 1).count() == 0


def test_hadamard_transform_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(3, 16))
    assert np.allclose((nearest.hadamard(x) ** 2).sum(1), (x ** 2).sum(1))
    assert np.allclose(nearest.hadamard(nearest.hadamard(x)), x)
