import math
import random

import pytest

from newsriver.llm import toxicity
from newsriver.llm.labels import fold
from newsriver.sources.tables import read_table
from pyspark.sql import functions as F


def test_segments_match_all_pairs():
    """Each found segment is the best one among all that overlap it or lie in between."""
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-3.0, -1.0, -0.5, 1.0, 2.0]) for _ in range(rng.randrange(12))]
        found = toxicity.maximal_segments(list(range(len(scores))), scores, -0.5)
        total = lambda a, b: sum(scores[a:b])
        best = max((total(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))
        covered = [i for a, b, _ in found for i in range(a, b)]
        assert len(covered) == len(set(covered))
        assert {i for i, s in enumerate(scores) if s > 0} <= set(covered)
        for a, b, s in found:
            assert s == pytest.approx(total(a, b))
            assert all(total(a, i) > 0 and total(i, b) > 0 for i in range(a + 1, b))


def test_gaps_between_telling_words_count():
    assert toxicity.maximal_segments([10, 20], [5.0, 5.0], -0.1) == [(10, 21, pytest.approx(9.1))]
    assert len(toxicity.maximal_segments([10, 200], [5.0, 5.0], -0.1)) == 2


def test_held_out_documents(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = toxicity.train(documents, labels)
    found = toxicity.score(documents, model, keep=["doc_id"]).select("row.doc_id", "found.*")
    held = found.join(labels, "doc_id").filter(fold(F.col("doc_id")) == 0).select("toxic", "score", "passages").collect()
    right = [r for r in held if (r.score >= 0.5) == (r.toxic == 1)]
    assert len(right) >= 0.9 * len(held)
    assert sum(bool(r.passages) for r in held if r.toxic == 0) <= 0.1 * len(held)
    odd = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "idiot " * 50, 3), (4, "x " * 30000, 4)], "doc_id long, text string, score int")
    scores = {r.row.score: r.found.score for r in toxicity.score(odd, model).collect()}
    assert scores[3] > 0.9 and max(scores[1], scores[2], scores[4]) < 0.5
    assert toxicity.score(odd.limit(0), model).count() == 0


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    assert {r.found.score >= 0.5 for r in toxicity.score(documents, model).collect()} == {False}


def test_copies_share_a_weight_and_no_text_is_left_out(spark):
    copy = "the same few words again"
    rows = [(1, copy, 1), (2, copy, 1), (3, copy, 0), (4, copy + " and more", 1), (5, "two words", 1), (6, "two words", 1), (7, "one", 0), (8, "", 0), (9, None, 1)]
    taught = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = {r.doc_id: r.weight for r in toxicity.copy_weights(taught, "doc_id").collect()}
    assert weights[1] == weights[2] and weights[5] == weights[6] == 0.5 and not {3, 7, 8, 9} & set(weights)


def test_word_scores_by_hand(spark):
    """Words invented for the test: ``vile`` in 20 of 20 toxic texts and 1 of 40 clean ones."""
    rows = [(f"vile words {i}", 1, 1.0) for i in range(18)] + [("vile words", 1, 0.5)] * 4 + [(f"clean words {i}", 0, 1.0) for i in range(39)] + [("vile words", 0, 1.0)]
    model = toxicity.word_scores(spark.createDataFrame(rows, "text string, label int, weight double"))
    total = {k: sum(w * len(set(t.split()) | {(n, x[:n]) for x in t.split() for n in toxicity.BEGINNINGS if len(x) >= n}) for t, y, w in rows if y == k) for k in (0, 1)}
    vile = (math.log((20 + 0.1 * 21) / (total[1] * 1.1)) - math.log((1 + 0.1 * 21) / (total[0] * 1.1)))
    assert any(s == pytest.approx(vile, abs=1e-6) for s in model.scores.tolist())
