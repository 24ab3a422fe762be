"""Toxic passages by maximum-scoring segments.

Each word has a score: the logarithm of how much likelier it is in toxic than
in clean documents, smoothed by a Dirichlet prior that follows the whole
corpus.  A word without a significant score of its own takes that of its first
letters, so that rare and inflected forms count; all others share one slightly
negative score.
A passage scores the sum of its words, and one linear scan finds every passage
that can't be made better by growing or shrinking it.

In clean text of ``n`` words the best such sum follows an extreme-value law:
P(best >= s) = 1 - exp(-K n e^-s).  (The decay is one because the scores are
logarithms of likelihood ratios; K is fitted on clean documents.)  The law tells
significant passages from chance, for texts of any length.  A document's
evidence, summed over its passages, becomes a probability by a logistic curve
fitted on documents that the word scores haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.llm import words as W
from newsriver.llm.decontaminate import find
from newsriver.llm.labels import labelled
from newsriver.llm.rows import map_texts, stored
from newsriver.session import ship_package

#: Weight of the prior, as a share of all counts.
PRIOR = 0.1
#: Standard errors that a word's log-odds must be above zero, and the least that they must be themselves.
SIGNIFICANT, TELLING = 3.9, 1.5
#: Documents of the toxic class that must hold a word: this many, and this share.  So the word list has at most
#: (distinct words in a toxic document on average) / MIN_SHARE entries, however large the corpus is.
MIN_DOCUMENTS, MIN_SHARE = 4, 1e-4
#: Score of every other word: a passage ends where telling words are more than about a hundred words apart.
OTHER = -0.05
#: Chance under which a passage counts as significant.
CHANCE = 0.01
#: Fold whose labels fit K and the logistic curve instead of the words.
CALIBRATION_FOLD = 4

#: Bytes in the beginnings of words that have scores too, longest first.
BEGINNINGS = (5, 4)

FIELDS = "n_words long, evidence double, score double, passages array<struct<first:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    words: np.ndarray
    scores: np.ndarray
    other: float
    k: float = 1.0
    slope: float = 1.0
    middle: float = 5.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -50, 50)))

    def find(self, texts: pa.Array) -> list:
        """Values of ``FIELDS`` for each text."""
        n_words, evidence, passages = [], [], []
        for block in W.blocks(texts, W.ALPHANUMERIC):
            bounds = block.bounds
            at = find(self.words, block.hashes)
            for start in W.beginnings(block, BEGINNINGS[::-1])[::-1]:
                at = np.where(at < len(self.words), at, find(self.words, start))
            hits = np.flatnonzero(at < len(self.words))
            cuts = np.searchsorted(hits, bounds)
            for r, n in enumerate(np.diff(bounds).tolist()):
                own = hits[cuts[r]:cuts[r + 1]]
                best = maximal_segments((own - bounds[r]).tolist(), self.scores[at[own]].tolist(), self.other)
                chance = np.log(self.k * max(n, 1))
                found = [(a, b, s) for a, b, s in best if s - chance >= -np.log(CHANCE)]
                # Without any telling word there is no evidence, however short the text.
                top = max((s - chance for _, _, s in best), default=0.0)
                n_words.append(n)
                evidence.append(float(max(0.0, top, sum(s - chance for _, _, s in found))))
                passages.append([{"first": a, "end": b, "score": s} for a, b, s in found])
        return [n_words, evidence, self.probability(np.array(evidence)).tolist(), passages]


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as (first, end, score), of a text whose words score ``other`` except at ``places``.

    One pass with a stack of candidate segments and the running sums before and
    after each (Ruzzo and Tompa, 1999).
    """
    found: list[tuple[float, float, int, int]] = []
    total, last = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        total += other * (place - last)
        before, total, last = total, total + score, place + 1
        if score <= 0:
            continue
        segment = (before, total, place, place + 1)
        while True:
            held = []
            while found and found[-1][0] >= segment[0]:
                held.append(found.pop())
            if not found or found[-1][1] >= segment[1]:
                found += [*reversed(held), segment]
                break
            start = found.pop()
            segment = (start[0], segment[1], start[2], segment[3])
    return [(a, b, right - left) for left, right, a, b in found]


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Word scores and calibration from the labelled documents outside the held-out fold.

    Only the words and labels of these documents are used.  Near copies with
    the same label share the weight of one document, or else every word of an
    often copied toxic text would look toxic.  Without labels of both kinds the
    model finds nothing toxic.
    """
    texts = documents.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("string").alias("text"))
    known = labelled(texts, labels, label, key)
    taught = known.filter(F.col("fold") != CALIBRATION_FOLD)
    weights = copy_weights(taught, key).withColumnRenamed(key, "copy")
    taught = taught.join(weights, taught[key] == weights["copy"], "left").select("text", "label", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    model = word_scores(taught)
    return calibrated(model, known.filter(F.col("fold") == CALIBRATION_FOLD).select("text", "label"))


def copy_weights(taught: DataFrame, key: str) -> DataFrame:
    """``(key, weight)`` for every text that has near copies with its label: one divided by their number.

    Near copies mostly have the same least shingle of three words.  Of shorter
    texts all words count.
    """

    def least(texts: pa.Array) -> list:
        found = []
        for block in W.blocks(texts, W.ALPHANUMERIC):
            every, bounds = {n: W.shingles(block.hashes, n) for n in (1, 2, 3)}, block.bounds.tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                n = min(3, b - a)
                found.append(int(every[n][a:b - n + 1].min() >> np.uint64(1)) if n else None)
        return [found]

    signed = map_texts(taught, lambda: least, "shingle long", keep=[key, "label"]).filter("found.shingle is not null")
    signed = stored(signed.select(f"row.{key}", "row.label", "found.shingle"), "least_shingles")
    groups = stored(signed.groupBy("shingle", "label").agg((1 / F.count(F.lit(1))).alias("weight")).filter("weight < 1"), "near_copies")
    return signed.join(groups, ["shingle", "label"]).groupBy(key).agg(F.min("weight").alias("weight"))


def word_scores(known: DataFrame) -> ToxicityModel:
    """Log-odds of each word that tells toxic from clean documents, counted once in a document, by the documents' ``weight``."""
    ship_package(known.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch.column("weight").to_numpy(zero_copy_only=False)
            toxic = weight * (batch.column("label").to_numpy(zero_copy_only=False) == 1)
            for block in W.blocks(batch.column("text"), W.ALPHANUMERIC):
                keys = np.concatenate([block.hashes, *W.beginnings(block, BEGINNINGS[::-1])])
                each = distinct_pairs(keys, np.tile(block.row, 1 + len(BEGINNINGS)))
                at = block.first + each[:, 1].astype(np.int64)
                word, start = np.unique(each[:, 0], return_index=True)
                total, n = (np.add.reduceat(w[at], start) if len(start) else np.zeros(0) for w in (weight, toxic))
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n), pa.array(total - n)], ["word", "toxic", "clean"])

    counts = known.mapInArrow(count, "word long, toxic double, clean double").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(counts, "word_counts")
    n_toxic, n_clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), OTHER)
    toxic_documents = known.filter("label = 1").agg(F.sum("weight")).first()[0]
    prior = PRIOR * (F.col("toxic") + F.col("clean"))
    odds = lambda n, of: F.log((n + prior) / (F.lit(float(of)) * (1 + PRIOR)))
    ratio = odds(F.col("toxic"), n_toxic) - odds(F.col("clean"), n_clean)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    telling = (counts.filter(F.col("toxic") >= max(MIN_DOCUMENTS, MIN_SHARE * toxic_documents))
               .select("word", "toxic", "clean", ratio.alias("score"), (ratio / error).alias("z"))
               .filter((F.col("z") >= SIGNIFICANT) & (F.col("score") >= TELLING)).toArrow())
    words, score = telling["word"].to_numpy().view(np.uint64), telling["score"].to_numpy()
    order = np.argsort(words)
    return ToxicityModel(words[order], score[order], OTHER)


def distinct_pairs(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The distinct pairs, as two columns sorted by key and row."""
    order = np.lexsort((rows, keys))
    pairs = np.column_stack([keys[order], rows[order].astype(np.uint64)])
    return pairs[np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(1)])] if len(pairs) else pairs


def calibrated(model: ToxicityModel, known: DataFrame) -> ToxicityModel:
    """Fit K on clean documents, then the logistic curve on all, from sums and a histogram of the evidence."""
    found = map_texts(known, lambda: model.find, FIELDS, keep=["label"])
    best = F.coalesce(F.array_max(F.transform("found.passages", lambda p: p["score"])), F.lit(0.0))
    clean = found.filter("row.label = 0").agg(F.count(F.lit(1)).alias("n"), F.sum(F.greatest(F.lit(1), "found.n_words") * F.exp(-best)).alias("sum")).first()
    if clean["sum"]:
        model.k = clean["n"] / clean["sum"]
    found = map_texts(known, lambda: model.find, FIELDS, keep=["label"])
    bins = (found.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(60.0), "found.evidence")), 1).alias("x"))
            .agg(F.sum("row.label").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas())
    if len(bins):
        model.slope, model.middle = logistic(bins["x"].to_numpy(float), bins["toxic"].to_numpy(float), bins["n"].to_numpy(float))
    return model


def logistic(x: np.ndarray, positive: np.ndarray, n: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and middle of the likeliest rising curve through ``positive`` of ``n`` cases at each ``x``.

    Newton's method on standardized values, with steps halved until they help;
    ``ridge`` keeps the slope finite where a threshold separates the classes.
    """
    mean = np.average(x, weights=n)
    scale = max(np.sqrt(np.average((x - mean) ** 2, weights=n)), 1e-3)
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    penalty = ridge * np.array([1.0, 0.1])

    def loss(beta: np.ndarray) -> float:
        z = design @ beta
        return float((n * np.logaddexp(0, z) - positive * z).sum() + (penalty * beta ** 2).sum() / 2)

    beta = np.array([1.0, np.log((positive.sum() + 0.5) / (n.sum() - positive.sum() + 0.5))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + np.diag(penalty) + 1e-9 * np.eye(2),
                               design.T @ (positive - n * p) - penalty * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    slope = max(float(beta[0]), 0.05) / scale
    return slope, float(mean - beta[1] / slope)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """For each row of ``documents``: ``row`` (its columns) and ``found``, with the values named in ``FIELDS``.

    ``score`` is the probability that the text is toxic, and ``passages`` are its
    significant toxic passages as ranges of words.  Null and empty texts have no
    words and the lowest score of all.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, lambda: shared.value.find, FIELDS, text, keep)
