"""A quality classifier on document statistics.

Each text is measured once: lengths, characters, words, repetition.  Random
Fourier features turn these numbers into a finite approximation of a Gaussian
kernel, on which ridge regression is linear.  Its normal equations are sums
over documents: every partition adds up its own, and only the sums meet.
Isotonic regression on a histogram of the scores makes them probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from newsriver.llm import words as W
from newsriver.llm.labels import labelled
from newsriver.llm.rows import map_texts
from newsriver.session import ship_package

STATISTICS = ["log_words", "word_length", "long_words", "new_words", "commonest_word", "repeated_word", "upper", "capitals", "digits",
              "marks", "symbols", "marked_words", "lone_marks", "beyond_ascii", "line_words", "short_lines", "repeated_pairs"]
FEATURES = 256
RIDGE = 1e-2
SEED = 7

_CLASS = {name: np.isin(np.arange(256), [ord(c) for c in chars]) for name, chars in (
    ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digits", "0123456789"), ("marks", ".,;:!?'\"()-"), ("symbols", "#$%&*+/<=>@[\\]^_`{|}~"))}
_CLASS["beyond_ascii"] = np.arange(256) >= 128


def measure(texts: pa.Array) -> list:
    """``STATISTICS`` of every text; all zero for a text without words."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for b in W.blocks(texts, W.NOT_SPACE):
        if not len(b.row):
            continue
        n = np.bincount(b.row, minlength=b.size).astype(float)
        per_word = lambda x: np.bincount(b.row, x, minlength=b.size) / np.maximum(n, 1)
        length = (b.end - b.start).astype(float)
        size = np.maximum(np.bincount(b.row, length, minlength=b.size), 1)
        of_class = {}
        for name, member in _CLASS.items():
            sums = np.concatenate([[0], np.cumsum(member[b.data])])
            of_class[name] = sums[b.end] - sums[b.start]
        share = lambda name: np.bincount(b.row, of_class[name], minlength=b.size) / size
        odd = of_class["marks"] + of_class["symbols"]
        again = np.concatenate([[False], (b.hashes[1:] == b.hashes[:-1]) & (b.row[1:] == b.row[:-1])])
        keys = W.mix(b.hashes ^ W.mix(b.row.astype(np.uint64)))
        pairs = np.concatenate([W.shingles(keys, 2), keys[-1:]])
        distinct = lambda k: (lambda u, first, c: (np.bincount(b.row[first], minlength=b.size), first, c))(*np.unique(k, return_index=True, return_counts=True))
        n_words, first, count = distinct(keys)
        commonest = np.zeros(b.size)
        np.maximum.at(commonest, b.row[first], count)
        breaks = np.concatenate([[0], np.cumsum(b.data == 10)])
        line = breaks[b.start]
        new_line = np.concatenate([[True], (line[1:] != line[:-1]) | (b.row[1:] != b.row[:-1])])
        lines = np.bincount(b.row[new_line], minlength=b.size)
        in_line = np.diff(np.append(np.flatnonzero(new_line), len(b.row)))
        rows = np.column_stack([
            np.log1p(n), per_word(length), per_word(length > 12), n_words / np.maximum(n, 1), commonest / np.maximum(n, 1), per_word(again),
            share("upper"), per_word(of_class["upper"] >= np.maximum(2, length / 2)), share("digits"), share("marks"), share("symbols"),
            per_word(odd >= 2), per_word(odd == length), share("beyond_ascii"), np.log1p(n / np.maximum(lines, 1)),
            np.bincount(b.row[new_line], in_line < 4, minlength=b.size) / np.maximum(lines, 1),
            1 - distinct(pairs)[0] / np.maximum(n, 1)])
        out[b.first:b.first + b.size] = np.where(n[:, None] > 0, rows, 0)
    return [pa.array(list(out.astype(np.float32)), pa.list_(pa.float32()))]


def statistics(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` and, in ``found.statistics``, what :func:`measure` says of its text."""
    return map_texts(documents, lambda: measure, "statistics array<float>", text, keep)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines of random projections, whose products approximate a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(SEED)
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        spread = rng.normal(size=(len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
        return np.column_stack([np.cos(x @ spread + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.levels)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS)).astype(float)


def train(measured: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Fit on the labelled rows of ``measured(key, statistics)`` outside the held-out fold.

    All of these rows are used, and nothing of them but the statistics and the
    label.  Without labels every score is 0.5.
    """
    spark = measured.sparkSession
    ship_package(spark)
    known = labelled(measured.select(key, "statistics"), labels, label, key).select("statistics", "label")
    moments = known.select(*[F.struct(F.avg(F.col("statistics")[i]).alias("mean"), F.stddev_pop(F.col("statistics")[i]).alias("sd")).alias(n)
                             for i, n in enumerate(STATISTICS)]).first()
    if moments[0]["mean"] is None:
        nothing = np.zeros(len(STATISTICS))
        return QualityModel(nothing, nothing + 1, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    model = QualityModel(np.array([m["mean"] for m in moments]), np.array([max(m["sd"], 1e-3) for m in moments]), np.zeros(FEATURES + 1),
                         np.zeros(1), np.zeros(1))
    sums = normal_equations(known, model)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * sums[-1, -2] / FEATURES * np.eye(FEATURES + 1), sums[:, -1])
    model.steps, model.levels = isotonic(known, model)
    return model


def normal_equations(known: DataFrame, model: QualityModel) -> np.ndarray:
    """X'X with X'y as its last column: summed in each partition, then row by row over all partitions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(matrix(batch.column("statistics")))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["i", "sums"])

    def join(table: pa.Table) -> pa.Table:
        rows = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES + 2)
        return pa.table({"i": table["i"][:1], "sums": pa.array([rows.sum(0)])})

    kind = "i int, sums array<double>"
    rows = known.mapInArrow(add, kind).groupBy("i").applyInArrow(join, kind).toArrow().sort_by("i")
    return rows["sums"].combine_chunks().flatten().to_numpy().reshape(FEATURES + 1, FEATURES + 2)


def isotonic(known: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps that fit the labels best, from a histogram of at most 1,001 scores."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.round(model.raw(matrix(batch.column("statistics"))) * 500) / 500
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label")], ["raw", "label"])

    bins = (known.mapInArrow(place, "raw double, label int").groupBy("raw")
            .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("raw"))
    pools: list[list[float]] = []
    for raw, good, n in bins.itertuples(index=False):
        pools.append([raw, raw, float(good), float(n)])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, good, n = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + good, pools[-1][3] + n]
    level = np.repeat([(good + 0.5) / (n + 1) for *_, good, n in pools], 2)
    return np.array([edge for pool in pools for edge in pool[:2]]), np.maximum.accumulate(level)


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` (``row`` and ``found.statistics``) as ``row`` and ``score``, the probability of good quality."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value.probability(matrix(batch.column("statistics")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values)], ["row", "score"])

    rows = measured.select("row", F.col("found.statistics").alias("statistics"))
    return rows.mapInArrow(run, StructType().add(rows.schema["row"]).add("score", DoubleType()))
