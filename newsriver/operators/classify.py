"""Topic classifier: training rows, stable ids, sampling, labels, the network and scoring.

Row ids, sampling and the train/test split are functions of row content and
a seed only, so reruns under any partitioning agree.  Labels are numbered
by descending frequency with ties in code-point order (MLlib
``StringIndexer``), and the classifier is MLlib's multilayer perceptron on
the encoder's 384-float vectors.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators.embed import EncoderSpec, encode
from newsriver.schemas import TOPIC_CATEGORIES

HIDDEN = (256, 128, 64)
UNKNOWN = "unknown"


def select_rows(df: DataFrame, categories: list[str] = TOPIC_CATEGORIES) -> DataFrame:
    """Rows whose ``Category`` is exactly one of ``categories`` (case-sensitive, no trimming)."""
    return df.filter(F.col("Category").isin(categories))


def with_row_ids(df: DataFrame, cols: list[str], out: str = "id", chunk: int = 100_000) -> DataFrame:
    """A 64-bit id from the row's content and its copy number among identical rows.

    Identical rows are counted (a partial aggregate, so even a row repeated
    a billion times is counted by many tasks) and then regenerated with copy
    numbers 0..m-1; the id hashes the content with the copy number.  The
    result depends on the rows alone, never on partitioning.  Large groups
    are cut into chunks of ``chunk`` copies, spread over tasks before the
    copies are generated.
    """
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    chunks = counts.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk))).alias("_c"))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_c")))
    copies = spread.select("*", F.explode(F.sequence(F.col("_c") * chunk,
                                                     F.least((F.col("_c") + 1) * chunk, F.col("_m")) - 1)).alias("_occ"))
    return copies.withColumn(out, F.xxhash64(*[F.col(c) for c in cols], F.col("_occ"))).drop("_m", "_c", "_occ")


def uniform(id_col: Column, seed: int, salt: str) -> Column:
    """A deterministic number in [0, 1) from an id, a seed and a salt."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed), F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_rows(df: DataFrame, fraction: float = 0.5, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its id and the seed alone."""
    return df.filter(uniform(F.col(id_col), seed, "sample") < fraction)


def split_rows(df: DataFrame, train_weight: float = 0.7, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Add ``split`` = train or test by id and seed, independent of the sampling draw."""
    return df.withColumn("split", F.when(uniform(F.col(id_col), seed, "split") < train_weight, "train")
                         .otherwise("test"))


def fit_labels(df: DataFrame, col: str = "Category") -> list[str]:
    """Categories by descending row count, ties in code-point order."""
    model = StringIndexer(inputCol=col, outputCol="_label", stringOrderType="frequencyDesc").fit(df)
    return list(model.labels)


def label_index(col: Column, labels: list[str]) -> Column:
    """Position of ``col`` in ``labels`` as a double; ``len(labels)`` for anything else."""
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), col)
    return F.when(idx > 0, idx - 1).otherwise(F.lit(len(labels))).cast("double")


def decode(index: Column, labels: list[str]) -> Column:
    """The category of a class index, or ``unknown`` outside the label list."""
    i = index.cast("int")
    return F.coalesce(F.when((i >= 0) & (index == i), F.get(F.array(*[F.lit(x) for x in labels]), i)),
                      F.lit(UNKNOWN))


def to_features(df: DataFrame, vector_col: str, out: str = "features") -> DataFrame:
    """An ML vector from a flat ``ARRAY<FLOAT>`` or a nested ``ARRAY<ARRAY<FLOAT>>`` column (flattened)."""
    dtype = df.schema[vector_col].dataType
    col = F.col(vector_col)
    if hasattr(dtype, "elementType") and hasattr(dtype.elementType, "elementType"):
        col = F.flatten(col)
    return df.withColumn(out, array_to_vector(col))


def features(df: DataFrame, text_col: str, spec: EncoderSpec) -> DataFrame:
    """Add ``features``: the encoder vector of ``text_col`` as an ML vector."""
    return encode(df, text_col, spec, out="_vec").withColumn("features", array_to_vector("_vec")).drop("_vec")


def in_few_parts(rows: DataFrame, part_rows: int = 10_000, least: int = 12) -> DataFrame:
    """The same rows in one part for each ``part_rows`` of them, or ``least`` parts; rows that have fewer parts stay as they are."""
    return rows.coalesce(max(least, math.ceil(rows.count() / part_rows)))


def train(train_rows: DataFrame, n_classes: int, dim: int = 384, hidden=HIDDEN, max_iter: int = 20,
          block_size: int = 128, seed: int = 42) -> MultilayerPerceptronClassificationModel:
    """Fit the network ``[dim, *hidden, n_classes]`` on ``(features, label)``.

    In every round each part of the rows sends a gradient as large as the
    network, so many small parts would cost far more than their rows.
    """
    mlp = MultilayerPerceptronClassifier(layers=[dim, *hidden, n_classes], maxIter=max_iter, blockSize=block_size,
                                         seed=seed, featuresCol="features", labelCol="label",
                                         predictionCol="prediction")
    return mlp.fit(in_few_parts(train_rows))


def score(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (a class index as a double)."""
    return model.transform(rows).drop("rawPrediction", "probability")


class TopicModels:
    """The label list, the encoder spec and the network, saved and loaded together."""

    def __init__(self, labels: list[str], encoder: EncoderSpec, network: MultilayerPerceptronClassificationModel):
        self.labels = labels
        self.encoder = encoder
        self.network = network

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all three, replacing an earlier save at ``path``."""
        meta = json.dumps({"labels": self.labels, "encoder": json.loads(self.encoder.to_json())})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(path + "/meta")
        self.network.write().overwrite().save(path + "/network")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TopicModels":
        meta = json.loads(spark.read.text(path + "/meta").first()[0])
        network = MultilayerPerceptronClassificationModel.load(path + "/network")
        return TopicModels(meta["labels"], EncoderSpec(**meta["encoder"]), network)

    def classify_vectors(self, df: DataFrame, vector_col: str = "vector") -> DataFrame:
        """Add ``class_index`` and ``category`` for vectors already made by ``self.encoder``."""
        scored = score(self.network, df.withColumn("features", array_to_vector(F.col(vector_col))))
        return (scored.withColumnRenamed("prediction", "class_index").drop("features")
                .withColumn("category", decode(F.col("class_index"), self.labels)))

    def classify(self, df: DataFrame, text_col: str = "text", encoder: EncoderSpec | None = None) -> DataFrame:
        """Add ``class_index`` and ``category``; refuses vectors of another encoder."""
        if encoder is not None and not encoder.same_space(self.encoder):
            raise ValueError(f"model was trained on {self.encoder.name!r} vectors, not {encoder.name!r}")
        scored = score(self.network, features(df, text_col, self.encoder))
        return (scored.withColumnRenamed("prediction", "class_index").drop("features")
                .withColumn("category", decode(F.col("class_index"), self.labels)))
