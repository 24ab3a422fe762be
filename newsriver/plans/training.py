"""The topic classifier training job and its reports."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators import classify as C
from newsriver.operators.embed import INDEX_ENCODER, EncoderSpec
from newsriver.session import table_path, use_utc, work_path
from newsriver.sources.sinks import read_marker, save_marker
from newsriver.sources.snapshots import newest, publish
from newsriver.sources.tables import read_table, table_version

ID_COLUMNS = ["df_index", "Text", "Category"]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "training_texts")


def selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_rows(_texts(spark, data_dir)).drop("lunghezza_testo")


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the five accepted topics, without the index and length columns."""
    return selected(spark, data_dir).select("Text", "Category")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_row_ids(selected(spark, data_dir), ID_COLUMNS).select(*ID_COLUMNS, "id")


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sample_rows(assign_row_ids(spark, data_dir), 0.5, 42)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_rows(sample_training_rows(spark, data_dir), 0.7, 42).select("id", "split")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category seen in the training table with its label index (unseen ones get n)."""
    labels = C.fit_labels(selected(spark, data_dir))
    counts = _texts(spark, data_dir).filter(F.col("Category").isNotNull()).groupBy("Category") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("Category", C.label_index(F.col("Category"), labels).alias("label"), "n_rows")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = selected(spark, data_dir)
    labels = C.fit_labels(rows)
    return rows.groupBy("Category").agg(F.count(F.lit(1)).alias("n_rows")).select(
        C.label_index(F.col("Category"), labels).alias("label"), "Category", "n_rows")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (Category, label) pairs of the sampled rows the classifier is trained on."""
    f_rows = C.sample_rows(C.with_row_ids(selected(spark, data_dir), ID_COLUMNS), 0.5, 42)
    labels = C.fit_labels(f_rows)
    return f_rows.select("Category", C.label_index(F.col("Category"), labels).alias("label")).distinct()


@dataclass
class Fitted:
    labels: list[str]
    encoder: EncoderSpec
    model: object
    n_selected: DataFrame
    sampled: DataFrame
    embedded: DataFrame
    train: DataFrame
    test: DataFrame

    @property
    def models(self) -> C.TopicModels:
        return C.TopicModels(self.labels, self.encoder, self.model)


def fit(spark: SparkSession, data_dir: str, labels_from: str = "selected",
        encoder: EncoderSpec = INDEX_ENCODER) -> Fitted:
    """Select, id, sample, label, embed, split and fit; embedded rows are cached for reuse."""
    rows = selected(spark, data_dir)
    sampled = C.sample_rows(C.with_row_ids(rows, ID_COLUMNS), 0.5, 42)
    # Everything below reads the cached rows, so that the texts are numbered and shuffled once.
    embedded = C.features(C.split_rows(sampled, 0.7, 42), "Text", encoder).persist()
    labels = C.fit_labels(rows if labels_from == "selected" else embedded)
    labelled = embedded.withColumn("label", C.label_index(F.col("Category"), labels))
    train_rows = labelled.filter(F.col("split") == "train")
    model = C.train(train_rows, n_classes=len(labels), dim=encoder.dim)
    test = C.score(model, labelled.filter(F.col("split") == "test"))
    return Fitted(labels, encoder, model, rows, labelled, embedded, train_rows, test)


def train_classifier(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Fit the topic network on the training split and report its shape; the model is saved."""
    f = fit(spark, data_dir)
    f.model.write().overwrite().save(save_to or work_path(spark, "models", "network"))
    layers = list(f.model.getLayers())
    return f.train.agg(F.count(F.lit(1)).alias("n_train")).select(
        "n_train", F.array(*[F.lit(x) for x in layers]).cast("array<int>").alias("layers"),
        F.lit(layers[-1]).cast("int").alias("n_classes"))


def saved_under(spark: SparkSession, data_dir: str, what: str) -> str:
    """Where versions of ``what`` are kept for the training table of ``data_dir``."""
    table = hashlib.sha1(table_path(data_dir, "training_texts").encode()).hexdigest()[:16]
    return work_path(spark, what, table, fresh=False)


def held_out_predictions(spark: SparkSession, data_dir: str) -> tuple[list[str], DataFrame]:
    """The labels, and the held-out rows with ``label`` and ``prediction``: trained once for each state of the training table."""
    path, version = saved_under(spark, data_dir, "held_out"), table_version(spark, table_path(data_dir, "training_texts"))
    folder = newest(spark, path)[1]
    about = read_marker(spark, f"{folder}/about", {}) if folder else {}
    if about.get("version") != version:
        f = fit(spark, data_dir)
        about = {"version": version, "labels": f.labels}

        def write(folder: str) -> None:
            f.test.select("id", "Text", "label", "prediction").write.parquet(f"{folder}/rows")
            save_marker(spark, f"{folder}/about", about)

        folder = publish(spark, path, write)
        f.embedded.unpersist()
    return about["labels"], spark.read.parquet(f"{folder}/rows")


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    test = held_out_predictions(spark, data_dir)[1]
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")) \
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows next to their true label and the prediction."""
    return held_out_predictions(spark, data_dir)[1]


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels, test = held_out_predictions(spark, data_dir)
    return test.groupBy(C.decode(F.col("label"), labels).alias("actual"),
                        C.decode(F.col("prediction"), labels).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))


def save_and_reload_models(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score held-out rows before and after a save/load round trip (saved twice to show overwrite)."""
    f = fit(spark, data_dir)
    path = path or work_path(spark, "models")
    f.models.save(spark, path)
    f.models.save(spark, path)
    loaded = C.TopicModels.load(spark, path)
    again = loaded.classify(f.test.select("id", "Text", F.col("prediction").alias("before")), "Text",
                            encoder=f.encoder)
    return again.agg(F.count(F.lit(1)).alias("n_scored"),
                     F.count_if(F.col("class_index") == F.col("before")).alias("n_same")) \
        .withColumn("labels", F.array(*[F.lit(x) for x in loaded.labels]))


def train_topic_classifier(spark: SparkSession, data_dir: str, encoder: EncoderSpec = INDEX_ENCODER) -> DataFrame:
    """The whole training job: fit, evaluate, save the models as the newest, report counts and predictions.

    Test predictions and label counts are saved beside the models.
    """
    version = table_version(spark, table_path(data_dir, "training_texts"))
    f = fit(spark, data_dir, labels_from="sampled", encoder=encoder)

    def write(folder: str) -> None:
        f.models.save(spark, folder)
        f.test.select("id", "Text", "label", "prediction").write.parquet(folder + "/test_predictions")
        f.sampled.groupBy("label", "Category").count().write.parquet(folder + "/label_counts")
        save_marker(spark, folder + "/trained_on", {"version": version})

    folder = publish(spark, saved_under(spark, data_dir, "topic_models"), write)
    test = spark.read.parquet(folder + "/test_predictions")
    n = {name: frame.count() for name, frame in (("n_selected", f.n_selected), ("n_sampled", f.sampled), ("n_train", f.train))}
    f.embedded.unpersist()
    return test.agg(*[F.lit(v).alias(k) for k, v in n.items()], F.count(F.lit(1)).alias("n_test"), F.array(*[F.lit(x) for x in f.labels]).alias("labels"),
                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def newest_models(spark: SparkSession, data_dir: str) -> tuple[C.TopicModels | None, str | None]:
    """The models saved last for the training table of ``data_dir``, and the state of the table that they were trained on."""
    folder = newest(spark, saved_under(spark, data_dir, "topic_models"))[1]
    return (C.TopicModels.load(spark, folder), read_marker(spark, folder + "/trained_on", {}).get("version")) if folder else (None, None)


def topic_models(spark: SparkSession, data_dir: str, encoder: EncoderSpec = INDEX_ENCODER) -> C.TopicModels:
    """The newest saved models, if they fit the encoder and the present training table; else they are trained first."""
    models, version = newest_models(spark, data_dir)
    if models is None or not models.encoder.same_space(encoder) or version != table_version(spark, table_path(data_dir, "training_texts")):
        train_topic_classifier(spark, data_dir, encoder)
        models = newest_models(spark, data_dir)[0]
    return models


# Equivalent SQL (DuckDB): rows of the five accepted topics.
SELECTED_ROWS_SQL = """
SELECT Text, Category FROM training_texts WHERE Category IN ('business', 'tech', 'sport', 'other', 'politics')
"""

# Equivalent SQL: selected rows per label, labels by descending count then code point.
LABEL_COUNTS_SQL = """
WITH c AS (SELECT Category, count(*) AS n_rows FROM training_texts
           WHERE Category IN ('business', 'tech', 'sport', 'other', 'politics') GROUP BY Category)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, Category COLLATE "C") - 1 AS DOUBLE) AS label, Category, n_rows
FROM c
"""

# Equivalent SQL: every category's label index (n for categories outside the five) and row count.
CATEGORY_LABELS_SQL = """
WITH c AS (SELECT Category, count(*) AS n_rows FROM training_texts
           WHERE Category IN ('business', 'tech', 'sport', 'other', 'politics') GROUP BY Category),
l AS (SELECT Category, row_number() OVER (ORDER BY n_rows DESC, Category COLLATE "C") - 1 AS label FROM c),
a AS (SELECT Category, count(*) AS n_rows FROM training_texts WHERE Category IS NOT NULL GROUP BY Category)
SELECT a.Category, CAST(coalesce(l.label, (SELECT count(*) FROM l)) AS DOUBLE) AS label, a.n_rows
FROM a LEFT JOIN l USING (Category)
"""
