import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from newsriver.llm import quality
from newsriver.llm.labels import fold
from newsriver.sources.tables import read_table


def test_statistics_of_single_texts_do_not_depend_on_neighbours():
    texts = ["One two THREE four.", None, "a a a a", "", "x | y | z\n\n12 %%%", "é" * 40, "w " * 30000]
    together = quality.matrix(quality.measure(pa.array(texts))[0])
    alone = np.concatenate([quality.matrix(quality.measure(pa.array([t], pa.string()))[0]) for t in texts])
    assert np.allclose(together, alone)
    row = dict(zip(quality.STATISTICS, together[2], strict=True))
    assert row["commonest_word"] == 1 and row["repeated_word"] == 0.75 and row["new_words"] == 0.25
    assert not together[1].any() and not together[3].any()


def test_held_out_documents(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    measured = quality.statistics(documents, keep=["doc_id"])
    model = quality.train(measured.select("row.doc_id", "found.statistics"), labels)
    held = quality.score(measured, model).select("row.doc_id", "score").join(labels, "doc_id").filter(fold(F.col("doc_id")) == 0).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in held) >= 0.95 * len(held)
    assert (np.diff(model.levels) >= 0).all() and 0 <= model.levels.min() and model.levels.max() <= 1


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a b", 3), (None, None, 4)], "doc_id long, text string, score int")
    measured = quality.statistics(documents)
    model = quality.train(measured.select("row.doc_id", "found.statistics"), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(measured, model).collect()] == [0.5, 0.5]
    assert quality.score(quality.statistics(documents.limit(0)), model).count() == 0
