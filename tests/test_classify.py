"""Training rows, ids, sampling, labels and the model round trip."""

from pyspark.sql import functions as F

from newsriver.operators import classify as C
from newsriver.operators.embed import INDEX_ENCODER

# Invented training rows: the six-row example plus exact copies.
ROWS = [(0, "Shares fell", "business", 11), (1, "Goal, at last", "sport", 13), (2, "Late winner", "sport", 11),
        (3, "New chip", "tech", 8), (4, "Film award", "entertainment", 10), (5, "Capital S", "Sport", 9)]
SCHEMA = "df_index long, Text string, Category string, lunghezza_testo int"


def test_select_and_labels(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    sel = C.select_rows(df)
    assert sorted(r.df_index for r in sel.collect()) == [0, 1, 2, 3]
    labels = C.fit_labels(sel)
    assert labels == ["sport", "business", "tech"]
    got = {r.Category: r.i for r in df.select("Category", C.label_index(F.col("Category"), labels).alias("i")).collect()}
    assert got["sport"] == 0.0 and got["tech"] == 2.0 and got["Sport"] == 3.0


def test_decode(spark):
    df = spark.range(5).select(F.col("id").cast("double").alias("i"))
    got = [r.c for r in df.select(C.decode(F.col("i"), ["a", "b", "c"]).alias("c")).orderBy("i").collect()]
    assert got == ["a", "b", "c", "unknown", "unknown"]


def test_ids_stable_under_partitioning(spark):
    rows = ROWS * 3
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["df_index", "Text", "Category"]
    a = sorted((r.df_index, r.id) for r in C.with_row_ids(df.repartition(1), cols).collect())
    b = sorted((r.df_index, r.id) for r in C.with_row_ids(df.repartition(5), cols).collect())
    assert a == b and len({i for _, i in a}) == len(rows)


def test_sample_and_split_deterministic(spark, sf001):
    df = C.select_rows(spark.read.parquet(f"{sf001}/training_texts.parquet"))
    ids = C.with_row_ids(df, ["df_index", "Text", "Category"])
    s1 = {r.id for r in C.sample_rows(ids.repartition(3)).collect()}
    s2 = {r.id for r in C.sample_rows(ids.repartition(1)).collect()}
    n = df.count()
    assert s1 == s2 and abs(len(s1) - 0.5 * n) <= 2 * n ** 0.5
    split = {r.id: r.split for r in C.split_rows(C.sample_rows(ids)).collect()}
    assert set(split.values()) <= {"train", "test"} and set(split) == s1


def test_model_round_trip_and_accuracy(spark, sf001, tmp_path):
    from newsriver.plans import training as PT

    f = PT.fit(spark, sf001)
    test = f.test.select("id", "Text", "label", F.col("prediction").alias("before")).collect()
    majority = max(sum(r.label == lab for r in test) for lab in {r.label for r in test}) / len(test)
    accuracy = sum(r.label == r.before for r in test) / len(test)
    assert accuracy > majority
    f.models.save(spark, str(tmp_path / "m"))
    f.models.save(spark, str(tmp_path / "m"))
    loaded = C.TopicModels.load(spark, str(tmp_path / "m"))
    assert loaded.labels == f.labels and loaded.encoder == INDEX_ENCODER
    again = loaded.classify(f.test.select("id", "Text", F.col("prediction").alias("before")), "Text", encoder=INDEX_ENCODER)
    assert again.filter(F.col("class_index") != F.col("before")).count() == 0
    import pytest
    from newsriver.operators.embed import HASHING
    with pytest.raises(ValueError):
        loaded.classify(f.test, "Text", encoder=HASHING)


def test_to_features_flattens_nested(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0]],)], "v array<array<float>>")
    assert C.to_features(df, "v").first().features.toArray().tolist() == [1.0, 2.0, 3.0]


def test_training_doesnt_depend_on_many_small_parts(spark):
    """Each part sends a gradient as large as the network in every round, so a few rows aren't trained in 100 parts."""
    rows = spark.range(0, 300, 1, 100)
    few = C.in_few_parts(rows)
    assert few.rdd.getNumPartitions() == 12 and few.count() == few.distinct().count() == 300
    assert C.in_few_parts(spark.range(0, 300, 1, 3)).rdd.getNumPartitions() == 3
    assert C.in_few_parts(rows, part_rows=10).rdd.getNumPartitions() == 30
