import math

from pyspark.sql import functions as F

from newsriver.llm import mixing


def test_poisson_distribution_is_exact(spark):
    for rate in (0.01, 0.5, 1.0, 7.3, 60.0):
        up_to = spark.range(1).select(mixing.poisson_distribution(F.lit(rate)).alias("p")).first().p
        expected = 0.0
        for k, p in enumerate(up_to):
            expected += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            assert abs(p - expected) < 1e-9
        assert abs(up_to[-1] - 1) < 1e-9


def test_sources_reach_their_weights(spark):
    documents = spark.range(40_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 7 + 1).cast("int")).alias("text"),
                                           F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 < 4, None).otherwise("big").alias("source"))
    weights = spark.createDataFrame([("rare", 2.0), (None, 1.0), ("big", 1.0), ("unknown", 9.0)], "source string, weight double")
    sizes = mixing.source_sizes(documents)
    mixed = mixing.mix(documents, sizes, weights, budget=0.5)
    share = {r.source: r.n for r in mixed.groupBy("row.source").agg(F.sum(F.length("row.text")).alias("n")).collect()}
    total = sum(share.values())
    for source, expected in (("rare", 0.5), (None, 0.25), ("big", 0.25)):
        assert abs(share[source] / total - expected) < 0.02
    assert abs(total / sizes.agg(F.sum("size")).first()[0] - 0.5) < 0.02
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(documents.repartition(9), sizes, weights, budget=0.5).collect()))


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, "a", 5), (None, "", "a", 6), (2, "t", "b", 7), (2, "t", "b", 7), (3, "u", "c", 8)],
                                      "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("b", 1.0), ("c", None), ("c", -1.0)], "source string, weight double")
    rows = mixing.mix(documents, mixing.source_sizes(documents), weights, budget=30.0).collect()
    assert {"b"} <= {r.row.source for r in rows} <= {"a", "b"}
    counts = {}
    for r in rows:
        counts[r.row.doc_id] = counts.get(r.row.doc_id, 0) + 1
    assert counts[2] % 2 == 0
    empty = documents.limit(0)
    assert mixing.mix(empty, mixing.source_sizes(empty), weights).count() == 0
