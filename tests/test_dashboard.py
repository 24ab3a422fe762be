"""Weekly figures from day summaries, against plain counts; days added one by one and again."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from newsriver.plans import index
from newsriver.session import use_utc


def check(found, docs):
    days = {}
    for r in docs:
        days.setdefault(r.day, []).append(r)
    assert sorted(r.day for r in found) == sorted(days)
    close = lambda a, b: abs(a - b) <= max(2, 0.05 * b)
    for r in found:
        own = [d for i in range(7) for d in days.get(r.day - timedelta(days=i), [])]
        counts = Counter(k for d in own for k in set(d.unique_keywords or []) - {None})
        assert r.n_docs == len(own) and close(r.n_texts, len({d.text for d in own})) and close(r.n_keywords, len(counts))
        least = sorted(counts.values(), reverse=True)[:10]
        assert len(set(r.top_keywords)) == len(r.top_keywords) == len(least)
        assert all(abs(counts[k] - n) <= 0.01 * len(own) for k, n in zip(r.top_keywords, least))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_all_days_at_once(spark, data_root, folder):
    use_utc(spark)
    docs = spark.read.parquet(f"{data_root}/{folder}/index_docs.parquet").select(F.to_date("kafka_timestamp").alias("day"), "text", "unique_keywords").collect()
    check(index.update_weekly_dashboard(spark, f"{data_root}/{folder}").collect(), docs)


def test_days_added_one_by_one(spark, sf001, tmp_path):
    use_utc(spark)
    docs = spark.read.parquet(f"{sf001}/index_docs.parquet").withColumn("day", F.to_date("kafka_timestamp"))
    days = sorted(r.day for r in docs.select("day").distinct().collect())
    summaries, data = str(tmp_path / "summaries"), str(tmp_path / "data")
    for day in (days[0], days[9], days[9], days[12]):
        # The table holds no days before the last one added, so that reading them again would show.
        seen = index.exists(spark, summaries) and spark.read.parquet(summaries).agg(F.max("day")).first()[0]
        docs.filter((F.col("day") <= day) & (F.col("day") >= (seen or days[0]))).drop("day").write.mode("overwrite").parquet(f"{data}/index_docs.parquet")
        found = index.update_weekly_dashboard(spark, data, summaries).collect()
        check(found, docs.filter(F.col("day") <= day).collect())
