"""Dashboard figures over spans of days, from one small summary for each day.

A summary holds the number of documents and three sketches that can be merged:
the distinct texts, the distinct keywords, and the most frequent keywords.  Any
span of days is answered from its summaries, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the sketches of distinct values (their standard error is 0.8 %), and the keywords that a day keeps counts of.
#: A count is off by at most a few ten-thousandths of all keywords.
DISTINCT_BITS, TRACKED = 14, 10_000


def day_summaries(docs: DataFrame) -> DataFrame:
    """One row for each UTC day of arrival: ``day``, ``n_docs`` and the sketches ``texts``, ``keywords`` and ``frequent``.

    A document counts once for each of its keywords.
    """
    daily = docs.select(F.to_date("kafka_timestamp").alias("day"), "text", F.array_distinct(F.filter("unique_keywords", lambda k: k.isNotNull())).alias("own"))
    texts = daily.groupBy("day").agg(F.count(F.lit(1)).alias("n_docs"), F.hll_sketch_agg("text", DISTINCT_BITS).alias("texts"))
    keywords = (daily.select("day", F.explode("own").alias("keyword")).groupBy("day")
                .agg(F.hll_sketch_agg("keyword", DISTINCT_BITS).alias("keywords"), F.expr(f"approx_top_k_accumulate(keyword, {TRACKED})").alias("frequent")))
    return texts.join(keywords, "day", "left")


def spans(summaries: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """For each day with documents, the figures of the ``days`` calendar days that end with it."""
    counted = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last"), "n_docs", "texts", "keywords", "frequent")
    counted = counted.join(summaries.select(F.col("day").alias("last")), "last")
    figures = counted.groupBy("last").agg(F.sum("n_docs").alias("n_docs"), F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("n_texts"),
                                          F.hll_sketch_estimate(F.hll_union_agg("keywords")).alias("n_keywords"))
    # Days without any keyword have no sketch to merge.
    frequent = (counted.filter("frequent is not null").groupBy("last").agg(F.expr("approx_top_k_combine(frequent)").alias("frequent"))
                .select("last", F.transform(F.expr(f"approx_top_k_estimate(frequent, {top})"), lambda k: k["item"]).alias("top_keywords")))
    return figures.join(frequent, "last", "left").select(
        F.col("last").alias("day"), "n_docs", "n_texts", F.coalesce("n_keywords", F.lit(0)).cast("long").alias("n_keywords"),
        F.coalesce("top_keywords", F.array().cast("array<string>")).alias("top_keywords"))
