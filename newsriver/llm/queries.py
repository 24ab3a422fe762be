"""Complete corpus preparation jobs: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.llm import decontaminate, fill_in_middle, jaccard_join, main_text, nearest, quality, secret_scan, stages, toxicity
from newsriver.llm import license_scan as licenses
from newsriver.llm import line_dedup as repeats
from newsriver.llm.labels import fold
from newsriver.llm.rows import stored
from newsriver.llm.secret_rules import GENERAL
from newsriver.sources.tables import read_table


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies: documents linked by a Jaccard similarity of 0.75 on five-word shingles, as components."""
    linked = jaccard_join.link(read_table(spark, data_dir, "documents"))
    return linked.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "n_links")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each vector whose id is divisible by ``every``."""
    return nearest.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0, k)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items.

    A document word is hit if it lies in an occurrence of ten consecutive words
    of an item (or of the whole item, if shorter).  ``items_sha256`` is the
    digest of the item ids, sorted as strings and joined by commas.
    """
    found = decontaminate.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, data_dir: str, exponent: float = 0.7) -> DataFrame:
    """A training mix of the size of the corpus in which sources count as their size to the power ``exponent``."""
    return stages.mix_sources(spark, read_table(spark, data_dir, "documents"), data_dir, exponent)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that repeat earlier text."""
    found = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "n_deleted")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document states or carries, with the place and the share of the license text."""
    return licenses.scan(read_table(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's probability of good quality; ``held_out`` documents taught the model nothing."""
    measured = stored(quality.statistics(read_table(spark, data_dir, "documents"), keep=["doc_id"]), "statistics")
    model = quality.train(measured.select("row.doc_id", "found.statistics"), read_table(spark, data_dir, "labels"))
    return predictions(quality.score(measured, model), "score", threshold)


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every document's probability of being toxic; ``held_out`` documents taught the model nothing."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(documents, read_table(spark, data_dir, "labels"))
    return predictions(toxicity.score(documents, model, keep=["doc_id"]), "found.score", threshold)


def predictions(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    return scored.select("row.doc_id", (fold(F.col("row.doc_id")) == 0).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= threshold).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without what surrounds it."""
    pages = read_table(spark, data_dir, "pages")
    found = main_text.extract(pages, main_text.train(pages), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def gap_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into prefix, middle and suffix, with digests of the new text and of the one restored from it."""
    made = fill_in_middle.cut(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(fill_in_middle.restored(F.col("form"), F.col("output"))).alias("restored_sha256"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in every document, as ``kind:start:end``, with counts and a digest of the general kinds."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    places = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    general = [r.kind for r in GENERAL]
    return found.select("row.doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in general],
                        F.sha2(places(of_kind(*general)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
