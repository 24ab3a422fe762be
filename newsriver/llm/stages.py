"""Corpus operators as pipeline stages: ``(spark, docs, data_dir)`` to the documents that stay, with their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.llm import decontaminate, jaccard_join, line_dedup, mixing, toxicity
from newsriver.llm.rows import stored
from newsriver.sources.tables import read_table


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, with another text and its length in ``n_chars``."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Drop documents that are toxic with a probability of ``threshold`` or more."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).filter(F.col("found.score") < threshold).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text; documents of which nothing is left go."""
    found = line_dedup.without_repeats(docs)
    left = found.filter((F.col("n_deleted") == 0) | (F.trim("text", F.lit(line_dedup.WHITE_SPACE)) != ""))
    return left.select(*with_text(docs, F.col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that near copies link together."""
    linked = jaccard_join.link(docs)
    copies = linked.filter("key != component").select(F.col("key").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one."""
    found = decontaminate.overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter("found.n_hit = 0").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str, exponent: float = 0.7) -> DataFrame:
    """Repeat or leave out documents so that sources count as their size to the power ``exponent``, in random order.

    ``copy`` numbers the repeats of a document from 0; it gets another name if ``docs`` has such a column.
    """
    # Saved, so that the texts are measured once.
    sizes, number = stored(mixing.source_sizes(docs), "source_sizes"), "copy"
    while number in docs.columns:
        number += "_"
    return mixing.mix(docs, sizes, mixing.tempered_weights(sizes, exponent)).select("row.*", F.col("copy").alias(number))
