"""Full-text search: the documents that share words with a question, ranked by BM25.

The index is cut into shards by document.  Each shard holds one posting list for
every word that any question uses, and one task scores a block of questions
against it.  Only the best documents of a shard leave the task, so a word that
most texts have never brings all pairs of questions and texts into a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.functions.text import word_runs
from newsriver.operators.retrieval import best, hit_rows, ranked
from newsriver.session import ship_package

#: How soon further occurrences of a word stop counting, and how much the length of a text matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def question_words(questions: DataFrame) -> DataFrame:
    """``(query_id, word)``: the distinct words of each question."""
    return questions.select("query_id", F.explode(F.array_distinct(word_runs(F.col("question")))).alias("word"))


def postings(index: DataFrame, words: DataFrame) -> DataFrame:
    """``(doc_id, word, part)`` for the ``words`` of each text; ``part`` grows with their share of it, up to 1."""
    size = F.size(word_runs(F.col("text")))
    mean_size = index.select(F.avg(size)).first()[0] or 1.0
    staged = index.select("doc_id", word_runs(F.col("text")).alias("_words"))
    counted = (staged.select("doc_id", F.size("_words").alias("size"), F.explode("_words").alias("word"))
               .groupBy("doc_id", "size", "word").agg(F.count(F.lit(1)).alias("times")))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.lit(mean_size))
    return (counted.join(words.select("word").distinct(), "word", "left_semi")
            .select("doc_id", "word", (F.col("times") / (F.col("times") + damping)).alias("part")))


def _score(k: int):
    def score(key, lists: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if lists.empty or questions.empty:
            return hit_rows(found)
        ids, places = np.unique(np.concatenate(lists["doc_ids"].to_numpy()), return_inverse=True)
        ends = np.cumsum([len(x) for x in lists["doc_ids"]])
        held = {word: (at, parts) for word, at, parts in zip(lists["word"], np.split(places, ends[:-1]), lists["parts"])}
        for query_id, words, weights in zip(questions["query_id"], questions["words"], questions["weights"]):
            total = np.zeros(len(ids))
            for word, weight in zip(words, weights):
                if word in held:
                    at, parts = held[word]
                    total[at] += weight * parts
            hit = np.flatnonzero(total)
            scores = np.round(total[hit], 6)
            order = best(scores, ids[hit], k)
            found.append((query_id, ids[hit][order], scores[order]))
        return hit_rows(found)

    return score


def full_text_search(words: DataFrame, posted: DataFrame, n_docs: int, k: int = 10, shard_size: int = 4_000_000,
                     block_size: int = 20_000) -> DataFrame:
    """The ``k`` documents with the highest BM25 scores for each question, ``(query_id, rank, doc_id, score)``.

    ``words`` come from ``question_words`` and ``posted`` from ``postings``,
    saved, since they are read several times.  ``n_docs`` counts all documents.
    A task holds about ``shard_size`` postings and ``block_size`` questions.
    Questions that share no word with any text have no rows.
    """
    ship_package(words.sparkSession)
    rarity = posted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    # Words are added up in one order, so that their order in the question can't change a score.
    asked = words.join(rarity, "word").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("_w"))
    shards = max(1, math.ceil(posted.count() / shard_size))
    blocks = max(1, math.ceil(words.select("query_id").distinct().count() / block_size))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    lists = (posted.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), "word")
             .agg(F.collect_list(F.struct("doc_id", "part")).alias("_p"))
             .select("shard", each(blocks).alias("block"), "word", F.col("_p.doc_id").alias("doc_ids"), F.col("_p.part").alias("parts")))
    questions = asked.select(each(shards).alias("shard"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
                             "query_id", F.col("_w.word").alias("words"), F.col("_w.weight").alias("weights"))
    hits = (lists.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block"))
            .applyInPandas(_score(k), "query_id long, doc_id long, score double"))
    return ranked(hits, k)
