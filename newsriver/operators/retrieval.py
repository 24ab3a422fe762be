"""Vector retrieval: exact and cell-probing top-k by cosine, context and prompts.

Exact search compares every usable question with every usable document, but
never materializes the pairs.  Documents are cut into shards of bounded size
and questions into blocks.  A task holds one shard of documents and lets a block
of questions stream past it.  A BLAS matrix product finds the near ones, a bounded
number of similarities at a time, and only the ``k`` best per question leave the
task.  A final window keeps the global ``k`` among ``shards * k`` candidates per question.

Approximate search clusters document vectors into cells (k-means on unit
vectors); each question probes its nearest cells, and the same kernel scores
only the members of those cells.  Large cells are split into sub-shards so
no task holds more than one bounded shard.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsriver.functions.vectors import unit, usable
from newsriver.operators.embed import encoder_of
from newsriver.operators.nearest import search, topk_kernel as _topk_kernel
from newsriver.session import ship_package


def usable_vectors(df: DataFrame, id_col: str, vec_col: str, dims: int, *more: Column) -> DataFrame:
    """Rows whose vector is non-null, ``dims`` long, finite and not all zero."""
    return df.filter(usable(F.col(vec_col), dims)).select(F.col(id_col), F.col(vec_col).alias("vector"), *more)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def hit_rows(found: list[tuple]) -> pd.DataFrame:
    """One row per hit from ``(query_id, doc_ids, scores)`` of each query."""
    if not found:
        return pd.DataFrame({"query_id": [], "doc_id": [], "score": []})
    queries, ids, scores = zip(*found)
    return pd.DataFrame({"query_id": np.repeat(queries, [len(x) for x in ids]), "doc_id": np.concatenate(ids), "score": np.concatenate(scores)})


def shard_count(n_rows_col, cap: int):
    return F.greatest(F.lit(1), F.ceil(n_rows_col / F.lit(cap)))


def blocked_top_k(queries: DataFrame, docs: DataFrame, k: int, doc_key: str | None = None,
                  query_keys: DataFrame | None = None, shard_cap: int = 10_000,
                  query_cap: int = 40_000) -> DataFrame:
    """Top-``k`` documents per query by cosine, ``(query_id, rank, doc_id, score)``.

    ``queries``: ``(query_id, vector)``; ``docs``: ``(doc_id, vector)``.
    Without ``doc_key`` every query meets every document; with it, documents
    are grouped by that column and ``query_keys`` (``query_id, <doc_key>``)
    says which groups each query probes.  A group is cut into document shards
    of at most ``shard_cap`` rows and its probing queries into blocks of at
    most ``query_cap`` rows; each (shard, block) pair is compared in one task,
    which holds the shard and a batch of queries, so its memory stays bounded
    however large either side grows.  Groups no query
    probes are skipped.  If documents have a number ``known_at``, a query finds
    only those for which it isn't above its own ``asked_at``.
    """
    ship_package(docs.sparkSession)
    if doc_key is None:
        docs = docs.withColumn("_grp", F.lit(0))
        query_keys = queries.select("query_id", F.lit(0).alias("_grp"))
    else:
        docs = docs.withColumnRenamed(doc_key, "_grp")
        query_keys = query_keys.withColumnRenamed(doc_key, "_grp")
    times = [["known_at"], ["asked_at"]] if "known_at" in docs.columns else [[], []]
    doc_sizes = docs.groupBy("_grp").agg(shard_count(F.count(F.lit(1)), shard_cap).alias("_subs"))
    query_sizes = query_keys.groupBy("_grp").agg(shard_count(F.count(F.lit(1)), query_cap).alias("_qbs"))
    sizes = doc_sizes.join(query_sizes, "_grp")
    shards = (docs.join(sizes, "_grp")
              .withColumn("_sub", F.pmod(F.xxhash64("doc_id"), F.col("_subs")))
              .select("_grp", "_sub", "doc_id", "vector", *times[0], F.explode(F.sequence(F.lit(0), F.col("_qbs") - 1)).alias("_qb")))
    probe = (query_keys.join(sizes, "_grp")
             .withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.col("_qbs")))
             .select("query_id", "_grp", "_qb", F.explode(F.sequence(F.lit(0), F.col("_subs") - 1)).alias("_sub"))
             .join(queries, "query_id"))
    text_ids = docs.schema["doc_id"].dataType.simpleString() == "string"
    kernel = _topk_kernel(k, pa.schema({"query_id": pa.int64(), "doc_id": pa.string() if text_ids else pa.int64(), "score": pa.float64()}))
    keys = ["_grp", "_sub", "_qb"]
    rows = (shards.select(*keys, F.lit(False).alias("asks"), "doc_id", "vector", *times[0])
            .unionByName(probe.select(*keys, F.lit(True).alias("asks"), "query_id", "vector", *times[1]), allowMissingColumns=True))
    local = (rows.repartition(*keys).sortWithinPartitions(*keys, "asks")
             .mapInArrow(search(keys, kernel), f"query_id long, doc_id {'string' if text_ids else 'long'}, score double"))
    # Each document sits in exactly one shard, so no (query, document) pair repeats.
    return ranked(local, k)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of each query, ``(query_id, rank, doc_id, score)``; ties go to the smaller ``doc_id``."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def hit_lists(hits: DataFrame, name: str = "doc_ids") -> DataFrame:
    """Each query's documents in rank order, ``(query_id, <name>)``."""
    in_order = F.sort_array(F.collect_list(F.struct("rank", "doc_id")))
    return hits.groupBy("query_id").agg(F.transform(in_order, lambda h: h["doc_id"]).alias(name))


def similarity_search(questions: DataFrame, index: DataFrame, k: int = 3, dims: int = 384,
                      query_vec: str = "vector", doc_vec: str = "vector", known_at: str | None = None) -> DataFrame:
    """Exact top-``k`` index documents per question by cosine, no filter or threshold.

    With ``known_at``, the column that tells since when a document is there, a
    question finds only documents known at or before its ``asked_at``.  Vectors
    that are marked as made by different encoders are refused.
    """
    made_by = [encoder_of(questions, query_vec), encoder_of(index, doc_vec)]
    if made_by[0] != made_by[1] and not (all(made_by) and made_by[0].same_space(made_by[1])):
        raise ValueError("questions encoded by {} can't search vectors made by {}".format(*(e.name if e else "an unnamed encoder" for e in made_by)))
    times = [[F.unix_micros(F.col(c)).alias(name)] if known_at else [] for c, name in (("asked_at", "asked_at"), (known_at, "known_at"))]
    q = usable_vectors(questions, "query_id", query_vec, dims, *times[0])
    d = usable_vectors(index, "doc_id", doc_vec, dims, *times[1])
    return blocked_top_k(q, d, k)


# --- cells for approximate search ---------------------------------------------------------------

def build_cells(index: DataFrame, dims: int = 384, seed: int = 42, max_iter: int = 20,
                n_cells: int | None = None, fit_per_cell: int = 256):
    """Cluster unit document vectors into ``ceil(sqrt(n))`` cells with k-means.

    Returns ``(assignments, centroids)``: ``(doc_id, cell)`` and
    ``(cell, centroid)``, where a centroid is the mean of its members' unit
    vectors.  K-means is fitted on about ``fit_per_cell`` vectors for each cell,
    or on all if there are fewer, so that its rounds cost no more than one pass
    over a large table.  After k-means every document is assigned once more to the
    member mean with the highest cosine, so it sits in its nearest cell.
    Both results are materialized (they are read by every search that
    follows); they hold one small row per document and per cell.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    unit = docs_unit(index, dims).persist()
    n = unit.count()
    if n == 0:
        unit.unpersist()
        empty = index.sparkSession.createDataFrame([], "doc_id long, cell int")
        return empty, index.sparkSession.createDataFrame([], "cell int, centroid array<double>")
    c = n_cells or max(1, math.ceil(math.sqrt(n)))
    km = KMeans(k=c, seed=seed, maxIter=max_iter, tol=1e-4, featuresCol="features", predictionCol="cell",
                initMode="k-means||")
    share = min(1.0, fit_per_cell * c / n)
    sample = unit.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < F.lit(share * (1 << 30)))
    model = km.fit(sample.select(array_to_vector("unit").alias("features")))
    assigned = model.transform(unit.select("doc_id", "unit", array_to_vector("unit").alias("features")))
    means = _mean_centroids(assigned.select("doc_id", "unit", "cell"))
    final = (nearest_cells(unit.select("doc_id", F.col("unit").alias("vector")), means, 1, "doc_id")
             .select("doc_id", F.col("cell").cast("int").alias("cell")).persist())
    final.count()
    centroids = _mean_centroids(final.join(unit, "doc_id")).persist()
    centroids.count()
    unit.unpersist()
    return final, centroids


def docs_unit(index: DataFrame, dims: int) -> DataFrame:
    """``(doc_id, unit)``: usable document vectors scaled to length one, as doubles."""
    return usable_vectors(index, "doc_id", "vector", dims).select("doc_id", unit(F.col("vector")).alias("unit"))


def _mean_centroids(assigned: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    return (assigned.groupBy("cell").agg(Summarizer.mean(array_to_vector("unit")).alias("_m"))
            .select(F.col("cell").cast("int").alias("cell"), vector_to_array("_m").alias("centroid")))


#: Most similarities of vectors to centroids that a task holds at a time.
SIMILARITIES = 4_000_000


def nearest_cells(rows: DataFrame, centroids: DataFrame, n_probe: int, id_col: str) -> DataFrame:
    """The ``n_probe`` cells whose centroid has the highest cosine with each row's vector.

    Centroids number ``ceil(sqrt(n))``, so they are collected into a task-side
    matrix once per partition; rows stream through in Arrow batches.
    """
    ship_package(rows.sparkSession)
    cent = centroids.orderBy("cell").collect()
    cells = np.array([r["cell"] for r in cent], dtype=np.int32)
    cmat = np.vstack([np.asarray(r["centroid"], dtype=np.float64) for r in cent]) if cent else np.zeros((0, 1))
    cnorm = np.sqrt((cmat * cmat).sum(axis=1))
    cnorm[cnorm == 0] = 1.0
    bc = rows.sparkSession.sparkContext.broadcast((cells, cmat / cnorm[:, None]))
    p = max(1, min(n_probe, len(cells)))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell_ids, unit_c = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            step = max(1, SIMILARITIES // len(unit_c))
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step]
                m = np.vstack(part["vector"].to_numpy()).astype(np.float64)
                m = m / np.maximum(np.sqrt((m * m).sum(axis=1)), 1e-300)[:, None]
                sims = m @ unit_c.T
                near = np.sort(np.argpartition(-sims, p - 1, axis=1)[:, :p], axis=1)
                order = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, axis=1), axis=1, kind="stable"), axis=1)
                yield pd.DataFrame({id_col: np.repeat(part[id_col].to_numpy(), p), "cell": cell_ids[order].reshape(-1).astype(np.int32),
                                    "probe_rank": np.tile(np.arange(p, dtype=np.int32), len(part))})

    return rows.select(id_col, "vector").mapInPandas(probe, f"{id_col} long, cell int, probe_rank int")


def approx_similarity_search(questions: DataFrame, index: DataFrame, cells: DataFrame, centroids: DataFrame,
                             k: int = 3, dims: int = 384, n_probe: int | None = None) -> DataFrame:
    """About the ``k`` nearest documents per question, scoring only the probed cells exactly."""
    q = usable_vectors(questions, "query_id", "vector", dims)
    d = usable_vectors(index, "doc_id", "vector", dims).join(cells, "doc_id")
    n_cells = centroids.count()
    probes = n_probe or max(2, math.ceil(math.sqrt(n_cells)) + 1)
    probe = nearest_cells(q, centroids, probes, "query_id").select("query_id", "cell")
    return blocked_top_k(q, d, k, doc_key="cell", query_keys=probe)


# --- context and prompts ------------------------------------------------------------------------

# The answer template: answer from the context, and mark answers not drawn from it with dashes.
DEFAULT_TEMPLATE = """
    Try answering the question with context, if you don't use context you only say by putting dashes - - not by context \n\n
    Context:\n {context}?\n
    Question: \n{question}\n
    Answer:
    """


#: What an agent is told for a message of a chat.
AGENT_TEMPLATE = """
    Question: {question}
    Context: {context}
    Chat History: {history}
    """


def build_context(questions: DataFrame, hits: DataFrame, index: DataFrame, sep: str = "\n\n") -> DataFrame:
    """Per question: retrieved texts in rank order joined by ``sep`` (``""`` without hits), as a list too, and ``n_docs``."""
    texts = hits.join(index.select("doc_id", "text"), "doc_id")
    per_q = texts.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id", "text"))).alias("_hits"))
    joined = questions.select("query_id").join(per_q, "query_id", "left")
    return joined.select(
        "query_id",
        F.coalesce(F.size("_hits"), F.lit(0)).cast("int").alias("n_docs"),
        F.coalesce(F.array_join(F.transform("_hits", lambda h: h["text"]), sep), F.lit("")).alias("context"),
        F.coalesce(F.transform("_hits", lambda h: h["doc_id"]), F.array()).alias("doc_ids"),
        F.coalesce(F.transform("_hits", lambda h: h["text"]), F.array()).alias("texts"),
    )


def fill(template: str, **parts: Column) -> Column:
    """Put each part in the place of its ``{name}``, which the template has once; braces inside the data stay literal."""
    pieces, last = [], 0
    for at, name in sorted((template.index(f"{{{name}}}"), name) for name in parts):
        pieces += [F.lit(template[last:at]), F.coalesce(parts[name], F.lit(""))]
        last = at + len(name) + 2
    return F.concat(*pieces, F.lit(template[last:]))


def chat_history(messages: DataFrame, chunk: int = 200) -> DataFrame:
    """Each message's conversation so far as ``role: text`` lines (one copy per (conv_id, turn)).

    Conversations are cut into chunks of ``chunk`` turns.  What was said before
    a chunk is put together once for the chunk and carried in, so that one task
    never builds the histories of a whole long conversation.
    """
    line = F.concat(F.col("role"), F.lit(": "), F.coalesce(F.col("text"), F.lit("")), F.lit("\n"))
    distinct = messages.dropDuplicates(["conv_id", "turn"]).select("conv_id", "turn", F.floor(F.col("turn") / chunk).alias("chunk"), line.alias("line"))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = distinct.select("conv_id", "turn", "chunk", F.array_join(F.collect_list("line").over(so_far), "").alias("own"))
    in_conversation = Window.partitionBy("conv_id")
    chunks = (distinct.groupBy("conv_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .select("conv_id", "chunk", F.row_number().over(in_conversation.orderBy("chunk")).alias("number"), F.count(F.lit(1)).over(in_conversation).alias("last"))
              .filter("last > 1"))
    in_order = lambda rows: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*rows))), lambda r: r[rows[1]]), "")
    said = distinct.join(chunks, ["conv_id", "chunk"]).groupBy("conv_id", "number", "last").agg(in_order(["turn", "line"]).alias("said"))
    before = (said.filter("number < last").select("conv_id", F.explode(F.sequence(F.col("number") + 1, "last")).alias("of"), "number", "said")
              .groupBy("conv_id", F.col("of").alias("number")).agg(in_order(["number", "said"]).alias("before")))
    carried = before.join(chunks, ["conv_id", "number"]).select("conv_id", "chunk", "before")
    return own.join(carried, ["conv_id", "chunk"], "left").select("conv_id", "turn", F.concat(F.coalesce("before", F.lit("")), "own").alias("history"))
