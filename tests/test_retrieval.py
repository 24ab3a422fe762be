"""Exact and approximate search, context, prompts and chat history."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsriver.operators import retrieval as R


def test_similarity_example(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, vector array<float>")
    d = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 1.0]), (5, [0.0, 0.0])],
                              "doc_id long, vector array<float>")
    rows = R.similarity_search(q, d, k=3, dims=2).orderBy("rank").collect()
    assert [(r.rank, r.doc_id, round(r.score, 6)) for r in rows] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.707107)]


def test_blocked_search_matches_numpy(spark):
    rng = np.random.default_rng(7)
    docs = rng.normal(size=(300, 16)).astype(np.float32)
    qs = rng.normal(size=(20, 16)).astype(np.float32)
    d = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(docs)], "doc_id long, vector array<float>")
    q = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(qs)], "query_id long, vector array<float>")
    # A small shard cap spreads the documents over many tasks.
    got = R.blocked_top_k(q, d, 3, shard_cap=40, query_cap=6).collect()
    dd, qq = docs.astype(np.float64), qs.astype(np.float64)
    sims = (qq @ dd.T) / np.outer(np.linalg.norm(qq, axis=1), np.linalg.norm(dd, axis=1))
    for r in got:
        order = np.lexsort((np.arange(300), -sims[r.query_id]))[:3]
        assert r.doc_id == order[r.rank - 1]
        assert abs(r.score - sims[r.query_id, r.doc_id]) < 1e-9


def test_memory_of_a_search_task_is_bounded():
    rng = np.random.default_rng(3)
    vectors = lambda n: pa.array(list(rng.normal(size=(n, 4)).astype(np.float32)))
    docs = pa.table({"doc_id": pa.array(range(8000)), "vector": vectors(8000)})
    queries = pa.table({"query_id": pa.array(range(3000)), "vector": vectors(3000)})
    kernel = R._topk_kernel(3, pa.schema({"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.float64()}))
    tracemalloc.start()
    found = kernel(docs, queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 9000
    # All similarities at once would take 192 MB.
    assert peak < 80e6


def test_search_needs_little_more_memory_than_its_documents():
    rng = np.random.default_rng(3)
    vectors = lambda n: pa.FixedSizeListArray.from_arrays(pa.array(rng.normal(size=n * 384).astype(np.float32)), 384)
    docs = pa.table({"doc_id": pa.array(range(8000)), "vector": vectors(8000)})
    queries = pa.table({"query_id": pa.array(range(500)), "vector": vectors(500)})
    kernel = R._topk_kernel(3, pa.schema({"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.float64()}))
    tracemalloc.start()
    found = kernel(docs, queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 1500
    # The documents themselves take 12 MB.
    assert peak < 40e6


def test_equal_vectors_are_ranked_by_id(spark):
    rng = np.random.default_rng(5)
    vector = rng.normal(size=384).astype(np.float32).tolist()
    d = spark.createDataFrame([(i, vector) for i in range(101)], "doc_id long, vector array<float>")
    q = spark.createDataFrame([(i, rng.normal(size=384).astype(np.float32).tolist()) for i in range(7)], "query_id long, vector array<float>")
    got = R.blocked_top_k(q, d, 3, shard_cap=40).collect()
    assert sorted((r.query_id, r.rank, r.doc_id) for r in got) == [(i, rank, rank - 1) for i in range(7) for rank in (1, 2, 3)]


@pytest.mark.parametrize("folder,fit_per_cell", [("sf0.01", 256), ("sf0.1", 12)])
def test_cells_and_recall(spark, data_root, folder, fit_per_cell):
    index = spark.read.parquet(f"{data_root}/{folder}/index_docs.parquet")
    questions = spark.read.parquet(f"{data_root}/{folder}/questions.parquet")
    cells, centroids = R.build_cells(index, fit_per_cell=fit_per_cell)
    cell_of = {r.doc_id: r.cell for r in cells.collect()}
    cents = {r.cell: np.asarray(r.centroid) for r in centroids.collect()}
    keys = sorted(cents)
    cm = np.vstack([cents[k] / np.linalg.norm(cents[k]) for k in keys])
    units = {r.doc_id: np.asarray(r.unit) for r in R.docs_unit(index, 384).collect()}
    agree = sum(keys[int(np.argmax(cm @ units[d]))] == c for d, c in cell_of.items())
    assert agree >= 0.95 * len(cell_of)
    exact = {(r.query_id, r.doc_id) for r in R.similarity_search(questions, index).collect()}
    approx = R.approx_similarity_search(questions, index, cells, centroids).collect()
    assert len({(r.query_id, r.doc_id) for r in approx}) == len(approx)
    assert len(exact & {(r.query_id, r.doc_id) for r in approx}) >= 0.9 * len(exact)


def test_render_prompt_keeps_braces(spark):
    df = spark.createDataFrame([("{question} ctx", "why {context}?")], "c string, q string")
    out = df.select(R.fill("Q: {question} C: {context}.", context=F.col("c"), question=F.col("q")).alias("p")).first().p
    assert out == "Q: why {context}? C: {question} ctx."
    assert "{context}" in R.DEFAULT_TEMPLATE and "{question}" in R.DEFAULT_TEMPLATE


def test_context_without_hits(spark):
    q = spark.createDataFrame([(1,), (2,)], "query_id long")
    hits = spark.createDataFrame([(1, 2, 7, 0.5), (1, 1, 9, 0.9)], "query_id long, rank int, doc_id long, score double")
    idx = spark.createDataFrame([(7, "b"), (9, "a")], "doc_id long, text string")
    rows = {r.query_id: r for r in R.build_context(q, hits, idx).collect()}
    assert (rows[1].context, rows[1].n_docs, rows[1].doc_ids) == ("a\n\nb", 2, [9, 7])
    assert (rows[2].context, rows[2].n_docs, rows[2].doc_ids) == ("", 0, [])


def test_chat_history(spark):
    # Made-up chat turns, one logged twice and one failed answer.
    msgs = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", None),
                                  (1, 2, "user", "yo")], "conv_id long, turn long, role string, text string")
    got = {r.turn: r.history for r in R.chat_history(msgs).collect()}
    assert got == {0: "user: hi\n", 1: "user: hi\nassistant: \n", 2: "user: hi\nassistant: \nuser: yo\n"}


def test_long_conversations_in_chunks(spark):
    # Made-up chat turns with gaps, in three conversations of different lengths.
    turns = [(c, t * (1 + c), "user" if t % 2 else "assistant", f"text {t}" if t % 5 else None) for c, n in ((0, 1), (1, 4), (2, 40)) for t in range(n)]
    found = R.chat_history(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), chunk=7).collect()
    expected = {(c, t): "".join(f"{r}: {x or ''}\n" for d, u, r, x in turns if d == c and u <= t) for c, t, *_ in turns}
    assert len(found) == len(turns) and {(r.conv_id, r.turn): r.history for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agent_prompts(spark, data_root, folder):
    from newsriver.operators.embed import EncoderSpec, encode
    from newsriver.plans import retrieval as PR

    data = f"{data_root}/{folder}"
    encoder = EncoderSpec.from_table(spark, f"{data}/encoder_files.parquet")
    vectors = lambda name: {r.text or "": np.array(r.vector, float) for r in encode(spark.read.parquet(f"{data}/{name}.parquet").select("text").distinct(), "text", encoder).collect()}
    unit = lambda v: v / np.linalg.norm(v)
    ids = {}
    for r in spark.read.parquet(f"{data}/index_docs.parquet").select("doc_id", "text").collect():
        ids[r.text] = min(r.doc_id, ids.get(r.text, r.doc_id))
    texts = {i: t for t, i in ids.items()}
    candidates = {ids[t]: unit(v) for t, v in vectors("index_docs").items() if v.any()}
    order, matrix = np.array(list(candidates)), np.stack(list(candidates.values()))
    asked = vectors("chat_turns")
    turns = spark.read.parquet(f"{data}/chat_turns.parquet")
    said = {(r.conv_id, r.turn): r for r in turns.collect()}
    history = {(r.conv_id, r.turn): r.history for r in R.chat_history(turns).collect()}
    found = PR.build_agent_prompts(spark, data).collect()
    assert sorted((r.conv_id, r.turn) for r in found) == sorted(k for k, r in said.items() if r.role == "user")
    for r in found:
        text = said[r.conv_id, r.turn].text or ""
        assert r.prompt == (f"\n    Question: {text}\n    Context: " + "\n\n".join(texts[i] for i in r.doc_ids)
                            + f"\n    Chat History: {history[r.conv_id, r.turn]}\n    ")
        if not asked[text].any():
            assert r.doc_ids == []
            continue
        scores = dict(zip(order.tolist(), (matrix @ unit(asked[text])).tolist()))
        assert np.allclose([scores[i] for i in r.doc_ids], sorted(scores.values(), reverse=True)[:3], atol=1e-5)


def test_answer_prompts_stream_matches_batch(spark, sf001, tmp_path):
    from newsriver.plans import retrieval as PR
    from newsriver.sources.tables import read_table_stream

    batch = {r.query_id: (r.doc_ids, r.prompt) for r in PR.build_answer_prompts(spark, sf001).collect()}
    stream = read_table_stream(spark, sf001, "questions")
    index = spark.read.parquet(f"{sf001}/index_docs.parquet")
    q = PR.answer_prompts_stream(spark, stream, index, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = {r.query_id: (r.doc_ids, r.prompt) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == batch


def test_weak_retrieval_report(spark, sf001):
    from newsriver.plans import retrieval as PR

    rows = PR.weak_retrieval_report(spark, sf001, min_score=0.3).collect()
    q = spark.read.parquet(f"{sf001}/questions.parquet")
    usable = {r.query_id for r in R.usable_vectors(q, "query_id", "vector", 384).collect()}
    best = {r.query_id: r.score for r in R.similarity_search(q, spark.read.parquet(f"{sf001}/index_docs.parquet"), k=1).collect()}
    expected = {i: "no_vector" for i in {r.query_id for r in q.collect()} - usable}
    expected.update({i: "low_score" for i, s in best.items() if s < 0.3})
    assert {r.query_id: r.reason for r in rows} == expected


def test_dot_and_unit(spark):
    from newsriver.functions.vectors import dot, unit

    df = spark.createDataFrame([([3.0, 4.0], [1.0, 2.0])], "a array<float>, b array<float>")
    r = df.select(dot(F.col("a"), F.col("b")).alias("d"), unit(F.col("a")).alias("u")).first()
    assert r.d == 11.0 and [round(x, 6) for x in r.u] == [0.6, 0.8]
