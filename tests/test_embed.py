"""The hashing encoder and mean pooling."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from newsriver.operators import embed as E


def brute_hash(text, dim=384):
    import regex

    v = np.zeros(dim)
    toks = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    for t in toks:
        h = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16)
        v[h % dim] += 1 if (h // dim) % 2 == 0 else -1
    return v, len(toks)


def test_hash_embed_matches_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/index_docs.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in E.hash_embed(docs, "text").collect():
        v, n = brute_hash(texts[r.doc_id])
        assert r.n_tokens == n
        assert np.array_equal(np.asarray(r.vector), v)


def test_case_and_punctuation_do_not_matter(spark):
    df = spark.createDataFrame([(1, "Hello, World!"), (2, "hello world"), (3, "   "), (4, "")], "id long, t string")
    rows = {r.id: r for r in E.hash_embed(df, "t").collect()}
    assert rows[1].vector == rows[2].vector
    assert not any(rows[3].vector) and rows[4].n_tokens == 0


def test_index_encoder_never_zero(spark):
    df = spark.createDataFrame([(1, ""), (2, "?!"), (3, "word")], "id long, t string")
    rows = E.encode(df, "t", E.INDEX_ENCODER).collect()
    assert all(any(r.vector) for r in rows)
    assert rows[0].vector == rows[1].vector


def test_row_mean_of_arrays(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0]],), ([],)], "v array<array<float>>")
    rows = df.select(E.mean_of_arrays(F.col("v")).alias("m")).collect()
    assert rows[0].m == [2.0, 3.0] and rows[1].m is None


def test_encoder_spec_round_trip():
    spec = E.EncoderSpec(name="x", dim=8)
    assert E.EncoderSpec.from_json(spec.to_json()) == spec
    assert not spec.same_space(E.HASHING)


def test_few_texts_are_tokenized_at_a_time():
    from types import SimpleNamespace

    from newsriver.operators.embed import token_ids

    sizes = []

    def encode_batch(texts):
        sizes.append(len(texts))
        return [SimpleNamespace(ids=[len(t)]) for t in texts]

    texts = ["x" * (i % 7) for i in range(1000)]
    assert list(token_ids(SimpleNamespace(encode_batch=encode_batch), texts)) == [[len(t)] for t in texts]
    assert max(sizes) <= 100


def test_vectors_come_in_pieces_and_long_texts_in_small_runs():
    from types import SimpleNamespace

    import pyarrow as pa

    from newsriver.operators import encoder

    held = []

    def run(_, feeds):
        held.append(feeds["input_ids"].size)
        return [np.repeat(feeds["input_ids"][..., None], 2, axis=2).astype(np.float32)]

    # A made-up encoder: a text is a number of tokens, all with the id 3.
    tokenizer = SimpleNamespace(encode_batch=lambda texts: [SimpleNamespace(ids=[3] * int(t or 0)) for t in texts])
    model = SimpleNamespace(run=run, get_inputs=lambda: [SimpleNamespace(name="input_ids")])
    texts = [str(i % 7 * 300) for i in range(1000)] + [None]
    pieces = list(encoder.vectors([pa.array(texts)], tokenizer, model, 2, 512, 32))
    assert max(map(len, pieces)) <= 256 and max(held) <= 4096
    assert [v for piece in pieces for v in piece.to_pylist()] == [[3.0, 3.0] if int(t or 0) else [0.0, 0.0] for t in texts]
