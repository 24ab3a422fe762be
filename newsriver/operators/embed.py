"""Text encoders and pooling.

The offline encoder is signed feature hashing (Weinberger et al., 2009): each
word run of the lower-cased text is hashed with MD5; the first eight hex
digits ``h`` choose bucket ``h mod dim`` and sign ``+1`` when ``h div dim`` is
even, else ``-1``.  The vector measures word overlap, not meaning.  Hashing
runs on the JVM; a small Arrow-batched pandas UDF only adds the signed
buckets into a dense array.

A pretrained sentence encoder can be plugged in as an ONNX model with its
tokenizer (:class:`EncoderSpec` ``kind="onnx"``); it runs in an iterator
Arrow UDF that loads the model once per Python worker and mean-pools token
states under the attention mask.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsriver.functions.text import word_runs
from newsriver.functions.vectors import usable
from newsriver.operators import encoder
from newsriver.operators.encoder import token_ids as token_ids
from newsriver.session import ship_package


@dataclass(frozen=True)
class EncoderSpec:
    """What produced a vector: saved with models and indexes, checked before reuse."""

    name: str = "hashing-md5"
    dim: int = 384
    kind: str = "hashing"
    model_path: str | None = None
    tokenizer_path: str | None = None
    # A table of (name, content) that holds model.onnx and tokenizer.json, in place of the two files.
    table_path: str | None = None
    max_tokens: int = 512
    # A text without word runs is encoded as one empty word, so no text gets a zero vector.
    empty_as_token: bool = False
    extra: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "EncoderSpec":
        return EncoderSpec(**json.loads(text))

    @staticmethod
    def from_table(spark: SparkSession, path: str, dim: int = 384) -> "EncoderSpec":
        """The pretrained encoder saved in a table, named for what its files hold."""
        digest = spark.read.parquet(path).agg(F.sha2(F.array_join(F.sort_array(F.collect_list(F.sha2("content", 256))), ""), 256)).first()[0]
        return EncoderSpec(name=f"pretrained-{digest[:16]}", dim=dim, kind="onnx", table_path=path)

    def files(self, spark: SparkSession) -> tuple[bytes, bytes]:
        """The contents of model and tokenizer."""
        if self.table_path:
            held = {r["name"]: bytes(r["content"]) for r in spark.read.parquet(self.table_path).filter(F.col("name").isin("model.onnx", "tokenizer.json")).collect()}
            return held["model.onnx"], held["tokenizer.json"]
        return tuple(bytes(spark.read.format("binaryFile").load(path).first()["content"]) for path in (self.model_path, self.tokenizer_path))

    def same_space(self, other: "EncoderSpec") -> bool:
        """Vectors of the two specs are comparable."""
        return (self.name, self.dim, self.kind, self.model_path, self.empty_as_token) == \
            (other.name, other.dim, other.kind, other.model_path, other.empty_as_token)


HASHING = EncoderSpec()
# The encoder of the article index: hashing, with tokenless texts kept non-zero.
INDEX_ENCODER = EncoderSpec(name="hashing-md5-nonzero", empty_as_token=True)


def token_hash(token: Column) -> Column:
    """First eight hex digits of the token's MD5, as an unsigned integer."""
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long")


def signed_bucket(h: Column, dim: int) -> Column:
    """``sign * (bucket + 1)``: one int carries both the bucket and the sign."""
    sign = F.when(F.pmod(F.floor(h / dim), F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1))
    return (sign * (F.pmod(h, F.lit(dim)) + 1)).cast("int")


def hash_codes(text: Column, dim: int = 384, empty_as_token: bool = False) -> Column:
    """Signed bucket codes of every word-run occurrence, in text order."""
    words = word_runs(text)
    if empty_as_token:
        words = F.when(F.size(words) == 0, F.array(F.lit(""))).otherwise(words)
    return F.transform(words, lambda t: signed_bucket(token_hash(t), dim))


def _scatter_udf(dim: int):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def scatter(codes: pd.Series) -> pd.Series:
        out = []
        for c in codes:
            if c is None or len(c) == 0:
                out.append(np.zeros(dim, dtype=np.float32))
                continue
            arr = np.asarray(c, dtype=np.int64)
            out.append(np.bincount(np.abs(arr) - 1, weights=np.sign(arr), minlength=dim).astype(np.float32))
        return pd.Series(out)

    return scatter


def hash_vector(df: DataFrame, text: Column, dim: int = 384, empty_as_token: bool = False) -> Column:
    """Column expression: the signed hashed bag of words of ``text`` (``dim`` floats)."""
    ship_package(df.sparkSession)
    return _scatter_udf(dim)(hash_codes(text, dim, empty_as_token))


def hash_embed(df: DataFrame, text_col: str, out: str = "vector", dim: int = 384,
               empty_as_token: bool = False) -> DataFrame:
    """Add ``n_tokens`` and the hashed vector of ``text_col``."""
    codes = hash_codes(F.col(text_col), dim, empty_as_token)
    with_codes = df.withColumn("_codes", codes)
    ship_package(df.sparkSession)
    return (with_codes.withColumn("n_tokens", F.size(word_runs(F.col(text_col))).cast("long"))
            .withColumn(out, _scatter_udf(dim)(F.col("_codes"))).drop("_codes"))


def hash_token_vectors(df: DataFrame, key: str, text_col: str, dim: int = 384) -> DataFrame:
    """Token-level output of the hashing encoder: one row and one vector per word occurrence.

    Each occurrence's vector is ``dim`` zeros with its sign at its bucket,
    the per-token states a neural encoder would emit before pooling.
    """
    codes = df.select(key, F.posexplode(hash_codes(F.col(text_col), dim)).alias("pos", "_c"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                      lambda i: F.when(i == F.abs("_c") - 1, F.signum("_c")).otherwise(F.lit(0.0)).cast("float"))
    return codes.select(key, "pos", vec.alias("vector"))


def mean_pool(token_vectors: DataFrame, keys: list[str], vector_col: str = "vector") -> DataFrame:
    """Element-wise mean of token vectors per key, with ``n_tokens``.

    Vectors are summed by a partial aggregate (``Summarizer``), so each map
    task forwards one running sum per key instead of the token rows.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summary = Summarizer.metrics("mean", "count")
    pooled = token_vectors.groupBy(*keys).agg(summary.summary(array_to_vector(F.col(vector_col))).alias("_s"))
    return pooled.select(*keys, F.col("_s.count").cast("long").alias("n_tokens"),
                         vector_to_array(F.col("_s.mean"), "float32").alias(vector_col))


def mean_of_arrays(vectors: Column) -> Column:
    """Row-level mean of an ``ARRAY<ARRAY<FLOAT>>`` of token vectors; NULL when empty."""
    n = F.size(vectors)
    summed = F.aggregate(vectors, F.array_repeat(F.lit(0.0), F.size(F.get(vectors, 0))),
                         lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b.cast("double")))
    return F.when(n > 0, F.transform(summed, lambda x: (x / n).cast("float")))


# --- pretrained encoder -------------------------------------------------------------------------


def onnx_vector(df: DataFrame, text: Column, spec: EncoderSpec, batch_size: int = 32) -> Column:
    """Column expression: mean-pooled sentence embedding from an ONNX model.

    Texts longer than the model's ``max_tokens`` are read in windows of that
    size, and the vector is the mean over all tokens of all windows.  The model
    and tokenizer are read once, on the driver, and sent to the tasks.
    """
    # Tasks get plain values, since this module would bring pandas with it.
    name, sizes = spec.to_json(), (spec.dim, spec.max_tokens, batch_size)
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(spec.files(df.sparkSession))

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoder.vectors(batches, *encoder.load(name, *shared.value), *sizes)

    return encode(text)


def encode(df: DataFrame, text_col: str, spec: EncoderSpec = HASHING, out: str = "vector") -> DataFrame:
    """Add the vector of ``text_col`` produced by ``spec``."""
    if spec.kind == "hashing":
        return df.withColumn(out, hash_vector(df, F.col(text_col), spec.dim, spec.empty_as_token))
    if spec.kind == "onnx":
        return df.withColumn(out, onnx_vector(df, F.col(text_col), spec))
    raise ValueError(f"unknown encoder kind {spec.kind!r}")


def encode_marked(df: DataFrame, text_col: str, spec: EncoderSpec, out: str = "vector") -> DataFrame:
    """Like ``encode``, with the encoder's identity in the column's metadata, which Parquet files keep.

    A text without tokens has no vector (NULL).
    """
    vector = F.when(usable(F.col(out), spec.dim), F.col(out)).alias(out, metadata={"encoder": spec.to_json()})
    encoded = encode(df, text_col, spec, out)
    return encoded.select(*[vector if c == out else c for c in encoded.columns])


def encoder_of(df: DataFrame, vector_col: str = "vector") -> EncoderSpec | None:
    """The encoder that a vector column is marked with, if any."""
    held = df.schema[vector_col].metadata.get("encoder")
    return EncoderSpec.from_json(held) if held else None
