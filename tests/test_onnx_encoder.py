"""The pretrained-encoder path, run with a tiny embedding-lookup model written for the test.

The model is encoded directly in the ONNX protobuf wire format (no onnx
package is needed): a single ``Gather`` of token ids from an embedding
table, so mean pooling under the attention mask can be checked exactly.
"""

import json
import struct

import numpy as np
from pyspark.sql import functions as F

from newsriver.operators import embed as E


def _varint(n):
    out = b""
    while True:
        b = n & 0x7F
        n >>= 7
        out += bytes([b | (0x80 if n else 0)])
        if not n:
            return out


def _field(num, wire, payload):
    key = _varint((num << 3) | wire)
    if wire == 0:
        return key + _varint(payload)
    return key + _varint(len(payload)) + payload


def _s(num, text):
    return _field(num, 2, text.encode())


def _value_info(name, elem_type, dims):
    shape = b"".join(_field(1, 2, _s(2, d) if isinstance(d, str) else _field(1, 0, d)) for d in dims)
    tensor_type = _field(1, 0, elem_type) + _field(2, 2, shape)
    return _s(1, name) + _field(2, 2, _field(1, 2, tensor_type))


def _model(table: np.ndarray) -> bytes:
    tensor = b"".join(_field(1, 0, d) for d in table.shape) + _field(2, 0, 1) + _s(8, "emb") + \
        _field(9, 2, table.astype("<f4").tobytes())
    node = _s(1, "emb") + _s(1, "input_ids") + _s(2, "states") + _s(3, "lookup") + _s(4, "Gather")
    graph = (_field(1, 2, node) + _s(2, "g") + _field(5, 2, tensor)
             + _field(11, 2, _value_info("input_ids", 7, ["batch", "seq"]))
             + _field(11, 2, _value_info("attention_mask", 7, ["batch", "seq"]))
             + _field(12, 2, _value_info("states", 1, ["batch", "seq", table.shape[1]])))
    return _field(1, 0, 8) + _field(8, 2, _s(1, "") + _field(2, 0, 13)) + _field(7, 2, graph)


def test_onnx_mean_pooling(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocab = {"[UNK]": 0, "[PAD]": 1, "rates": 2, "rise": 3, "fall": 4}
    tok = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = pre_tokenizers.Whitespace()
    tok.enable_padding(pad_id=1, pad_token="[PAD]")
    tok.save(str(tmp_path / "tokenizer.json"))
    table = np.arange(5 * 4, dtype=np.float32).reshape(5, 4)
    (tmp_path / "model.onnx").write_bytes(_model(table))
    spec = E.EncoderSpec(name="tiny", dim=4, kind="onnx", model_path=str(tmp_path / "model.onnx"),
                         tokenizer_path=str(tmp_path / "tokenizer.json"))
    df = spark.createDataFrame([(1, "rates rise"), (2, "rates fall fall"), (3, "unknown")], "id long, t string")
    got = {r.id: r.vector for r in E.encode(df, "t", spec).collect()}
    assert np.allclose(got[1], table[[2, 3]].mean(axis=0))
    assert np.allclose(got[2], table[[2, 4, 4]].mean(axis=0))
    assert np.allclose(got[3], table[0])
    # Words after the first window count like those in it.
    short = E.EncoderSpec(name="tiny", dim=4, kind="onnx", model_path=spec.model_path, tokenizer_path=spec.tokenizer_path, max_tokens=3)
    long = spark.createDataFrame([(1, "rates rise rates rise fall"), (2, None), (3, "rates " * 700 + "fall")], "id long, t string")
    got = {r.id: r.vector for r in E.encode(long, "t", short).collect()}
    assert np.allclose(got[1], table[[2, 3, 2, 3, 4]].mean(axis=0))
    assert np.allclose(got[2], 0)
    assert np.allclose(got[3], (700 * table[2] + table[4]) / 701)
