"""The part of the pretrained encoder that runs inside tasks.

It imports no pandas, and holds tokens and vectors of few texts at a time, so
that a Python worker takes little more memory than the texts it was sent.
"""

from __future__ import annotations

import os
from typing import Iterator

import numpy as np
import pyarrow as pa

_MODELS: dict = {}
#: Most texts that a task holds tokens of at a time.
TOKENIZED = 64
#: Most texts that a task holds vectors of at a time.
ENCODED = 256
#: Most tokens that the model reads at a time, unless a single window is longer.
TOKENS = 4096


def load(name: str, model: bytes, tokenizer: bytes):
    """Tokenizer and model, loaded once in each Python worker."""
    if name not in _MODELS:
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(tokenizer.decode())
        tok.no_truncation()
        tok.no_padding()
        # A task has one core; memory used for a long text is given back.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1
        options.enable_cpu_mem_arena = options.enable_mem_pattern = False
        _MODELS[name] = (tok, ort.InferenceSession(model, options, providers=["CPUExecutionProvider"]))
    return _MODELS[name]


def token_ids(tokenizer, texts: list[str]) -> Iterator[list[int]]:
    """The token ids of each text; tokens take far more memory than their text, so only some texts have them at a time."""
    for at in range(0, len(texts), TOKENIZED):
        for encoded in tokenizer.encode_batch(texts[at:at + TOKENIZED]):
            yield encoded.ids


def runs(windows: Iterator[tuple[int, list[int]]], batch_size: int) -> Iterator[list[tuple[int, list[int]]]]:
    """Windows that the model reads together: up to ``batch_size``, and fewer if they are long."""
    part, longest = [], 0
    for window in windows:
        longest = max(longest, len(window[1]))
        if part and (len(part) == batch_size or longest * (len(part) + 1) > TOKENS):
            yield part
            part, longest = [], len(window[1])
        part.append(window)
    if part:
        yield part


def mean_states(tok, sess, texts: list[str], dim: int, max_tokens: int, batch_size: int) -> np.ndarray:
    """Each text's mean over the states of all its tokens, read in windows of ``max_tokens``."""
    input_names = {i.name for i in sess.get_inputs()}
    sums, counts = np.zeros((len(texts), dim)), np.zeros(len(texts))
    windows = ((i, tokens[at:at + max_tokens]) for i, tokens in enumerate(token_ids(tok, texts))
               for at in range(0, len(tokens), max_tokens))
    for part in runs(windows, batch_size):
        longest = max(len(w) for _, w in part)
        ids = np.array([w + [0] * (longest - len(w)) for _, w in part], dtype=np.int64)
        mask = np.array([[1] * len(w) + [0] * (longest - len(w)) for _, w in part], dtype=np.int64)
        feeds = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in input_names:
            feeds["token_type_ids"] = np.zeros_like(ids)
        states = sess.run(None, feeds)[0]
        for (i, tokens), state in zip(part, states):
            sums[i] += state[:len(tokens)].sum(axis=0)
            counts[i] += len(tokens)
    return (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)


def vectors(batches: Iterator[pa.Array], tok, sess, dim: int, max_tokens: int, batch_size: int) -> Iterator[pa.Array]:
    """The vectors of all texts in order, in pieces of few texts however many come together."""
    for texts in batches:
        for at in range(0, len(texts), ENCODED):
            part = [text or "" for text in texts.slice(at, ENCODED).to_pylist()]
            found = mean_states(tok, sess, part, dim, max_tokens, batch_size)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * dim), pa.array(found.ravel()))
