"""A recurrent labeller for the text blocks of a page: a bidirectional LSTM in numpy.

Each block is read as the hashed names on its tag path, a histogram of its
hashed words, and its length and share of links.  One LSTM reads the blocks of
a page forwards and one backwards, so that each decision knows the whole page.
"""

from __future__ import annotations

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from newsriver.llm import words as W
from newsriver.llm.html_blocks import TextBlock

PATH, WORDS, NUMBERS, HIDDEN = 1024, 32, 4, 16
#: Most cells (blocks with padding) of the pages that are read together.
CELLS = 20_000


def path_features(path: str) -> np.ndarray:
    """Places of a path's names among ``PATH``; the innermost elements count by themselves too."""
    elements = path.split("/")
    names = {n for e in elements for n in re.findall(r"[a-z]+[0-9]?", e)} | {f"in:{e.split(' ')[0]}" for e in elements[-1:]}
    return np.array(sorted({zlib.crc32(n.encode()) % PATH for n in names}), np.int64)


def other_features(blocks: list[TextBlock]) -> np.ndarray:
    out = np.zeros((len(blocks), WORDS + NUMBERS), np.float32)
    for part in W.blocks(pa.array([b.text for b in blocks], pa.string()), W.ALPHANUMERIC):
        n = np.bincount(part.row, minlength=part.size)
        counts = np.bincount(part.row * WORDS + (part.hashes % np.uint64(WORDS)).astype(np.int64), minlength=part.size * WORDS)
        rows = slice(part.first, part.first + part.size)
        out[rows, :WORDS] = counts.reshape(-1, WORDS) / np.maximum(n, 1)[:, None]
        out[rows, WORDS] = np.log1p(n) / 4
    for i, b in enumerate(blocks):
        out[i, WORDS + 1:] = min(1.0, b.linked / len(b.text)), b.text[-1] in ".!?", 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) / math.sqrt(shape[0])).astype(np.float32)
        self.weights = {"path": normal(PATH, 8 * HIDDEN) * 6, "other": normal(WORDS + NUMBERS, 8 * HIDDEN), "state0": normal(HIDDEN, 4 * HIDDEN),
                        "state1": normal(HIDDEN, 4 * HIDDEN), "out": normal(2 * HIDDEN + 1, 1)}
        self.paths: dict[str, np.ndarray] = {}

    def _read(self, inputs: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of both directions for ``inputs`` (place, page, gates); padding leaves the state as it was."""
        states, kept = np.zeros((*there.shape, 2 * HIDDEN), np.float32), []
        for way in (0, 1):
            h = c = np.zeros((there.shape[1], HIDDEN), np.float32)
            recurrent, steps = self.weights[f"state{way}"], []
            for t in range(len(there))[::1 - 2 * way]:
                gates = inputs[t, :, 4 * HIDDEN * way:4 * HIDDEN * (way + 1)] + h @ recurrent
                i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
                z, on = np.tanh(gates[:, 3 * HIDDEN:]), there[t][:, None]
                new = f * c + i * z
                steps.append((t, h, c, i, f, o, z, np.tanh(new), on))
                c, h = np.where(on, new, c), np.where(on, o * np.tanh(new), h)
                states[t, :, HIDDEN * way:HIDDEN * (way + 1)] = h
            kept.append(steps)
        return states, kept

    def _gradients(self, x_path: np.ndarray, x_other: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, back through both directions."""
        w = self.weights
        states, kept = self._read(x_path @ w["path"] + x_other @ w["other"], there)
        states = np.concatenate([states, np.ones((*there.shape, 1), np.float32)], axis=2)
        wrong = (sigmoid(states @ w["out"])[:, :, 0] - labels) * there / there.sum()
        out = {"out": np.einsum("tbh,tb->h", states, wrong)[:, None]}
        d_states, d_inputs = wrong[:, :, None] * w["out"][:, 0], np.zeros((*there.shape, 8 * HIDDEN), np.float32)
        for way in (0, 1):
            recurrent = w[f"state{way}"]
            d_h = d_c = np.zeros((there.shape[1], HIDDEN), np.float32)
            d_recurrent = np.zeros_like(recurrent)
            for t, h, c, i, f, o, z, tanh_c, on in reversed(kept[way]):
                d_h = d_h + d_states[t, :, HIDDEN * way:HIDDEN * (way + 1)]
                new_h, new_c = np.where(on, d_h, 0), np.where(on, d_c, 0)
                new_c = new_c + new_h * o * (1 - tanh_c ** 2)
                gates = np.concatenate([new_c * z * i * (1 - i), new_c * c * f * (1 - f), new_h * tanh_c * o * (1 - o), new_c * i * (1 - z ** 2)], axis=1)
                d_inputs[t, :, 4 * HIDDEN * way:4 * HIDDEN * (way + 1)] = gates
                d_recurrent += h.T @ gates
                d_h, d_c = np.where(on, gates @ recurrent.T, d_h), np.where(on, new_c * f, d_c)
            out[f"state{way}"] = d_recurrent
        flat = d_inputs.reshape(-1, 8 * HIDDEN)
        return out | {"path": x_path.reshape(-1, PATH).T @ flat, "other": x_other.reshape(len(flat), -1).T @ flat}

    def fit(self, pages: list[tuple[list[TextBlock], list[int]]], steps: int = 250, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on random batches; some names are left out each time, so that no decision hangs on a single one."""
        rng = random.Random(seed)
        read = [([path_features(b.path) for b in blocks], other_features(blocks), labels) for blocks, labels in pages if blocks]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.sample(read, min(batch, len(read)))
            shape = max(len(p[2]) for p in chosen), len(chosen)
            x_path, x_other = np.zeros((*shape, PATH), np.float32), np.zeros((*shape, WORDS + NUMBERS), np.float32)
            there, labels = np.zeros(shape, bool), np.zeros(shape, np.float32)
            for j, (paths, other, own) in enumerate(chosen):
                there[:len(own), j], labels[:len(own), j], x_other[:len(own), j] = True, own, other
                lost = {k for k in range(PATH) if rng.random() < 0.05}
                for t, places in enumerate(paths):
                    x_path[t, j, [p for p in places if p not in lost]] = 1
            for k, g in self._gradients(x_path, x_other, there, labels).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * min(1, 3 * (1 - step / (steps + 1))) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        self.paths = {}

    def _inputs(self, blocks: list[TextBlock]) -> np.ndarray:
        out = other_features(blocks) @ self.weights["other"]
        for i, b in enumerate(blocks):
            if (known := self.paths.get(b.path)) is None:
                if len(self.paths) > 10_000:
                    self.paths.clear()
                known = self.paths[b.path] = self.weights["path"][path_features(b.path)].sum(0)
            out[i] += known
        return out

    def label(self, pages: list[list[TextBlock]]) -> list[np.ndarray]:
        """For each page, the probability of each block to be main text."""
        out = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            # Pages of like length together; a page of any length is read whole.
            longest = len(pages[order[-1]])
            chosen = [order.pop() for _ in range(min(len(order), max(1, CELLS // longest)))]
            inputs, there = np.zeros((longest, len(chosen), 8 * HIDDEN), np.float32), np.zeros((longest, len(chosen)), bool)
            for j, i in enumerate(chosen):
                inputs[:len(pages[i]), j], there[:len(pages[i]), j] = self._inputs(pages[i]), True
            states = self._read(inputs, there)[0]
            found = sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1])[:, :, 0]
            for j, i in enumerate(chosen):
                out[i] = found[:len(pages[i]), j]
        return out
