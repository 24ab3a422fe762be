"""Benchmark decontamination: find passages of evaluation items inside training documents.

An item is searched for as windows of ``window`` consecutive words; a shorter
item is one window.  A document matches a window only if it holds all of its
words, so one word of each window is enough to join on.  Taking the window's
rarest word, by counts over all documents, keeps that join small.  A match
gives the place where the window would have to start; places outside the
document are dropped, and the rest are compared word by word.

Items go to the tasks in slices of bounded size.  A larger set of items takes
more passes over the documents, never more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.llm import words as W
from newsriver.llm.rows import map_texts, stored
from newsriver.session import ship_package

#: Most characters of item text that are broadcast at a time.
SLICE_CHARS = 16_000_000
#: Most candidate places that are compared at once.
PAIRS = 200_000

FIELDS = "n_words long, n_hit long, spans array<struct<first:int,end:int>>, item_ids array<string>"


def overlaps(documents: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
             keep: list[str] | None = None, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """For each row of ``documents``: ``row`` (its columns) and ``found``, what it shares with ``items(item_id, text)``.

    ``found`` has ``n_words``; ``n_hit``, the words inside any occurrence of a
    window; ``spans``, these words as ranges of word positions; and ``item_ids``,
    the items with an occurring window, sorted as strings.  Words are runs of
    ASCII letters and digits and of characters outside ASCII; A-Z are lower-cased.

    A null or empty text has no words and no hits.  Items without words match
    nothing; a null item id counts as the empty string.  Repeated documents are
    each answered; items repeated under one id count once.  With no items,
    nothing is hit.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + chars // slice_chars
    columns = documents.columns if keep is None else keep
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                            F.col(f"`{text}`").cast("string").alias("text"))
    for k in range(slices):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).toArrow()
        windows = Windows(part["item_id"].to_pylist(), part["text"], window)
        windows.choose_words(word_counts(rows, windows.vocabulary))
        shared = documents.sparkSession.sparkContext.broadcast(windows)
        found = map_texts(rows, lambda shared=shared: shared.value.search, FIELDS, keep=rows.columns if slices > 1 else ["row"])
        if slices == 1:
            return found.select("row.row", "found")
        now = united(F.col("row.found"), F.col("found")) if k else F.col("found")
        rows = stored(found.select("row.row", "row.text", now.alias("found")), "items_found")
    return rows.select("row", "found")


def united(a: Column, b: Column) -> Column:
    """What two slices of the items found in the same text, as one result."""
    words = F.flatten(F.transform(F.concat(a["spans"], b["spans"]), lambda s: F.sequence(s["first"], s["end"] - 1)))
    after = F.transform(words, lambda w: w + 1)
    spans = F.arrays_zip(F.array_sort(F.array_except(words, after)).alias("first"), F.array_sort(F.array_except(after, words)).alias("end"))
    return F.struct(a["n_words"].alias("n_words"), F.size(F.array_distinct(words)).cast("long").alias("n_hit"), spans.alias("spans"),
                    F.array_sort(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"))


def word_counts(rows: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all texts, as hashes and counts."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        counts = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for block in W.blocks(batch.column(0), W.ALPHANUMERIC):
                counts += np.bincount(find(words, block.hashes), minlength=len(counts))
        seen = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(words[seen].view(np.int64)), pa.array(counts[seen])], ["word", "n"])

    total = rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    return total["word"].to_numpy().view(np.uint64), total["n"].to_numpy()


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``table``, or ``len(table)`` if it isn't there."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return np.where(table[at] == values, at, len(table))


class Windows:
    """The distinct windows of some items, ready to be searched for."""

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int):
        self.window = window
        self.names, codes = np.unique(np.array([*item_ids, ""], dtype=object), return_inverse=True)
        rows, lengths, owners = [], [], []
        for block in W.blocks(texts, W.ALPHANUMERIC):
            bounds = block.bounds
            for r in np.flatnonzero(np.diff(bounds)):
                own = block.hashes[bounds[r]:bounds[r + 1]]
                length = min(window, len(own))
                at = np.arange(len(own) - length + 1)[:, None] + np.arange(length)
                rows.append(np.pad(own[at], ((0, 0), (0, window - length))))
                lengths.append(np.full(len(at), length))
                owners.append(np.full(len(at), codes[block.first + r]))
        full = np.concatenate([np.zeros((0, window), np.uint64), *rows])
        length, owner = np.concatenate([[], *lengths]).astype(np.int64), np.concatenate([[], *owners]).astype(np.int64)
        keys, which = np.unique(np.column_stack([full, length.astype(np.uint64)]), axis=0, return_inverse=True)
        self.words, self.length = keys[:, :window], keys[:, window].astype(np.int64)
        pairs = np.unique(np.column_stack([which.ravel(), owner]), axis=0) if len(owner) else np.zeros((0, 2), np.int64)
        self.owner, self.owner_at = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1))
        self.vocabulary = np.unique(self.words[np.arange(window) < self.length[:, None]])

    def choose_words(self, counts: tuple[np.ndarray, np.ndarray]) -> None:
        """Index each window by its rarest word; windows with a word that no document has are dropped."""
        order = np.argsort(counts[0])
        words, n = counts[0][order], np.append(counts[1][order], 0)
        each = n[find(words, self.words.ravel())].reshape(self.words.shape)
        each = np.where(np.arange(self.window) < self.length[:, None], each, np.iinfo(np.int64).max)
        offset = each.argmin(1) if len(each) else np.zeros(0, np.int64)
        able = np.flatnonzero(each[np.arange(len(each)), offset] > 0)
        key = self.words[able, offset[able]]
        order = np.argsort(key, kind="stable")
        self.key, first = np.unique(key[order], return_index=True)
        self.key_at = np.append(first, len(key))
        self.at_key, self.offset = able[order], offset

    def search(self, texts: pa.Array) -> list:
        n_words, n_hit, spans, item_ids = [], [], [], []
        for block in W.blocks(texts, W.ALPHANUMERIC):
            bounds = block.bounds
            edges = np.zeros(len(block.row) + 1, np.int64)
            items: dict[int, set[int]] = {}
            for start, window in self._occurrences(block, bounds):
                np.add.at(edges, start, 1)
                np.add.at(edges, start + self.length[window], -1)
                for r, w in np.unique(np.column_stack([block.row[start], window]), axis=0):
                    items.setdefault(int(r), set()).update(self.owner[self.owner_at[w]:self.owner_at[w + 1]].tolist())
            hit = np.cumsum(edges[:-1]) > 0
            hits = np.bincount(block.row[hit], minlength=block.size)
            n_words += np.diff(bounds).tolist()
            n_hit += hits.tolist()
            for r in range(block.size):
                own = np.flatnonzero(np.diff(hit[bounds[r]:bounds[r + 1]], prepend=False, append=False)) if hits[r] else []
                spans.append([{"first": int(a), "end": int(b)} for a, b in zip(own[::2], own[1::2], strict=True)])
                item_ids.append(sorted(self.names[i] for i in items.get(r, ())))
        return [n_words, n_hit, spans, item_ids]

    def _occurrences(self, block: W.Block, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word positions at which windows start, with these windows."""
        key = find(self.key, block.hashes)
        at = np.flatnonzero(key < len(self.key))
        if not len(at):
            return
        many = np.diff(self.key_at)[key[at]]
        pieces = np.flatnonzero(np.diff(np.cumsum(many) // PAIRS, prepend=-1))
        for a, b in zip(pieces, [*pieces[1:], len(at)], strict=True):
            place, n = np.repeat(at[a:b], many[a:b]), many[a:b]
            nth = np.arange(len(place)) - np.repeat(np.cumsum(n) - n, n)
            window = self.at_key[self.key_at[key[place]] + nth]
            start, length, row = place - self.offset[window], self.length[window], block.row[place]
            fits = (start >= bounds[row]) & (start + length <= bounds[row + 1])
            start, window, length = start[fits], window[fits], length[fits]
            for i in range(self.window):
                inside = np.minimum(start + i, len(block.hashes) - 1)
                same = (i >= length) | (block.hashes[inside] == self.words[window, i])
                start, window, length = start[same], window[same], length[same]
            if len(start):
                yield start, window
