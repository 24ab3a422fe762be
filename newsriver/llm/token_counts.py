"""Token counts that follow edits without encoding the whole text again.

A text is cut into pieces of about ``PIECE`` characters at places where the
tokenizer starts a new word whatever stands around them.  The pieces are the
leaves of a segment tree that sums characters and tokens.  An edit finds its
pieces by descending the tree, joins those whose borders it may have changed,
encodes only them, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from newsriver.llm.rows import map_texts

PIECE = 1024
#: How byte-level BPE vocabularies of this family split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two other characters: a word always starts with it.
CUT = re.compile(r"(?<=\S) (?=\S)")

FIELDS = "n_tokens long, n_tokens_edited long, n_chars_encoded_again long"


def cut(text: str) -> list[str]:
    """The pieces of a text, at least one."""
    cuts, last = [0], 0
    while (found := CUT.search(text, last + PIECE)) is not None:
        last = found.start()
        cuts.append(last)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class TokenTree:
    """The token count of a text that can be edited."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        pieces = cut(text)
        self._build(pieces, [count(p) for p in pieces])

    def _build(self, pieces: list[str], tokens: list[int]) -> None:
        self.pieces = pieces
        self.leaves = 1 << (len(pieces) - 1).bit_length()
        empty = [0] * (self.leaves - len(pieces))
        self.chars = [0] * self.leaves + [len(p) for p in pieces] + empty
        self.tokens = [0] * self.leaves + tokens + empty
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _locate(self, position: int) -> tuple[int, int]:
        """The piece that holds the character at ``position``, and where in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - self.leaves, position

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``; places outside the text mean its ends."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        # A border depends on one character before it and two after it.
        first, offset = self._locate(max(0, min(start, size) - 2)) if size else (0, 0)
        last, _ = self._locate(min(end, size - 1)) if size else (0, 0)
        offset += start - max(0, start - 2)
        joined = "".join(self.pieces[first:last + 1])
        edited = joined[:offset] + text + joined[offset + end - start:]
        self.encoded += len(edited)
        if len(edited) > 2 * PIECE and len(parts := cut(edited)) > 1:
            # Cut anew, so that later edits there stay cheap; the other pieces keep their counts.
            known = self.tokens[self.leaves:self.leaves + len(self.pieces)]
            self._build(self.pieces[:first] + parts + self.pieces[last + 1:], known[:first] + [self.count(p) for p in parts] + known[last + 1:])
            return
        self.pieces[first:last + 1] = [edited, *[""] * (last - first)]
        changed = set()
        for i in range(first, last + 1):
            node = i + self.leaves
            self.chars[node], self.tokens[node] = len(self.pieces[i]), self.count(self.pieces[i]) if self.pieces[i] else 0
            while node := node // 2:
                changed.add(node)
        for node in sorted(changed, reverse=True):
            self._add_up(node)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    @property
    def total(self) -> int:
        return self.tokens[1]


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: on each line a token in base 64 and its rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=merges, special_tokens={})


def count_edited(documents: DataFrame, vocabulary: str, edits: str = "edits", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """For each row ``row`` (its columns) and ``found``: the tokens of its text before and after its edits.

    ``edits`` is an array of ``struct<start, end, text>``, applied in order; each
    counts characters of the text that the edits before it have left.  Null
    edits change nothing, and a null text in one deletes.  A null document text
    counts as empty.  ``n_chars_encoded_again`` tells what the edits cost.
    ``vocabulary`` is a rank file on the driver; its content goes to the tasks.
    """
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def make() -> Callable[[pa.Array, pa.Array], list]:
        encode = encoding(ranks.value).encode_ordinary

        def run(texts: pa.Array, edits: pa.Array) -> list:
            before, after, again = [], [], []
            for own, changes in zip(texts, edits, strict=True):
                tree = TokenTree(own.as_py() or "", lambda piece: len(encode(piece)))
                before.append(tree.total)
                for change in changes.as_py() or ():
                    if change and change["start"] is not None and change["end"] is not None:
                        tree.replace(change["start"], change["end"], change["text"] or "")
                after.append(tree.total)
                again.append(tree.encoded)
            return [before, after, again]

        return run

    return map_texts(documents, make, FIELDS, text, keep, (edits,))
