import os
import random

import pytest

from newsriver.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_counts_follow_every_edit(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE", 8)
    with open(vocabulary, "rb") as file:
        encode = token_counts.encoding(file.read()).encode_ordinary
    rng = random.Random(6)
    parts = ["the", " ", "  ", "\n", "it's", "é", "12", "...", " a", "x" * 30, "\t", "日本", "'", "s "]
    make = lambda n: "".join(rng.choice(parts) for _ in range(n))
    for _ in range(150):
        text = make(rng.choice([0, 1, 5, 60]))
        tree = token_counts.TokenTree(text, lambda t: len(encode(t)))
        assert tree.total == len(encode(text))
        for _ in range(8):
            a = rng.randrange(len(text) + 2)
            b = a + rng.choice([0, 0, 1, 2, 9, 50])
            new = make(rng.randrange(4))
            text = text[:a] + new + text[b:]
            tree.replace(a, b, new)
            assert tree.text == text
            assert tree.total == len(encode(text)), (text, a, b, new)


def test_many_insertions_at_one_place_stay_cheap(vocabulary):
    with open(vocabulary, "rb") as file:
        encode = token_counts.encoding(file.read()).encode_ordinary
    tree = token_counts.TokenTree("a few words", lambda t: len(encode(t)))
    for i in range(2000):
        tree.replace(5, 5, f" and then {i:05d} more words were put in right here")
    assert len(tree.text) > 80_000 and tree.total == len(encode(tree.text))
    assert tree.encoded < 100 * len(tree.text) and max(map(len, tree.pieces)) <= 3 * token_counts.PIECE


def test_rows(spark, vocabulary):
    rows = [(1, "one two three", [(0, 3, "ONE"), None, (4, 8, None)]), (2, None, [(0, 0, "new text")]), (3, "", None), (3, "", []),
            (None, "w " * 50_000, [(70_000, 70_001, "long")]), (4, "a b", [(None, 2, "x"), (-5, 99, "")])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>, n_tokens int")
    found = {r.row.doc_id: r.found for r in token_counts.count_edited(frame, vocabulary).collect()}
    assert (found[2].n_tokens, found[2].n_tokens_edited) == (0, 2)
    assert (found[3].n_tokens, found[3].n_tokens_edited) == (0, 0)
    assert (found[4].n_tokens, found[4].n_tokens_edited) == (2, 0)
    assert found[None].n_chars_encoded_again < 5000
    assert token_counts.count_edited(frame.limit(0), vocabulary).count() == 0
