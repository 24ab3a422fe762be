import random
import re

import numpy as np
import pytest

from newsriver.llm import jaccard_join
from newsriver.llm.components import components
from newsriver.llm.prefix_tree import PrefixTree


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(documents):
    """For each key: number of shingles, component and number of links, by comparing all pairs."""
    sets = {k: shingles(t) for k, t in documents}
    near = {a: {b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])} for a in sets}
    root = {}
    for k in sorted(sets):
        todo = [k]
        while todo:
            if (x := todo.pop()) not in root:
                root[x] = k
                todo += near[x]
    return {k: (len(sets[k]), root[k], len(near[k])) for k in sets}


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: families of copies with more and more changed words, a passage that many quote, and short ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([6, 12, 80, 200]))]
        for _ in range(rng.choice([1, 2, 8])):
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += [passage + " " + " ".join(word() for _ in range(n)) for n in (5, 9, 30, 60, 90, 200)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "One  two\tthree\nfour", "same " * 4000, "same " * 40, texts[0].upper()]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("part", [2000, 3])
def test_same_components_as_all_pairs(spark, documents, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART_SETS", part)
    frame = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, n_links int")
    found = {r.key: (r.n_shingles, r.component, r.n_links) for r in jaccard_join.link(frame).collect()}
    assert found == brute_force(documents)


def test_pairs_at_a_low_threshold(spark):
    # Each pair shares 60 of its 200 words.
    rows = [(2 * i + j, " ".join(f"w{i}x{n}" for n in range(70 * j, 70 * j + 130))) for i in range(30) for j in (0, 1)]
    found = jaccard_join.link(spark.createDataFrame(rows, "doc_id long, text string"), percent=30, size=1).collect()
    assert {r.key: r.component for r in found} == {k: k - k % 2 for k, _ in rows}
    assert jaccard_join.sample_size(75) == 40
    with pytest.raises(ValueError):
        jaccard_join.sample_size(0)


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (5, "a b c d e f"), (6, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.key or 0, r.component or 0) for r in jaccard_join.link(frame).collect())
    assert [f for f in found if f[0]] == [(1, 1), (1, 1), (5, 1), (6, 6)] and len(found) == 5
    assert jaccard_join.link(frame.limit(0)).count() == 0


@pytest.mark.parametrize("cells", [1 << 26, 50])
def test_prefix_tree_finds_all_pairs(monkeypatch, cells):
    monkeypatch.setattr("newsriver.llm.prefix_tree.CELLS", cells)
    rng = np.random.default_rng(4)
    base = rng.choice(400, 60, replace=False)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(20, 60), replace=False), rng.choice(9000, rng.integers(1, 12))])) for _ in range(70)]
    for percent in (40, 75):
        found = {(i, j) for i, others in PrefixTree(sets, np.array([len(s) for s in sets])).join(percent) for j in others}
        same = lambda a, b: len(np.intersect1d(sets[a], sets[b]))
        assert found == {(a, b) for a in range(70) for b in range(a + 1, 70)
                         if 100 * same(a, b) >= percent * (len(sets[a]) + len(sets[b]) - same(a, b))}
        assert found


def test_components_of_chains_and_stars(spark):
    rng = random.Random(9)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)] + [(5, 339), (5, 5)]
    edges = chain + star
    rng.shuffle(edges)
    found = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, 7, *range(300, 340)]}}
