import hashlib
import random

import pytest
from pyspark.sql import functions as F

from newsriver.llm import conversation_trie


def by_hand(turns, more=()):
    """Every node of the trie, from the sorted turns of each conversation."""
    talks = {c: [] for c, *_ in turns if c is not None} | {c: [] for c in more}
    for c, turn, role, text in turns:
        if c is not None:
            talks[c].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(own)) for c, own in talks.items()}
    members = {}
    for c, own in talks.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(c)
    rows = {}
    for prefix, convs in sorted(members.items(), key=lambda m: -len(m[0])):
        below = [rows[p] for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == prefix)
        rows[prefix] = (min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(below),
                        sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(convs) - 1) * (len(prefix[-1][1]) if prefix else 0),
                        hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def found(reached, part):
    nodes = conversation_trie.trie(reached, part).join(conversation_trie.members_digest(reached), "node", "left")
    nothing = hashlib.sha256(b"").hexdigest()
    rows = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("ends", F.lit(nothing))).collect()
    return sorted((tuple(r) for r in rows), key=str)


def made_up(seed):
    """Chat turns invented for the test: shared beginnings, one long conversation, one that branches at each turn, gaps and repeats."""
    rng, turns = random.Random(seed), []
    for c in range(60):
        own = [(c, t, "user" if t % 2 else None, rng.choice(["hi", "é𝒳", None, "a longer text"])) for t in range(rng.randrange(5))]
        turns += own + own[:rng.choice([0, 0, 1])]
    turns += [(100, t, "user", f"turn {t}") for t in range(150)]
    turns += [(200 + c, t, "user", f"turn {t}" if t < c else "other") for c in range(40) for t in range(c + 1)]
    turns += [(300, None, "user", "b"), (300, None, "user", "a"), (300, -5, "", "c"), (None, 0, "user", "nowhere"), (301, 250_000, "x", "far"), (301, 3, "x", "near")]
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("part", [1, 25, 20_000])
def test_same_as_by_hand(spark, part, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 40)
    turns, more = made_up(part), [7, 400, 401]
    frame = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    reached = conversation_trie.paths(frame, spark.createDataFrame([(c,) for c in more], "conv_id long"))
    if part == 1:
        frame = frame.filter("conv_id < 12")
        turns, more = [t for t in turns if t[0] is not None and t[0] < 12], []
        reached = conversation_trie.paths(frame)
    assert found(reached, part) == by_hand(turns, more)


def test_empty_table(spark):
    assert found(conversation_trie.paths(spark.createDataFrame([], "conv_id long, turn long, role string, text string")), 10) == []


def test_sums_over_deep_and_wide_trees():
    rng = random.Random(1)
    for parent in (lambda i: i - 1, lambda i: 0, lambda i: rng.randrange(i), lambda i: max(0, i - rng.randrange(1, 4))):
        parents = [-1] + [parent(i) for i in range(1, 3000)] + [-1]
        values = [(rng.randrange(10), 1) for _ in parents]
        expected = [list(v) for v in values]
        for i in range(len(parents) - 1, 0, -1):
            if parents[i] >= 0:
                expected[parents[i]] = [a + b for a, b in zip(expected[parents[i]], expected[i])]
        assert conversation_trie.centroid_sums(parents, values) == [tuple(e) for e in expected]
