import random
import re

import pytest

from newsriver.llm import secret_scan
from newsriver.llm.secret_rules import RULES, Rule
from newsriver.llm.trigrams import ANY_TEXT, needed_trigrams


def by_hand(text):
    found = []
    for number, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), number, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


# All of these credentials are made up for the test.
PARTS = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", "=", " : ", "'", '"', "abc123", "Zz9+/_.=-", "x", " ", "\n", "é", "𝒳", "AKIA",
         "ABCDEFGH12345678", "0123456789abcdef01234567", "deadbeef", "ghp_" + "a1" * 18, "xoxb-1234567890ab", "sk_live_" + "q" * 16,
         "-----BEGIN RSA PRIVATE KEY-----", "https://user:pass@host/", "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + ".c", "Bearer " + "t" * 24, "npm_" + "Q" * 36,
         "AIza" + "b" * 35, "pass", "word", "tok", "en=", "İK"]


def test_same_as_searching_every_text(spark):
    rng = random.Random(3)
    texts = [None, "", "nothing here", "secret: token: abcdefgh", "token=abcde token=abcdef", "a" * 40 + "\n" + "AKIAAKIA" * 4]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.choice([3, 10, 40]))) for _ in range(400)]
    texts += ["w " * 200_000 + "password = hunter2hunter2", "token=abcdef12;" * 2000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(1, "token=abcdefg", 0), (None, "token=abcdefg", 0), (None, None, 0), (7, texts[7], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, rules int").repartition(5)
    found = secret_scan.scan(frame).collect()
    assert sorted((str(r.row.doc_id), r.row.text or "") for r in found) == sorted((str(r[0]), r[1] or "") for r in rows)
    for r in found:
        assert [tuple(s) for s in r.secrets] == by_hand(r.row.text), r.row.text
    assert {s.kind for r in found for s in r.secrets} == {r.kind for r in RULES}


def test_empty_table_and_rules_without_trigrams(spark):
    frame = spark.createDataFrame([(1, "a 12345 b")], "doc_id long, text string")
    assert secret_scan.scan(frame.limit(0)).count() == 0
    assert [tuple(s) for s in secret_scan.scan(frame, [Rule("number", r"\d+", least=3)]).first().secrets] == [("number", 2, 7)]


def test_no_python_runs(spark):
    plan = secret_scan.scan(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("pattern, needed", [
    ("abcd", [{"abc", "bcd"}]), ("(?i)ABC|xyz", [{"abc"}, {"xyz"}]), ("ab?c", None), ("ab?cd", [{"abc", "bcd"}, {"acd"}]), ("a.cde*", None),
    ("(abc)+.*def", [{"abc", "def"}]), ("(abc)*def", [{"def"}]), (r"\bab(?=q)c", [{"abc"}]), ("[a-z]+", None), ("ab[cd]", [{"abc"}, {"abd"}])])
def test_needed_trigrams(pattern, needed):
    assert needed_trigrams(pattern) == (ANY_TEXT if needed is None else {frozenset(n) for n in needed})
