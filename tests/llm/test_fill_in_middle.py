import hashlib
import re

import pytest

from newsriver.llm import fill_in_middle
from newsriver.llm.fill_in_middle import FillInMiddle


def by_hand(key, text, how):
    """Form, output, and the lengths of prefix and middle."""
    text = text or ""
    units = re.findall(how.unit, text)
    digest = hashlib.sha256(f"{how.seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in how.marks) or h[2] % 100 >= how.rate:
        return len(units), "plain", text, None, None
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    p, s, m = how.marks
    spm = h[3] % 100 < how.suffix_first
    output = f"{s}{suffix}{p}{prefix}{m}{middle}" if spm else f"{p}{prefix}{s}{suffix}{m}{middle}"
    return len(units), "spm" if spm else "psm", output, len(prefix), len(middle)


TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "\r\na\r\n\tb c\u0085d\n", "tail <\nP>\n<\nS>", "has <S> in it\nb", "𝒳é\n日本語\n\n$1 \\1 \\\nz",
         "x" * 300_000 + "\n" + "y" * 10, "short\n" * 60_000, "a.b\n" * 9]


@pytest.mark.parametrize("how", [FillInMiddle(), FillInMiddle(rate=60, suffix_first=20, seed=1, marks=("[$1]", "\\s", "é|")),
                                 FillInMiddle(unit=r"[^ ]* |[^ ]+", suffix_first=100)])
def test_parts_and_round_trip(spark, how):
    rows = [(k, t, 0) for k in (*range(12), None) for t in TEXTS]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output int").repartition(4)
    cut = fill_in_middle.cut(frame, how)
    found = cut.select("*", fill_in_middle.restored(cut["form"], cut["output"], how).alias("again")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == by_hand(r.row.doc_id, r.row.text, how)
        assert r.again == (r.row.text or "")
    assert {"psm", "spm", "plain"} - {r.form for r in found} == ({"psm"} if how.suffix_first == 100 else set())


def test_empty_table(spark):
    assert fill_in_middle.cut(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("<P", "P>", "<M>"), ("", "a", "b"), ("aba", "c", "d"), ("x", "axb", "d")])
def test_marks_that_overlap_are_refused(marks):
    with pytest.raises(ValueError):
        FillInMiddle(marks=marks)
