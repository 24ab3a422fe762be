from newsriver.llm import license_scan
from newsriver.llm.license_templates import TEMPLATES


def test_every_template_is_found_wherever_it_stands(spark):
    rows = [(i * 10 + n, "la lb " * n + text + " lc ld" * (40 - n)) for i, (_, text) in enumerate(TEMPLATES) for n in (0, 3, 17)]
    rows += [(1000, None), (1001, ""), (1002, "no license here, the software is reserved"), (1003, "x " * 20000 + "All rights reserved."),
             (1004, "ALL RIGHTS RESERVED"), (1004, "ALL RIGHTS RESERVED"), (None, "Released under the MIT License.")]
    found = {}
    for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.key, {})[r.license] = r
    for i, (name, text) in enumerate(TEMPLATES):
        for n in (0, 3, 17):
            match = found[i * 10 + n][name]
            assert match.containment == 1.0
            assert (match.first_word, match.end_word) == (2 * n, 2 * n + len(license_scan.plain_words(text))), (name, n)
    assert set(found) - set(range(1000)) == {1003, 1004, None}
    assert found[1003]["all-rights-reserved"].first_word == 20000


def test_containment_and_markers(spark):
    words = license_scan.plain_words(TEMPLATES[13][1])
    changed = words[:20] + ["other"] + words[21:]
    half = words[:len(words) // 2]
    rows = [(1, " ".join(changed)), (2, " ".join(half))]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.key, r.license) for r in found] == [(1, "mit")]
    assert 0.9 < found[0].containment < 1
    chosen = set(license_scan.markers([t for _, t in TEMPLATES]))
    for _, text in TEMPLATES:
        own = license_scan.plain_words(text)
        shingles = [set(own[i:i + 3]) for i in range(len(own) - 2)]
        assert sum(not s & chosen for s in shingles) < 0.8 * len(shingles)


def test_slightly_changed_statements_are_found(spark):
    rows = [(1, "This software is licensed under the GNU General Public License, version 3."), (2, "Released under the Apache License, Version 2.0.")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.key, r.license) for r in found} == {(1, "gpl-3.0"), (2, "apache-2.0")}
