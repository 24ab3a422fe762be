"""Bus parsing and bus reports, against hand-worked rows and a brute-force reading."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from newsriver.operators import messages as M
from newsriver.schemas import BUS_RECORD

# Invented envelopes: five parseable ones and one truncated payload.
MESSAGES = [
    '{"@timestamp":"2024-07-04T10:00:00","articles":{"url":"u1","content":"Rates rise."},"@version":"1","status":"ok","totalResults":"2"}',
    '{"@timestamp":"2024-07-04T10:00:01","articles":{"url":"u2","content":"Rates rise."},"@version":"1","status":"ok","totalResults":"2"}',
    '{"@timestamp":"2024-07-04T10:00:02","articles":{"url":"u3","content":""},"@version":"1","status":"ok","totalResults":"1"}',
    '{"@timestamp":"2024-07-04T10:00:03","articles":{"url":"u4","content":null},"@version":"1","status":"ok","totalResults":"1"}',
    '{"@timestamp":"2024-07-04T10:00:04","articles":[],"@version":"1","status":"no more articles","totalResults":"0"}',
    '{"@timestamp": broken',
]


def records(spark, values, start=datetime(2024, 7, 4, 10, tzinfo=timezone.utc)):
    rows = [(None, v.encode("utf-8"), "t", 0, i, start + timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BUS_RECORD)


def test_parse_require_and_dedup(spark):
    recs = records(spark, MESSAGES)
    parsed = M.parse_messages(recs)
    assert parsed.count() == 6
    docs = M.require_content(parsed)
    assert sorted(r.url for r in docs.collect()) == ["u1", "u2", "u3"]
    assert docs.select("text").distinct().count() == 2


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in M.quarantine_reasons(records(spark, MESSAGES)).collect()}
    assert got == {3: "no_content", 4: "no_article", 5: "invalid_json"}


def test_array_and_missing_stamp(spark):
    # Made-up envelope with an unsplit array and the stamp under the other name.
    value = json.dumps({"timestamp": "T", "articles": [{"url": "a", "content": "x"}, {"url": "b"}]})
    rows = M.parse_messages(records(spark, [value])).orderBy("article_pos").collect()
    assert [(r.article_pos, r.url, r.content, r.timestamp) for r in rows] == [(0, "a", "x", "T"), (1, "b", None, "T")]


def _brute_parse(value: bytes):
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return [None]
    if not isinstance(obj, dict):
        return [None]
    arts = obj.get("articles")
    if isinstance(arts, dict):
        arts = [arts]
    if not isinstance(arts, list) or not arts:
        return [None]
    return [(i, a.get("url"), a.get("content"), (a.get("source") or {}).get("name") if isinstance(a, dict) else None)
            for i, a in enumerate(arts)]


def test_parse_matches_python_json(spark, data_root):
    bus = spark.read.parquet(f"{data_root}/odd/bus_messages.parquet")
    expected = []
    for r in bus.collect():
        for a in _brute_parse(r.value):
            expected.append((r.partition, r.offset) + (a if a else (None, None, None, None)))
    got = [(r.partition, r.offset, r.article_pos, r.url, r.content, r.source.name if r.source else None)
           for r in M.parse_messages(bus).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_late_records_match_brute_force(spark, data_root):
    bus = spark.read.parquet(f"{data_root}/odd/bus_messages.parquet")
    recs = {(r.partition, r.offset): r.timestamp for r in bus.select("partition", "offset", "timestamp").collect()}
    expected = set()
    for (p, o), ts in recs.items():
        earlier = [t for (pp, oo), t in recs.items() if pp == p and oo < o]
        if earlier and (max(earlier) - ts).total_seconds() > 3600:
            expected.add((p, o))
    # A tiny block size forces the carried maximum across many blocks.
    from newsriver.operators.windows import max_before
    distinct = bus.dropDuplicates(["partition", "offset"]).select("topic", "partition", "offset", "timestamp")
    lead = max_before(distinct, ["topic", "partition"], "offset", "timestamp", "_lead", block_size=7)
    got = {(r.partition, r.offset) for r in lead.filter(
        (F.unix_micros("_lead") - F.unix_micros("timestamp")) > 3600 * 1_000_000).collect()}
    assert got == expected
    assert {(r.partition, r.offset) for r in M.late_records(bus).collect()} == expected


def test_top_sources_ties_by_name(spark):
    values = [json.dumps({"articles": {"source": {"name": n}, "content": "c"}}) for n in ["b", "a", "b", "a", "c", ""]]
    rows = M.top_sources(M.parse_messages(records(spark, values)), k=3).collect()
    assert [(r.rank, r.source_name, r.n_articles) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "", 1)]


def test_author_counts_split(spark):
    values = [json.dumps({"articles": {"url": u, "author": a, "source": {"name": "arXiv"}}})
              for u, a in [("u1", "A. One, B. Two"), ("u1", "A. One, B. Two"), ("u2", "A. One"), ("u3", ""), ("u4", None)]]
    got = {r.author: r.n_articles for r in M.author_counts(M.parse_messages(records(spark, values))).collect()}
    assert got == {"A. One": 2, "B. Two": 1}
