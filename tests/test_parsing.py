"""Inputs that look right at first sight; all are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from newsriver.functions import json as J
from newsriver.operators import feeds as FD
from newsriver.operators.messages import distinct_articles, parse_messages, top_sources
from newsriver.session import use_utc


@pytest.mark.parametrize("value, valid", [
    (b'{"a": 1}', True), (b' \n{"a": 1}\t ', True), (b'{"a": 1, "a": 2}', True), (b'{"a": "}"}', True),
    (b'{"a": 1} trailing', False), (b'{"a": 1}{"b": 2}', False), (b'{"a": 1}, {"b": 2}', False), (b'{"a": 1}]', False), (b'{"a": 1}] , [{"b": 1}', False),
    (b'{"a": "\xff\xfe"}', False), (b'{"a": ', False), (b"", False), (b"[1]", False), (b'"text"', False), (None, False)])
def test_only_one_whole_object_is_valid(spark, value, valid):
    use_utc(spark)
    frame = spark.createDataFrame([(value,)], "value binary")
    assert frame.select(J.is_object(J.parse_payload(F.col("value")))).first()[0] is valid


def test_stamp_of_an_envelope_without_articles(spark):
    use_utc(spark)
    record = spark.createDataFrame([(b'{"@timestamp": "t", "articles": []}', "bus", 0, 1)], "value binary, topic string, partition int, offset long")
    row = parse_messages(record.withColumn("timestamp", F.current_timestamp())).first()
    assert row.timestamp == "t" and row.article_pos is None and row.source is None


def page(body):
    return (1, FD.ATOM_FEED, 200, body)


ATOM = "http://www.w3.org/2005/Atom"
ENTRY = f'<feed xmlns="{ATOM}"><entry><id>u</id><title>t</title></entry></feed>'


@pytest.mark.parametrize("body, titles", [
    (ENTRY, ["t"]), ('<?xml version="1.0"?>\n<!-- c -->' + ENTRY + "\n<!-- end -->\n", ["t"]),
    (f'<a:feed xmlns:a="{ATOM}"><a:entry><a:id>u</a:id><a:title>p &lt;a:b&gt;</a:title></a:entry></a:feed>', ["p <a:b>"]),
    (ENTRY.replace("<entry>", "<!-- </feed> --><?x </feed>?><entry>"), ["t"]), (ENTRY.replace(">t<", "><![CDATA[a </feed> <!-- b]]><"), ["a </feed> <!-- b"]),
    (f'<feed xmlns="{ATOM}"/>', []), (ENTRY + "text", []), (ENTRY + ENTRY, []), (ENTRY + "<other/>", []), (ENTRY[:-9], [])])
def test_atom_pages_have_one_root(spark, body, titles):
    pages = spark.createDataFrame([page(body)], "request_id long, feed string, http_status int, body string")
    assert [r.title for r in FD.normalize_atom(pages).collect()] == titles


@pytest.mark.parametrize("body, well_formed", [
    (f'<feed xmlns="{ATOM}"/>', True), (f'<?xml version="1.0"?>\n<feed xmlns="{ATOM}" a=">" />\n<!-- end -->', True), (f'<feed xmlns="{ATOM}"></feed>', True),
    (f'<feed xmlns="{ATOM}"/><feed/>', False), (f'<feed xmlns="{ATOM}">', False), ("<feed", False), ("", False), (None, False)])
def test_empty_feeds_are_well_formed(spark, body, well_formed):
    pages = spark.createDataFrame([page(body)], "request_id long, feed string, http_status int, body string")
    assert [(r.well_formed, r.n_entries) for r in FD.atom_entry_counts(pages).collect()] == [(well_formed, 0)]


def test_news_times_before_1970(spark):
    use_utc(spark)
    body = '{"items": [{"timestamp": -86400000}, {"timestamp": "-1"}, {"timestamp": -62135596800000}]}'
    pages = spark.createDataFrame([(1, "news_latest", 200, body)], "request_id long, feed string, http_status int, body string")
    assert [r.publishedAt for r in FD.normalize_news(pages).orderBy("item_pos").collect()] == [
        "1969-12-31T00:00:00", "1969-12-31T23:59:59.999000", "0001-01-01T00:00:00"]


def test_news_times_out_of_range_count_as_absent(spark):
    use_utc(spark)
    body = '{"items": [{"timestamp": 1717400000000000000}, {"timestamp": "1717400000123"}, {"timestamp": -1e300}]}'
    pages = spark.createDataFrame([(1, "news_latest", 200, body), (2, "news_latest", 200, body + "}")], "request_id long, feed string, http_status int, body string")
    assert [r.publishedAt for r in FD.normalize_news(pages).orderBy("item_pos").collect()] == [
        "1970-01-01T00:00:00", "2024-06-03T07:33:20.123000", "1970-01-01T00:00:00"]


def test_reports_shuffle_no_payloads(spark, sf001):
    from newsriver.sources.bus import read_bus

    plan = top_sources(distinct_articles(read_bus(spark, f"{sf001}/bus_messages.parquet")))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate"):]
    keys = [line for line in below.splitlines() if "Aggregate" in line]
    assert keys and not any("value#" in line for line in keys)
