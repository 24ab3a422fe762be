"""Model calls and page fetches through injected in-process stand-ins (no server is started)."""

import json
from urllib.parse import urlencode
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from newsriver.operators import fetch
from newsriver.operators.fetch import OfflineTransport, fetch_pages
from newsriver.operators.generate import ChatModel, generate_answers
from newsriver.plans import feeds


class EchoModel:
    """A stand-in chat model: answers with the prompt's first word, fails on empty prompts."""

    def complete(self, prompt):
        if not prompt:
            return None, "empty prompt"
        return prompt.split()[0], None


class TableTransport:
    """A stand-in transport serving made-up bodies by URL; unknown URLs time out."""

    def __init__(self, pages):
        self.pages = pages

    def get(self, url, timeout):
        if url in self.pages:
            return 200, self.pages[url], None
        return None, None, "timeout"


def test_generate_answers_with_stand_in(spark):
    prompts = spark.createDataFrame([(1, "alpha beta"), (2, ""), (3, None)], "query_id long, prompt string")
    got = {r.query_id: (r.answer, r.error) for r in generate_answers(prompts, EchoModel()).collect()}
    assert got == {1: ("alpha", None), 2: (None, "empty prompt"), 3: (None, "empty prompt")}


def test_unconfigured_model_reports_error(spark):
    prompts = spark.createDataFrame([(1, "q")], "query_id long, prompt string")
    row = generate_answers(prompts, ChatModel()).first()
    assert row.answer is None and "no model endpoint" in row.error


class BrokenTransport:
    def get(self, url, timeout):
        raise OSError("the service has broken down")


def test_fetch_pages_keeps_raw_results(spark):
    reqs = spark.createDataFrame([(1, "news_latest", "http://a"), (2, "news_latest", "http://b")],
                                 "request_id long, feed string, url string")
    got = {r.request_id: (r.http_status, r.body, r.error)
           for r in fetch_pages(reqs, TableTransport({"http://a": '{"items": []}'})).collect()}
    assert got == {1: (200, '{"items": []}', None), 2: (None, None, "timeout")}
    offline = fetch_pages(reqs, OfflineTransport()).collect()
    assert all(r.http_status is None and r.error for r in offline)


def test_interrupted_polls_go_on_where_they_stopped(spark, sf001, tmp_path):
    recorded = {r.url: (r.http_status, r.body, r.error) for r in spark.read.parquet(f"{sf001}/recorded_responses.parquet").collect()}
    rows = lambda found: sorted(map(str, found.collect()))
    whole = feeds.poll_feed_services(spark, sf001, str(tmp_path / "whole"))
    first = rows(whole)
    assert {r.outcome for r in whole.collect()} >= {"ok", "timeout", "http_error"}
    assert all(bool(r.articles) <= (r.outcome == "ok") for r in whole.collect())
    terms = {r.position: r.term for r in spark.read.parquet(f"{sf001}/search_terms.parquet").collect()}
    polls = {r.request_id: r for r in spark.read.parquet(f"{sf001}/feed_requests.parquet").collect()}
    for r in whole.collect():
        if polls[r.request_id].feed == "atom_search":
            query = urlencode({"search_query": "all:" + terms[polls[r.request_id].tick % 40], "start": 0, "max_results": 10})
            assert r.url == "http://papers.example.org/api/query?" + query
        else:
            assert r.url == f"https://news.example.org/{polls[r.request_id].feed[5:]}?lr=en-US"
        status, body, _ = recorded.get(r.url, (None, None, None))
        try:
            (ElementTree.fromstring if "papers" in r.url else json.loads)(body or "")
            readable = "ok"
        except (ValueError, ElementTree.ParseError):
            readable = "unparseable"
        assert r.outcome == ("timeout" if status is None else "http_error" if status != 200 else readable)

    # The service breaks down in the third portion; the answers from before stay as they are.
    waiting = spark.read.parquet(str(tmp_path / "whole")).select("request_id", "feed", "url")
    third = {r.request_id for r in waiting.filter(F.pmod(F.xxhash64("request_id"), 4) == 2).collect()}
    assert third
    calls = {"n": 0}
    write = fetch.fetch_pages

    def breaks(portion, transport, **options):
        calls["n"] += 1
        return write(portion, BrokenTransport() if calls["n"] == 3 else transport, **options)

    path = str(tmp_path / "broken")
    fetch.fetch_pages = breaks
    try:
        with pytest.raises(Exception, match="broken down"):
            feeds.poll_feed_services(spark, sf001, path)
    finally:
        fetch.fetch_pages = write
    kept = {r.request_id: r.fetched_at for r in spark.read.parquet(path).collect()}
    assert 0 < len(kept) < len(first) and not third & set(kept)
    assert rows(feeds.poll_feed_services(spark, sf001, path)) == first
    assert {r.request_id: r.fetched_at for r in spark.read.parquet(path).collect()}.items() >= kept.items()
    assert rows(feeds.poll_feed_services(spark, sf001, path, BrokenTransport())) == first


def test_busy_services_are_asked_again():
    class Busy:
        def __init__(self):
            self.answers = [(503, "", "busy"), (None, None, "timeout"), (200, "page", None), (404, "", "gone")]

        def get(self, url, timeout):
            return self.answers.pop(0)

    busy = Busy()
    patient = fetch.PatientTransport(busy, pauses=(0, 0, 0))
    assert patient.get("u", 1)[0] == 200 and patient.get("u", 1)[0] == 404 and not busy.answers
