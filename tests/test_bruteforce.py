"""Jobs without equivalent SQL, checked against plain-Python readings of the same tables."""

import json
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from newsriver.plans import feeds, index

FOLDERS = ["sf0.01", "odd"]


def _articles(spark, data):
    """(partition, offset, pos, article dict, bus time) of distinct records, parsed with json."""
    seen, out = set(), []
    for r in spark.read.parquet(f"{data}/bus_messages.parquet").collect():
        if (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        try:
            obj = json.loads(r.value.decode("utf-8"))
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        arts = obj.get("articles")
        arts = [arts] if isinstance(arts, dict) else arts if isinstance(arts, list) else []
        for i, a in enumerate(arts):
            out.append((r.partition, r.offset, i, a if isinstance(a, dict) else {}, r.timestamp))
    return out


def _iso_ms(ms):
    dt = datetime.fromtimestamp(ms / 1000, tz=timezone.utc).replace(tzinfo=None)
    return dt.isoformat()


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_news(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    pages = {}
    for r in spark.read.parquet(f"{data}/feed_pages.parquet").collect():
        if r.feed != "atom_search" and r.http_status == 200 and r.body is not None:
            pages[r.request_id] = r.body
    expected = {}
    for rid, body in pages.items():
        try:
            items = json.loads(body).get("items")
        except Exception:
            continue
        if not isinstance(items, list):
            continue
        for i, it in enumerate(items):
            it = it if isinstance(it, dict) else {}
            g = lambda k: it.get(k) if it.get(k) is not None else None
            subs = [f"{s['title']}: {s['snippet']}" for s in (g("subnews") or [])
                    if isinstance(s, dict) and s.get("title") is not None and s.get("snippet") is not None]
            snippet = g("snippet")
            expected[(rid, i)] = (
                g("newsUrl") or "No URL available", _iso_ms(int(float(g("timestamp") or 0))),
                snippet if snippet is not None else "No description available",
                g("title") if g("title") is not None else "No title available",
                (snippet if snippet is not None else "No content available") + "\n\n" + "\n\n".join(subs),
                g("publisher") if g("publisher") is not None else "No publisher",
                (g("images") or {}).get("thumbnail"))
    got = {(r.request_id, r.item_pos): (r.url, r.publishedAt, r.description, r.title, r.content, r.author,
                                        r.urlToImage) for r in feeds.normalize_news_pages(spark, data).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_atom_and_failures(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    ns = {"a": "http://www.w3.org/2005/Atom"}
    expected, outcomes, rows = {}, Counter(), {}
    for r in spark.read.parquet(f"{data}/feed_pages.parquet").collect():
        rows[r.request_id] = r
    for r in rows.values():
        day = r.fetched_at.astimezone(timezone.utc).date()
        if r.http_status is None:
            outcomes[(r.feed, day, "timeout")] += 1
            continue
        if r.http_status != 200:
            outcomes[(r.feed, day, "http_error")] += 1
            continue
        ok = r.body is not None
        if ok and r.feed == "atom_search":
            try:
                root = ET.fromstring(r.body)
            except ET.ParseError:
                ok = False
            else:
                for i, e in enumerate(root.findall("a:entry", ns)):
                    s = e.find("a:summary", ns)
                    expected[(r.request_id, i)] = (e.findtext("a:id", None, ns), None if s is None else (s.text or ""),
                                                   ", ".join(a.findtext("a:name", "", ns) for a in e.findall("a:author", ns)))
        elif ok:
            try:
                json.loads(r.body)
            except Exception:
                ok = False
        outcomes[(r.feed, day, "ok" if ok else "unparseable")] += 1
    got = {(r.request_id, r.entry_pos): (r.url, r.content, r.author) for r in feeds.normalize_atom_pages(spark, data).collect()}
    assert got == expected
    report = {(r.feed, r.day): r for r in feeds.fetch_failure_report(spark, data).collect()}
    for (feed, day), r in report.items():
        assert r.n_fetches == r.n_ok + r.n_http_error + r.n_timeout + r.n_unparseable
        for kind in ("ok", "http_error", "timeout", "unparseable"):
            assert getattr(r, f"n_{kind}") == outcomes.get((feed, day, kind), 0)


ABBR = {"dr", "mr", "mrs", "ms", "st", "vs", "etc", "e.g", "i.e"}


def _sentences(text):
    out, start, i = [], 0, 0
    while i < len(text):
        if text[i] in ".!?":
            j = i
            while j < len(text) and text[j] in ".!?":
                j += 1
            if j == len(text) or text[j].isspace():
                run = text[i:j]
                before = re.search(r"(?:^|\s)(\S+)$", text[:i])
                if not (run == "." and before and before.group(1).lower() in ABBR):
                    out.append(text[start:j])
                    start = j
            i = j
        else:
            i += 1
    out.append(text[start:])
    return [s.strip() for s in out if s.strip()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sentences_and_term_features(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/index_docs.parquet").collect()}
    got = defaultdict(list)
    for r in index.split_sentences(spark, data).collect():
        got[r.doc_id].append((r.sent_no, r.sentence))
    for doc_id, text in texts.items():
        assert [s for _, s in sorted(got.get(doc_id, []))] == _sentences(text or "")
    feats = {(r.doc_id, r.term): r for r in index.keyword_term_features(spark, data).collect()}
    from tests.test_text import _brute_tokens
    expected = {}
    for doc_id, text in texts.items():
        sents = _sentences(text or "")
        pos = 0
        for k, s in enumerate(sents):
            for tok in _brute_tokens(s):
                if not re.search(r"\w", tok) or not any(ch.isalnum() for ch in tok):
                    continue
                e = expected.setdefault((doc_id, tok.lower()), [0, 0, set(), len(sents), pos])
                e[0] += 1
                e[1] += tok[0].isupper()
                e[2].add(k)
                pos += 1
    assert set(feats) == set(expected)
    for key, (tf, cap, ss, nds, first) in expected.items():
        r = feats[key]
        assert (r.tf, r.tf_capitalized, r.n_sentences, r.n_doc_sentences, r.first_pos) == (tf, cap, len(ss), nds, first)


def test_backlog_by_day_rewrite_keeps_one_copy(spark, data_root, tmp_path):
    from newsriver.sources.sinks import write_partitioned

    backlog = spark.read.parquet(f"{data_root}/sf0.01/backlog.parquet")
    path = str(tmp_path / "backlog")
    older = backlog.filter("fetch_date < date'2024-07-01'")
    write_partitioned(backlog, path, "fetch_date")
    write_partitioned(backlog.filter("fetch_date >= date'2024-07-01'"), path, "fetch_date")
    back = spark.read.parquet(path)
    assert back.count() == backlog.count()
    assert back.filter("fetch_date < date'2024-07-01'").count() == older.count()
    cols = backlog.columns
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, backlog.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_routed_records(spark, data_root, folder):
    from newsriver.plans import feeds as PF

    data = f"{data_root}/{folder}"
    atom = {}
    ns = {"a": "http://www.w3.org/2005/Atom"}
    planned = {r.request_id for r in PF.plan_feed_requests(spark, data).collect()}
    pages = {}
    for r in spark.read.parquet(f"{data}/feed_pages.parquet").collect():
        pages[r.request_id] = r
    for rid, r in pages.items():
        if rid in planned and r.feed == "atom_search" and r.http_status == 200 and r.body is not None:
            try:
                atom[rid] = len(ET.fromstring(r.body).findall("a:entry", ns))
            except ET.ParseError:
                pass
    n_backlog = spark.read.parquet(f"{data}/backlog.parquet").count()
    uploads = [r for r in spark.read.parquet(f"{data}/uploads.parquet").collect()
               if r.title is not None and r.author is not None and r.content is not None]
    expected = sum(max(1, n) for n in atom.values()) + n_backlog + 1 + len(uploads)
    rows = PF.route_envelopes_to_bus(spark, data).collect()
    assert len(rows) == expected
    fields = {"url", "publishedAt", "description", "source", "title", "urlToImage", "content", "author"}
    for r in rows:
        value = json.loads(r.value)
        if r.article_pos is None:
            assert value["articles"] == []
        else:
            assert set(value["articles"]) == fields
    assert {r.origin for r in rows} <= {"atom", "backlog", "upload"}
