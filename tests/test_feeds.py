"""Feed normalization, planning, the backlog and uploads, on hand-worked rows."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from newsriver.operators import feeds as FD
from newsriver.schemas import ARTICLE

PAGES = "request_id long, feed string, fetched_at timestamp, http_status int, body string, error string"
T0 = datetime(2024, 7, 4, 10, tzinfo=timezone.utc)

# Invented Atom page with two entries, an entity and spaces kept in the summary.
ATOM = ('<feed xmlns="http://www.w3.org/2005/Atom"><title>query</title>'
        '<entry><id>http://example.org/abs/1</id><published>2024-07-01T09:00:00Z</published><title>Gait</title>'
        '<summary>  Knees &amp; hips. </summary><author><name>A. One</name></author><author><name>B. Two</name></author></entry>'
        '<entry><id>http://example.org/abs/2</id><published>2024-07-02T09:00:00Z</published><title>Sleep</title>'
        '<summary>Rest helps.</summary></entry></feed>')

# Invented news page: one full item and one empty item.
NEWS = ('{"items":[{"newsUrl":"http://example.org/n/1","timestamp":"1720087200123","title":"Cup","snippet":"Final today.",'
        '"publisher":"Daily","images":{"thumbnail":"http://example.org/t.png"},'
        '"subnews":[{"title":"A","snippet":"x"},{"title":"B","snippet":"y"},{"snippet":"no title"}]},{}]}')


def test_normalize_atom(spark):
    pages = spark.createDataFrame([(1, "atom_search", T0, 200, ATOM, None), (1, "atom_search", T0, 200, ATOM, None),
                                   (2, "atom_search", T0, 200, ATOM[:90], None)], PAGES)
    rows = FD.normalize_atom(FD.usable_pages(pages, atom=True)).orderBy("entry_pos").collect()
    assert [(r.url, r.content, r.description, r.author, r.source.name, r.urlToImage) for r in rows] == [
        ("http://example.org/abs/1", "  Knees & hips. ", "  Knees & hips. ", "A. One, B. Two", "arXiv", None),
        ("http://example.org/abs/2", "Rest helps.", "Rest helps.", "", "arXiv", None)]


def test_normalize_news(spark):
    pages = spark.createDataFrame([(7, "news_latest", T0, 200, NEWS, None), (8, "news_latest", T0, 200, NEWS[:40], None)],
                                  PAGES)
    rows = FD.normalize_news(FD.usable_pages(pages, atom=False)).orderBy("item_pos").collect()
    first, second = rows
    assert first.publishedAt == "2024-07-04T10:00:00.123000"
    assert first.content == "Final today.\n\nA: x\n\nB: y"
    assert (first.author, first.source.name, first.urlToImage) == ("Daily", "Daily", "http://example.org/t.png")
    assert (second.url, second.title, second.description) == ("No URL available", "No title available",
                                                             "No description available")
    assert (second.publishedAt, second.content, second.author, second.urlToImage) == (
        "1970-01-01T00:00:00", "No content available\n\n", "No publisher", None)


def test_term_rotation(spark):
    terms = spark.createDataFrame([(i, f"term{i}") for i in range(40)], "position int, term string")
    reqs = spark.createDataFrame([(1, "atom_search", 0, T0), (2, "atom_search", 39, T0), (3, "atom_search", 40, T0),
                                  (4, "atom_search", -1, T0), (5, "news_latest", 0, T0)],
                                 "request_id long, feed string, tick long, requested_at timestamp")
    got = {r.request_id: (r.position, r.search_query) for r in FD.plan_atom_requests(reqs, terms).collect()}
    assert got == {1: (0, "all:term0"), 2: (39, "all:term39"), 3: (0, "all:term0"), 4: (39, "all:term39")}


def test_due_fetches(spark):
    reqs = spark.createDataFrame([
        (1, "news_latest", 0, datetime(2024, 7, 4, 9, tzinfo=timezone.utc)),
        (2, "news_latest", 1, datetime(2024, 7, 5, 9, tzinfo=timezone.utc)),
        (3, "news_latest", 2, datetime(2024, 7, 5, 8, tzinfo=timezone.utc)),
        (4, "atom_search", 0, datetime(2024, 7, 5, 8, tzinfo=timezone.utc))],
        "request_id long, feed string, tick long, requested_at timestamp")
    ledger = spark.createDataFrame([("news_latest", date(2024, 7, 4), T0), ("news_latest", date(2024, 7, 4), T0)],
                                   "feed string, fetch_date date, recorded_at timestamp")
    rows = FD.due_news_fetches(reqs, ledger).collect()
    assert [(r.feed, r.fetch_date, r.request_id, r.n_requests) for r in rows] == [
        ("news_latest", date(2024, 7, 5), 3, 2)]


def _backlog(spark, n):
    rows = [(i, f"u{i}", "2024-07-01T00:00:00", None, {"name": "s", "id": None}, "t", None, "c", "a", date(2024, 7, 1))
            for i in range(n)]
    schema = "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARTICLE.fields) + ", fetch_date date"
    return spark.createDataFrame(rows, schema)


def test_backlog_pages(spark):
    backlog = _backlog(spark, 25)
    for cursor, sizes in [(0, [10, 10, 5]), (10, [10, 5]), (20, [5]), (25, [])]:
        pages = FD.backlog_pages(backlog, cursor=cursor).orderBy("page_no").collect()
        assert [len(p.articles) for p in pages] == sizes + [0]
        assert pages[-1].status == "no more articles" and pages[-1].totalResults == "0"
        assert all(p.status == "ok" and p.totalResults == str(len(p.articles)) for p in pages[:-1])
        if sizes:
            assert pages[0].first_seq == cursor and pages[0].articles[0].url == f"u{cursor}"


def test_backlog_positions_across_blocks(spark):
    from newsriver.operators.positions import with_position
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "seq")
    got = [r.position for r in with_position(df, "seq", block_size=17).orderBy("seq").collect()]
    assert got == list(range(len(got)))


def test_accept_uploads(spark):
    # Invented submissions around the 150-character cut, with an emoji and accents.
    text149, text151 = "é" * 148 + "😀", "a" * 150 + "😀"
    rows = [(1, "t", "a", text149, T0), (2, "t", "a", text151, datetime(2024, 7, 4, 10, 0, 0, 5, tzinfo=timezone.utc)),
            (3, None, "a", "c", T0), (4, "", " ", "", T0)]
    ups = spark.createDataFrame(rows, "upload_id long, title string, author string, content string, received_at timestamp")
    accepted, rejected = FD.accept_uploads(ups)
    got = {r.upload_id: r for r in accepted.collect()}
    assert set(got) == {1, 2, 4}
    assert got[1].description == text149 and got[2].description == "a" * 150
    assert got[1].publishedAt == "2024-07-04T10:00:00" and got[2].publishedAt == "2024-07-04T10:00:00.000005"
    assert got[1].source.name == "Manual Upload" and got[1].url is None
    assert [r.missing_fields for r in rejected.collect()] == [["title"]]


def test_envelope_records_json(spark):
    import json
    env = spark.createDataFrame([("k", "2024", "1", "ok", "1", [{"url": None, "content": "x"}]),
                                 ("e", "2024", "1", "no more articles", "0", [])],
                                "key string, stamp string, version string, status string, totalResults string, "
                                "articles array<struct<url:string,content:string>>")
    rows = {r.key: r for r in FD.envelopes_to_records(env, ["key"]).collect()}
    assert json.loads(rows["k"].value)["articles"] == {"url": None, "content": "x"}
    assert json.loads(rows["e"].value)["articles"] == [] and rows["e"].article_pos is None


def test_refetch_report_and_csv_round_trip(spark, sf001, tmp_path):
    from collections import defaultdict

    from newsriver.plans import feeds as PF
    from newsriver.sources.tables import read_training_csv

    groups = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/backlog.parquet").collect():
        groups[(r.url, r.content)].append(r.seq)
    expected = {(k[0], min(v), max(v), len(v)) for k, v in groups.items() if len(v) > 1}
    got = {(r.url, r.first_seq, r.last_seq, r.n_copies) for r in PF.backlog_refetch_report(spark, sf001).collect()}
    assert got == expected
    texts = spark.read.parquet(f"{sf001}/training_texts.parquet")
    (texts.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "csv")))
    back = read_training_csv(spark, str(tmp_path / "csv"), schema=texts.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, texts.collect()), key=repr)


def test_write_bus_folder(spark, tmp_path):
    from newsriver.sources.bus import write_bus

    df = spark.createDataFrame([('{"a":1}',), ('{"b":null}',)], "value string")
    write_bus(df, str(tmp_path / "bus"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "bus")).collect()) == ['{"a":1}', '{"b":null}']


def test_read_backlog_missing_is_empty(spark, tmp_path):
    from newsriver.schemas import BACKLOG
    from newsriver.sources.tables import read_backlog

    df = read_backlog(spark, str(tmp_path / "none"))
    assert df.count() == 0 and df.schema == BACKLOG


def test_cursor_saved_only_after_delivery(spark, tmp_path):
    from newsriver.plans.feeds import serve_next_page

    backlog = _backlog(spark, 25)
    cursor = str(tmp_path / "cursor")
    delivered = []
    serve_next_page(spark, backlog, cursor, delivered.append)

    def failing(envelope):
        raise RuntimeError("delivery failed")

    try:
        serve_next_page(spark, backlog, cursor, failing)
    except RuntimeError:
        pass
    # The failed page is served again after a restart, then the rest follow.
    for _ in range(3):
        serve_next_page(spark, backlog, cursor, delivered.append)
    assert [len(e["articles"]) for e in delivered] == [10, 10, 5, 0]
    assert [e["first_seq"] for e in delivered[:3]] == [0, 10, 20]
    assert delivered[-1]["status"] == "no more articles"


def test_pack_envelopes_orders_articles(spark):
    rows = [(1, p, f"u{p}", T0) for p in (2, 0, 1)] + [(2, 0, "v", T0)]
    df = spark.createDataFrame(rows, "k long, pos int, url string, ts timestamp")
    for c in ["publishedAt", "description", "title", "urlToImage", "content", "author"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("source", F.struct(F.lit("s").alias("name"), F.lit(None).cast("string").alias("id")))
    env = {r.k: r for r in FD.pack_envelopes(df, "k", "pos", F.col("ts")).collect()}
    assert [a.url for a in env[1].articles] == ["u0", "u1", "u2"] and env[1].totalResults == "3"
    assert env[2].status == "ok" and env[2].version == "1"
