"""Jobs that collect articles from feeds, the backlog and uploads."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions.json import parse_text
from newsriver.functions.time import iso_text
from newsriver.operators import feeds as FD
from newsriver.operators.fetch import FeedServices, OfflineTransport, RecordedTransport, Transport, answered, feed_request_urls, fetch_pages
from newsriver.schemas import ARTICLE_FIELDS
from newsriver.session import use_utc, work_path
from newsriver.sources import sinks
from newsriver.sources.bus import TOPIC, write_bus
from newsriver.sources.tables import exists, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def plan_feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Atom poll with its rotating search term and request parameters."""
    planned = FD.plan_atom_requests(_t(spark, data_dir, "feed_requests"), _t(spark, data_dir, "search_terms"))
    return planned.select("request_id", "position", "term", "search_query", "start", "max_results")


def due_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """News fetches due: one per feed and UTC day not yet in the ledger."""
    return FD.due_news_fetches(_t(spark, data_dir, "feed_requests"), _t(spark, data_dir, "fetch_ledger")) \
        .select("feed", "fetch_date", "request_id", "n_requests")


def normalize_atom_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = FD.usable_pages(_t(spark, data_dir, "feed_pages"), atom=True)
    return FD.normalize_atom(pages).select("request_id", "entry_pos", *ARTICLE_FIELDS)


def normalize_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = FD.usable_pages(_t(spark, data_dir, "feed_pages"), atom=False)
    return FD.normalize_news(pages).select("request_id", "item_pos", *ARTICLE_FIELDS)


def atom_envelopes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Atom polls joined to their usable saved pages: (page rows with articles, failed pages)."""
    planned = FD.plan_atom_requests(_t(spark, data_dir, "feed_requests"), _t(spark, data_dir, "search_terms"))
    pages = _t(spark, data_dir, "feed_pages").filter(F.col("feed") == FD.ATOM_FEED).dropDuplicates(["request_id"])
    usable = FD.usable_pages(pages, atom=True)
    with_articles = FD.atom_page_articles(usable).join(planned.select("request_id", "term"), "request_id")
    failed = FD.atom_entry_counts(pages).filter(
        (F.col("http_status").isNull()) | (F.col("http_status") != 200) | ~F.col("well_formed"))
    return with_articles, failed


def collect_atom_feed(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Articles of every Atom poll's saved page, with the poll's search term.

    Side outputs: each page's envelope is written as a JSON line to the bus
    landing folder, and failed pages to a failure table.
    """
    pages, failed = atom_envelopes(spark, data_dir)
    landing = landing or work_path(spark, "landing", "atom")
    envelopes = pages.select(F.col("request_id").alias("origin_key"),
                             iso_text(F.col("fetched_at")).alias("stamp"), F.lit("1").alias("version"),
                             F.lit("ok").alias("status"), F.size("articles").cast("string").alias("totalResults"),
                             "articles")
    sinks.write_lines(envelopes.select(F.to_json(F.struct(
        F.col("stamp").alias("@timestamp"), "articles", F.col("version").alias("@version"), "status",
        "totalResults"), {"ignoreNullFields": "false"}).alias("value")), landing)
    sinks.append_rows(failed, landing + "_failures")
    rows = FD.explode_articles(pages.select("request_id", "term", "articles"), "entry_pos")
    return rows.select("request_id", "entry_pos", "term", *ARTICLE_FIELDS)


def collect_news(spark: SparkSession, requests: DataFrame, pages: DataFrame, backlog_path: str, ledger_path: str) -> DataFrame:
    """Append the articles of due news fetches to the backlog, then record these fetches in the ledger.

    The backlog is stored by day and feed.  A run that stopped before its
    ledger entry left its articles in such a folder; they don't count when the
    next run numbers its own, and are replaced by them.  Nothing else is ever
    rewritten.  A failed page leaves its day due; a good page without items
    doesn't.  A run that finds nothing new doesn't read the backlog.
    """
    due = FD.due_news_fetches(requests, spark.read.schema("feed string, fetch_date date").parquet(ledger_path)).select("feed", "fetch_date", "request_id")
    # Saved, so that each page is parsed once.
    fetched = sinks.saved(FD.news_page_articles(due.join(FD.usable_pages(pages, atom=False).drop("feed"), "request_id")), work_path(spark, "news_collected"))
    base = 0
    if anything := not fetched.isEmpty():
        stored = spark.read.schema("seq long, fetch_date date, feed string").parquet(backlog_path)
        base = stored.join(due, ["feed", "fetch_date"], "left_anti").agg(F.max("seq")).first()[0] or 0
    new = FD.number_after(FD.explode_articles(fetched, "item_pos"), F.lit(base), ["fetch_date", "feed"], "item_pos")
    if anything:
        sinks.write_partitioned(new.select("seq", *ARTICLE_FIELDS, "fetch_date", "feed"), backlog_path, "fetch_date", "feed")
        sinks.append_rows(fetched.select("feed", "fetch_date", F.current_timestamp().alias("recorded_at")), ledger_path)
    return new.select("seq", "request_id", "item_pos", "fetch_date", "feed", *ARTICLE_FIELDS)


def open_backlog(spark: SparkSession, data_dir: str, backlog_path: str, ledger_path: str) -> None:
    """Start the stored backlog and ledger from the saved tables of ``data_dir``, unless they exist.

    Articles from before feeds were recorded have the feed ``earlier``.
    """
    for path, name in ((backlog_path, "backlog"), (ledger_path, "fetch_ledger")):
        if not exists(spark, path):
            table = _t(spark, data_dir, name)
            if name == "backlog":
                sinks.write_partitioned(table.withColumn("feed", F.lit("earlier")), path, "fetch_date", "feed")
            else:
                sinks.append_rows(table, path)


def collect_news_feed(spark: SparkSession, data_dir: str, backlog_path: str | None = None,
                      ledger_path: str | None = None) -> DataFrame:
    """New backlog articles from each due news fetch; see :func:`collect_news` for how they are stored."""
    backlog_path = backlog_path or work_path(spark, "backlog")
    ledger_path = ledger_path or work_path(spark, "fetch_ledger")
    open_backlog(spark, data_dir, backlog_path, ledger_path)
    return collect_news(spark, _t(spark, data_dir, "feed_requests"), _t(spark, data_dir, "feed_pages"), backlog_path, ledger_path).drop("feed")


def collect_news_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog after the daily collection has run on every day with news requests, each day twice."""
    root = work_path(spark, "news_by_day")
    open_backlog(spark, data_dir, root + "/backlog", root + "/ledger")
    news = _t(spark, data_dir, "feed_requests").filter(F.col("feed") != FD.ATOM_FEED).withColumn("day", F.to_date("requested_at"))
    # The pages by the day they were asked for, so that a day's run reads only its own.
    asked = news.select("request_id", "day").distinct()
    pages = _t(spark, data_dir, "feed_pages").filter(F.col("feed") != FD.ATOM_FEED).join(asked, "request_id")
    sinks.write_partitioned(pages, root + "/pages", "day")
    pages = spark.read.schema(pages.schema).parquet(root + "/pages")
    for today in [r.day for r in news.select("day").distinct().orderBy("day").collect()]:
        for _ in range(2):
            collect_news(spark, news.filter(F.col("day") == today).drop("day"), pages.filter(F.col("day") == today).drop("day"), root + "/backlog", root + "/ledger")
    return spark.read.parquet(root + "/backlog").select("seq", "fetch_date", *ARTICLE_FIELDS)


def serve_backlog_batches(spark: SparkSession, data_dir: str, cursor: int = 0, size: int = 10) -> DataFrame:
    """Envelopes of ten backlog articles in insertion order, then an exhaustion row."""
    pages = FD.backlog_pages(_t(spark, data_dir, "backlog"), cursor=cursor, size=size)
    return pages.select("page_no", "first_seq", "last_seq", "status", "totalResults", "version", "articles")


def serve_next_page(spark: SparkSession, backlog: DataFrame, cursor_path: str, deliver: Callable[[dict], None],
                    size: int = 10) -> dict:
    """Deliver the next page from the saved cursor, then advance the cursor.

    The cursor is the last ``seq`` served, so only the next articles are read.
    It is saved only after ``deliver`` returns, so a failure repeats a page
    instead of losing it.
    """
    last = sinks.read_marker(spark, cursor_path, {"seq": None})["seq"]
    left = backlog if last is None else backlog.filter(F.col("seq") > last)
    row = FD.backlog_pages(left.orderBy("seq").limit(size), size=size).orderBy("page_no").first()
    envelope = row.asDict(recursive=True)
    deliver(envelope)
    if envelope["articles"]:
        sinks.save_marker(spark, cursor_path, {"seq": envelope["last_seq"]})
    return envelope


def upload_envelopes(accepted: DataFrame) -> DataFrame:
    """One envelope for each accepted submission."""
    return accepted.select(
        F.lit("upload").alias("origin"), F.col("upload_id").alias("origin_key"),
        F.col("publishedAt").alias("stamp"), F.lit("1").alias("version"), F.lit("ok").alias("status"),
        F.lit("1").alias("totalResults"), F.array(FD.article_struct()).alias("articles"))


def accept_uploads(spark: SparkSession, data_dir: str, rejected_path: str | None = None, landing: str | None = None) -> DataFrame:
    """Accepted manual submissions as articles; rejections are kept with the missing field names.

    Each accepted article is also written to the landing folder as an envelope of its own.
    """
    accepted, rejected = FD.accept_uploads(_t(spark, data_dir, "uploads"))
    sinks.append_rows(rejected, rejected_path or work_path(spark, "uploads_rejected"))
    sinks.write_lines(FD.envelopes_to_records(upload_envelopes(accepted), ["origin", "origin_key"]), landing or work_path(spark, "landing", "uploads"))
    return accepted.select("upload_id", *ARTICLE_FIELDS)


def collected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atom, backlog and upload envelopes as bus records, one for each article."""
    atom_pages, _ = atom_envelopes(spark, data_dir)
    atom = atom_pages.select(
        F.lit("atom").alias("origin"), F.col("request_id").alias("origin_key"),
        iso_text(F.col("fetched_at")).alias("stamp"), F.lit("1").alias("version"), F.lit("ok").alias("status"),
        F.size("articles").cast("string").alias("totalResults"), "articles")
    backlog = FD.backlog_pages(_t(spark, data_dir, "backlog")).select(
        F.lit("backlog").alias("origin"), F.col("page_no").alias("origin_key"),
        iso_text(F.current_timestamp()).alias("stamp"), "version", "status", "totalResults", "articles")
    accepted, _ = FD.accept_uploads(_t(spark, data_dir, "uploads"))
    envelopes = atom.unionByName(backlog).unionByName(upload_envelopes(accepted))
    return FD.envelopes_to_records(envelopes, ["origin", "origin_key"])


def route_envelopes_to_bus(spark: SparkSession, data_dir: str, landing: str | None = None, topic: str = TOPIC,
                           kafka_servers: str | None = None) -> DataFrame:
    """Atom, backlog and upload envelopes merged into one bus feed, one record per article.

    The records go to the Kafka topic, or without ``kafka_servers`` as JSON
    lines to the folder ``landing``.  What is returned are the saved records.
    """
    landing = landing or work_path(spark, "bus_landing")
    routed = sinks.saved(collected_records(spark, data_dir), landing + "_records")
    write_bus(routed, landing, topic=topic, kafka_servers=kafka_servers)
    return routed


def fetch_feed_pages(spark: SparkSession, data_dir: str, transport=None, out_path: str | None = None) -> DataFrame:
    """Call the feed services for every planned request and save status, body and error raw.

    The responses are written to ``out_path`` before anything parses them,
    and the saved table is returned, so a retried task never changes what
    later stages read.  Without a transport the offline stand-in answers
    every request with an error, so the job runs end to end without network
    access.
    """
    requests = _t(spark, data_dir, "feed_requests")
    terms = _t(spark, data_dir, "search_terms")
    planned = feed_request_urls(requests, FD.plan_atom_requests(requests, terms))
    out_path = out_path or work_path(spark, "fetched_pages")
    fetch_pages(planned, transport or OfflineTransport()).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def articles_per_search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: polls, usable pages and the entries they held."""
    terms = _t(spark, data_dir, "search_terms")
    planned = FD.plan_atom_requests(_t(spark, data_dir, "feed_requests"), terms)
    pages = FD.usable_pages(_t(spark, data_dir, "feed_pages"), atom=True)
    counts = FD.atom_entry_counts(pages).filter("well_formed").select("request_id", "n_entries")
    per_request = planned.join(counts, "request_id", "left")
    per_term = per_request.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("n_entries").alias("n_pages"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).alias("n_entries"))
    return terms.join(per_term, "position", "left").select(
        "position", "term",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_requests", "n_pages", "n_entries")])


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Add ``outcome``: ``timeout``, ``http_error``, ``unparseable`` or ``ok``."""
    parsed = FD.parse_atom(pages.filter(F.col("feed") == FD.ATOM_FEED)).drop("_atom") \
        .unionByName(pages.filter(F.col("feed") != FD.ATOM_FEED)
                     .withColumn("well_formed", parse_text(F.col("body")).isNotNull()))
    outcome = (F.when(F.col("http_status").isNull(), "timeout")
               .when(F.col("http_status") != 200, "http_error")
               .when(~F.coalesce(F.col("well_formed"), F.lit(False)), "unparseable")
               .otherwise("ok"))
    return parsed.withColumn("outcome", outcome).drop("well_formed")


def poll_feed_services(spark: SparkSession, data_dir: str, answers: str | None = None, transport: Transport | None = None,
                       services: FeedServices = FeedServices("http://papers.example.org/api/query", "https://news.example.org/")) -> DataFrame:
    """Make every scheduled call that has no saved answer in ``answers``, and turn all answers into articles.

    Searches are all called, news feeds once for each day that isn't in the
    ledger.  Without a ``transport`` the table ``recorded_responses`` answers.
    """
    requests = _t(spark, data_dir, "feed_requests")
    urls = feed_request_urls(requests, FD.plan_atom_requests(requests, _t(spark, data_dir, "search_terms")), services)
    due = FD.due_news_fetches(requests, _t(spark, data_dir, "fetch_ledger")).select("request_id")
    polls = urls.filter(F.col("feed") == FD.ATOM_FEED).unionByName(urls.filter(F.col("feed") != FD.ATOM_FEED).join(due, "request_id"))
    if transport is None:
        # One row for each search term and feed, however many polls there are.
        transport = RecordedTransport({r.url: (r.http_status, r.body, r.error) for r in _t(spark, data_dir, "recorded_responses").collect()})
    pages = fetch_outcomes(answered(polls, transport, answers or work_path(spark, "answers")))
    usable = pages.filter("outcome = 'ok'")
    articles = FD.atom_page_articles(usable.filter(F.col("feed") == FD.ATOM_FEED)).select("request_id", "articles").unionByName(
        FD.news_page_articles(usable.filter(F.col("feed") != FD.ATOM_FEED)).select("request_id", "articles"))
    return pages.select("request_id", "url", "outcome").join(articles, "request_id", "left").select(
        "request_id", "url", "outcome", F.coalesce("articles", F.array().cast(articles.schema["articles"].dataType)).alias("articles"))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per feed and UTC day: ok, HTTP error, timeout, unreadable body."""
    pages = _t(spark, data_dir, "feed_pages").dropDuplicates(["request_id"])
    marked = fetch_outcomes(pages).select("feed", F.to_date("fetched_at").alias("day"), F.col("outcome").alias("o"))
    return marked.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        *[F.count(F.when(F.col("o") == o, 1)).alias(f"n_{o}") for o in ("ok", "http_error", "timeout", "unparseable")])


def backlog_refetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog articles stored again under a new seq: same URL and content as an earlier row.

    One row per repeated article: url, first and last seq, the number of
    copies and the first and last fetch dates.  Only bounded aggregates are
    used, so an article stored a billion times is still one partial row per
    task.
    """
    backlog = _t(spark, data_dir, "backlog")
    key = F.sha2(F.to_json(F.struct("url", "content")), 256)
    grouped = backlog.groupBy(key.alias("_k")).agg(
        F.any_value("url").alias("url"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_copies"), F.min("fetch_date").alias("first_fetch_date"),
        F.max("fetch_date").alias("last_fetch_date"))
    return grouped.filter(F.col("n_copies") > 1).drop("_k")


def write_backlog_by_day(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Persist the backlog partitioned by fetch date and summarize what was written."""
    backlog = _t(spark, data_dir, "backlog")
    path = path or work_path(spark, "backlog_by_day")
    sinks.write_partitioned(backlog, path, "fetch_date")
    written = spark.read.parquet(path)
    return written.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))


# Equivalent SQL (DuckDB, tables as views): each Atom poll's term by rotation.
TERM_ROTATION_SQL = """
WITH n AS (SELECT count(*) AS n FROM search_terms),
atom AS (SELECT r.request_id, CAST(((r.tick % n.n) + n.n) % n.n AS INTEGER) AS position
         FROM feed_requests r CROSS JOIN n WHERE r.feed = 'atom_search')
SELECT a.request_id, a.position, t.term, 'all:' || t.term AS search_query,
       CAST(0 AS INTEGER) AS start, CAST(10 AS INTEGER) AS max_results
FROM atom a JOIN search_terms t ON t.position = a.position
"""

# Equivalent SQL: one due news fetch per feed and UTC day not yet in the ledger.
DUE_FETCHES_SQL = """
WITH news AS (SELECT request_id, feed, requested_at, CAST(timezone('UTC', requested_at) AS DATE) AS fetch_date
              FROM feed_requests WHERE feed <> 'atom_search'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed, fetch_date ORDER BY requested_at, request_id) AS rn,
                  count(*) OVER (PARTITION BY feed, fetch_date) AS n_requests FROM news)
SELECT feed, fetch_date, request_id, n_requests FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM fetch_ledger l WHERE l.feed = r.feed AND l.fetch_date = r.fetch_date)
"""

# Equivalent SQL: rows and seq range per fetch date of the backlog.
BACKLOG_BY_DAY_SQL = """
SELECT fetch_date, count(*) AS n_rows, min(seq) AS min_seq, max(seq) AS max_seq FROM backlog GROUP BY fetch_date
"""

# Equivalent SQL: accepted uploads as articles.
ACCEPTED_UPLOADS_SQL = """
SELECT upload_id, CAST(NULL AS VARCHAR) AS url,
       CASE WHEN microsecond(timezone('UTC', received_at)) % 1000000 = 0
            THEN strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f') END AS publishedAt,
       substr(content, 1, 150) AS description,
       {'name': 'Manual Upload', 'id': CAST(NULL AS VARCHAR)} AS source,
       title, CAST(NULL AS VARCHAR) AS urlToImage, content, author
FROM uploads WHERE title IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
"""

# Equivalent SQL: the backlog served in pages of ten from cursor 0, then the exhaustion row.
BACKLOG_PAGES_SQL = """
WITH b AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS pos FROM backlog),
p AS (SELECT CAST(pos // 10 AS BIGINT) AS page_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n,
             list({'url': url, 'publishedAt': publishedAt, 'description': description, 'source': source,
                   'title': title, 'urlToImage': urlToImage, 'content': content, 'author': author} ORDER BY seq)
               AS articles
      FROM b GROUP BY 1)
SELECT page_no, first_seq, last_seq, 'ok' AS status, CAST(n AS VARCHAR) AS totalResults, '1' AS version, articles FROM p
UNION ALL
SELECT CAST(ceil((SELECT count(*) FROM backlog) / 10.0) AS BIGINT), NULL, NULL, 'no more articles', '0', '1', []
"""

# Equivalent SQL: one article per news item with placeholders for missing values.
NEWS_ARTICLES_SQL = """
WITH p AS (SELECT DISTINCT ON (request_id) request_id, body FROM feed_pages
           WHERE feed <> 'atom_search' AND http_status = 200 AND body IS NOT NULL),
j AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS b FROM p),
items AS (SELECT request_id, CAST(generate_subscripts(json_extract(b, '$.items[*]'), 1) - 1 AS INTEGER) AS item_pos,
                 unnest(json_extract(b, '$.items[*]')) AS it
          FROM j WHERE json_type(b, '$.items') = 'ARRAY'),
f AS (SELECT request_id, item_pos, it, json_extract_string(it, '$.snippet') AS snippet,
             coalesce(json_extract_string(it, '$.publisher'), 'No publisher') AS publisher,
             coalesce(TRY_CAST(json_extract_string(it, '$.timestamp') AS BIGINT),
                      TRY_CAST(TRY_CAST(json_extract_string(it, '$.timestamp') AS DOUBLE) AS BIGINT), 0) AS ms,
             list_transform(list_filter(coalesce(json_extract(it, '$.subnews[*]'), []),
                                        lambda s: json_extract_string(s, '$.title') IS NOT NULL
                                              AND json_extract_string(s, '$.snippet') IS NOT NULL),
                            lambda s: json_extract_string(s, '$.title') || ': ' || json_extract_string(s, '$.snippet')) AS subs
      FROM items)
SELECT request_id, item_pos,
       coalesce(json_extract_string(it, '$.newsUrl'), 'No URL available') AS url,
       CASE WHEN ms % 1000 = 0 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%f') END AS publishedAt,
       coalesce(snippet, 'No description available') AS description,
       {'name': publisher, 'id': CAST(NULL AS VARCHAR)} AS source,
       coalesce(json_extract_string(it, '$.title'), 'No title available') AS title,
       json_extract_string(it, '$.images.thumbnail') AS urlToImage,
       coalesce(snippet, 'No content available') || chr(10) || chr(10) || array_to_string(subs, chr(10) || chr(10)) AS content,
       publisher AS author
FROM f
"""

# Equivalent SQL: items of due fetches' pages, numbered after the backlog's last seq.
NEW_BACKLOG_ROWS_SQL = "WITH due AS (" + DUE_FETCHES_SQL + "), news AS (" + NEWS_ARTICLES_SQL + """),
n AS (SELECT d.fetch_date, d.feed AS due_feed, a.* FROM due d JOIN news a USING (request_id))
SELECT CAST((SELECT coalesce(max(seq), 0) FROM backlog) + row_number() OVER (ORDER BY fetch_date, due_feed, item_pos)
            AS BIGINT) AS seq,
       request_id, item_pos, fetch_date, url, publishedAt, description, source, title, urlToImage, content, author
FROM n
"""
