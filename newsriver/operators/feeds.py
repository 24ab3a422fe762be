"""Feed collection: planning polls, normalizing saved pages, the backlog and envelopes.

Pages are fetched once and saved raw (``request_id, feed, fetched_at,
http_status, body, error``); everything here works on those saved rows, so a
parser change never needs a refetch.  Atom pages are parsed with
``from_xml`` (a malformed page lands in ``_corrupt_record``); news pages with
``parse_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsriver.functions import json as J
from newsriver.functions.text import first_code_points
from newsriver.functions.time import iso_text
from newsriver.operators.positions import with_position
from newsriver.schemas import ARTICLE_FIELDS

ATOM_FEED = "atom_search"

# What the Atom page parser reads; element names are matched without namespace.
ATOM_PAGE_SCHEMA = ("entry array<struct<id string, published string, updated string, title string, "
                    "summary string, author array<struct<name string>>>>, _corrupt_record string")

# The declaration that binds a prefix to the Atom namespace.
ATOM_PREFIX = r"""xmlns:([\w.-]+)\s*=\s*["']http://www\.w3\.org/2005/Atom["']"""

# The years 1 to 9999 in milliseconds; other times have no ISO text.
FIRST_MILLISECOND, LAST_MILLISECOND = -62_135_596_800_000, 253_402_300_799_999

# Placeholders the news normalizer writes for missing values.
NO_URL = "No URL available"
NO_TITLE = "No title available"
NO_DESCRIPTION = "No description available"
NO_PUBLISHER = "No publisher"
NO_CONTENT = "No content available"

ATOM_SOURCE = "arXiv"
UPLOAD_SOURCE = "Manual Upload"


def _source(name: Column) -> Column:
    return F.struct(name.alias("name"), F.lit(None).cast("string").alias("id"))


def plan_atom_requests(requests: DataFrame, terms: DataFrame, start: int = 0, max_results: int = 10) -> DataFrame:
    """Give each Atom poll the search term at ``tick mod n`` and its request parameters."""
    n_terms = terms.select(F.count(F.lit(1))).scalar()
    atom = requests.filter(F.col("feed") == ATOM_FEED).withColumn("position", F.pmod(F.col("tick"), n_terms).cast("int"))
    planned = atom.join(terms.select("position", "term"), on="position", how="inner")
    return planned.select(
        "request_id", "position", "term",
        F.concat(F.lit("all:"), F.col("term")).alias("search_query"),
        F.lit(start).cast("int").alias("start"), F.lit(max_results).cast("int").alias("max_results"),
        *[c for c in ("tick", "requested_at") if c in requests.columns],
    )


def due_news_fetches(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """At most one fetch per news feed and UTC day, skipping days already in the ledger."""
    news = requests.filter(F.col("feed") != ATOM_FEED).withColumn("fetch_date", F.to_date("requested_at"))
    per_day = news.groupBy("feed", "fetch_date").agg(
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    done = ledger.select("feed", "fetch_date").dropDuplicates()
    return per_day.join(done, on=["feed", "fetch_date"], how="left_anti")


def usable_pages(pages: DataFrame, atom: bool) -> DataFrame:
    """Saved pages of one kind with status 200 and a body; a page saved twice counts once."""
    kind = (F.col("feed") == ATOM_FEED) if atom else (F.col("feed") != ATOM_FEED)
    return (pages.filter(kind & (F.col("http_status") == 200) & F.col("body").isNotNull())
            .dropDuplicates(["request_id"]))


def parse_atom(pages: DataFrame) -> DataFrame:
    """Add ``_atom``: the parsed page, and ``well_formed``."""
    parsed = F.from_xml(unprefixed_atom(F.col("body")), ATOM_PAGE_SCHEMA,
                        {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"})
    return (pages.withColumn("_atom", parsed)
            .withColumn("well_formed", F.col("body").isNotNull() & one_root(F.col("body")) & F.col("_atom._corrupt_record").isNull()))


def unprefixed_atom(body: Column) -> Column:
    """The page with plain element names where it binds the Atom namespace to a prefix, as in ``a:entry``."""
    prefix = F.regexp_extract(body, ATOM_PREFIX, 1)
    return F.when(prefix == "", body).otherwise(F.regexp_replace(body, F.concat(F.lit("(</?)"), prefix, F.lit(":")), F.lit("$1")))


def one_root(body: Column) -> Column:
    """The first element of the page closes once, and only white space, comments and instructions follow it.

    ``from_xml`` reads the first element and ignores what comes after.
    """
    # Comments, instructions and literal text may hold anything, also end tags.
    markup = F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", "")
    before = r"\A(?:\s|\ufeff|<![^>]*>)*"
    root = F.regexp_extract(markup, before + r"<([\w:.-]+)", 1)
    close = F.concat(F.lit("</"), root, F.lit(r"\s*>"))
    empty = F.regexp_like(markup, F.lit(before + r"""<[\w:.-]+(?:\s(?:[^>"']|"[^"]*"|'[^']*')*)?/>\s*\z"""))
    return (root != "") & (empty | (F.regexp_like(markup, F.concat(close, F.lit(r"\s*\z"))) & (F.regexp_count(markup, close) == 1)))


def atom_articles(entry: Column) -> Column:
    """The article struct of one parsed Atom entry."""
    authors = F.coalesce(F.array_join(F.transform(entry["author"], lambda a: a["name"]), ", "), F.lit(""))
    fields = {
        "url": entry["id"],
        "publishedAt": entry["published"],
        "description": entry["summary"],
        "source": _source(F.lit(ATOM_SOURCE)),
        "title": entry["title"],
        "urlToImage": F.lit(None).cast("string"),
        "content": entry["summary"],
        "author": authors,
    }
    return F.struct(*[fields[name].alias(name) for name in ARTICLE_FIELDS])


def atom_page_articles(pages: DataFrame) -> DataFrame:
    """Well-formed Atom pages with ``articles``: their entries as articles, in document order.

    The page stays one row, so packing a page into an envelope needs no shuffle.
    """
    parsed = parse_atom(pages).filter("well_formed")
    keep = [c for c in pages.columns if c not in ("body", "error")]
    return parsed.select(*keep, F.coalesce(F.transform(F.col("_atom.entry"), atom_articles),
                                           F.array()).alias("articles"))


def normalize_atom(pages: DataFrame) -> DataFrame:
    """One article per Atom entry of well-formed pages, in document order (``entry_pos``)."""
    return explode_articles(atom_page_articles(pages), "entry_pos")


def explode_articles(pages: DataFrame, pos: str) -> DataFrame:
    """One row per element of ``articles``, flattened to the article columns."""
    keep = [c for c in pages.columns if c != "articles"]
    exploded = pages.select(*keep, F.posexplode("articles").alias(pos, "_a"))
    return exploded.select(*keep, F.col(pos).cast("int").alias(pos),
                           *[F.col("_a")[name].alias(name) for name in ARTICLE_FIELDS])


def atom_entry_counts(pages: DataFrame) -> DataFrame:
    """Per page: ``well_formed`` and the number of entries it holds."""
    parsed = parse_atom(pages)
    return parsed.select(*[c for c in pages.columns if c not in ("body", "error")], "well_formed",
                         F.coalesce(F.size(F.col("_atom.entry")), F.lit(0)).alias("n_entries"))


def news_article(item: Column) -> Column:
    """The article struct of one news item, with placeholders for missing values.

    A JSON null counts as missing.  ``content`` is the snippet, a blank line,
    then each sub-story having both a title and a snippet as ``title: snippet``.
    """
    snippet = J.text_at(item, "$.snippet")
    publisher = F.coalesce(J.text_at(item, "$.publisher"), F.lit(NO_PUBLISHER))
    stamp = J.text_at(item, "$.timestamp")
    millis = F.coalesce(stamp.try_cast("long"), stamp.try_cast("double").try_cast("long"), F.lit(0))
    subs = F.transform(
        F.filter(J.as_array(item, "$.subnews"),
                 lambda s: J.text_at(s, "$.title").isNotNull() & J.text_at(s, "$.snippet").isNotNull()),
        lambda s: F.concat(J.text_at(s, "$.title"), F.lit(": "), J.text_at(s, "$.snippet")))
    content = F.concat(F.coalesce(snippet, F.lit(NO_CONTENT)), F.lit("\n\n"),
                       F.coalesce(F.array_join(subs, "\n\n"), F.lit("")))
    fields = {
        "url": F.coalesce(J.text_at(item, "$.newsUrl"), F.lit(NO_URL)),
        # A time out of range, such as one in nanoseconds, counts as absent.
        "publishedAt": iso_text(F.timestamp_millis(F.when(millis.between(FIRST_MILLISECOND, LAST_MILLISECOND), millis).otherwise(0))),
        "description": F.coalesce(snippet, F.lit(NO_DESCRIPTION)),
        "source": _source(publisher),
        "title": F.coalesce(J.text_at(item, "$.title"), F.lit(NO_TITLE)),
        "urlToImage": J.text_at(item, "$.images.thumbnail"),
        "content": content,
        "author": publisher,
    }
    return F.struct(*[fields[name].alias(name) for name in ARTICLE_FIELDS])


def news_page_articles(pages: DataFrame) -> DataFrame:
    """News pages whose body parses, with ``articles``: one per item, in order."""
    items = J.as_array(J.parse_text(F.col("body")), "$.items")
    keep = [c for c in pages.columns if c not in ("body", "error")]
    return (pages.select(*keep, items.alias("_items")).filter(F.col("_items").isNotNull())
            .select(*keep, F.transform("_items", news_article).alias("articles")))


def normalize_news(pages: DataFrame) -> DataFrame:
    """One article per news item (``item_pos``), in the shared article schema."""
    return explode_articles(news_page_articles(pages), "item_pos")


def number_after(rows: DataFrame, base: Column, group_order: list[str], item_pos: str) -> DataFrame:
    """Add ``seq`` = base + 1, 2, ... in order of ``group_order`` then ``item_pos``.

    Items of a group are dense (0..n-1), so a group's first number is the
    running sum of earlier groups' sizes; only the small per-group table is
    ordered by a window.
    """
    sizes = rows.groupBy(*group_order).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group_order, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return (rows.join(starts, on=group_order, how="inner")
            .withColumn("seq", (base + F.col("_start") + F.col(item_pos) + 1).cast("long"))
            .drop("_start"))


def accept_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into accepted articles and rejections.

    A submission missing title, author or content is rejected with the names
    of the missing fields; empty or blank strings are accepted.
    """
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("title", "author", "content")]),
                       lambda x: x.isNotNull())
    marked = uploads.withColumn("missing_fields", missing)
    accepted = marked.filter(F.size("missing_fields") == 0).select(
        "upload_id",
        F.lit(None).cast("string").alias("url"),
        iso_text(F.col("received_at")).alias("publishedAt"),
        first_code_points(F.col("content"), 150).alias("description"),
        _source(F.lit(UPLOAD_SOURCE)).alias("source"),
        "title",
        F.lit(None).cast("string").alias("urlToImage"),
        "content", "author", "received_at",
    )
    rejected = marked.filter(F.size("missing_fields") > 0)
    return accepted, rejected


def article_struct(prefix: str = "") -> Column:
    """The eight article columns of a row packed as one struct."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARTICLE_FIELDS])


def backlog_pages(backlog: DataFrame, cursor: int = 0, size: int = 10) -> DataFrame:
    """Serve the backlog as envelopes of ``size`` articles in ``seq`` order from ``cursor``.

    After the last page one more row reports ``no more articles``.
    """
    numbered = with_position(backlog, "seq", "_pos").filter(F.col("_pos") >= cursor)
    paged = numbered.withColumn("page_no", F.floor((F.col("_pos") - cursor) / size).cast("long"))
    pages = paged.groupBy("page_no").agg(
        F.sort_array(F.collect_list(F.struct(F.col("seq"), article_struct().alias("a")))).alias("_rows"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
    )
    served = pages.select(
        "page_no", "first_seq", "last_seq", F.lit("ok").alias("status"),
        F.size("_rows").cast("string").alias("totalResults"), F.lit("1").alias("version"),
        F.transform("_rows", lambda r: r["a"]).alias("articles"),
    )
    remaining = numbered.agg(F.count(F.lit(1)).alias("_n"))
    end = remaining.select(
        F.ceil(F.col("_n") / size).cast("long").alias("page_no"),
        F.lit(None).cast("long").alias("first_seq"), F.lit(None).cast("long").alias("last_seq"),
        F.lit("no more articles").alias("status"), F.lit("0").alias("totalResults"), F.lit("1").alias("version"),
        F.array().cast(served.schema["articles"].dataType).alias("articles"),
    )
    return served.unionByName(end)


def envelopes_to_records(envelopes: DataFrame, keys: list[str]) -> DataFrame:
    """Split envelopes into one bus record per article, serialized as JSON with explicit nulls.

    An envelope without articles passes once with ``articles: []``.
    """
    exploded = envelopes.select(*keys, "stamp", "version", "status", "totalResults",
                                F.posexplode_outer("articles").alias("article_pos", "_a"))
    value_struct = F.struct(
        F.col("stamp").alias("@timestamp"), F.col("_a").alias("articles"),
        F.col("version").alias("@version"), F.col("status").alias("status"),
        F.col("totalResults").alias("totalResults"))
    empty_struct = F.struct(
        F.col("stamp").alias("@timestamp"), F.array().cast("array<string>").alias("articles"),
        F.col("version").alias("@version"), F.col("status").alias("status"),
        F.col("totalResults").alias("totalResults"))
    opts = {"ignoreNullFields": "false"}
    value = F.when(F.col("article_pos").isNull(), F.to_json(empty_struct, opts)).otherwise(F.to_json(value_struct, opts))
    return exploded.select(*keys, F.col("article_pos").cast("int").alias("article_pos"), value.alias("value"))


def pack_envelopes(articles: DataFrame, key: str, pos: str, stamp: Column, max_articles: int = 10) -> DataFrame:
    """Pack the articles of each ``key`` into envelopes of at most ``max_articles``, ordered by ``pos``.

    ``part`` numbers a key's envelopes (0, 1, ...); ``pos`` must be dense
    (0..n-1) within a key.  Each group holds at most one page of articles.
    """
    paged = articles.withColumn("part", F.floor(F.col(pos) / max_articles).cast("long"))
    grouped = paged.groupBy(key, "part").agg(
        F.sort_array(F.collect_list(F.struct(F.col(pos), article_struct().alias("a")))).alias("_rows"),
        F.max(stamp).alias("stamp"))
    return grouped.select(
        key, "part", "stamp", F.lit("1").alias("version"), F.lit("ok").alias("status"),
        F.size("_rows").cast("string").alias("totalResults"),
        F.transform("_rows", lambda r: r["a"]).alias("articles"))
