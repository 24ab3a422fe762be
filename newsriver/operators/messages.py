"""Bus messages: parsing envelopes into articles, and reports over them.

Producers send one JSON envelope per record.  After the split step an
envelope's ``articles`` is one object, but unsplit arrays, empty arrays,
broken JSON and missing keys also reach the bus, so parsing never fails a
task: each record yields its articles, or one article-less row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.functions import json as J
from newsriver.functions.text import text_key
from newsriver.functions.time import parse_iso, seconds_between
from newsriver.operators.windows import max_before
from newsriver.schemas import ARTICLE_FIELDS
from newsriver.sources.bus import distinct_records

ARTICLE_COLUMNS = ["url", "publishedAt", "description", "source", "title", "urlToImage", "content", "author"]


def parse_messages(records: DataFrame) -> DataFrame:
    """One row per record and article, flattened to the article columns.

    ``timestamp`` is the envelope's ``@timestamp`` (or ``timestamp``), the bus
    time is kept as ``kafka_timestamp``, and ``article_pos`` is the article's
    index in the envelope.  A malformed record, or one without articles, gives
    one row whose ``article_pos`` and article fields are NULL.
    """
    parsed = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        J.parse_payload(F.col("value")).alias("_env"),
    )
    envelopes = parsed.select(
        "topic", "partition", "offset", "kafka_timestamp",
        F.when(J.is_object(F.col("_env")), J.envelope_stamp(F.col("_env"))).alias("_stamp"),
        F.when(J.is_object(F.col("_env")), J.article_list(F.col("_env"))).alias("_arts"),
    )
    exploded = envelopes.select(
        "topic", "partition", "offset", "kafka_timestamp", "_stamp",
        F.posexplode_outer("_arts").alias("article_pos", "_art"),
    )
    art = J.article_struct(F.col("_art"))
    return exploded.select(
        "topic", "partition", "offset", "kafka_timestamp",
        F.col("_stamp").alias("timestamp"),
        F.col("article_pos").cast("int").alias("article_pos"),
        *[art.getField(name).alias(name) for name in ARTICLE_FIELDS],
    )


def distinct_articles(records: DataFrame) -> DataFrame:
    """Articles of distinct records: a replayed record adds nothing.

    Records are parsed first, so that only the columns a job uses are shuffled
    to find the replays, never the payloads.
    """
    return parse_messages(records).dropDuplicates(["topic", "partition", "offset", "article_pos"])


def require_content(articles: DataFrame) -> DataFrame:
    """Keep articles whose content is present (empty strings pass) as ``text``."""
    return articles.filter(F.col("content").isNotNull()).withColumnRenamed("content", "text")


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records that cannot yield an article, once each, with the first failing reason.

    ``invalid_json`` (not one JSON object), ``no_article`` (``articles``
    missing, null, empty or of another type) or ``no_content`` (every
    article's content is null).  The raw ``value`` is kept for inspection.
    """
    env = J.parse_payload(F.col("value"))
    per_record = distinct_records(records).select(
        "partition", "offset", "value",
        env.alias("_env"),
    ).select(
        "partition", "offset", "value",
        J.is_object(F.col("_env")).alias("_valid"),
        J.article_list(F.col("_env")).alias("_arts"),
    )
    any_content = F.exists("_arts", lambda a: J.text_at(a, "$.content").isNotNull())
    reason = (F.when(~F.col("_valid"), "invalid_json")
              .when(F.coalesce(F.size("_arts"), F.lit(0)) <= 0, "no_article")
              .when(~any_content, "no_content"))
    return per_record.select("partition", "offset", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_deliveries(documents: DataFrame) -> DataFrame:
    """Texts carried by two or more articles: how often, under how many URLs, and when.

    Grouping is by the text's SHA-256 so the shuffle key has a fixed size
    however long the text; the aggregate is partial, so a text repeated a
    billion times still leaves each map task as one row.
    """
    grouped = documents.groupBy(text_key(F.col("text")).alias("_key")).agg(
        F.any_value("text").alias("text"),
        F.count(F.lit(1)).alias("n_articles"),
        F.count_distinct("url").alias("n_urls"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    return grouped.filter(F.col("n_articles") >= 2).drop("_key")


def late_records(records: DataFrame, max_lag_seconds: float = 3600.0) -> DataFrame:
    """Records whose bus time lags the latest earlier record of their partition by more than the limit."""
    distinct = distinct_records(records).select("topic", "partition", "offset", "timestamp")
    with_lead = max_before(distinct, ["topic", "partition"], "offset", "timestamp", "_lead")
    lag = seconds_between(F.col("_lead"), F.col("timestamp"))
    return (with_lead.select("partition", "offset", "timestamp", lag.alias("lag_seconds"))
            .filter(F.col("lag_seconds") > F.lit(max_lag_seconds)))


def ingest_lag_percentiles(articles: DataFrame, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate lag percentiles (bus time minus publication) per source name.

    Undated articles and the 1970-01-01T00:00:00 placeholder are skipped.
    ``percentile_approx`` merges per-partition sketches, so a source holding
    most of the rows is still aggregated in parallel.
    """
    published = parse_iso(F.col("publishedAt"))
    lag = seconds_between(F.col("kafka_timestamp"), published)
    usable = articles.select(F.col("source.name").alias("source_name"), published.alias("_pub"), lag.alias("lag")) \
        .filter(F.col("_pub").isNotNull() & (F.unix_micros("_pub") != 0))
    q = F.percentile_approx("lag", list(percentiles), accuracy)
    agg = usable.groupBy("source_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}_s" for p in percentiles]
    return agg.select("source_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_sources(articles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source names with most articles; ties by name in code-point order."""
    counts = (articles.filter(F.col("source.name").isNotNull())
              .groupBy(F.col("source.name").alias("source_name"))
              .agg(F.count(F.lit(1)).alias("n_articles")))
    # orderBy + limit plans as a per-partition top-k, never a global sort.
    top = counts.orderBy(F.col("n_articles").desc(), F.col("source_name").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "source_name", "n_articles")
    return ranked


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.col("n_articles").desc(), F.col("source_name").asc())


def author_counts(articles: DataFrame, source_name: str = "arXiv") -> DataFrame:
    """Distinct article URLs per author, splitting the joined ``author`` text on ", "."""
    names = F.filter(F.split(F.coalesce(F.col("author"), F.lit("")), ", "), lambda s: s != "")
    pairs = (articles.filter((F.col("source.name") == source_name) & F.col("url").isNotNull())
             .select("url", F.explode(names).alias("author"))
             .dropDuplicates(["author", "url"]))
    return pairs.groupBy("author").agg(F.count(F.lit(1)).alias("n_articles"))
