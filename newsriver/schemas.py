"""Declared schemas of the article workload.

Every schema is declared rather than inferred: the bus envelope, the shared
article shape, index documents and the saved tables.  Dates stay text in the
article, exactly as producers send them; the index validates them separately.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
])

# The eight article fields, in the order producers emit them.
ARTICLE_FIELDS = ["url", "publishedAt", "description", "source", "title", "urlToImage", "content", "author"]

ARTICLE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("source", SOURCE),
    T.StructField("title", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("author", T.StringType()),
])

ENVELOPE = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("articles", T.ArrayType(ARTICLE)),
    T.StructField("@version", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("totalResults", T.StringType()),
])

# Records as a message-bus source delivers them.
BUS_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Column order of an index document.
INDEX_COLUMNS = ["url", "publishedAt", "description", "source", "kafka_timestamp", "page_content", "title",
                 "urlToImage", "author", "timestamp", "text", "vector", "unique_keywords", "metadata", "category"]

INDEX_DOCUMENT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("source", SOURCE),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("page_content", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("unique_keywords", T.ArrayType(T.StringType())),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("category", T.StringType()),
])

BACKLOG = T.StructType(
    [T.StructField("seq", T.LongType())] + list(ARTICLE.fields) + [T.StructField("fetch_date", T.DateType())]
)

# The topic categories the classifier is trained on.
TOPIC_CATEGORIES = ["business", "tech", "sport", "other", "politics"]

EMBEDDING_DIM = 384
