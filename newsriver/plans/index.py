"""Jobs over the vector index table (``index_docs``): text, vectors and facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions.text import text_key
from newsriver.operators import dashboard as D
from newsriver.operators import embed as E
from newsriver.operators import index as IX
from newsriver.operators import text as TX
from newsriver.session import table_path, use_utc, work_path
from newsriver.sources.index import ensure_index, write_validated
from newsriver.sources.search_store import SearchStore, body
from newsriver.sources.sinks import saved, write_partitioned
from newsriver.sources.tables import exists, read_table

DIMS = 384


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "index_docs")


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return IX.dedup_texts(_index(spark, data_dir)).select("text", "doc_id", "n_copies")


def validate_index_documents(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Each document's reject reason; valid rows go to the index table, rejected ones to quarantine."""
    checked = IX.validate(_index(spark, data_dir), DIMS)
    index_path = index_path or work_path(spark, "validated_index")
    ensure_index(spark, index_path)
    write_validated(checked, index_path)
    return checked.select("doc_id", "reject_reason")


def load_search_index(spark: SparkSession, data_dir: str, store: SearchStore | None = None) -> DataFrame:
    """Load every valid document into the search store, one for each text, and return what the store was given.

    Of documents with equal texts the one with the lowest ``doc_id`` is loaded.
    Without a ``store`` a new folder takes the place of the service.
    """
    store = store or SearchStore(path=work_path(spark, "search_store"))
    valid = IX.validate(_index(spark, data_dir), DIMS).filter("reject_reason is null")
    chosen = saved(IX.earliest_per_text(valid, ["doc_id"]), work_path(spark, "search_documents"))
    store.ensure(spark, DIMS)
    store.load(chosen, "index_documents")
    keyed = chosen.select(text_key(F.col("text")).alias("doc_key"), "doc_id", body(chosen).alias("body"))
    return keyed if store.path is None else store.content(spark).join(keyed.select("doc_key", "doc_id"), "doc_key").select("doc_key", "doc_id", "body")


def hash_embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _index(spark, data_dir).select("doc_id", "text")
    return E.hash_embed(docs, "text", dim=DIMS).select("doc_id", "n_tokens", "vector")


def embed_documents(spark: SparkSession, data_dir: str, spec: E.EncoderSpec | None = None) -> DataFrame:
    """Each document text encoded by ``spec``, or by the pretrained encoder saved in the table ``encoder_files``."""
    docs = _index(spark, data_dir).select("doc_id", "text")
    spec = spec or E.EncoderSpec.from_table(spark, table_path(data_dir, "encoder_files"), DIMS)
    return E.encode(docs, "text", spec).select("doc_id", "vector", F.lit(spec.name).alias("encoder"))


def mean_pool_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of the hashing encoder's token vectors; NULL for a document without tokens.

    A token's vector is a sign in one place, so the document's hashed vector is
    already their sum, and no vector is made for a single token.
    """
    summed = E.hash_embed(_index(spark, data_dir).select("doc_id", "text"), "text", dim=DIMS)
    mean = F.transform("vector", lambda x: (x / F.col("n_tokens")).cast("float"))
    return summed.select("doc_id", "n_tokens", F.when(F.col("n_tokens") > 0, mean).alias("vector"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.token_table(_index(spark, data_dir)).select("doc_id", "pos", "token")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.sentence_table(_index(spark, data_dir)).select("doc_id", "sent_no", "sentence")


def keyword_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.term_features(_index(spark, data_dir)).select(
        "doc_id", "term", "tf", "tf_capitalized", "n_sentences", "n_doc_sentences", "first_pos")


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to six keywords per document, with their scores (lower is better).

    A table ``stop_words``, if there is one, takes the place of the built-in list.
    """
    listed = exists(spark, table_path(data_dir, "stop_words"))
    stop = [r[0] for r in read_table(spark, data_dir, "stop_words").select(F.lower("word")).collect()] if listed else None
    return TX.keywords(_index(spark, data_dir), n=6, stopwords=stop)


def keyword_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return IX.keyword_facet(_index(spark, data_dir))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return IX.keyword_trend(_index(spark, data_dir))


def category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return IX.category_facet(_index(spark, data_dir))


def source_category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per source and topic category, with each category's share of its source."""
    return IX.source_category_facet(_index(spark, data_dir))


def source_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return IX.source_facet(_index(spark, data_dir))


def daily_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return IX.daily_counts(_index(spark, data_dir), DIMS)


def update_weekly_dashboard(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """The figures of the seven days up to each day, brought up to date with the days that ``summaries`` lacks.

    Documents are read from the last summarized day on, which may have grown
    since; its summary is replaced, and older ones stay as they are.
    """
    path, docs = summaries or work_path(spark, "day_summaries"), _index(spark, data_dir)
    if exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("day")).first()[0]
        docs = docs.filter(F.col("kafka_timestamp") >= F.lit(last).cast("timestamp"))
    write_partitioned(D.day_summaries(docs), path, "day")
    return D.spans(spark.read.parquet(path))


# Equivalent SQL (DuckDB): distinct texts with their lowest doc id and copy count.
DEDUP_TEXTS_SQL = """
SELECT text, min(doc_id) AS doc_id, count(*) AS n_copies FROM index_docs GROUP BY text
"""

# Equivalent SQL: documents and share per category.
CATEGORY_SHARE_SQL = """
SELECT category, count(*) AS n_docs, count(*) / (SELECT count(*) FROM index_docs) AS share
FROM index_docs GROUP BY category
"""

# Equivalent SQL: documents and distinct texts per source name.
SOURCE_COUNTS_SQL = """
SELECT source.name AS source_name, count(*) AS n_docs, count(DISTINCT text) AS n_texts
FROM index_docs GROUP BY source.name
"""

# Equivalent SQL: documents per keyword.
KEYWORD_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT doc_id, unnest(unique_keywords) AS keyword FROM index_docs)
SELECT keyword, count(*) AS n_docs FROM k WHERE keyword IS NOT NULL GROUP BY keyword
"""

# Equivalent SQL: documents per UTC day and keyword.
KEYWORD_DAY_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT doc_id, CAST(timezone('UTC', kafka_timestamp) AS DATE) AS day,
                  unnest(unique_keywords) AS keyword FROM index_docs)
SELECT day, keyword, count(*) AS n_docs FROM k WHERE keyword IS NOT NULL GROUP BY day, keyword
"""

# Equivalent SQL: signed hashed bag of words in 384 buckets (MD5, first eight hex digits).
HASHED_BAG_OF_WORDS_SQL = """
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+')) AS tok FROM index_docs),
h AS (SELECT doc_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT AS h FROM t),
s AS (SELECT doc_id, h % 384 AS bucket, sum(CASE WHEN (h // 384) % 2 = 0 THEN 1 ELSE -1 END) AS v, count(*) AS n
      FROM h GROUP BY doc_id, h % 384)
SELECT d.doc_id, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_tokens,
       list(CAST(coalesce(s.v, 0) AS FLOAT) ORDER BY g.i) AS vector
FROM index_docs d CROSS JOIN range(384) g(i) LEFT JOIN s ON s.doc_id = d.doc_id AND s.bucket = g.i
GROUP BY d.doc_id
"""

# Equivalent SQL: the first reject reason of each index document.
REJECT_REASON_SQL = """
SELECT doc_id, CASE
  WHEN vector IS NULL THEN 'vector_missing'
  WHEN len(vector) <> 384 THEN 'vector_length'
  WHEN NOT list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'vector_invalid'
  WHEN NOT list_bool_or(list_transform(vector, lambda x: x <> 0)) THEN 'vector_zero'
  WHEN publishedAt IS NOT NULL AND NOT (regexp_full_match(publishedAt, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?')
       AND try_strptime(substr(publishedAt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL) THEN 'bad_date'
  END AS reject_reason
FROM index_docs
"""

# Equivalent SQL: documents per (source, category) and the category's share of its source.
SOURCE_CATEGORY_SQL = """
WITH c AS (SELECT source.name AS source_name, category, count(*) AS n_docs FROM index_docs GROUP BY ALL)
SELECT source_name, category, n_docs, n_docs / sum(n_docs) OVER (PARTITION BY source_name) AS share_of_source FROM c
"""

# Equivalent SQL: documents, distinct texts and valid documents per UTC day of arrival.
DAILY_COUNTS_SQL = """
WITH r AS (""" + REJECT_REASON_SQL + """)
SELECT CAST(timezone('UTC', d.kafka_timestamp) AS DATE) AS day, count(*) AS n_docs, count(DISTINCT d.text) AS n_texts,
       count(*) FILTER (WHERE r.reject_reason IS NULL) AS n_valid
FROM index_docs d JOIN r USING (doc_id) GROUP BY ALL
"""

# Equivalent SQL: the mean of one-hot signed token vectors is the hashed vector over the token count.
MEAN_POOLED_SQL = """
WITH h AS (""" + HASHED_BAG_OF_WORDS_SQL + """)
SELECT doc_id, n_tokens,
       CASE WHEN n_tokens > 0 THEN list_transform(vector, lambda x: CAST(x / n_tokens AS FLOAT)) END AS vector
FROM h
"""
