"""Question answering jobs: retrieval, context, prompts, answers and chat history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.operators import embed as E
from newsriver.operators import fulltext as FT
from newsriver.operators import retrieval as R
from newsriver.operators.generate import ChatModel, generate_answers as call_model
from newsriver.operators.index import dedup_texts
from newsriver.session import table_path, use_utc, work_path
from newsriver.sources.bus import read_bus
from newsriver.sources.sinks import saved
from newsriver.sources.snapshots import newest, publish
from newsriver.sources.tables import exists, read_table, read_table_stream, table_version
from newsriver.streaming import live

K = 3
DIMS = 384


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top three index documents per question by cosine."""
    return R.similarity_search(_t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs"), k=K, dims=DIMS)


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    questions, index = _t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs")
    hits = R.similarity_search(questions, index, k=K, dims=DIMS)
    return R.build_context(questions, hits, index).select("query_id", "n_docs", "context")


def _prompts(questions: DataFrame, index: DataFrame, template: str) -> DataFrame:
    hits = R.similarity_search(questions, index, k=K, dims=DIMS)
    ctx = R.build_context(questions, hits, index)
    return ctx.join(questions.select("query_id", "question"), "query_id").select(
        "query_id", "doc_ids", R.fill(template, context=F.col("context"), question=F.col("question")).alias("prompt"))


def render_prompts(spark: SparkSession, data_dir: str, template: str = R.DEFAULT_TEMPLATE) -> DataFrame:
    """The answer template filled with each question's context and text."""
    return _prompts(_t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs"), template) \
        .select("query_id", "prompt")


def build_answer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieved document ids and the prompt of every question."""
    return _prompts(_t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs"), R.DEFAULT_TEMPLATE)


def answer_prompts_stream(spark: SparkSession, questions_stream: DataFrame, index: DataFrame, out_path: str,
                          checkpoint: str, client: ChatModel | None = None, available_now: bool = True):
    """Process each new batch of questions as it arrives: retrieve, prompt and optionally answer.

    Each micro-batch is a batch DataFrame, so the exact search runs as in
    batch; rows are written under ``batch_id=<n>`` with overwrite, so a
    replayed micro-batch replaces its own output.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out = _prompts(batch, index, R.DEFAULT_TEMPLATE)
        if client is not None:
            out = out.join(call_model(out, client), "query_id", "left")
        out.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = questions_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def generate_answers(spark: SparkSession, data_dir: str, client: ChatModel | None = None) -> DataFrame:
    """Each prompt sent once to the configured chat model: the answer text or the error."""
    return saved(call_model(build_answer_prompts(spark, data_dir), client or ChatModel()), work_path(spark, "generated_answers"))


def answer_questions(spark: SparkSession, data_dir: str, client: ChatModel | None = None) -> DataFrame:
    """Answers with the documents used: retrieve, prompt, then call the model.

    Prompts and answers are saved first, so that retrieval runs once and the
    model is called once for each prompt, however often the result is read.
    """
    path = work_path(spark, "answers")
    prompts = saved(build_answer_prompts(spark, data_dir), path + "/prompts")
    answers = saved(call_model(prompts, client or ChatModel()), path + "/answers")
    return prompts.join(answers, "query_id", "left").select("query_id", "doc_ids", "prompt", "answer", "error")


def weak_retrieval_report(spark: SparkSession, data_dir: str, min_score: float | None = None,
                          quantile: float = 0.05) -> DataFrame:
    """Questions the index serves poorly: no usable vector, or a weak best match.

    A best match is weak when its cosine is below ``min_score``, or, without
    one, below the ``quantile`` of all questions' best scores (cosine levels
    depend on the encoder, so the default cut is relative).  One row per such
    question: query_id, reason (``no_vector`` or ``low_score``), best_score
    and the question text.
    """
    questions, index = _t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs")
    best = saved(R.similarity_search(questions, index, k=1, dims=DIMS).select("query_id", F.col("score").alias("best_score")),
                 work_path(spark, "best_scores"))
    cut = F.lit(min_score) if min_score is not None else \
        best.select(F.percentile_approx("best_score", quantile, 10000)).scalar()
    joined = questions.select("query_id", "question").join(best, "query_id", "left")
    reason = (F.when(F.col("best_score").isNull(), "no_vector")
              .when(F.col("best_score") < cut, "low_score"))
    return joined.select("query_id", reason.alias("reason"), "best_score", "question") \
        .filter(F.col("reason").isNotNull())


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question texts embedded with the offline hashing encoder used for documents."""
    q = _t(spark, data_dir, "questions").select("query_id", "question")
    return E.hash_embed(q, "question", dim=DIMS).select("query_id", "n_tokens", "vector")


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.chat_history(_t(spark, data_dir, "chat_turns"))


def build_agent_prompts(spark: SparkSession, data_dir: str, encoder: E.EncoderSpec | None = None) -> DataFrame:
    """For every user message its three closest documents, and the prompt with these and the conversation so far.

    Messages and documents are compared by meaning, with the pretrained encoder
    saved in ``encoder_files`` unless another is given.  Each distinct text is
    encoded once.  A message without words finds nothing.
    """
    encoder = encoder or E.EncoderSpec.from_table(spark, table_path(data_dir, "encoder_files"), DIMS)
    turns, path = _t(spark, data_dir, "chat_turns"), work_path(spark, "agent_prompts")
    texts = turns.filter("role = 'user'").select(F.coalesce("text", F.lit("")).alias("question")).distinct()
    # The numbers are saved with the vectors, so that they stay the same from here on.
    asked = saved(E.encode(texts.withColumn("query_id", F.monotonically_increasing_id()), "question", encoder), f"{path}/questions")
    documents = dedup_texts(_t(spark, data_dir, "index_docs"))
    documents = saved(E.encode(documents.select("doc_id", "text"), "text", encoder), f"{path}/documents")
    context = R.build_context(asked, R.similarity_search(asked, documents, k=K, dims=DIMS), documents)
    found = saved(context.join(asked.select("query_id", "question"), "query_id").select("question", "context", "doc_ids"), f"{path}/contexts")
    messages = (turns.filter("role = 'user'").dropDuplicates(["conv_id", "turn"])
                .select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("question")))
    prompt = R.fill(R.AGENT_TEMPLATE, question=F.col("question"), context=F.col("context"), history=F.col("history"))
    return (messages.join(found, "question").join(R.chat_history(turns), ["conv_id", "turn"])
            .select("conv_id", "turn", "doc_ids", prompt.alias("prompt")))


def full_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each question (BM25), as a search store ranks its text fields."""
    questions, index, path = _t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs"), work_path(spark, "full_text")
    words = saved(FT.question_words(questions), f"{path}/words")
    posted = saved(FT.postings(index, words), f"{path}/postings")
    return FT.full_text_search(words, posted, index.count())


def find_outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions for which documents that arrived after they were asked are now among the three closest.

    ``docs_then`` are the three closest when the question was asked.  Only
    questions whose documents have changed are searched a second time.
    """
    questions, index, path = _t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs"), work_path(spark, "outdated")
    now = saved(R.similarity_search(questions, index, k=K, dims=DIMS), f"{path}/now")
    newer = (now.join(index.select("doc_id", "kafka_timestamp"), "doc_id").join(questions.select("query_id", "asked_at"), "query_id")
             .filter(F.col("kafka_timestamp") > F.col("asked_at")).groupBy("query_id").agg(F.count(F.lit(1)).cast("int").alias("n_new")))
    outdated = saved(R.hit_lists(now, "docs_now").join(newer, "query_id"), f"{path}/changed")
    asked = questions.join(outdated.select("query_id"), "query_id", "left_semi")
    then = R.hit_lists(R.similarity_search(asked, index, k=K, dims=DIMS, known_at="kafka_timestamp"), "docs_then")
    return (outdated.join(then, "query_id", "left")
            .select("query_id", F.coalesce("docs_then", F.array()).alias("docs_then"), "docs_now", "n_new"))


def migrate_index_encoder(spark: SparkSession, data_dir: str, index_path: str | None = None, encoder: E.EncoderSpec | None = None) -> DataFrame:
    """Give the whole index the vectors of another encoder, and show how each question's three documents change.

    The new vectors are written as a new version of the index at ``index_path``,
    which begins as a copy of the table ``index_docs``.  Readers keep the old
    version until the new one and the comparison are complete.  The vector column
    carries the encoder's identity, so questions encoded otherwise are refused.
    Without ``encoder`` the pretrained one in ``encoder_files`` is used.
    """
    questions, path = _t(spark, data_dir, "questions"), work_path(spark, "encoder_change")
    encoder = encoder or E.EncoderSpec.from_table(spark, table_path(data_dir, "encoder_files"), DIMS)
    index_path = index_path or work_path(spark, "encoded_index")
    number, folder = newest(spark, index_path)
    old = spark.read.parquet(folder) if folder else _t(spark, data_dir, "index_docs")

    def found(index: DataFrame, name: str) -> DataFrame:
        made_by = E.encoder_of(index)
        asked = E.encode_marked(questions, "question", made_by) if made_by else questions
        return R.hit_lists(R.similarity_search(asked, index, k=K, dims=DIMS), name)

    def write(folder: str) -> None:
        E.encode_marked(old, "text", encoder).write.parquet(folder)
        lists = (questions.select("query_id").join(found(old, "old_doc_ids"), "query_id", "left")
                 .join(found(spark.read.parquet(folder), "new_doc_ids"), "query_id", "left"))
        saved(lists.select("query_id", *[F.coalesce(c, F.array()).alias(c) for c in ("old_doc_ids", "new_doc_ids")]), path)

    publish(spark, index_path, write, after=number)
    return spark.read.parquet(path).withColumn("n_kept", F.size(F.array_intersect("old_doc_ids", "new_doc_ids")))


def build_live_prompts(spark: SparkSession, data_dir: str, root: str | None = None, encoder: E.EncoderSpec | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Index bus articles and take questions as both arrive; each question's prompt holds the documents known when it was asked.

    ``root`` is the folder of the index, the questions and the checkpoint.  A
    later run under the same ``root`` reads only what is new.
    """
    use_utc(spark)
    root = root or work_path(spark, "live")
    encoder = encoder or E.EncoderSpec.from_table(spark, table_path(data_dir, "encoder_files"), DIMS)
    records = read_bus(spark, table_path(data_dir, "bus_messages"), streaming=True, max_per_trigger=max_files_per_trigger)
    questions = read_table_stream(spark, data_dir, "questions", max_files_per_trigger)
    live.live_query(spark, records, questions, root, encoder, k=K).awaitTermination()
    context = live.closest_documents(spark, root, K)
    prompt = R.fill(R.DEFAULT_TEMPLATE, context=F.col("context"), question=F.col("question"))
    return context.select("query_id", "texts", prompt.alias("prompt"))


def _cells(spark: SparkSession, data_dir: str, encoder: str = "index_docs"):
    """The vector cells of the index: built once for each state of the table, then loaded.

    ``encoder`` names what made the vectors; cells saved for another are refused.
    """
    version = table_version(spark, table_path(data_dir, "index_docs"))
    path = work_path(spark, "vector_cells", version, fresh=False)
    if not exists(spark, path + "/centroids/_SUCCESS"):
        cells, centroids = R.build_cells(_t(spark, data_dir, "index_docs"), dims=DIMS)
        cells.write.mode("overwrite").parquet(path + "/cells")
        centroids.withColumn("encoder", F.lit(encoder)).write.mode("overwrite").parquet(path + "/centroids")
        cells.unpersist()
        centroids.unpersist()
    centroids = spark.read.parquet(path + "/centroids")
    if others := centroids.filter(F.col("encoder") != encoder).select("encoder").first():
        raise ValueError(f"these cells were built for vectors of {others[0]!r}, not {encoder!r}")
    return spark.read.parquet(path + "/cells"), centroids.drop("encoder")


def build_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable index vector's cell; centroids are saved with the encoder name for reuse."""
    cells, _ = _cells(spark, data_dir)
    return cells.select("doc_id", "cell")


def approx_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the three nearest documents per question, probing only nearby cells."""
    cells, centroids = _cells(spark, data_dir)
    return R.approx_similarity_search(_t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs"),
                                      cells, centroids, k=K, dims=DIMS)


def retrieval_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exact top-three pairs that the approximate search returns."""
    questions, index = _t(spark, data_dir, "questions"), _t(spark, data_dir, "index_docs")
    exact = R.similarity_search(questions, index, k=K, dims=DIMS).select("query_id", "doc_id")
    approx = approx_similarity_search(spark, data_dir).select("query_id", "doc_id")
    found = exact.join(approx, ["query_id", "doc_id"], "left_semi")
    n_q = R.usable_vectors(questions, "query_id", "vector", DIMS).select(F.count(F.lit(1))).scalar()
    return exact.agg(F.count(F.lit(1)).alias("_n")).select(
        n_q.cast("long").alias("n_queries"),
        F.when(F.col("_n") > 0, found.select(F.count(F.lit(1))).scalar() / F.col("_n")).otherwise(F.lit(1.0))
        .cast("double").alias("recall"))


# Equivalent SQL (DuckDB): exact top three documents per question by cosine.
COSINE_TOP3_SQL = """
WITH q AS (SELECT query_id, CAST(vector AS DOUBLE[]) AS v FROM questions
           WHERE vector IS NOT NULL AND len(vector) = 384
             AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
             AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
d AS (SELECT doc_id, CAST(vector AS DOUBLE[]) AS v FROM index_docs
      WHERE vector IS NOT NULL AND len(vector) = 384
        AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
        AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
s AS (SELECT q.query_id, d.doc_id,
             list_inner_product(q.v, d.v) / (sqrt(list_inner_product(q.v, q.v)) * sqrt(list_inner_product(d.v, d.v))) AS score
      FROM q CROSS JOIN d),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM r WHERE rank <= 3
"""

# Equivalent SQL: ten best documents per question by BM25.
BM25_TOP10_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}]+') AS words FROM index_docs),
a AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_size FROM t),
w AS (SELECT doc_id, len(words) AS size, unnest(words) AS word FROM t),
f AS (SELECT doc_id, size, word, count(*) AS times FROM w GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
q AS (SELECT query_id, unnest(list_distinct(regexp_extract_all(lower(question), '[\\p{L}\\p{N}]+'))) AS word FROM questions),
s AS (SELECT query_id, doc_id,
             round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * times / (times + 1.2 * (0.25 + 0.75 * size / mean_size))), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) CROSS JOIN a GROUP BY query_id, doc_id)
SELECT query_id, CAST(row_number() OVER best AS INTEGER) AS rank, doc_id, score FROM s
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, doc_id) QUALIFY rank <= 10
"""

# Equivalent SQL: questions whose three closest documents include later ones, with those of the time.
OUTDATED_ANSWERS_SQL = """
WITH q AS (SELECT query_id, asked_at, CAST(vector AS DOUBLE[]) AS v FROM questions
           WHERE vector IS NOT NULL AND len(vector) = 384
             AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
             AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
d AS (SELECT doc_id, kafka_timestamp, CAST(vector AS DOUBLE[]) AS v FROM index_docs
      WHERE vector IS NOT NULL AND len(vector) = 384
        AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
        AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
s AS (SELECT query_id, doc_id, kafka_timestamp > asked_at AS later,
             list_inner_product(q.v, d.v) / (sqrt(list_inner_product(q.v, q.v)) * sqrt(list_inner_product(d.v, d.v))) AS score
      FROM q CROSS JOIN d),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS now,
             row_number() OVER (PARTITION BY query_id, later ORDER BY score DESC, doc_id) AS past FROM s)
SELECT query_id, coalesce(list(doc_id ORDER BY past) FILTER (NOT later AND past <= 3), []) AS docs_then,
       list(doc_id ORDER BY now) FILTER (now <= 3) AS docs_now, CAST(count(*) FILTER (later AND now <= 3) AS INTEGER) AS n_new
FROM r GROUP BY query_id HAVING n_new > 0
"""

# Equivalent SQL: the conversation so far as role-prefixed lines, per message.
CHAT_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_turns)
SELECT conv_id, turn,
       string_agg(role || ': ' || coalesce(text, '') || chr(10), '' ORDER BY turn)
         OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS history
FROM m
"""

# Equivalent SQL: hashed bag of words of each question.
QUESTION_HASHED_BAG_SQL = """
WITH t AS (SELECT query_id, unnest(regexp_extract_all(lower(question), '[\\p{L}\\p{N}]+')) AS tok FROM questions),
h AS (SELECT query_id, ('0x' || substr(md5(tok), 1, 8))::BIGINT AS h FROM t),
s AS (SELECT query_id, h % 384 AS bucket, sum(CASE WHEN (h // 384) % 2 = 0 THEN 1 ELSE -1 END) AS v, count(*) AS n
      FROM h GROUP BY query_id, h % 384)
SELECT d.query_id, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_tokens,
       list(CAST(coalesce(s.v, 0) AS FLOAT) ORDER BY g.i) AS vector
FROM questions d CROSS JOIN range(384) g(i) LEFT JOIN s ON s.query_id = d.query_id AND s.bucket = g.i
GROUP BY d.query_id
"""
