"""The external search store as a Spark data source, for batches and streams.

Every document is stored under the SHA-256 of its text, so a task, a batch or a
whole load that runs again replaces its own documents and adds none.  The store
is reached by HTTP, with the bulk requests that common search engines take.
Without a service, a folder stands in for it: each task writes its requests to a
file, and a load counts once the list of its files is written.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from newsriver.functions.text import text_key
from newsriver.schemas import EMBEDDING_DIM, INDEX_COLUMNS
from newsriver.session import ship_package
from newsriver.sources.tables import exists

FORMAT = "search_store"
#: Characters of one bulk request, and the pauses in seconds before an overloaded service is asked again.
REQUEST_SIZE, PAUSES = 4_000_000, (1, 4, 16, 60)


def definition(dims: int = EMBEDDING_DIM) -> dict:
    """The field types of the index: dates as dates, names and addresses as exact text, vectors for cosine search."""
    exact, words = {"type": "keyword"}, {"type": "text"}
    return {"mappings": {"properties": {
        "url": exact, "urlToImage": exact, "author": exact, "category": exact, "unique_keywords": exact,
        "title": words, "description": words, "text": words, "page_content": words,
        "publishedAt": {"type": "date"}, "kafka_timestamp": {"type": "date", "format": "epoch_millis"},
        "source": {"type": "nested", "properties": {"name": exact, "id": exact}}, "metadata": {"type": "object"},
        "vector": {"type": "dense_vector", "dims": dims, "index": True, "similarity": "cosine"}}}}


def body(docs: DataFrame) -> Column:
    """The document as the store takes it: a JSON object of the index columns that ``docs`` has, times in milliseconds."""
    made = {"page_content": F.col("text"), "metadata": F.struct(F.col("text")),
            "kafka_timestamp": F.floor(F.unix_micros(F.col("kafka_timestamp")) / 1000).cast("long")}
    return F.to_json(F.struct(*[made.get(c, F.col(c)).alias(c) for c in INDEX_COLUMNS if c in made or c in docs.columns]))


@dataclass(frozen=True)
class SearchStore:
    """Where documents go: the ``index`` of the service at ``url``, or the folder ``path`` in its place."""

    index: str = "articles"
    url: str | None = None
    path: str | None = None

    def __post_init__(self) -> None:
        if (self.url is None) == (self.path is None):
            raise ValueError("a search store has either a url or a path")

    def options(self, load: str = "") -> dict[str, str]:
        return {k: v for k, v in asdict(self).items() if v is not None} | {"load": load}

    def ensure(self, spark: SparkSession, dims: int = EMBEDDING_DIM) -> None:
        """Create the index if there is none.  Queries started after this call know the store in their batches."""
        register(spark)
        if self.path is not None:
            if not exists(spark, f"{self.path}/definition"):
                frame = spark.createDataFrame([(json.dumps(definition(dims)),)], "value string")
                frame.coalesce(1).write.mode("ignore").text(f"{self.path}/definition")
        elif call("HEAD", f"{self.url}/{self.index}")[0] == 404:
            status, answer = call("PUT", f"{self.url}/{self.index}", json.dumps(definition(dims)))
            # Another job may have created it in the meantime.
            if status >= 300 and "already_exists" not in answer:
                raise RuntimeError(f"index {self.index} was not created: {answer[:500]}")

    def load(self, docs: DataFrame, load: str | None = None) -> None:
        """Store ``docs``, one row for each text.  A later load under the same name takes the place of the earlier one."""
        self._writer(docs, load or uuid.uuid4().hex).mode("append").save()

    def load_stream(self, docs: DataFrame, checkpoint: str) -> StreamingQuery:
        """Store a stream of documents up to the end of its present input."""
        writer = self._writer(docs, "stream-")
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def _writer(self, docs: DataFrame, load: str):
        register(docs.sparkSession)
        keyed = docs.select(text_key(F.col("text")).alias("doc_key"), body(docs).alias("body"))
        return (keyed.writeStream if docs.isStreaming else keyed.write).format(FORMAT).options(**self.options(load))

    def content(self, spark: SparkSession) -> DataFrame:
        """What a folder holds in place of the service: ``doc_key`` and the ``body`` stored last."""
        lists = f"{self.path}/loads"
        files = [f for r in spark.read.text(lists).collect() for f in json.loads(r[0])] if exists(spark, lists) else []
        rows = spark.read.text([f"{self.path}/requests/{f}" for f in files]) if files else spark.createDataFrame([], "value string")
        request = F.from_json("value", "doc_key string, at long, body string")
        return rows.select(request.alias("r")).groupBy("r.doc_key").agg(F.max_by("r.body", "r.at").alias("body"))


def call(method: str, url: str, data: str | None = None) -> tuple[int, str]:
    """Status and body of the answer."""
    request = urllib.request.Request(url, data.encode() if data else None, {"Content-Type": "application/x-ndjson" if "_bulk" in url else "application/json"}, method=method)
    try:
        with urllib.request.urlopen(request, timeout=60) as answer:
            return answer.status, answer.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass
class Loaded(WriterCommitMessage):
    """What one task has stored."""

    documents: int
    file: str | None = None


class Requests:
    """Both writers: tasks send their documents, and the driver records the files of a finished load."""

    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.at = time.time_ns() // 1000

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Loaded:
        documents = ((k, b) for batch in iterator for k, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        return self.to_service(documents) if self.options.get("url") else self.to_file(documents)

    def to_file(self, documents: Iterator[tuple[str, str]]) -> Loaded:
        name, n = f"{uuid.uuid4().hex}.json", 0
        files, folder = filesystem(f"{self.options['path']}/requests")
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{name}") as out:
            for key, document in documents:
                out.write((json.dumps({"doc_key": key, "at": self.at, "body": document}) + "\n").encode())
                n += 1
        return Loaded(n, name)

    def to_service(self, documents: Iterator[tuple[str, str]]) -> Loaded:
        waiting, size, n = {}, 0, 0
        for key, document in documents:
            waiting[key] = document
            size, n = size + len(document), n + 1
            if size >= REQUEST_SIZE:
                self.send(waiting)
                waiting, size = {}, 0
        self.send(waiting)
        return Loaded(n)

    def send(self, waiting: dict[str, str]) -> None:
        """Send until the service has taken every document; those that it had no time for are sent again."""
        for pause in (*PAUSES, None):
            if not waiting:
                return
            lines = "".join(json.dumps({"index": {"_id": k}}) + f"\n{d}\n" for k, d in waiting.items())
            status, answer = call("POST", f"{self.options['url']}/{self.options['index']}/_bulk", lines)
            if status == 200:
                results = [r["index"] for r in json.loads(answer)["items"]]
                refused = [r for r in results if r["status"] >= 300 and r["status"] != 429 and r["status"] < 500]
                if refused:
                    raise RuntimeError(f"{len(refused)} documents were refused, the first: {json.dumps(refused[0])[:500]}")
                waiting = {r["_id"]: waiting[r["_id"]] for r in results if r["status"] >= 300}
            elif status != 429 and status < 500:
                raise RuntimeError(f"the search store answered {status}: {answer[:500]}")
            if waiting and pause is not None:
                time.sleep(pause)
        if waiting:
            raise RuntimeError(f"the search store did not take {len(waiting)} documents")

    def record(self, messages: list[Loaded | None], load: str) -> None:
        if self.options.get("path"):
            files, folder = filesystem(f"{self.options['path']}/loads")
            files.create_dir(folder)
            with files.open_output_stream(f"{folder}/{load}.json") as out:
                out.write(json.dumps([m.file for m in messages if m]).encode())


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:/", "/", 1))


class BatchWriter(Requests, DataSourceArrowWriter):
    def commit(self, messages: list[Loaded | None]) -> None:
        self.record(messages, self.options["load"])


class StreamWriter(Requests, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Loaded | None], batchId: int) -> None:
        self.record(messages, f"{self.options['load']}{batchId}")

    def abort(self, messages: list[Loaded | None], batchId: int) -> None:
        """Nothing to undo: unlisted files don't count, and documents sent are sent again under their keys."""


class SearchStoreSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(SearchStoreSource)
