"""Calling feed services from tasks.

Requests are rows; ``fetch_pages`` calls an injected transport from inside
``mapInPandas`` so calls spread over executors, and returns the raw status,
body and error of each call before any parsing.  Saving that table before
use means a task retry never changes what later stages read.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Iterator, Protocol
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.session import ship_package, work_path
from newsriver.sources.sinks import saved
from newsriver.sources.tables import exists

#: Answers after which a service may have an answer a little later: too many requests, overload, and none in time.
BUSY = (429, 500, 502, 503, 504, None)


@dataclass(frozen=True)
class FeedServices:
    """Where the services are: searches go to ``atom``, and the news feed ``news_x`` is at ``x`` below ``news``."""

    atom: str = "http://export.arxiv.org/api/query"
    news: str = "https://news.example/v1/"
    language: str = "en-US"


FETCHED_SCHEMA = ("request_id long, feed string, url string, fetched_at timestamp, http_status int, "
                  "body string, error string")


class Transport(Protocol):
    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        """Return ``(http_status, body, error)``; status is None on a timeout."""


class OfflineTransport:
    """A stand-in that answers every request with an error and makes no call."""

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        return None, None, "offline: no transport configured"


@dataclass(frozen=True)
class RecordedTransport:
    """Answers from recorded ones, ``{url: (http_status, body, error)}``; any other request times out."""

    answers: dict[str, tuple[int | None, str | None, str | None]]

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        return self.answers.get(url, (None, None, "timeout: nothing recorded"))


@dataclass(frozen=True)
class PatientTransport:
    """Asks ``inner`` again while the service is busy, after each of ``pauses`` in seconds."""

    inner: Transport
    pauses: tuple[float, ...] = (1, 5, 25)

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        answer = self.inner.get(url, timeout)
        for pause in self.pauses:
            if answer[0] not in BUSY:
                break
            time.sleep(pause)
            answer = self.inner.get(url, timeout)
        return answer


@dataclass(frozen=True)
class UrllibTransport:
    """Plain HTTP GET with the standard library; ``headers`` go with every request."""

    headers: dict[str, str] = field(default_factory=dict)

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        import socket
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace"), str(exc)
        except (socket.timeout, TimeoutError) as exc:
            return None, None, f"timeout: {exc}"
        except Exception as exc:
            return None, None, str(exc)


def feed_request_urls(requests: DataFrame, planned_atom: DataFrame, services: FeedServices = FeedServices()) -> DataFrame:
    """The URL of every request: Atom searches from their plan, news feeds with the language code."""
    atom = planned_atom.select(
        "request_id",
        F.concat(F.lit(services.atom + "?"), F.lit("search_query="), F.url_encode("search_query"),
                 F.lit("&start="), F.col("start").cast("string"),
                 F.lit("&max_results="), F.col("max_results").cast("string")).alias("url"))
    news = requests.filter(F.col("feed") != "atom_search").select(
        "request_id", F.concat(F.lit(services.news), F.regexp_replace("feed", "^news_", ""), F.lit("?" + urlencode({"lr": services.language})))
        .alias("url"))
    return requests.select("request_id", "feed").join(atom.unionByName(news), "request_id")


def fetch_pages(requests: DataFrame, transport: Transport, timeout: float = 10.0, concurrency: int = 4) -> DataFrame:
    """Call ``transport`` for each ``(request_id, feed, url)`` with bounded concurrency per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(lambda u: transport.get(u, timeout), pdf["url"]))
                yield pd.DataFrame({
                    "request_id": pdf["request_id"], "feed": pdf["feed"], "url": pdf["url"],
                    "fetched_at": [datetime.now(timezone.utc)] * len(pdf),
                    "http_status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results], "error": [r[2] for r in results],
                })

    ship_package(requests.sparkSession)
    return requests.select("request_id", "feed", "url").mapInPandas(run, FETCHED_SCHEMA)


def answered(polls: DataFrame, transport: Transport, path: str, portions: int = 4, per_host: int = 8) -> DataFrame:
    """The saved answers to all of ``polls(request_id, feed, url)``, calling only for those that ``path`` has none for.

    The calls are made in ``portions``, each saved before the next begins, so a
    run that breaks off repeats no more than one of them.  No more than
    ``per_host`` calls to one host are under way at a time.
    """
    spark = polls.sparkSession
    if exists(spark, path):
        polls = polls.join(spark.read.schema(FETCHED_SCHEMA).parquet(path).select("request_id"), "request_id", "left_anti")
    # Chosen once: the answers are added to the folder that the choice depends on.
    waiting = saved(polls.select("request_id", "feed", "url"), work_path(spark, "waiting_polls"))
    lane = F.pmod(F.xxhash64("request_id", F.lit("lane")), per_host)
    for n in range(portions):
        portion = waiting.filter(F.pmod(F.xxhash64("request_id"), portions) == n)
        lanes = portion.repartition(F.parse_url("url", F.lit("HOST")), lane)
        fetch_pages(lanes, transport, concurrency=1).write.mode("append").parquet(path)
    return spark.read.schema(FETCHED_SCHEMA).parquet(path)
