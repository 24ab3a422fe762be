"""Calling a chat-completion model for each prompt.

Prompts are rows; ``generate_answers`` calls the injected client from inside
``mapInPandas`` with a bounded number of concurrent calls per task and
returns the text or the error of each call.  The client is built once per
task from a picklable factory, and credentials are read from the
environment of the executor, never from the plan.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from newsriver.session import ship_package

ANSWER_SCHEMA = "query_id long, answer string, error string"


@dataclass(frozen=True)
class ChatModel:
    """An OpenAI-compatible chat-completion endpoint (``POST {base_url}/chat/completions``)."""

    base_url: str | None = None
    model: str = "gemma:2b"
    temperature: float = 0.0
    timeout: float = 120.0
    api_key_env: str = "OPENAI_API_KEY"

    def complete(self, prompt: str) -> tuple[str | None, str | None]:
        if not self.base_url:
            return None, "no model endpoint configured"
        import urllib.request

        body = json.dumps({"model": self.model, "temperature": self.temperature,
                           "messages": [{"role": "user", "content": prompt}]}).encode("utf-8")
        req = urllib.request.Request(self.base_url.rstrip("/") + "/chat/completions", data=body,
                                     headers={"Content-Type": "application/json",
                                              "Authorization": "Bearer " + os.environ.get(self.api_key_env, "none")})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                payload = json.loads(resp.read().decode("utf-8"))
            return payload["choices"][0]["message"]["content"], None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"


def generate_answers(prompts: DataFrame, client: ChatModel, concurrency: int = 4) -> DataFrame:
    """``(query_id, prompt)`` -> ``(query_id, answer, error)``, one call per prompt."""
    ship_package(prompts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(client.complete, pdf["prompt"].fillna("")))
                yield pd.DataFrame({"query_id": pdf["query_id"], "answer": [r[0] for r in results],
                                    "error": [r[1] for r in results]})

    return prompts.select("query_id", "prompt").mapInPandas(run, ANSWER_SCHEMA)
