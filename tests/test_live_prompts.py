"""Prompts from documents and questions that arrive as streams."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsriver.operators import messages as M
from newsriver.operators.embed import HASHING, encode
from newsriver.operators.retrieval import DEFAULT_TEMPLATE
from newsriver.plans import retrieval as P


def inputs(spark, source, folder, bus_files, question_files):
    """The two tables in so many files each, in no order of time."""
    for name, n in (("bus_messages", bus_files), ("questions", question_files)):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        for i in range(n):
            part = rows.filter(F.pmod(F.xxhash64("offset" if name == "bus_messages" else "query_id"), F.lit(n)) == i)
            part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def check(spark, source, found):
    """Compare with a search of all documents for every question."""
    articles = M.require_content(M.parse_messages(spark.read.parquet(f"{source}/bus_messages.parquet")))
    since = {}
    for r in articles.select("text", F.unix_micros("kafka_timestamp").alias("at")).collect():
        since[r.text] = min(r["at"], since.get(r.text, r["at"]))
    questions = spark.read.parquet(f"{source}/questions.parquet").select("query_id", "question", F.unix_micros("asked_at").alias("at"))
    vectors = {r.text: np.array(r.vector, float) for r in encode(articles.select("text").distinct(), "text").collect()}
    units = {t: v / np.linalg.norm(v) for t, v in vectors.items() if v.any()}
    rows = {r.query_id: r for r in found}
    assert len(rows) == len(found) == questions.count()
    for q in encode(questions, "question").collect():
        texts, v = rows[q.query_id].texts, np.array(q.vector, float)
        scores = {t: float(u @ v / np.linalg.norm(v)) for t, u in units.items() if since[t] <= q["at"]} if v.any() else {}
        assert len(set(texts)) == len(texts)
        assert np.allclose([scores[t] for t in texts], sorted(scores.values(), reverse=True)[:3], atol=1e-5)
        assert rows[q.query_id].prompt == DEFAULT_TEMPLATE.replace("{context}", "\0").replace("{question}", q.question).replace("\0", "\n\n".join(texts))


@pytest.mark.parametrize("folder,bus_files,question_files", [("sf0.001", 3, 1), ("odd", 1, 3)])
def test_reading_order_does_not_matter(spark, data_root, tmp_path, folder, bus_files, question_files):
    source = f"{data_root}/{folder}"
    data = inputs(spark, source, tmp_path / "data", bus_files, question_files)
    check(spark, source, P.build_live_prompts(spark, data, str(tmp_path / "live"), HASHING, max_files_per_trigger=1).collect())
