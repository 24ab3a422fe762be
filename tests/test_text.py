"""Tokens, sentences, term statistics and keywords."""

import math
import re

import pytest


def one(spark, text):
    return spark.createDataFrame([(1, text)], "doc_id long, text string")


def _brute_tokens(text):
    marks = set("()?!.,")
    out = []
    for piece in text.split():
        i, j = 0, len(piece)
        while i < j and piece[i] in marks:
            i += 1
        while j > i and piece[j - 1] in marks:
            j -= 1
        out += list(piece[:i]) + ([piece[i:j]] if piece[i:j] else []) + list(piece[j:])
    return out


def test_stop_words_of_a_table(spark, tmp_path):
    from newsriver.plans import index

    one(spark, "Rates rise.").write.parquet(f"{tmp_path}/index_docs.parquet")
    assert index.extract_keywords(spark, str(tmp_path)).first().keywords == ["rates rise", "rates", "rise"]
    spark.createDataFrame([("Rates",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    assert index.extract_keywords(spark, str(tmp_path)).first().keywords == ["rise"]
