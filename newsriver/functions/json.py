"""Parsing of bus payloads and envelopes with the VARIANT type.

A payload is parsed once; anything but one whole JSON value gives NULL.
Fields are then read by path with ``try_variant_get``, which returns NULL for
a missing key or a value of another shape instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsriver.schemas import ARTICLE_FIELDS


# Follows the text inside the array that parse_text makes of it; no document holds it.
_END = "end of document 6f1d0c5e"


def parse_text(text: Column) -> Column:
    """Parse text that holds one JSON value and nothing else but white space; NULL otherwise.

    ``try_parse_json`` stops after the first value and ignores the rest, so the
    text is parsed as the first of two array elements: more text after the value
    breaks the array or moves the second element.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _END, F.try_variant_get(pair, "$[0]", "variant"))


def parse_payload(value: Column) -> Column:
    """Parse bytes as UTF-8 JSON; NULL when they aren't valid UTF-8 or not one JSON value."""
    text = value.cast("string")
    return parse_text(F.when(F.is_valid_utf8(text), text))


def is_object(variant: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.try_variant_get(variant, path, "map<string,variant>").isNotNull()


def as_array(variant: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``ARRAY<VARIANT>``; NULL for other shapes."""
    return F.try_variant_get(variant, path, "array<variant>")


def text_at(variant: Column, path: str) -> Column:
    """The string value at ``path`` (numbers and booleans as their text)."""
    return F.try_variant_get(variant, path, "string")


def envelope_stamp(env: Column) -> Column:
    """``@timestamp``, falling back to ``timestamp`` as some producers name it."""
    return F.coalesce(text_at(env, "$['@timestamp']"), text_at(env, "$.timestamp"))


def article_list(env: Column) -> Column:
    """``articles`` as a list: an object is one article, an array its elements.

    Anything else (missing, null, a string) gives NULL, so an explode with
    ``_outer`` keeps the envelope as one article-less row.
    """
    arr = as_array(env, "$.articles")
    obj = F.array(F.try_variant_get(env, "$.articles", "variant"))
    return F.when(arr.isNotNull(), arr).when(is_object(env, "$.articles"), obj)


def article_struct(art: Column) -> Column:
    """The eight article fields of one article variant, as the shared struct."""
    source = F.when(
        is_object(art, "$.source"),
        F.struct(text_at(art, "$.source.name").alias("name"), text_at(art, "$.source.id").alias("id")),
    )
    cols = []
    for name in ARTICLE_FIELDS:
        cols.append((source if name == "source" else text_at(art, f"$.{name}")).alias(name))
    return F.struct(*cols)
