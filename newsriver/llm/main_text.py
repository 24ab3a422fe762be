"""The main text of web pages, chosen block by block by a recurrent labeller."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.llm.block_labeller import BlockLabeller
from newsriver.llm.html_blocks import text_blocks
from newsriver.llm.page_layouts import layout
from newsriver.llm.rows import map_texts

#: Pages whose words fill the layouts for training, and how many layouts are drawn.
SAMPLE_PAGES, LAYOUTS = 200, 1500
#: Pages whose blocks are in memory at a time.
AT_A_TIME = 500


def train(pages: DataFrame, html: str = "html", seed: int = 0) -> BlockLabeller:
    """A labeller for pages like these, from made-up layouts filled with the words of ``SAMPLE_PAGES`` of them."""
    hashed = pages.select(F.col(f"`{html}`").cast("string").alias("html")).filter("html is not null").withColumn("hash", F.xxhash64("html"))
    # The smallest hashes first, so that only the chosen pages reach the driver.
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    sample = hashed.filter(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").collect() if last is not None else []
    words = [w for r in sample for b in text_blocks(r.html) for w in b.text.split()] or ["text"]
    rng, labeller = random.Random(seed), BlockLabeller(seed)
    labeller.fit([layout(rng, words) for _ in range(LAYOUTS)])
    return labeller


def extract(pages: DataFrame, labeller: BlockLabeller, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """For each row of ``pages`` ``row`` (its columns) and ``text``: the blocks of main text in page order, one to a line.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out, and so are scripts, styles and markup.  Character references are
    decoded, and white space inside a block is one space.  A page that is null,
    empty or without main text gives the empty string.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def main_texts(sources: pa.Array) -> list:
        texts = []
        for start in range(0, len(sources), AT_A_TIME):
            read = [text_blocks(s) for s in sources.slice(start, AT_A_TIME).to_pylist()]
            for blocks, main in zip(read, shared.value.label(read), strict=True):
                texts.append("\n".join(b.text for b, p in zip(blocks, main, strict=True) if p >= 0.5))
        return [texts]

    return map_texts(pages, lambda: main_texts, "text string", html, keep).select("row", "found.text")
