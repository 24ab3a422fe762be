"""Documents cut into prefix, middle and suffix, so that a model learns to fill gaps.

A text is a row of units, by default its lines.  ``regexp_count`` gives their
number ``n``, and hashes of the document's key choose two cuts among the
``n + 1`` places between them.  Each row then gets a pattern of its own, in
which ``unit{a}+`` is the prefix and ``unit{b-a}+`` the middle, and one match
captures all three parts and puts them in their new order.  Possessive groups
never go back, so the match takes one pass and constant stack space however
long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class FillInMiddle:
    """How texts are cut.

    ``unit`` is a pattern whose matches make up the whole text.  ``marks``
    stand before prefix, suffix and middle.  ``rate`` percent of the texts are
    cut, ``suffix_first`` percent of these with the suffix in front.
    """

    unit: str = LINES
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    def __post_init__(self) -> None:
        pairs = [(a, b) for i, a in enumerate(self.marks) for j, b in enumerate(self.marks) if i != j]
        partly = any(a.endswith(b[:i]) for a, b in [*pairs, *zip(self.marks, self.marks)] for i in range(1, min(len(a), len(b))))
        if not all(self.marks) or partly or any(a in b for a, b in pairs):
            raise ValueError(f"marks that overlap can't be told apart: {self.marks}")


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on nothing but the seed and the key; a null key counts as empty."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def quoted(text: str) -> str:
    """A pattern that matches ``text`` itself, also in replacements."""
    return "".join(f"\\{c}" if not c.isalnum() and c.isascii() else c for c in text)


def cut(documents: DataFrame, how: FillInMiddle = FillInMiddle(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``documents`` ``row`` (its columns), ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it was.  Plain are texts that are null or
    empty, that hold one of the marks already, or that weren't drawn; the
    lengths are null for them.  Rows with equal keys draw equal numbers.
    """
    p, s, m = how.marks
    h = draws(F.col("key"), how.seed)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(f"`{key}`").alias("key"),
                            F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    marked = F.contains("text", F.lit(p)) | F.contains("text", F.lit(s)) | F.contains("text", F.lit(m))
    plain = (F.col("text") == "") | marked | (h[2] % 100 >= how.rate)
    counted = rows.select("row", "text", F.regexp_count("text", F.lit(how.unit)).cast("long").alias("n"), *[x.alias(f"h{i}") for i, x in enumerate(h)],
                          F.when(plain, "plain").when(h[3] % 100 < how.suffix_first, "spm").otherwise("psm").alias("form"))
    places = [F.col(f"h{i}") % (F.col("n") + 1) for i in (0, 1)]
    a, b = F.least(*places), F.greatest(*places)
    part = lambda n: F.concat(F.lit(f"((?:{how.unit}){{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), part(a), part(b - a), F.lit(r"(.*)\z"))
    p_, s_, m_ = map(quoted, how.marks)
    order = F.when(F.col("form") == "psm", f"{p_}$1{s_}$3{m_}$2").otherwise(f"{s_}$3{p_}$1{m_}$2")
    made = counted.select("row", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order)).alias("output"))
    at = {x: F.locate(x, F.col("output")) for x in how.marks}
    prefix_end = F.when(F.col("form") == "psm", at[s]).when(F.col("form") == "spm", at[m])
    return made.select("*", (prefix_end - at[p] - len(p)).cast("long").alias("prefix_chars"),
                       F.when(F.col("form") != "plain", F.length("output") - at[m] - len(m) + 1).cast("long").alias("middle_chars"))


def restored(form: Column, output: Column, how: FillInMiddle = FillInMiddle()) -> Column:
    """The text from which :func:`cut` made ``output``."""
    p, s, m = map(quoted, how.marks)
    return (F.when(form == "psm", F.regexp_replace(output, F.lit(rf"(?s)\A{p}(.*?){s}(.*?){m}(.*)\z"), F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(output, F.lit(rf"(?s)\A{s}(.*?){p}(.*?){m}(.*)\z"), F.lit("$2$3$1")))
            .otherwise(output))
