"""Web pages as sequences of text blocks with the tags around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

#: Elements that hold characters and no markup, up to their end tag; none of it is text of the page's body.
RAW = "script|style|title|textarea|iframe"
#: Elements that are left out with all that they hold, if they have an end tag.
HIDDEN = set("noscript object select svg template".split())
#: Elements that begin and end a block of text.
BLOCK = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of ``kinds`` begins, unless one of ``within`` was opened in between.
SIBLINGS = {tag: (kinds.split(), within.split()) for kinds, within in (("li", "ul ol menu"), ("dt dd", "dl"), ("td th", "tr table"), ("tr", "table"))
            for tag in kinds.split()}

TOKEN = re.compile(rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>{RAW})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<names>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <[!?/][^>]*>""", re.X | re.S | re.I)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class TextBlock:
    """``path`` has the different names of the elements around the text, with their classes and ids: outermost first, the
    innermost element last.  ``linked`` counts the text's characters in links."""

    path: str
    text: str
    linked: int


def text_blocks(page: str | None) -> list[TextBlock]:
    """The blocks of a page that have any text, with character references decoded and white space made single spaces."""
    blocks: list[TextBlock] = []
    path: list[tuple[str, str]] = []
    opened, names = Counter(), Counter()
    pieces: list[str] = []
    linked = last = nested = 0
    hidden = ""

    def cut(start: int) -> None:
        for tag, name in path[start:]:
            opened[tag] -= 1
            names[name] -= 1
            if not names[name]:
                del names[name]
        del path[start:]

    def close(tags: list[str], within: list[str] = []) -> None:
        if any(opened[t] for t in tags):
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] in tags:
                    return cut(i)
                if path[i][0] in within:
                    return

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                inner = path[-1][1] if path else ""
                blocks.append(TextBlock("/".join([*(n for n in names if n != inner), inner]), text, linked))
            pieces.clear()
            linked = 0

    page = page or ""
    tokens = list(TOKEN.finditer(page))
    last_ends: dict[str, int] | None = None
    for number, token in enumerate(tokens):
        if token.start() > last and not hidden:
            pieces.append(page[last:token.start()])
            linked += (token.start() - last) if opened["a"] else 0
        last = token.end()
        if token["tag"] is None:
            continue
        tag, end, empty = token["tag"].lower(), bool(token["end"]), token["names"].endswith("/")
        if hidden:
            if tag == hidden and not empty:
                nested += -1 if end else 1
                if not nested or number == last_ends[tag]:
                    hidden = ""
            continue
        if tag in HIDDEN and not end and not empty:
            if last_ends is None:
                last_ends = {t["tag"].lower(): i for i, t in enumerate(tokens) if t["end"]}
            if last_ends.get(tag, -1) > number:
                hidden, nested = tag, 1
                continue
        if tag in BLOCK:
            flush()
            if not end and tag not in ("html", "body", "head"):
                close(["p"])
        elif tag == "br":
            pieces.append(" ")
        if end:
            close([tag])
        elif tag not in VOID and not empty:
            if tag in SIBLINGS:
                close(*SIBLINGS[tag])
            own = " ".join(a or b or c for a, b, c in NAME.findall(token["names"])) if "=" in token["names"] else ""
            path.append((tag, f"{tag} {own}".strip().lower()))
            opened[tag] += 1
            names[path[-1][1]] += 1
    pieces.append(page[last:])
    flush()
    return blocks
