"""Made-up page layouts with known labels, from which the block labeller learns.

Real pages carry no labels, but the words that site authors use for the parts
of a page are common knowledge.  Layouts are drawn at random from these words
and filled with text of real pages, so that the labeller learns from tags,
names and order, and not from a language or topic.
"""

from __future__ import annotations

import random

from newsriver.llm.html_blocks import TextBlock

MAIN = """article|main|article post|div content|div article-body|div entry-content|div post-content|section story|div text|div main-content|
    div story-body|article entry|div body|section article|div page-content|main main|div single-post""".replace("\n    ", "").split("|")
BEFORE = """nav|header|nav menu|div header|div navbar|ul menu|div topbar|nav breadcrumb|div cookie-notice|div cookie-banner|div notice|div ad|
    div advert|div banner|div advertisement|header site-header|div skip-link|form search|div alert|div consent|div promo""".replace("\n    ", "").split("|")
AFTER = """footer|aside|aside sidebar|div sidebar|div comments|section comments|div comment-list|div related|div footer|div ad|div sponsored|
    form newsletter|form comment-form|div share|div social|nav pagination|div tags|div copyright|div recommended|div widget|
    ol comments|div reader-comments|div disqus|form|div subscribe""".replace("\n    ", "").split("|")
INSIDE = """div ad|div advert|aside|aside related|div share|form newsletter|div promo|div sponsored|nav|div newsletter|div comments|
    section comments|footer|div notice""".replace("\n    ", "").split("|")
PHRASES = """Home|Contact|About us|Privacy policy|All rights reserved|We use cookies|Accept|Subscribe to our newsletter|Share this|Read more|
    Log in|Advertisement|Related articles|Leave a reply|Comments|Search|Menu|© 2024|Terms of use""".replace("\n    ", "").split("|")


def layout(rng: random.Random, words: list[str]) -> tuple[list[TextBlock], list[int]]:
    """One page: its blocks, and 1 for those of the article's text."""
    blocks, labels = [], []
    root = rng.choice(["html/body", "html/body", "html/body/div wrapper", "html/body/div container/div row", "html/body/div page"])

    def text(least: int, most: int) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start:start + rng.randint(least, most)]) or "text"

    def add(path: str, content: str, label: int, linked: bool = False) -> None:
        blocks.append(TextBlock(path, content, len(content) if linked else 0))
        labels.append(label)

    def extra(name: str, at: str) -> None:
        path = f"{at}/{name}"
        kind = rng.random()
        if kind < 0.45:
            for _ in range(rng.randint(1, 8)):
                add(f"{path}/{rng.choice(['ul/li', 'ul/li', 'div', 'li', 'p'])}", rng.choice(PHRASES) if rng.random() < 0.3 else text(1, 4), 0, True)
        elif kind < 0.75:
            add(path, rng.choice(PHRASES) if rng.random() < 0.3 else text(2, 25), 0)
        else:
            for _ in range(rng.randint(1, 5)):
                add(f"{path}/{rng.choice(['p', 'div', 'li', 'h3', 'div comment/p', 'label', 'button'])}", text(1, 50), 0)

    for name in rng.sample(BEFORE, rng.randint(0, 4)):
        extra(name, root)
    main = f"{root}/{rng.choice(MAIN)}" + rng.choice(["", "", "/div", "/div inner", "/section"])
    if rng.random() < 0.85:
        add(f"{main}/{rng.choice(['h1', 'h1', 'header/h1', 'h2'])}", text(2, 15), 1)
    for _ in range(rng.choice([0, 1, 2, 4, 8, 15])):
        kind = rng.random()
        # Inline elements only stay around a block if the page forgot to close them.
        inline = rng.choice(["", "", "", "", "", "/b", "/em", "/span", "/strong"])
        if kind < 0.8:
            add(f"{main}/p{inline}", text(1, 150), 1)
        elif kind < 0.93:
            add(f"{main}/{rng.choice(['h2', 'h3', 'ul/li', 'ol/li', 'blockquote', 'blockquote/p', 'pre', 'table/tr/td', 'div', 'figure/figcaption'])}", text(1, 40), 1)
        else:
            extra(rng.choice(INSIDE), main)
    if rng.random() < 0.25:
        extra(rng.choice(INSIDE), main)
    for name in rng.sample(AFTER, rng.randint(0, 5)):
        extra(name, root)
    return blocks, labels
