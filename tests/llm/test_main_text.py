import random

import numpy as np
import pytest

from newsriver.llm import main_text
from newsriver.llm.block_labeller import BlockLabeller
from newsriver.llm.html_blocks import text_blocks
from newsriver.llm.page_layouts import layout
from newsriver.sources.tables import read_table


@pytest.fixture(scope="module")
def labeller(spark, sf001):
    return main_text.train(read_table(spark, sf001, "pages"))


def test_blocks_of_broken_markup():
    blocks = text_blocks("""<!-- <p>no</p> --><title>no</title><body><P class='a "b"'>One &amp; <b>two<br>three&nbsp; &lt;<p>four<script>"</p>"</script> five
        <ul><li><a href="x>y">six</a> 6<li>seven</ul>eight < nine <div title="unclosed>ten</div>""")
    assert [b.text for b in blocks[:5]] == ["One & two three <", "four five", "six 6", "seven", "eight < nine <div title=\"unclosed>ten"]
    assert [b.linked for b in blocks[:4]] == [0, 0, 3, 0]
    assert blocks[0].path.startswith("body/p a")
    assert text_blocks(None) == text_blocks("") == text_blocks("<p> </p>") == []
    assert len(text_blocks("<div>" * 20_000 + "x" + "<p>y" * 20_000)) == 20_001


def test_custom_elements_and_empty_drawings():
    for tag in ('<svg-icon name="x"></svg-icon>', "<select-box>", "<title-bar></title-bar>", '<svg class="a>b" />', "<svg/>", "<svg><path/></svg>", "<a-mark></a-mark>"):
        blocks = text_blocks(f"<p>one {tag} two<p>three")
        assert [(b.text, b.linked) for b in blocks] == [("one two", 0), ("three", 0)], tag
    assert [b.text for b in text_blocks("<p>one<svg width=5><text>no</text></svg> two<li-icon>three</li-icon>")] == ["one twothree"]


def test_nothing_is_lost_after_odd_markup():
    for odd in ("<!-->", "<!--->", "<!-- a --!>", "<!---->", "<object data=x>", "<select><option>", "<template>", "<object><object></object>", "<svg>"):
        text = " ".join(b.text for b in text_blocks(f"<p>one</p>{odd}<p>two</p><div>three"))
        assert text.endswith("two three"), odd
    for left_out in ("<object><p>no</object>", "<select><option>no<option>no</select>", "<svg><svg>no</svg>no</svg>", "<!-- no -- > no -->", "<textarea><p>no</textarea>"):
        assert [b.text for b in text_blocks(f"<p>one {left_out}two")] == ["one two"], left_out


def test_all_names_around_a_block():
    page = '<div class="comments">' + "<div>" * 30 + "<p>deep</p>" + "</div>" * 31 + "<ul class=menu><li>a<li class=x>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>"
    assert [(b.text, b.path) for b in text_blocks(page)] == [
        ("deep", "div comments/div/p"), ("a", "ul menu/li"), ("b", "ul menu/li x"), ("c", "ul menu/li x/ul/li"), ("d", "ul menu/li"),
        ("e", "table/tr/td"), ("f", "table/tr/td"), ("g", "table/tr/td")]
    assert len(text_blocks("<div>" * 20_000 + "<li>x</li></b>" * 20_000)) == 20_000


def test_gradients_match_differences():
    rng = random.Random(1)
    blocks, labels = layout(rng, ["a", "b", "c"])
    while len(blocks) < 5:
        blocks, labels = layout(rng, ["a", "b", "c"])
    model = BlockLabeller(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    there = np.ones((5, 2), bool)
    there[3:, 1] = False
    x_path, x_other, y = (np.random.default_rng(0).random(s) < 0.01 for s in ((5, 2, 1024), (5, 2, 36), (5, 2)))
    x_path, x_other, y = x_path.astype(float), x_other.astype(float), y.astype(float)

    def loss():
        states = model._read(x_path @ model.weights["path"] + x_other @ model.weights["other"], there)[0].astype(float)
        z = (states @ model.weights["out"][:-1] + model.weights["out"][-1])[:, :, 0]
        return ((np.log1p(np.exp(z)) - y * z) * there).sum() / there.sum()

    slopes = model._gradients(x_path, x_other, there, y)
    for name, place in (("out", (3, 0)), ("state0", (2, 5)), ("state1", (1, 40)), ("path", (int(np.argmax(x_path.sum((0, 1)))), 7))):
        model.weights[name][place] += 1e-2
        up = loss()
        model.weights[name][place] -= 2e-2
        down = loss()
        model.weights[name][place] += 1e-2
        assert slopes[name][place] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=1e-5), name


def test_layouts_that_it_has_not_seen(labeller):
    rng = random.Random(99)
    pages = [layout(rng, "some words of another text".split()) for _ in range(200)]
    right = [(p >= 0.5) == bool(y) for found, (_, labels) in zip(labeller.label([b for b, _ in pages]), pages, strict=True)
             for p, y in zip(found, labels, strict=True)]
    assert np.mean(right) > 0.98


def test_pages(spark, sf001, labeller):
    """The article element of the given pages, and a made-up page of another build."""
    pages = read_table(spark, sf001, "pages")
    for r in main_text.extract(pages, labeller, keep=["html"]).collect():
        assert r.text == "\n".join(b.text for b in text_blocks(r.row.html) if "article" in b.path)
    page = """<html><body><header><a href=/>Site</a></header><div class="cookie-notice">We use cookies <button>Accept</button></div>
        <div id="main" class="post-content"><h1>The title</h1><p>First   paragraph &amp; more.</p><div class="advert">Buy this now</div>
        <p>Second paragraph.</p></div><div class="sidebar"><ul><li><a href=a>Other story</a></li></ul></div>
        <div class="comments"><p>Nice text, thank you!</p></div><footer>&copy; 2024 Site</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p>"), (None, page)]
    found = main_text.extract(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, html string, text int"), labeller).collect()
    assert {r.row.page_id: r.text for r in found} == {
        1: "The title\nFirst paragraph & more.\nSecond paragraph.", 2: "", 3: "", 4: "", None: "The title\nFirst paragraph & more.\nSecond paragraph."}
