"""Main text of pages composed for the test, whose article is known, from one paragraph to twenty thousand."""

import random

import numpy as np
import pytest

from feedlens.llm import html_text

MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About us</a></li></ul></nav>'
FOOTER = "<footer><p>Copyright of the publisher. All rights reserved.</p></footer>"


@pytest.fixture(scope="module")
def model():
    return html_text.learn_main_text()


def main_text(model, html):
    page = html_text.Page(html)
    return page.main_text(model.probability(page.features()))


def article(draw, paragraphs, words):
    """Headline, paragraphs and now and then a list or a table, with their text."""
    some = lambda low, high: " ".join(draw.choices("stone river walks under the old bright market of".split(), k=draw.randint(low, high)))
    html, text = [], []

    def add(tag, *cells):
        html.append(f"<{tag}>{''.join(f'<li>{c}</li>' if tag == 'ul' else f'<tr><td>{c}</td></tr>' if tag == 'table' else c for c in cells)}</{tag}>")
        text.extend(cells)

    add("h1", some(2, 9))
    for i in range(paragraphs):
        add("p", some(2, words) + ".")
        if i % 9 == 4:
            add("ul", *(some(1, 8) for _ in range(draw.randint(1, 40))))
        if i % 13 == 6:
            add("table", *(some(1, 3) for _ in range(4)))
    return "".join(html), " ".join(text)


@pytest.mark.parametrize("paragraphs", [1, 3, 12, 40, 300, 20_000])
@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="content">{}</div>', "{}"])
@pytest.mark.parametrize("menu", [True, False])
def test_articles_of_any_length_stay_whole(model, paragraphs, around, menu):
    draw = random.Random(paragraphs)
    for _ in range(1 if paragraphs > 1000 else 5):
        html, text = article(draw, paragraphs, draw.choice([6, 60]))
        page = f"<html><head><title>A title</title></head><body>{MENU * menu}{around.format(html)}{FOOTER * menu}</body></html>"
        assert main_text(model, page) == text


def test_white_space_between_inline_tags(model):
    html = "<article><h1>One title</h1><p>foo<span> </span>bar, <b>two</b> <i>three</i>&nbsp;four<b>five</b>.\n six</p></article>"
    assert main_text(model, html) == "One title foo bar, two three fourfive. six"


def test_composed_pages_with_marked_text(model):
    """On unseen pages nearly every node is decided as composed."""
    draw, right, nodes = np.random.default_rng(99), 0, 0
    for _ in range(150):
        page = html_text.Page(html_text.compose_page(draw))
        marked = np.append(0, np.cumsum(["" in t for t in page.text]))
        right += ((model.probability(page.features()) > 0.5) == (marked[page.end] > marked[:-1])).sum()
        nodes += len(page.end)
    assert right / nodes > 0.98
