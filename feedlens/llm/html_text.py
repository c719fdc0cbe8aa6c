"""The main text of web pages, by boosted trees over the nodes of the page.

Every node of the page's tree gets the probability that main text lies below
it, from its make-up, place and names.  A decoding over the whole tree then
picks the most probable set of nodes in which no chosen node lies under one
that was left out.  The trees are trained on pages composed at random from the
building blocks of web pages, whose main text is therefore known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.boosting import BoostedTrees, boost
from feedlens.llm.tables import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|
    <(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[/A-Za-z][^>]*\Z""", re.S | re.X)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "em", "font", "i", "kbd", "label", "mark", "q", "s",
           "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "del", "ins", "dfn"}
#: An open element that ends where one of these begins, or where its parent ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}

#: What tag names and the words of class, id and role say about a node.
_GROUPS = ("article main content post entry story body text prose",
           "nav menu navigation breadcrumb breadcrumbs navbar tabs pagination toc",
           "header masthead banner topbar logo hero",
           "footer copyright legal colophon bottom",
           "aside sidebar widget related recommended rail complementary",
           "cookie consent notice modal popup overlay alert gdpr toast",
           "ad ads advert advertisement sponsor sponsored promo adsense",
           "comment comments reply replies disqus respond discussion",
           "form newsletter subscribe search share social login signup button dialog fieldset",
           "head title")
_GROUP_OF = {word: 1 << i for i, words in enumerate(_GROUPS) for word in words.split()}
_BLOCKS = {"p": 1, "li": 2, "h1": 3, "h2": 3, "h3": 3, "h4": 3, "a": 4, "ul": 5, "ol": 5, "div": 6, "section": 6,
           "td": 7, "#text": 8}
#: Lengths and numbers of nodes count up to these, so that a node looks alike on pages of any size.
MOST_CHARS, MOST_NODES = 500, 6


class Page:
    """A page's nodes in document order; ``end`` is the first node after a node's subtree."""

    def __init__(self, html: str):
        self.parent, self.end, self.depth, self.kind, self.groups, self.text, self.block = [], [], [], [], [], [], []
        stack, names, block, at, latest = [], [], 0, 0, 0

        def add(name: str, groups: int, text: str = "") -> None:
            self.parent.append(stack[-1] if stack else -1)
            self.end.append(len(self.end) + 1)
            self.depth.append(len(stack))
            self.kind.append(_BLOCKS.get(name, 0))
            self.groups.append(groups)
            self.text.append(text)
            self.block.append(block)

        def close(height: int) -> None:
            while len(stack) > height:
                self.end[stack.pop()] = len(self.end)
                names.pop()

        add("#page", 0)
        stack.append(0)
        names.append("#page")
        while True:
            tag = _TOKEN.search(html, at)
            text = html[at:tag.start() if tag else len(html)]
            if text and not text.isspace():
                add("#text", 0, unescape(text) if "&" in text else text)
                latest = len(self.text) - 1
            elif text:
                # White space between inline tags belongs to the text before it.
                self.text[latest] += " " if latest else ""
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            block += name not in _INLINE
            if tag[1]:
                if name in names:
                    close(len(names) - 1 - names[::-1].index(name))
                continue
            if name in _RAW:
                shut = re.compile(rf"</{re.escape(name)}(?![\w-])[^>]*>?", re.I).search(html, at)
                at = shut.end() if shut else len(html)
                continue
            if name not in _INLINE and name not in _VOID and "p" in names:
                close(len(names) - 1 - names[::-1].index("p"))
            for height in range(len(names) - 1, 0, -1):
                if name in _ENDED_BY.get(names[height], ()):
                    close(height)
                    break
                if names[height] in ("ul", "ol", "dl", "table", "div", "select"):
                    break
            if name in _VOID:
                continue
            groups = _GROUP_OF.get(name, 0)
            if tag[3] and "=" in tag[3]:
                for value in _NAMES.findall(tag[3]):
                    for word in re.split(r"[^a-z]+", "".join(value).lower()):
                        groups |= _GROUP_OF.get(word, 0)
            add(name, groups)
            stack.append(len(self.end) - 1)
            names.append(name)
        close(0)

    def features(self) -> np.ndarray:
        """One row per node: names of the node and its ancestors, then density, depth, place and siblings."""
        n = len(self.end)
        parent, end = np.array(self.parent), np.array(self.end)
        kind, own = np.array(self.kind), np.array(self.groups)
        above = own.tolist()
        linked = (kind == 4).tolist()
        order = [0] * n
        children = [0] * n
        for i in range(1, n):
            p = self.parent[i]
            above[i] |= above[p]
            linked[i] |= linked[p]
            order[i] = children[p]
            children[p] += 1
        above, order, children = np.array(above), np.array(order), np.array(children)
        length = np.array([len(t) for t in self.text], float)
        stops = np.array([t.count(".") + t.count(",") for t in self.text], float)
        below = lambda values: (total := np.append(0.0, np.cumsum(values)))[end] - total[:-1]
        chars, links = below(length), below(length * linked)
        size = np.log1p(np.minimum(chars, MOST_CHARS))
        up, count = np.maximum(parent, 0), np.minimum(children, MOST_NODES)
        bits = 1 << np.arange(len(_GROUPS))
        return np.column_stack([
            (own[:, None] & bits) > 0, (np.where(parent >= 0, above[up], 0)[:, None] & bits) > 0,
            size, np.log1p(np.minimum(chars / (end - np.arange(n)), MOST_CHARS)), links / (chars + 1), below(stops) / (chars + 1),
            np.minimum(self.depth, MOST_NODES), kind, kind[up], np.minimum(order, MOST_NODES), count[up], size[up],
            kind[np.minimum(np.arange(n) + 1, n - 1)]]).astype(np.float32)

    def main_text(self, probability: np.ndarray) -> str:
        """The text under the most probable consistent choice of nodes.

        A node left out leaves out everything below it; one that is chosen
        leaves the choice to its children.
        """
        yes, no = np.log(probability + 1e-6), np.log(1 - probability + 1e-6)
        total = np.append(0.0, np.cumsum(no))
        without = (total[self.end] - total[:-1]).tolist()
        best = yes.tolist()
        for i in range(len(best) - 1, 0, -1):
            best[self.parent[i]] += max(best[i], without[i])
        chosen, parts, last = [True] * len(best), [], None
        for i in range(1, len(best)):
            chosen[i] = chosen[self.parent[i]] and best[i] > without[i]
            if chosen[i] and self.text[i]:
                if self.block[i] != last:
                    parts.append(" ")
                parts.append(self.text[i])
                last = self.block[i]
        return " ".join("".join(parts).split())


def compose_page(draw: np.random.Generator) -> str:
    """A page made up for training.  Each stretch of main text starts with the mark U+E000."""
    word = lambda: "x" * int(draw.integers(2, 10))
    words = lambda low, high: " ".join(word() for _ in range(int(draw.integers(low, high))))
    sentence = lambda mark="": mark + ". ".join(words(1, 22) for _ in range(int(draw.integers(1, 8)))) + "."
    maybe = lambda chance, text: text if draw.random() < chance else ""
    some = lambda low, high, make: "".join(make() for _ in range(int(draw.integers(low, high))))

    def box(tags: str, names: int, inside: str) -> str:
        """The content in a telling tag, or in a plain one with a telling name."""
        name = str(draw.choice(_GROUPS[names].split()))
        tag = str(draw.choice(tags.split()))
        if draw.random() < 0.5 and tag in _GROUP_OF:
            return f"<{tag}>{inside}</{tag}>"
        return f'<div {draw.choice(["class", "id"])}="{name}{draw.choice(["", "-box", " wide", "_1"])}">{inside}</div>'

    link = lambda: f'<a href="/x">{words(1, 4)}</a>'
    menu = lambda: box("nav", 1, f"<ul>{some(2, 9, lambda: f'<li>{link()}</li>')}</ul>" if draw.random() < 0.7 else some(2, 9, link))
    advert = lambda: box("div", 6, maybe(0.5, "<p>") + sentence())
    notice = lambda: box("div", 5, f"<p>{sentence()}</p>" + maybe(0.5, "<button>xx</button>"))
    side = lambda: box("aside", 4, f"<h3>{words(1, 4)}</h3>" + some(1, 5, lambda: f"<p>{maybe(0.5, link())}{sentence()}</p>"))
    form = lambda: box("form", 8, f"<label>{words(1, 5)}</label><input>" + maybe(0.5, f"<p>{sentence()}</p>"))
    comments = lambda: box("section", 7, f"<h2>{words(1, 3)}</h2>" + some(1, 6, lambda: f'<div class="comment"><b>{word()}</b><p>{sentence()}</p></div>'))
    extra = lambda: [advert, notice, side, form, menu][int(draw.integers(5))]()

    mark = "\ue000"
    heading = f"<h1>{mark}{words(1, 14)}{maybe(0.5, '.')}</h1>"
    heading = f"<header>{heading}</header>" if draw.random() < 0.15 else heading

    def paragraph() -> str:
        kind = draw.random()
        if kind < 0.75:
            return f"<p>{maybe(0.2, '<b>')}{sentence(mark)}{maybe(0.2, f'<a href=x>{mark}{words(1, 4)}</a>')}{maybe(0.2, '<br>')}{maybe(0.8, '</p>')}"
        if kind < 0.85:
            return f"<ul>{some(1, 12, lambda: f'<li>{mark}{words(1, 12)}</li>')}</ul>"
        if kind < 0.88:
            return f"<table>{some(1, 4, lambda: f'<tr>{some(1, 4, lambda: f'<td>{mark}{words(1, 4)}</td>')}</tr>')}</table>"
        return f"<{(t := draw.choice(['h2', 'h3', 'blockquote', 'div', 'pre']))}>{sentence(mark)}</{t}>"

    body = some(0, 12, lambda: paragraph() + maybe(0.06, extra()))
    article = heading + body + maybe(0.15, comments())
    if draw.random() < 0.8:
        article = box("article main", 0, article)
    if draw.random() < 0.2:
        article = f"<div>{article}</div>"
    page = (maybe(0.3, notice()) + maybe(0.5, box("header", 2, maybe(0.7, link()) + maybe(0.5, menu()) + maybe(0.3, words(1, 9))))
            + maybe(0.7, menu()) + maybe(0.5, advert()) + maybe(0.2, side()) + article + maybe(0.3, comments())
            + maybe(0.3, side()) + maybe(0.2, form()) + maybe(0.2, advert()) + maybe(0.8, box("footer", 3, sentence() + maybe(0.4, link()))))
    return f"<html><head><title>{words(1, 12)}</title></head><body>{page}</body></html>"


def learn_main_text(pages: int = 600, seed: int = 11) -> BoostedTrees:
    """Train on ``pages`` composed pages; the same seed gives the same trees."""
    draw = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(compose_page(draw))
        marked = np.append(0, np.cumsum(["\ue000" in t for t in page.text]))
        rows.append(page.features())
        labels.append(marked[page.end] > marked[:-1])
    return boost(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_text_of(model: BoostedTrees, html: Column) -> Column:
    """The main text of a page, empty if there is none."""

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts = []
            for at in range(0, len(part), 64):
                pages = [Page(html or "") for html in part[at:at + 64]]
                chance = model.probability(np.concatenate([p.features() for p in pages]))
                ends = np.cumsum([len(p.end) for p in pages])
                texts += [p.main_text(c) for p, c in zip(pages, np.split(chance, ends[:-1]))]
            yield pd.Series(texts, dtype=object)

    return extract(html)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    A null or empty page, or one without main text, has an empty text.
    Repeated rows come back repeated; other columns are ignored.
    """
    return (pages.select("page_id", "url", main_text_of(model, F.col("html")).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"), learn_main_text())
