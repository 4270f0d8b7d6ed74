"""Main text of web pages: the article without everything around it.

Every element of a page and every run of text gets features (density of its subtree, tokens of
its attributes, depth, siblings), a boosted ensemble of regression trees gives the probability
that it belongs to the article, and the most probable choice for the whole tree is taken under the
rule that nothing below a dropped element is kept.

The trees are fitted on pages composed for the purpose: made-up words in layouts whose parts are
known. They cover marked-up articles, plain divisions with telling or meaningless class names, and
notices, adverts, forms and comments in and around the article.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template title svg annotation annotation-xml iframe object select textarea button".split())
RAW = frozenset("script style title textarea iframe".split())  # hidden too; a "<" in them starts no tag
MATH = ("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub "
        "msubsup msup mtable mtd mtext mtr munder munderover semantics")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split()) | frozenset(MATH.split())
CLOSES = {  # an opening tag ends these elements when they are still open
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"tr", "td", "th", "thead"}} | {
    t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
                      "section table ul".split()}
SCOPE = frozenset("table td th div section article aside nav main header footer ul ol dl body".split())  # where that search ends

AROUND_TAGS = frozenset("nav header footer aside form menu dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li table figure figcaption dl".split())
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright dialog "
    "disqus feedback footer form gdpr header legal login masthead menu modal nav navbar navigation newsletter notice overlay "
    "pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe tags toolbar topbar widget widgets".split())
ARTICLE_WORDS = frozenset("article articlebody body content entry main maintext post story text".split())

SLICE_PAGES = 128
MARK = "data-main"  # carried by the article's elements in pages composed for fitting

_TOKEN = re.compile(r"[a-z]+")
_CAMEL = re.compile("([a-z])([A-Z])")
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A comment, a declaration (or another thing that isn't shown), or a tag with its attributes. A quote mark only opens a value
# after "="; what is still open at the page's end holds all the rest. No part is ever read twice.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+(?:>|\Z)|"""
                     r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+|(?=>|\Z)))*+)(?:>|\Z)""", re.S)
_SCRIPT = re.compile(r"<!--|-->|<(/?)script(?=[\s/>])", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}


class Node:
    __slots__ = ("tag", "words", "parent", "children", "text", "block", "main", "place", "chars", "linked", "size", "paragraphs")

    def __init__(self, tag: str, words: frozenset[str], parent: Node | None, text: str = "", block: int = 0, main: bool = True):
        self.tag, self.words, self.parent, self.text, self.block, self.main = tag, words, parent, text, block, main
        self.children: list[Node] = []
        self.place = 0
        if parent is not None:
            self.place = len(parent.children)
            parent.children.append(self)


@lru_cache(maxsize=4096)
def _attribute_words(attributes: str) -> frozenset[str]:
    """Words of the attributes that name an element or its role."""
    values = " ".join(a or b or c for a, b, c in _NAMING.findall(attributes))
    return frozenset(_TOKEN.findall(_CAMEL.sub(r"\1 \2", values).lower()))


def _raw_end(html: str, tag: str, at: int) -> int:
    """Where the raw text that starts at ``at`` is over, its end tag included; the page's end if it has none.

    Within ``<!--`` a script may hold a whole script element, whose end tag doesn't end it."""
    found = _RAW_END[tag].search(html, at)
    if tag == "script" and found and html.find("<!--", at, found.start()) >= 0:
        comment = inner = False
        while found := _SCRIPT.search(html, at):
            at = found.end()
            if found[0] == "<!--":
                comment, at = True, at - 2  # "<!-->" is a whole comment
            elif found[0] == "-->":
                comment = inner = False
            elif not found[1]:
                inner = comment
            elif inner:
                inner = False
            else:
                break
    return html.find(">", found.end()) + 1 or len(html) if found else len(html)


def page_tree(html: str) -> list[Node]:
    """The visible nodes of a page, parents first, with the sums over their subtrees.

    Runs of text are nodes with the tag ``#text``; ``block`` tells which of them no block-level
    tag divides. Elements that HTML closes by itself are closed."""
    root = at = Node("#root", frozenset(), None)
    nodes, block, end = [root], 0, 0
    open_tags: Counter[str] = Counter()

    def close(last: Node) -> Node:
        """Closes all open elements up to ``last`` and returns the one around it."""
        node = at
        while node is not last.parent:
            open_tags[node.tag] -= 1
            node = node.parent
        return node

    def add_text(text: str) -> None:
        if at.tag not in HIDDEN:
            nodes.append(Node("#text", frozenset(), at, unescape(text) if "&" in text else text, block, at.main))

    hidden_until = None
    while found := _MARKUP.search(html, end):
        if found.start() > end and hidden_until is None:
            add_text(html[end:found.start()])
        closing, tag, attributes = found.groups()
        if tag is None:  # a comment or declaration
            end = found.end()
            continue
        tag = tag.lower()
        if tag in RAW and not closing and not attributes.endswith("/") and hidden_until != "svg":
            end = _raw_end(html, tag, found.end())
            continue
        if hidden_until is not None:  # nothing inside counts but the end
            end = found.end()
            if closing and tag == hidden_until:
                hidden_until = None
            continue
        end = found.end()
        if closing:
            if open_tags[tag] > 0:
                node = at
                while node.tag != tag:
                    node = node.parent
                at = close(node)
        else:
            if tag in HIDDEN:
                if not attributes.endswith("/"):
                    hidden_until = tag
                continue
            ended = CLOSES.get(tag)
            if ended and any(open_tags[t] > 0 for t in ended):
                node = at
                while node.parent is not None and node.tag not in ended and node.tag not in SCOPE:
                    node = node.parent
                if node.tag in ended:
                    at = close(node)
            node = Node(tag, _attribute_words(attributes) if "=" in attributes else frozenset(), at, " " if tag == "br" else "", block,
                        MARK in attributes)
            nodes.append(node)
            if tag not in VOID:
                at = node
                open_tags[tag] += 1
        if tag not in INLINE:
            block += 1
    if hidden_until is None and end < len(html):
        add_text(html[end:])
    for node in reversed(nodes):
        node.chars = len(node.text) + sum([c.chars for c in node.children])
        node.linked = node.chars if node.tag == "a" else sum([c.linked for c in node.children])
        node.size = 1 + sum([c.size for c in node.children])
        node.paragraphs = (node.tag == "p") + sum([c.paragraphs for c in node.children])
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node."""
    total = max(1, nodes[0].chars)
    rows, state = [], {}
    for node in nodes:
        depth, around, article, path_around, path_article = state.get(id(node.parent), (0, 0, 0, 0, 0))
        own_around, own_article = len(node.words & AROUND_WORDS), len(node.words & ARTICLE_WORDS)
        if node.tag not in ("html", "body"):
            around += node.tag in AROUND_TAGS
            article += node.tag in ARTICLE_TAGS
            path_around += own_around > 0
            path_article += own_article > 0 and not own_around
        state[id(node)] = (depth + 1, around, article, path_around, path_article)
        parent = node.parent or node
        rows.append((
            node.tag in AROUND_TAGS, node.tag in ARTICLE_TAGS, node.tag in TEXT_TAGS, node.tag == "#text", node.tag in INLINE,
            own_around, own_article, around, article, path_around, path_article, depth, node.place, len(parent.children),
            node.chars, node.chars / node.size, node.linked / max(1, node.chars), node.chars / total, node.chars / max(1, parent.chars),
            node.paragraphs, parent.paragraphs, parent.linked / max(1, parent.chars)))
    return np.array(rows, np.float32)


class BoostedTrees:
    """Gradient boosting of regression trees on the log loss. Each tree is a full binary tree in
    arrays: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, rounds: int = 20, depth: int = 4, rate: float = 0.4, bins: int = 32, least: float = 4.0):
        self.rounds, self.depth, self.rate, self.bins, self.least = rounds, depth, rate, bins, least
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
        keys = binned + np.arange(x.shape[1]) * self.bins
        self.start = float(np.log(y.mean() / (1 - y.mean())))
        score = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            feature, cut, value = self._tree(keys, cuts, y - p, p * (1 - p))
            self.trees.append((feature, cut, value))
            score += value[self._leaves(x, feature, cut)]
        return self

    def _tree(self, keys, cuts, gradient, curvature):
        inner, columns = (1 << self.depth) - 1, keys.shape[1]
        feature, cut, value = np.zeros(inner, np.int64), np.full(inner, np.inf, np.float32), np.zeros(2 * inner + 1)
        groups = {0: np.arange(len(gradient))}
        for node in range(2 * inner + 1):
            rows = groups.pop(node, None)
            if rows is None:
                continue
            g, h = gradient[rows], curvature[rows]
            value[node] = self.rate * g.sum() / (h.sum() + 1)
            if node >= inner:
                continue
            flat, size = keys[rows].ravel(), columns * self.bins
            gs = np.bincount(flat, np.repeat(g, columns), size).reshape(columns, -1).cumsum(axis=1)
            hs = np.bincount(flat, np.repeat(h, columns), size).reshape(columns, -1).cumsum(axis=1)
            rest_g, rest_h = g.sum() - gs, h.sum() - hs
            gain = np.where((hs > self.least / 4) & (rest_h > self.least / 4),
                            gs ** 2 / (hs + 1) + rest_g ** 2 / (rest_h + 1) - g.sum() ** 2 / (h.sum() + 1), 0)
            best = int(gain.argmax())
            column, place = divmod(best, self.bins)
            if gain.ravel()[best] > 1e-3 and place < len(cuts[column]):
                feature[node], cut[node] = column, cuts[column][place]
                left = keys[rows, column] - column * self.bins <= place
                groups[2 * node + 1], groups[2 * node + 2] = rows[left], rows[~left]
            else:  # everything goes left, down to a leaf of the same value
                groups[2 * node + 1] = rows
        return feature, cut, value

    def _leaves(self, x, feature, cut):
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        return node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((value[self._leaves(x, feature, cut)] for feature, cut, value in self.trees), np.zeros(len(x)))


class PageComposer:
    """Pages of made-up words. The elements of the article carry the attribute MARK."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.words = ["".join(self.random.choices("aeinorst", k=self.random.randrange(2, 9))) + self.random.choice(["", "", "", ",", "."])
                      for _ in range(3000)]

    def chance(self, p: float) -> bool:
        return self.random.random() < p

    def prose(self, low: int, high: int) -> str:
        return " ".join(self.random.choices(self.words, k=self.random.randrange(low, high)))

    def links(self, n: int) -> str:
        tag = self.random.choice(["li", "li", "span"])
        items = "".join(f"<{tag}><a href='/{i}'>{self.prose(1, 4)}</a></{tag}>" for i in range(n))
        return f"<ul>{items}</ul>" if tag == "li" else items

    def part(self, tags: str, names: str, inside: str) -> str:
        """An element that is no part of the article, named unless its tag says what it is."""
        tag = self.random.choice(tags.split())
        name = f' {self.random.choice(["class", "id"])}="{self.random.choice(names.split("|"))}"'
        return f"<{tag}{name if tag in ('div', 'section') or self.chance(0.5) else ''}>{inside}</{tag}>"

    def around(self, kind: str) -> str:
        few, prose = self.random.randrange(5), self.prose
        if kind == "menu":
            return self.part("nav nav div", "nav|menu|main-menu|navbar top", self.links(few * 2 + 2))
        if kind == "top":
            tag = self.random.choice(["p", "div", "h1"])
            return self.part("header div", "header|masthead|site-header", f"<{tag}>{prose(1, 6)}</{tag}>{self.links(few)}")
        if kind == "advert":
            text = prose(2, 25)
            return self.part("div aside div", "ad|ads|advert|banner ad-slot|sponsored|promo", text if few % 2 else f"<p>{text}</p>")
        if kind == "notice":
            return self.part("div section", "cookie-notice|notice|consent|newsletter|popup", f"<p>{prose(4, 40)}</p>")
        if kind == "side":
            body = self.links(4) if few % 2 else f"<p>{prose(5, 40)}</p>"
            return self.part("aside div", "sidebar|widget|related|share", f"<h3>{prose(1, 4)}</h3>{body}")
        if kind == "form":
            return f"<form><label>{prose(1, 5)}</label><input name=q><p>{prose(1, 9)}</p></form>"
        if kind == "comments":
            tag = self.random.choice(["p", "div", "li"])
            said = "".join(f"<div><{tag}>{prose(3, 60)}</{tag}></div>" for _ in range(few + 1))
            return self.part("section div", "comments|comment-list|comments replies|respond", said)
        return self.part("footer footer div", "footer|copyright|site-footer legal", f"{'<p>' * (few % 2)}&copy; {prose(2, 20)}")

    def block(self) -> str:
        text = self.prose(*self.random.choice([(1, 5), (5, 40), (30, 160)]))
        if self.chance(0.15):
            text = text.replace(" ", f" <a {MARK} href='/x'>{self.prose(1, 4)}</a> ", 1)
        if self.chance(0.15):  # often left open
            tag = self.random.choice(["b", "em", "span"])
            text = f"<{tag} {MARK}>{text}" + self.random.choice([f"<br {MARK}>", f"</{tag}>"])
        kind = self.random.choice(["p"] * 12 + ["h2", "h3", "blockquote", "pre", "div", "ul", "table"])
        if kind == "ul":
            text = "".join(f"<li {MARK}>{self.prose(1, 20)}</li>" for _ in range(self.random.randrange(1, 6)))
        elif kind == "table":
            text = f"<tr {MARK}><td {MARK}>{self.prose(1, 5)}</td><td {MARK}>{self.prose(1, 5)}</td></tr>"
        return f"<{kind} {MARK}>{text}" + ("" if kind == "p" and self.chance(0.3) else f"</{kind}>")

    def page(self) -> str:
        parts = [f"<h1 {MARK}>{self.prose(1, 12)}</h1>"] if self.chance(0.8) else []
        parts += [self.block() for _ in range(self.random.choice([0 if parts else 1, 1, 2, 4, 8, 20]))]
        for kind in ("advert", "notice", "side", "form", "menu"):
            if self.chance(0.12):
                parts.insert(self.random.randrange(len(parts) + 1), self.around(kind))
        if self.chance(0.12):
            parts.append(self.around("comments"))
        tag = self.random.choice(["article", "article", "article", "main", "div", "div", "section"])
        names = ["content", "post", "entry-content", "article-body", "story", "main text", "c1"]
        name = f' class="{self.random.choice(names)}"' if tag != "article" and self.chance(0.85) else ""
        main = f"<{tag} {MARK}{name}>{''.join(parts)}</{tag}>"
        if self.chance(0.3):
            wrapper = self.random.choice(["div id=page", "div class=wrap", "main id=content", "div"])
            main = f"<{wrapper} {MARK}>{main}{self.around(self.random.choice(['side', 'advert']))}</{wrapper.split()[0]}>"
        before = [self.around(k) for k in ("top", "menu", "notice", "advert", "form", "side") if self.chance(0.45)]
        after = [self.around(k) for k in ("side", "advert", "comments", "form", "notice", "menu") if self.chance(0.3)]
        after += [self.around("bottom")] if self.chance(0.85) else []
        return f"<html {MARK}><body {MARK}>{''.join(before)}{main}{''.join(after)}</body></html>"


@lru_cache(maxsize=1)
def fitted_trees(pages: int = 900, seed: int = 7) -> BoostedTrees:
    """The ensemble, fitted once per process; equal on every run."""
    composer = PageComposer(seed)
    trees = [page_tree(composer.page()) for _ in range(pages)]
    return BoostedTrees().fit(np.concatenate([features(t) for t in trees]), np.array([n.main for t in trees for n in t], np.float64))


def chosen(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """Which nodes are kept by the likeliest choice that keeps nothing below a dropped node.

    Against dropping a node and all below it, keeping it gains its log odds and what its
    children gain where that is positive."""
    gain = dict(zip(map(id, nodes), log_odds.tolist(), strict=True))
    for node in reversed(nodes):
        if node.parent is not None and gain[id(node)] > 0:
            gain[id(node.parent)] += gain[id(node)]
    kept: dict[int, bool] = {}
    for node in nodes:
        kept[id(node)] = gain[id(node)] > 0 and (node.parent is None or kept[id(node.parent)])
    return [kept[id(n)] for n in nodes]


def join_blocks(nodes: list[Node], kept: list[bool]) -> str:
    """The kept text: white space within a block is one space, blocks are lines."""
    blocks: dict[int, list[str]] = {}
    for node, keep in zip(nodes, kept, strict=True):
        if keep and node.text:
            blocks.setdefault(node.block, []).append(node.text)
    return "\n".join(b for b in (" ".join("".join(parts).split()) for parts in blocks.values()) if b)


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page; the trees are applied to the nodes of all pages at once."""
    parsed = [page_tree(html or "") for html in pages]
    odds = trees.log_odds(np.concatenate([features(nodes) for nodes in parsed]))
    cuts = np.cumsum([len(nodes) for nodes in parsed])[:-1]
    return [join_blocks(nodes, chosen(nodes, own)) for nodes, own in zip(parsed, np.split(odds, cuts), strict=True)]


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, url_col, text, n_chars) per row of ``pages``.

    ``text`` is the whole main text with character references decoded, a line per block; it is
    empty for null, empty and textless pages, and ``n_chars`` counts its code points. Repeated
    rows get equal results; other columns are not read."""
    trees = pages.sparkSession.sparkContext.broadcast(fitted_trees())
    id_type = pages.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_PAGES):
                part = batch.slice(at, SLICE_PAGES)
                texts = main_texts(part.column(2).to_pylist(), trees.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 [id_col, url_col, "text"])

    return (pages.select(id_col, url_col, html_col).mapInArrow(run, f"`{id_col}` {id_type}, `{url_col}` string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))


def corpus_page_texts(spark, base: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return extract_text(read_table(spark, base, "pages"))
