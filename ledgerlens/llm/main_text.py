"""The main text of web pages: the article without menus, adverts, forms, comments and other boilerplate.

A page is cut into blocks, the runs of text between block-level tags. What speaks
for or against a block gives its cost as content and as boilerplate: a linear
classifier looks at its length, links and punctuation, and the names of the
elements around it are weighed in. A minimum cut then labels all blocks of a page
together. Its terminal capacities are those costs, and its other edges join blocks
that follow each other or share an element, so a short line between paragraphs
stays with them.

The classifier is trained on the pages themselves: blocks inside elements whose
names say what they are serve as examples for the blocks that have no such sign.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables

#: Pages whose blocks the classifier is trained on, at most.
TRAINING_PAGES = 2000

# Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("li dt dd td th".split())
# Elements whose text is no markup, and those whose text no reader sees or that belong to forms.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
UNSEEN = frozenset("audio button canvas datalist head noscript object option select svg template video".split())
# Start tags that end an open element of the same kind.
CLOSED_BY_NEXT = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
}
# Elements, roles and words of class names and ids that mark boilerplate or the article.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer label legend menu nav".split())
BOILERPLATE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog navigation search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Words that make a class name speak of the page, as in "has-sidebar" or "comments-open".
ABOUT_PAGE = frozenset("closed has no open with without".split())

TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|=)*+)(?:>|\Z)"""
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++))|([^\s"'>/=]++)""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SENTENCE_END = frozenset(".!?…:;。！？»”\"")

#: What the signs say, as log odds of content.
BOILERPLATE, PERHAPS, UNMARKED, ARTICLE = range(4)
SIGNS = (-12.0, -2.0, 0.0, 3.0)
#: Log odds that two neighbouring blocks are of one kind, and two of the same element.
NEIGHBOURS, SIBLINGS = 1.0, 1.0


class Block(NamedTuple):
    text: str
    kind: tuple[int, ...]  # size, tenths of text in links, ends a sentence, heading, list item or cell
    sign: int
    element: int


#: Weights of a block's kind before any training; the last one is constant.
FIRST_WEIGHTS = np.array([0.9, -0.4, 1.0, 1.0, -0.8, -2.5])
#: How many examples it takes to move them noticeably.
TRUST = 10.0


def sign_of(tag: str, attributes: str, around: int) -> int:
    """Whether an element holds boilerplate or the article, by its name, attributes and the elements around it."""
    if around == BOILERPLATE or tag in BOILERPLATE_TAGS or tag in UNSEEN:
        return BOILERPLATE
    article = tag in ("article", "main")
    if attributes:
        for name, *values, bare in ATTRIBUTE.findall(attributes):
            name, value = (name or bare).lower(), "".join(values)
            if name in ("class", "id") and tag not in ("html", "body"):
                for part in value.split():
                    words = {w.lower() for w in WORD.findall(part)}
                    if words & ABOUT_PAGE:
                        continue
                    if words & BOILERPLATE_WORDS:
                        return BOILERPLATE
                    article |= bool(words & ARTICLE_WORDS)
            elif name == "role":
                if value.lower() in BOILERPLATE_ROLES:
                    return BOILERPLATE
                article |= value.lower() in ("main", "article")
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                return BOILERPLATE
            elif name == "style" and "display:none" in value.lower().replace(" ", ""):
                return BOILERPLATE
    if article:
        return ARTICLE
    return PERHAPS if tag in ("form", "header") and around != ARTICLE else around


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Texts as ("", text, "") and tags as (name, "" or "/", attributes), in one pass whatever the input."""
    at = 0
    while (start := html.find("<", at)) >= 0:
        if start > at:
            yield "", html[at:start], ""
        if tag := TAG.match(html, start):
            slash, name, attributes = tag.groups()
            name, at = name.lower(), tag.end()
            if name in RAW and not slash:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
            else:
                yield name, slash, attributes
        elif html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
        elif html.startswith(("<!", "<?", "</"), start):
            end = html.find(">", start)
            at = end + 1 if end >= 0 else len(html)
        else:
            yield "", "<", ""
            at = start + 1
    yield "", html[at:], ""


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without empty ones."""
    found: list[Block] = []
    opened = [("", UNMARKED, 0)]
    open_tags: Counter[str] = Counter()
    texts: list[str] = []
    elements, linked, in_link = 0, 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            tag, sign, _ = opened[-1]
            size = min((text.count(" ") + 1).bit_length(), 10)
            share = min(round(10 * linked / max(sum(map(len, texts)), 1)), 10)
            kind = (size, share, int(text[-1] in SENTENCE_END), int(tag in HEADINGS), int(tag in ITEMS))
            # Paragraphs belong to the element around them.
            found.append(Block(text, kind, sign, opened[-2 if len(opened) > 2 else -1][2]))
        texts.clear()
        linked = 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            name = opened.pop()[0]
            open_tags[name] -= 1
            if name == tag:
                break

    for name, value, attributes in tokens(html):
        if not name:
            texts.append(value)
            linked += len(value) * in_link
        elif name == "a":
            in_link = not value
        elif name == "br":
            texts.append(" ")
        elif name in BLOCKS or name in UNSEEN or name == "label":
            close_block()
            if value:
                close_element(name)
                in_link = False
                continue
            if open_tags["p"] and name in BLOCKS:
                close_element("p")
            for other in CLOSED_BY_NEXT.get(name, ()):
                if opened[-1][0] == other:
                    close_element(other)
            if name != "hr":
                elements += 1
                opened.append((name, sign_of(name, attributes, opened[-1][1]), elements))
                open_tags[name] += 1
    close_block()
    return found


def cut(scores: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """The labelling of least cost: which nodes stay with the source.

    A node scoring above 0 costs its score if it leaves the source, one below 0
    costs as much if it stays, and an edge costs its weight if its ends differ.
    """
    near: list[dict[int, int]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    scores, label = list(scores), [None] * len(scores)
    # A node that outweighs all its edges has its label; the edges then speak for its neighbours.
    todo = list(range(len(scores)))
    while todo:
        node = todo.pop()
        if label[node] is None and abs(scores[node]) >= sum(near[node].values()):
            label[node] = scores[node] > 0
            for other, weight in near[node].items():
                del near[other][node]
                scores[other] += weight if label[node] else -weight
                todo.append(other)
            near[node] = {}
    rest = [node for node, known in enumerate(label) if known is None]
    if rest:
        kept = _source_side(rest, scores, near)
        for node in rest:
            label[node] = node in kept
    return label


def _source_side(nodes: list[int], scores: list[int], near: list[dict[int, int]]) -> set[int]:
    """Nodes that the source still reaches after a maximum flow, found by Dinic's algorithm."""
    left = {node: dict(near[node]) for node in nodes}
    supply = {node: max(scores[node], 0) for node in nodes}
    demand = {node: max(-scores[node], 0) for node in nodes}
    while True:
        level = {node: 0 for node in nodes if supply[node]}
        queue = deque(level)
        while queue:
            node = queue.popleft()
            for other, room in left[node].items():
                if room and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not any(demand[node] for node in level):
            return set(level)
        ways = {node: list(left[node]) for node in level}
        for start in [node for node in level if supply[node]]:
            path = [start]
            while path and supply[start]:
                node = path[-1]
                if demand[node]:
                    flow = min(supply[start], demand[node], *(left[a][b] for a, b in zip(path, path[1:])))
                    supply[start] -= flow
                    demand[node] -= flow
                    for a, b in zip(path, path[1:]):
                        left[a][b] -= flow
                        left[b][a] += flow
                    path = [start]
                elif ways[node]:
                    other = ways[node][-1]
                    if left[node][other] and level.get(other) == level[node] + 1:
                        path.append(other)
                    else:
                        ways[node].pop()
                else:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def main_text(html: str, weights: np.ndarray) -> str:
    """The blocks of a page that are content, joined by empty lines."""
    page = blocks(html)
    *by_kind, constant = weights.tolist()
    scores = [round(100 * (constant + SIGNS[b.sign] + sum(w * x for w, x in zip(by_kind, b.kind)))) for b in page]
    edges: dict[tuple[int, int], int] = {}
    latest: dict[int, int] = {}
    for i, block in enumerate(page):
        if i:
            edges[i - 1, i] = round(100 * NEIGHBOURS)
        if (before := latest.get(block.element)) is not None:
            edges[before, i] = edges.get((before, i), 0) + round(100 * SIBLINGS)
        latest[block.element] = i
    return "\n\n".join(b.text for b, kept in zip(page, cut(scores, edges)) if kept)


def train(pages: DataFrame) -> np.ndarray:
    """Weights of the classifier, from blocks that have a sign in up to ``TRAINING_PAGES`` pages.

    Only the number of blocks of each kind reaches Spark's driver. Without
    examples the first weights stay.
    """
    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(
                (*b.kind, int(b.sign == ARTICLE)) for html in batch.column("html")
                for b in blocks(html.as_py() or "") if b.sign in (BOILERPLATE, ARTICLE)
            )
            yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["kind", "n"])

    sample = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES).distinct()
    rows = (
        pages.select("page_id", "html").join(F.broadcast(sample), "page_id").select("html")
        .mapInArrow(kinds, "kind array<int>, n long").groupBy("kind").agg(F.sum("n").alias("n")).orderBy("kind").collect()
    )
    weights = FIRST_WEIGHTS.copy()
    if rows:
        examples = np.array([r["kind"] for r in rows], float)
        x, y = np.column_stack((examples[:, :-1], np.ones(len(rows)))), examples[:, -1]
        # Both classes weigh alike, whatever their number of blocks.
        n = np.array([r["n"] for r in rows], float)
        n *= np.where(y == 1, 0.5 / max(n[y == 1].sum(), 1), 0.5 / max(n[y == 0].sum(), 1)) * n.sum()
        for _ in range(20):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (n * (p - y)) + TRUST * (weights - FIRST_WEIGHTS)
            curve = (x * (n * p * (1 - p))[:, None]).T @ x + TRUST * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, slope)
    return weights


def extract(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per page its page_id, url and main ``text`` with its length ``n_chars``.

    A null or empty page, or one without content, has the empty text. Repeated
    pages each give a row, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    pages = tables.read(spark, root, "pages")
    return extract(pages, train(pages))
