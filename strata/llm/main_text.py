"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  For each block a small linear classifier
gives the cost of dropping it and the cost of keeping it; these are the
capacities from the source and to the sink.  Neighbouring blocks, and blocks
whose elements have the same parent, are tied by edges whose capacity is the
cost of treating them differently.  Text in an element that is clearly no
article, such as a menu, is not tied to text outside such elements.  The minimum cut is the cheapest labelling, and the
blocks on the source's side are the page's text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|title|svg|iframe|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr label".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements and names that mark what is not the article.
ASIDE_TAGS = set("nav footer aside header form head menu dialog fieldset".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|"
    r"modal|nav\w*|newsletter|notice|popup|promo\w*|sidebar|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
# These say so only if they are the whole name: "share", but hardly "share-price".
VAGUE_NAMES = re.compile(r"(?:^|[\s_-])(?:menu|related|respond|share|sharing|social)(?:$|[\s_-])", re.I)
WHOLE_NAMES = re.compile(r"(?<!\S)(?:menu|related|respond|share|sharing|social)(?!\S)", re.I)
# Names that tell what an element has, lacks or is filed under, not what it is.
FEATURE_NAMES = re.compile(r"(?<![^\s_-])(?:no|has|with|without)[_-]\S*|(?<!\S)(?:category|tag)-\S*", re.I)
ARTICLE_TAGS = {"article", "main"}
PAGE_TAGS = {"html", "body", "main"}

# Weights of the classifier: positive speaks for content.
BASE, IN_ARTICLE, IN_ASIDE, LINKED, SENTENCE, LONG = -0.2, 4.0, -12.0, -3.0, 0.7, 1.5
NAMED, HINTED = -7.0, -3.0
NEIGHBOUR, SIBLING = 0.4, 1.0


@dataclass
class Block:
    text: str
    parent: int
    score: float
    marked: bool    # in an element that is clearly no article


def name_weight(tag: str, attributes: str) -> float:
    """How much an element's class, id or role speaks against its text."""
    names = " ".join("".join(x) for x in NAMES.findall(attributes))
    if not names or tag in PAGE_TAGS:
        return 0.0
    names = FEATURE_NAMES.sub(" ", names)
    if ASIDE_NAMES.search(names) or WHOLE_NAMES.search(names):
        return NAMED
    return HINTED if VAGUE_NAMES.search(names) else 0.0


def page_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, scored by the classifier.

    The name of an element that holds an article says nothing about its text.
    """
    blocks: list[Block] = []
    # Open elements: tag, number, inside an article, inside an aside, number of the innermost aside by name.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    names: list[int] = []           # the last of these for each block
    weights: dict[int, tuple[float, int]] = {}   # of elements by name, with the next such element around each
    around: set[int] = {0}          # elements that hold an article; so do all elements around them
    parts: list[str] = []
    linked = links = number = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            outer = (x for x in reversed(stack) if x[0] not in INLINE)
            own = next(outer)
            _, _, article, aside, name = own
            parent = next(outer, own)[1]
            score = (BASE + IN_ARTICLE * article + IN_ASIDE * aside + LINKED * min(1.0, linked / len(text))
                     + SENTENCE * (text[-1] in ".!?\"'") + LONG * min(1.0, len(text) / 200))
            blocks.append(Block(text, parent, score, aside))
            names.append(0 if aside else name)
        parts.clear()
        linked = 0

    at = 0
    for found in TOKEN.finditer(page):
        text = page[at : found.start()]
        at = found.end()
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        if found["end"]:
            if any(x[0] == tag for x in stack):
                while stack[-1][0] != tag:
                    links -= stack.pop()[0] == "a"
                links -= stack.pop()[0] == "a"
        elif tag not in VOID:
            if tag not in INLINE:
                while stack[-1][0] in INLINE or tag == stack[-1][0] in ("p", "li", "td", "tr", "option"):
                    links -= stack.pop()[0] == "a"
            number += 1
            _, _, article, aside, name = stack[-1]
            aside = aside or tag in ASIDE_TAGS
            named = name_weight(tag, found["attributes"])
            if named:
                weights[number] = named, name
            if tag in ARTICLE_TAGS and not aside and not named:
                for x in reversed(stack):
                    if x[1] in around:
                        break
                    around.add(x[1])
            stack.append((tag, number, article or tag in ARTICLE_TAGS, aside, number if named else name))
            links += tag == "a"
    parts.append(page[at:])
    close()
    total = {0: 0.0}
    for name, (weight, outside) in weights.items():
        total[name] = min(total[outside], 0.0 if name in around else weight)
    for block, name in zip(blocks, names):
        block.score += total[name]
        block.marked |= total[name] <= NAMED
    return blocks


def source_side(excess: list[float], edges: list[tuple[int, int, float]]) -> set[int]:
    """Nodes on the source's side of a minimum cut.

    ``excess`` is each node's capacity from the source less that to the sink;
    edges carry flow either way.  Flow goes from nodes with an excess to nodes
    with a deficit along shortest paths.  What a node can reach when no deficit
    is left to reach stays on the source's side for good.
    """
    excess = list(excess)
    room: list[dict[int, float]] = [{} for _ in excess]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    kept: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 1e-9 and start not in kept:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-9 and other not in came and other not in kept:
                        came[other] = node
                        if excess[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                kept.update(came)
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(excess[start], -excess[end], *(room[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] += flow
            excess[start] -= flow
            excess[end] += flow
    return kept


def main_text(page: str | None) -> str:
    """The text of a page's content blocks, joined by single spaces; empty if there is none."""
    blocks = page_blocks(page or "")
    edges = [(i, i + 1, NEIGHBOUR) for i, (a, b) in enumerate(zip(blocks, blocks[1:])) if a.marked == b.marked]
    last: dict[tuple[int, bool], int] = {}
    for i, block in enumerate(blocks):
        place = block.parent, block.marked
        if place in last:
            edges.append((last[place], i, SIBLING))
        last[place] = i
    chosen = source_side([b.score for b in blocks], edges)
    return " ".join(block.text for i, block in enumerate(blocks) if i in chosen)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text``; null and empty pages have an empty text.

    A column already called ``text`` is replaced; all others are kept.
    """

    @F.pandas_udf("string")
    def read(parts: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in parts], dtype=object)

    return pages.withColumn("text", read("html"))
