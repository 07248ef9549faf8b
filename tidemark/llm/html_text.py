"""Main text of web pages by minimum cut.

A page becomes blocks of text. A linear classifier gives each block the cost of calling it
content and the cost of calling it boilerplate; these are its capacities to the two
terminals of a graph. Blocks that follow each other, and blocks of one parent element, are
joined by smoothness edges, so a short paragraph goes with its neighbours. The maximum flow
between the terminals separates content from boilerplate at the least total cost.
Menus, sidebars, forms, notices, adverts and comments that say what they are, by element or
by class name, are boilerplate from the start; the blocks around them are neighbours.

The classifier learns from a bounded sample of pages that mark their parts up (article, nav,
footer ...). Half of the time it sees a block without that markup, so it also
learns what main text looks like.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, replace
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sampling import hashed_sample
from tidemark.sources.tables import read_table

#: Pages that the classifier learns from, about.
SAMPLE_PAGES = 1000
#: Capacity between blocks that follow each other, and between neighbours within one parent.
FOLLOWS, SAME_PARENT = 0.5, 1.0

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:"[^"]*"|'[^']*'|[^'"<>])*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?/][^<>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br label".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_MAIN = frozenset("article main".split())
_ASIDE = frozenset("nav footer header aside menu dialog button".split())
#: Words in class, id and role names of parts that are not main text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that tell that a name describes the whole page or an article's own head instead.
_OWN_WORDS = frozenset("has no not with without layout template theme".split())
_TITLE_WORDS = frozenset("article content entry post story".split())
#: Elements whose names describe the page.
_WHOLE_PAGE = frozenset("html body main".split())
_MAIN_NAMES = re.compile(r"(?:^|[\W_])(?:article|content|entry|main|post|story|text)(?:$|[\W_])", re.IGNORECASE)
MARKUP_FEATURES, FEATURES = 4, 9


def _names_aside(names: str) -> bool:
    """Whether one of the names, taken whole, is that of a part beside the main text."""
    for name in names.lower().split():
        words = set(re.split(r"[\W_]+", name))
        aside = words & _ASIDE_WORDS
        if aside and not words & _OWN_WORDS and not (aside == {"header"} and words & _TITLE_WORDS):
            return True
    return False


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    parent: int  # number of the element around the block
    tag: str
    in_main: bool
    in_aside: bool
    main_name: bool
    aside_name: bool
    in_form: bool

    def features(self) -> list[float]:
        n = len(self.text)
        return [
            float(self.in_main), float(self.in_aside or self.in_form), float(self.main_name), float(self.aside_name),
            min(np.log1p(n), 7) / 7, self.linked / n, float(self.text[-1] in ".!?…"), float(self.tag in ("li", "td", "dd")), 1.0,
        ]


def blocks_of(html: str | None) -> list[Block]:
    """Blocks of text in page order. Unclosed elements end with their parent, as in a browser."""
    html = html or ""
    # Per open element: tag, number, in main, in aside, main name, aside name, in form.
    stack: list[tuple] = [("", 0, False, False, False, False, False)]
    found, parts, linked, links, numbers, at = [], [], 0, 0, 0, 0

    def end() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag, number, *marks = stack[-1]
            parent = stack[-2][1] if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and len(stack) > 1 else number
            found.append(Block(text, min(linked, len(text)), parent, tag, *marks))
        parts, linked = [], 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end()
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _VOID:
            continue
        if tag in _CLOSED_BY_NEXT and stack[-1][0] == tag or stack[-1][0] == "p":
            stack.pop()
        numbers += 1
        _, _, in_main, in_aside, main_name, aside_name, in_form = stack[-1]
        attributes = token["attributes"]
        if "=" in attributes:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
            main_name, aside_name = main_name or bool(_MAIN_NAMES.search(names)), aside_name or tag not in _WHOLE_PAGE and _names_aside(names)
        # A header inside an article holds its title.
        aside = tag in _ASIDE and not (tag == "header" and in_main)
        # A form around an article is part of how the page works.
        in_form = tag == "form" or in_form and tag not in _MAIN
        stack.append((tag, numbers, in_main or tag in _MAIN, in_aside or aside, main_name, aside_name, in_form))
    parts.append(html[at:])
    end()
    return found


def labelled_blocks(html: str | None) -> list[tuple[list[float], bool]]:
    """The features of the blocks whose markup tells what they are, and whether they are content."""
    blocks = [b for b in blocks_of(html) if b.in_main or b.in_aside or b.aside_name or b.in_form]
    return [(b.features(), b.in_main and not (b.in_aside or b.aside_name or b.in_form)) for b in blocks]


def fit_costs(labelled: list[tuple[list[float], bool]], rounds: int = 300) -> np.ndarray:
    """Weights of the block features, by logistic regression on labelled blocks."""
    rows, labels = [features for features, _ in labelled], [content for _, content in labelled]
    x, y = np.array(rows, dtype=np.float64).reshape(len(rows), FEATURES), np.array(labels, dtype=np.float64)
    bare = x.copy()
    bare[:, :MARKUP_FEATURES] = 0
    # Made-up examples, a few in a hundred, keep the costs sensible where no page has markup.
    examples = (
        ([1, 0, 1, 0, 0.8, 0, 1, 0, 1], 1), ([0, 0, 1, 0, 0.6, 0, 1, 0, 1], 1), ([0, 0, 1, 0, 0.3, 0, 0, 0, 1], 1),
        ([0, 1, 0, 1, 0.3, 1, 0, 1, 1], 0), ([1, 0, 0, 1, 0.5, 0.5, 0, 0, 1], 0), ([1, 1, 0, 0, 0.4, 0.5, 0, 0, 1], 0),
    )
    repeats = len(labels) // 100 + 1
    shown = np.array([f for f, _ in examples] * repeats, dtype=np.float64)
    x = np.concatenate((x, bare, shown)) if rows else shown
    y = np.concatenate((y, y, [label for _, label in examples] * repeats))
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (share * (y - p)) - 1e-4 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the flow from it is largest.

    `gain` is a node's capacity from the source less that to the sink: what both
    terminals hold in common flows through the node at once.
    """
    near: list[dict[int, float]] = [{} for _ in gain]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    rest, content = list(gain), [False] * len(gain)
    for start in range(len(gain)):
        while rest[start] > 1e-9 and not content[start]:
            came, todo, end = {start: -1}, deque([start]), -1
            while todo and end < 0:
                a = todo.popleft()
                for b, capacity in near[a].items():
                    if capacity > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if rest[b] < -1e-9:
                            end = b
                            break
                        todo.append(b)
            if end < 0:
                # No flow leaves these nodes any more, so later searches need not enter them.
                for a in came:
                    content[a] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(rest[start], -rest[end], *(near[a][b] for b, a in zip(path, path[1:])))
            rest[start] -= flow
            rest[end] += flow
            for b, a in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    return content


def main_blocks(html: str | None, weights: np.ndarray) -> list[str]:
    """The texts of a page's main part, in page order."""
    blocks = [b for b in blocks_of(html) if not (b.in_aside or b.aside_name)]
    # Where all text lies in a form, the form is the page.
    outside = [b for b in blocks if not b.in_form]
    blocks = outside or [replace(b, in_form=False) for b in blocks]
    if not blocks:
        return []
    # The difference of the two costs, -log(1 - p) and -log(p), is the log-odds.
    gain = np.clip(np.array([b.features() for b in blocks]) @ weights, -8, 8).tolist()
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return [b.text for b, content in zip(blocks, minimum_cut(gain, edges)) if content]


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Column:
    """A column for `pages`: each page's main text, its blocks joined by an empty line.

    NULL and empty pages, and pages without main text, give an empty text. The costs are
    learnt from about `sample_pages` pages, drawn by a hash of their id.
    """
    sample = hashed_sample(pages, id_col, sample_pages).select(F.col(html_col).alias("html")).where(F.length("html") > 0)

    @F.udf("array<struct<features: array<double>, content: boolean>>")
    def labelled(html):
        return [([float(x) for x in features], content) for features, content in labelled_blocks(html)]

    blocks = sample.select(F.explode(labelled("html")).alias("block")).select("block.*")
    weights = fit_costs([(r["features"], r["content"]) for r in blocks.collect()])

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: "\n\n".join(main_blocks(html, weights))).astype(object)

    return extract(F.col(html_col))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", main_text(pages).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
