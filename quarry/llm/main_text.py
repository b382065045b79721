"""Main text of web pages: boosted trees over the blocks of a page, decoded from the top down.

Every block element gets features of its subtree (length, density, links),
its place (depth, siblings), its tag and the words in its class, id and
role.  Boosted trees turn them into log-odds of holding main text.  A block
can be kept only inside kept blocks, and the set of kept blocks with the
largest sum of log-odds is taken, so a block and its ancestors never
contradict each other.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.boosted_trees import fit_trees, log_odds
from quarry.llm.sample_pages import MARK, sample_page
from quarry.llm.words import map_rows
from quarry.operators.html import Node, parse
from quarry.sources.tables import scan_table

# Never text of a page.
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "iframe", "svg", "select", "textarea", "object", "canvas"}
# Part of the block around them.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
TAG_KINDS = (
    {"article", "main"}, {"nav", "menu"}, {"header", "footer"}, {"aside", "dialog"}, {"form", "button", "fieldset"},
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"div", "section"},
)
# Words in class, id and role that name the parts of a page.
NAMED = tuple(re.compile(rf"\b(?:{p})\b") for p in (
    r"article(?:body)?|contents?|posts?|entry|story|main|body|text",
    r"nav\w*|topnav|menus?|breadcrumbs?|\w*header|masthead|\w*footer|bottom|legal|copyright|top",
    r"side|sidebar|sidenote|aside|widgets?|related|recommend\w*|shar(?:e|ing)|social|tools?|toolbar|tags?|meta|byline",
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner",
    r"cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|search|login",
    r"comments?|reply|replies|discuss\w*|disqus|respon[ds]\w*",
))
# Parts of a name stand between signs or start with a capital.
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TRAIN_PAGES = 800


def _names(node: Node) -> str:
    """Words of an element's class, id and role."""
    return " ".join(p for k, v in node.attrs or () if k in ("class", "id", "role") and v for p in NAME_PARTS.findall(v)).lower()


def _in_sentence(children: list, at: int) -> bool:
    """Whether text touches an inline element, or stands on both sides of it."""
    before, after = (children[i] if 0 <= i < len(children) and isinstance(children[i], str) else "" for i in (at - 1, at + 1))
    return before[-1:].strip() != "" or after[:1].isalnum() or (before.strip() != "" and after.strip() != "")


class Blocks:
    """The blocks of some pages in document order, with their parents, text and features.

    A page's first block stands for the page itself and is its own parent.
    Text that stands directly in the page, html or body is a block for each
    run of it, so that it is judged like any other.
    """

    def __init__(self, pages: list[str | None]):
        self.known: dict[tuple[str, str], tuple[float, ...]] = {}
        self.frames: list[bool] = []  # the page itself, html and body
        self.parents, self.kinds, self.main, self.depths, self.tops = [], [], [], [], []
        self.own, self.linked, self.children, self.places = [], [], [], []
        self.runs: list[list[tuple[int, str]]] = []  # each page's text with the block it stands in; "" is a break
        for page in pages:
            self.top = len(self.parents)
            self._add(self.top, "", "", False, True)
            self.runs.append([])
            if isinstance(page, str):
                self._read(parse(page), self.runs[-1])
        for i in range(len(self.parents) - 1, -1, -1):  # what holds main text is main text
            self.main[self.parents[i]] |= self.main[i]

    def _kind(self, tag: str, names: str) -> tuple[float, ...]:
        if (tag, names) not in self.known:
            self.known[tag, names] = tuple(float(tag in kinds) for kinds in TAG_KINDS) + tuple(float(bool(p.search(names))) for p in NAMED)
        return self.known[tag, names]

    def _add(self, parent: int, tag: str, names: str, main: bool, frame: bool = False) -> int:
        block = len(self.parents)
        self.parents.append(parent)
        self.frames.append(frame)
        self.kinds.append(self._kind(tag, names))
        self.main.append(main)
        self.tops.append(self.top)
        self.depths.append(self.depths[parent] + 1 if parent < block else 0)
        self.places.append(self.children[parent] if parent < block else 0)
        for counts in (self.own, self.linked, self.children):
            counts.append(0)
        if parent < block:
            self.children[parent] += 1
        return block

    def _is_block(self, children: list, at: int) -> bool:
        node = children[at]
        return not isinstance(node, str) and node.tag != "br" and (node.tag not in INLINE or (
            any(self._kind(node.tag, _names(node))[len(TAG_KINDS) + 1:]) and not _in_sentence(children, at)))

    def _inside(self, children: list, block: int, in_link: bool) -> list[tuple]:
        """What a node holds, for the stack; in a frame, text and inline elements between blocks are one item."""
        items = []
        for at, child in enumerate(children):
            own = self._is_block(children, at)
            if self.frames[block] and not own:
                if not items or not isinstance(items[-1][0], list):
                    items.append(([], block, in_link, False))
                items[-1][0].append(child)
            else:
                items.append((child, block, in_link, own))
        return items[::-1]

    def _read(self, root: Node, runs: list[tuple[int, str]]) -> None:
        stack = self._inside(root.children, self.top, False)
        while stack:
            node, block, in_link, own = stack.pop()
            if node is None:
                runs.append((block, ""))
            elif isinstance(node, list):
                if any(not isinstance(n, str) or n.strip() for n in node):
                    block = self._add(block, "", "", any(k == MARK for n in node if not isinstance(n, str) for k, _ in n.attrs or ()))
                    runs.append((block, ""))
                    stack.append((None, block, False, False))
                    stack.extend(self._inside(node, block, in_link))
            elif isinstance(node, str):
                runs.append((block, node))
                size = len(node.strip())
                self.own[block] += size
                self.linked[block] += size * in_link
            elif node.tag == "br":
                runs.append((block, ""))
            elif node.tag not in UNSEEN:
                if own:
                    frame = self.frames[block] and node.tag in ("html", "body")
                    block = self._add(block, node.tag, _names(node), any(k == MARK for k, _ in node.attrs or ()), frame)
                    runs.append((block, ""))
                    stack.append((None, block, False, False))
                stack.extend(self._inside(node.children, block, in_link or node.tag == "a"))

    def features(self) -> np.ndarray:
        size, links, tags, around = self.own[:], self.linked[:], [1] * len(self.own), self.kinds[:]
        for i in range(len(size) - 1, -1, -1):
            if (p := self.parents[i]) != i:
                size[p] += size[i]
                links[p] += links[i]
                tags[p] += tags[i]
        both: dict[tuple, tuple[float, ...]] = {}
        for i, p in enumerate(self.parents):
            pair = around[p], self.kinds[i]
            if pair not in both:
                both[pair] = tuple(map(max, *pair))
            around[i] = both[pair]
        size, links, tags, depths, places = (np.array(x, float) for x in (size, links, tags, self.depths, self.places))
        up, top = np.array(self.parents), np.array(self.tops)
        siblings = np.array(self.children, float)[up]
        numbers = [np.log1p(size), links / np.maximum(size, 1), size / tags, depths, siblings, places / np.maximum(siblings, 1),
                   size / np.maximum(size[up], 1), size / np.maximum(size[top], 1), np.log1p(tags), size[up] / tags[up]]
        return np.column_stack([*numbers, np.array(self.kinds), np.array(around)])

    def texts(self, odds: np.ndarray) -> list[str]:
        """Each page's text in the blocks that are kept: the best choice in which kept blocks lie inside kept ones."""
        gain = odds.tolist()
        for i in range(len(gain) - 1, -1, -1):
            if self.parents[i] != i and gain[i] > 0:
                gain[self.parents[i]] += gain[i]
        marked_up = {self.tops[i] for i, kind in enumerate(self.kinds) if any(kind)}
        kept = [True] * len(gain)
        for i, p in enumerate(self.parents):  # a page without markup is all text
            kept[i] = kept[p] and (self.frames[i] or gain[i] > 0 or self.tops[i] not in marked_up)
        return [" ".join("".join([text or "\n" for block, text in runs if kept[block]]).split()) for runs in self.runs]


def fit_pages(pages: int = TRAIN_PAGES, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees that tell main text from the rest, from generated pages whose main text is known."""
    rng = random.Random(seed)
    blocks = Blocks([sample_page(rng) for _ in range(pages)])
    return fit_trees(blocks.features(), np.array(blocks.main, float))


def extract_text(pages: list[str | None], trees: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[str]:
    """Main text of each page."""
    if not pages:
        return []
    blocks = Blocks(pages)
    return blocks.texts(log_odds(trees, blocks.features()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main text) and ``n_chars`` for each row of ``pages``.

    Character references are decoded, white space within a block becomes
    one space, and blocks are joined by one space in page order.  A missing
    or empty page has an empty text; one without markup is all text.
    Repeated rows give equal texts; other columns are ignored.
    """
    trees = fit_pages()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                texts = extract_text(part["html"].tolist(), trees)
                yield pd.DataFrame({"page_id": part["page_id"].array, "url": part["url"].array, "text": texts,
                                    "n_chars": list(map(len, texts))})

    return map_rows(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(scan_table(spark, sf_dir, "pages"))
