"""The main text of web pages by a linear-chain conditional random field over their blocks.

A page is read into leaf blocks, the runs of text between tags that start a new line. A block's
features are the tags and class or id words around it and the shape of its text. The field weighs
them and how neighbouring blocks go together; Viterbi decoding picks the best labelling of the page.
It is trained on labelled pages when first needed, the same way every time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.labelled_pages import labelled_pages
from churnlend.llm.storage import corpus_table

TRAINING_PAGES = 250

#: Tags whose text no reader sees.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select"}
#: Tags that stay inside their line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "blink", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "nobr", "output", "picture", "q", "rb", "rp", "rt", "ruby", "s", "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Tags without an end.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags that end an open tag of the same row when they start.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
#: Tags that can stand in a page's head; any other one, or text, ends it.
IN_HEAD = {"head", "title", "meta", "link", "base", "basefont", "bgsound", "script", "style", "noscript", "noframes", "template"}
#: What an open paragraph or item can't reach beyond.
SCOPES = {"article", "aside", "blockquote", "body", "div", "footer", "form", "header", "main", "nav", "ol", "section", "table", "ul"}
#: Tags that end an open paragraph.
BREAKS_P = SCOPES | {"h1", "h2", "h3", "h4", "h5", "h6", "hr", "pre", "figure", "dl"}


@dataclass
class Block:
    text: str
    features: tuple[str, ...]


class _Reader(HTMLParser):
    """Collects blocks; tolerates tags that are never closed or cut off."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.text: list[str] = []
        self.linked = self.hidden = 0

    def _around(self) -> frozenset[str]:
        return self.open[-1][1] if self.open else frozenset()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            words, last = text.count(" ") + 1, next((t for t, _ in reversed(self.open) if t not in INLINE), "")
            size = "1" if words == 1 else "few" if words < 6 else "some" if words < 25 else "many"
            share = self.linked / len(text)
            shape = (f"words:{size}", f"leaf:{last}", "links:" + ("most" if share > 0.6 else "some" if share > 0.1 else "none"), f"stop:{text[-1] in '.!?'}", f"rights:{'©' in text}")
            self.blocks.append(Block(text, (*self._around(), *shape)))
        self.text, self.linked = [], 0

    def _pop(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.hidden -= tag in HIDDEN
        del self.open[i:]

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        ends = CLOSES.get(tag, set()) | ({"p"} if tag in BREAKS_P else set())
        if ends:
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name in ends:
                    self._pop(i)
                elif name in SCOPES:
                    break
        if tag == "body":
            self._pop(next((i for i, (t, _) in enumerate(self.open) if t == "head"), len(self.open)))
        elif tag not in IN_HEAD:
            self._leave_head()
        if tag in EMPTY:
            return
        found = set() if tag in INLINE else {f"in:{tag}"}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                found.update(f"named:{w}" for w in re.findall("[a-z]+", value.lower()))
        self.open.append((tag, self._around() | found if found else self._around()))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                break
            if tag in INLINE and self.open[i][0] in SCOPES:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.hidden:
            self.text.append(data)
            if any(t == "a" for t, _ in self.open[-3:]):
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass
class BlockField:
    """Weights of features for belonging to the article, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    pairs: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling (Viterbi)."""
        get, ((nn, ny), (yn, yy)) = self.weights.get, self.pairs.tolist()
        no = yes = 0.0
        back: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            own = sum([get(f, 0.0) for f in block.features])
            if i:
                back.append((yes + yn > no + nn, yes + yy > no + ny))
                no, yes = max(no + nn, yes + yn), max(no + ny, yes + yy) + own
            else:
                yes = own
        if not blocks:
            return []
        labels = [yes > no]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_field(pages: Iterable[list[tuple[str, bool]]], steps: int = 120, ridge: float = 0.02) -> BlockField:
    """Maximise the likelihood of the labels by gradient steps over all pages at once."""
    read = []
    for page in pages:
        reader, labels = _Reader(), []
        for markup, label in page:
            reader.feed(markup)
            if label is False or markup.startswith("</"):
                reader.end_block()
            labels += [label] * (len(reader.blocks) - len(labels))
        reader.close()
        reader.end_block()
        labels += [page[-1][1]] * (len(reader.blocks) - len(labels))
        if labels:
            read.append((reader.blocks, labels))
    names = sorted({f for blocks, _ in read for b in blocks for f in b.features})
    column = {f: i for i, f in enumerate(names)}
    longest = max(len(b) for b, _ in read)
    x = np.zeros((sum(len(b) for b, _ in read), len(names)), dtype=np.float32)
    y, held = np.zeros((longest, len(read)), dtype=int), np.zeros((longest, len(read)))
    for p, (blocks, labels) in enumerate(read):
        y[: len(labels), p], held[: len(labels), p] = labels, 1
    where = held.T.astype(bool)  # rows of x go page by page
    for row, b in zip(x, (b for blocks, _ in read for b in blocks), strict=True):
        row[[column[f] for f in b.features]] = 1
    both = held[1:] * held[:-1]
    seen_pairs = np.array([[(both * (y[:-1] == a) * (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w, pairs = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4), np.zeros(len(names) + 4)]
    for step in range(1, steps + 1):
        own = np.zeros((longest, len(read), 2))
        own[:, :, 1].T[where] = x @ w.astype(np.float32)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[0] = own[0]
        for t in range(1, longest):
            ahead[t] = np.where(both[t - 1, :, None] > 0, np.logaddexp(ahead[t - 1, :, :1] + pairs[0], ahead[t - 1, :, 1:] + pairs[1]), 0) + own[t]
        for t in range(longest - 2, -1, -1):
            later = own[t + 1] + behind[t + 1]
            behind[t] = np.where(both[t, :, None] > 0, np.logaddexp(later[:, :1] + pairs[:, 0], later[:, 1:] + pairs[:, 1]), 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * held
        joint = np.exp(ahead[:-1, :, :, None] + pairs + (own[1:] + behind[1:])[:, :, None, :] - total[:-1, :, None, None]) * both[:, :, None, None]
        slope = np.concatenate([x.T @ (y - chance).T[where].astype(np.float32) - ridge * w, (seen_pairs - joint.sum(axis=(0, 1)) - ridge * pairs).ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, pairs = w + move[:-4], pairs + move[-4:].reshape(2, 2)
    return BlockField(dict(zip(names, w.tolist(), strict=True)), pairs)


@lru_cache(maxsize=1)
def trained_field() -> BlockField:
    return fit_field(labelled_pages(TRAINING_PAGES))


def main_text(html: str | None, field: BlockField) -> str:
    """The blocks of the article, joined by single spaces; empty if there is none."""
    blocks = read_blocks(html)
    return " ".join([b.text for b, yes in zip(blocks, field.decode(blocks), strict=True) if yes])


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """`pages` without its markup, with the main text in a column `name`.

    Null and empty markup gives an empty text. Each row is read for itself, so repeated rows agree and
    other columns pass through whatever they hold; one called `name` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_field())

    @F.pandas_udf("string")
    def extract(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            yield batch.map(lambda h: main_text(h, shared.value))

    return pages.withColumn("_main_text", extract(F.coalesce(html_col, F.lit("")))).drop(html_col, name).withColumnRenamed("_main_text", name)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
