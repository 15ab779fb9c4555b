"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each block is described by its tag path (element names and
the words of their class, id and role, hashed), its words (hashed) and its length and links. A
bidirectional LSTM in numpy reads the whole sequence and labels every block as article or not.

It is fitted on a bounded sample of the pages at hand. Their ``article`` and ``main`` elements
mark the main text, and every sampled page is also varied: its article gets other usual
container names, and blocks with other pages' text appear in menus, sidebars, notices, forms,
adverts and comments. So the labeller learns the containers and their order, not their wording.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.sampling import lowest

PATH_SIZE, WORD_SIZE = 320, 32
BLOCKS_AT_ONCE = 20_000
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_SAME = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Usual containers of an article, and of what surrounds or interrupts it.
MAIN = ["article", "main", "div content", "div article body", "div post content", "section story", "div entry", "div page text"]
PLAIN_OTHER = ["nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "select", "textarea"]
OTHER = """
nav menu|div menu|ul nav|div navbar|div breadcrumb|div header|div site header|div masthead|div footer
div copyright|aside sidebar|div sidebar|div widget|div related|div recommended|section related posts|div cookie notice
div cookie banner|div consent|div notice|div alert|div popup|div modal|form search|form newsletter|div newsletter
div subscribe|div signup|div login|div ad|div ads|div advert|div advertisement|div sponsored|div promo|section comments
div comments|div comment|ol comment list|div replies|div discussion|div share|div social|div pagination|div tags
""".strip().replace("\n", "|").split("|")


@dataclass
class Block:
    """A text block: its words joined by one space, its distinct path tokens and the characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.path: Counter[str] = Counter()  # how often each token stands in the path; tags never closed add up
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.unseen = ""

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, tuple(self.path), self.linked))
        self.parts, self.linked = [], 0

    def close_last(self) -> str:
        tag, tokens = self.open.pop()
        for token in tokens:
            self.path[token] -= 1
            if not self.path[token]:
                del self.path[token]
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in UNSEEN:
            self.unseen = self.unseen or tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if tag in EMPTY:
                return
            if tag in CLOSED_BY_SAME and self.open and self.open[-1][0] == tag:
                self.close_last()
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            tokens = (f"<{tag}>", *re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
            self.open.append((tag, tokens))
            self.path.update(tokens)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.unseen:
            self.unseen = ""
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in EMPTY and tag not in UNSEEN:
            self.end_block()
            if self.path[f"<{tag}>"]:
                while self.close_last() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += self.links * len(data)


def blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order; broken markup is read as far as it goes."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(maxsize=100_000)
def _slot(token: str, size: int) -> int:
    return crc32(token.encode("utf-8", "surrogatepass")) % size


def describe(page: list[Block]) -> np.ndarray:
    """One row of features per block."""
    table = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 3), np.float32)
    for row, block in zip(table, page, strict=True):
        for token in block.path:
            row[_slot(token, PATH_SIZE)] = 1
        words = block.text.split(" ")
        slots = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % WORD_SIZE for w in words), np.int64, len(words))
        row[PATH_SIZE:-3] = np.bincount(slots, minlength=WORD_SIZE) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, block.linked / len(block.text), 1
    return table


def _lstm(inputs: np.ndarray, real: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, list]:
    """States after each step, forwards or backwards; padding (``real`` 0) leaves them alone."""
    given = inputs @ w["in" + side]
    size = given.shape[2] // 4
    state = cell = np.zeros((given.shape[1], size), np.float32)
    states, kept = np.zeros((*given.shape[:2], size), np.float32), []
    for t in range(len(given)) if side == ">" else reversed(range(len(given))):
        gates = given[t] + state @ w["state" + side]
        opened = 1 / (1 + np.exp(-gates[:, : 3 * size]))
        take, hold, show = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
        new = np.tanh(gates[:, 3 * size :])
        after = hold * cell + take * new
        shown = np.tanh(after)
        kept.append((t, state, cell, take, hold, show, new, shown))
        state = np.where(real[t], show * shown, state)
        cell = np.where(real[t], after, cell)
        states[t] = state
    return states, kept


def _lstm_slopes(slopes: np.ndarray, inputs: np.ndarray, real: np.ndarray, w: dict, side: str, kept: list) -> dict:
    """Gradients of the weights of one direction, from those of its states."""
    by_state, by_cell = np.zeros_like(kept[0][1]), np.zeros_like(kept[0][1])
    by_gates = np.zeros((*slopes.shape[:2], 4 * slopes.shape[2]), np.float32)
    recurrent = np.zeros_like(w["state" + side])
    for t, state, cell, take, hold, show, new, shown in reversed(kept):
        by_state = by_state + slopes[t]
        own, own_cell = by_state * real[t], by_cell * real[t]
        own_cell = own_cell + own * show * (1 - shown**2)
        gates = np.concatenate(
            [own_cell * new * take * (1 - take), own_cell * cell * hold * (1 - hold), own * shown * show * (1 - show), own_cell * take * (1 - new**2)],
            axis=1,
        )
        by_gates[t] = gates
        recurrent += state.T @ gates
        by_state = by_state * ~real[t] + gates @ w["state" + side].T
        by_cell = by_cell * ~real[t] + own_cell * hold
    return {"state" + side: recurrent, "in" + side: np.tensordot(inputs, by_gates, ((0, 1), (0, 1)))}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        inputs[: len(page), i] = page
    return inputs, inputs[:, :, -1:] > 0


def label_pages(pages: list[np.ndarray], w: dict, most: int = 16_384) -> list[np.ndarray]:
    """Which blocks of each page are main text; pages of like length are read together."""
    found: list[np.ndarray] = [np.zeros(len(page), bool) for page in pages]
    order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
    while order:
        many = max(1, most // len(pages[order[-1]]))
        together, order = order[-many:], order[:-many]
        inputs, real = _padded([pages[i] for i in together])
        odds = inputs @ w["own"] + sum(_lstm(inputs, real, w, side)[0] @ w["out" + side] for side in "><")
        for at, i in enumerate(together):
            found[i] = odds[: len(pages[i]), at] > 0
    return found


def _container(name: str) -> tuple[str, ...]:
    tag, *words = name.split(" ")
    return (f"<{tag}>", *words)


def main_blocks(pages: list[list[Block]]) -> list[np.ndarray]:
    """Which blocks of each page are main text: those in ``article`` and ``main`` elements.

    If no page has any, blocks of ten words or more with few links outside all usual side containers.
    """
    marked = [np.array([bool({"<article>", "<main>"} & {*block.path}) for block in page], bool) for page in pages]
    if any(main.any() for main in marked):
        return marked
    side = {f"<{name}>" for name in PLAIN_OTHER} | {word for name in OTHER for word in name.split(" ")[1:]} - {"section", "post", "page"}

    def is_text(block: Block) -> bool:
        return block.text.count(" ") >= 9 and 3 * block.linked < len(block.text) and not side & {*block.path}

    return [np.array([is_text(block) for block in page], bool) for page in pages]


def varied_pages(pages: list[list[Block]], rng: np.random.Generator, times: int = 3) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Each page with main text and its labels, as it is and varied."""
    texts = [block for page in pages for block in page]
    for page, main in zip(pages, main_blocks(pages), strict=True):
        if not main.any():
            continue
        yield page, main
        for _ in range(times):
            container = _container(MAIN[rng.integers(len(MAIN))])
            varied = []
            for block, is_main in zip(page, main, strict=True):
                path = tuple(t for p in block.path for t in (container if p in ("<article>", "<main>") else (p,)))
                if is_main or rng.random() < 0.7:
                    varied.append((Block(block.text, path, block.linked), is_main))
            for _ in range(rng.integers(1, 7)):
                names = PLAIN_OTHER if rng.random() < 0.4 else OTHER
                at, other = rng.integers(len(varied) + 1), _container(names[rng.integers(len(names))])
                inside = 0 < at < len(varied) and varied[at - 1][1] and varied[at][1]
                around = ("<html>", "<body>", *(container if inside or rng.random() < 0.2 else ()))
                leaf = [(), ("<p>",), ("<li>",), ("<div>",), ("<h2>",)]
                new = []
                for _ in range(rng.integers(1, 5)):
                    block = texts[rng.integers(len(texts))]
                    linked = len(block.text) if rng.random() < 0.3 else 0
                    new.append((Block(block.text, (*around, *other, *leaf[rng.integers(len(leaf))]), linked), False))
                varied[at:at] = new
            yield [block for block, _ in varied], np.array([is_main for _, is_main in varied])


def fit_labeller(pages: list[list[Block]], hidden: int = 12, rounds: int = 8, batch: int = 32, rate: float = 0.02, seed: int = 42) -> dict:
    """Weights of the labeller, fitted by Adam on the pages and their variations."""
    rng = np.random.default_rng(seed)
    width = PATH_SIZE + WORD_SIZE + 3
    w = {"own": np.zeros(width, np.float32)}  # a block's own features count beside the two states
    for side in "><":
        w["in" + side] = rng.normal(0, 0.1, (width, 4 * hidden)).astype(np.float32)
        w["state" + side] = rng.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
        w["out" + side] = rng.normal(0, 0.3, hidden).astype(np.float32)
    examples = [(describe(page), main) for page, main in varied_pages(pages, rng)]
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in w.items()}
    step = 0
    for _ in range(rounds):
        order = sorted(rng.permutation(len(examples)), key=lambda i: len(examples[i][0]) // 8)
        starts = np.arange(0, len(order), batch)
        for start in rng.permutation(starts):
            some = [examples[i] for i in order[start : start + batch]]
            inputs, real = _padded([table for table, _ in some])
            wanted = _padded([np.stack([main, np.ones(len(main))], 1) for _, main in some])[0][:, :, 0]
            read = {side: _lstm(inputs, real, w, side) for side in "><"}
            odds = inputs @ w["own"] + sum(read[side][0] @ w["out" + side] for side in "><")
            lost = (1 / (1 + np.exp(-odds)) - wanted) * real[:, :, 0] / real.sum()
            slopes = {"own": np.tensordot(inputs, lost, ((0, 1), (0, 1)))}
            for side in "><":
                slopes["out" + side] = np.tensordot(read[side][0], lost, ((0, 1), (0, 1)))
                slopes |= _lstm_slopes(lost[:, :, None] * w["out" + side], inputs, real, w, side, read[side][1])
            step += 1
            pace = rate * (1 - step / (rounds * len(starts) + 1))
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w[name] = (w[name] - pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w


def main_text(pages: DataFrame, html_column: str = "html", order_column: str = "page_id", sample: int = 250) -> DataFrame:
    """``pages`` with ``text``, the blocks of the whole page labelled as main text, one a line.

    The labeller is fitted on the ``sample`` pages with the lowest hashes. If none of them has an
    ``article`` or ``main`` element, their longer blocks with few links outside menus, footers and the
    like serve as examples. Null, empty and textless pages give an empty text. A column named ``text``
    is replaced; repeated rows stay.
    """
    chosen = pages.select(F.col(html_column).alias("html"), order_column).where("html is not null")
    lines = lowest(chosen, F.xxhash64(F.col(order_column), F.lit(7)), sample).collect()
    weights = fit_labeller([blocks(line["html"]) for line in sorted(lines, key=lambda line: line["html"])])

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        texts, read, held = [], [], 0
        for at, html in enumerate(htmls, 1):
            read.append(blocks(html))
            held += len(read[-1])
            if held >= BLOCKS_AT_ONCE or at == len(htmls):
                labels = label_pages([describe(page) for page in read], weights)
                texts += ["\n".join(b.text for b, is_main in zip(page, label, strict=True) if is_main) for page, label in zip(read, labels, strict=True)]
                read, held = [], 0
        return pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract(F.col(html_column)))
