"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks of text. Each is described by its tag path and its
words, both hashed, and a few lengths. A bidirectional LSTM reads the whole
sequence, so a block is judged by what surrounds it, and labels every block as
main text or not. The network is written in numpy and trained by
backpropagation on a bounded sample of pages whose markup says what is an
article and what is a menu, advert, comment and so on; part of the paths is
hidden in training so that words, lengths and neighbours count too.

Character references are decoded, white space in a block becomes one blank, and
blocks are joined by line breaks. Null pages and pages without text give an
empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements that a new one of the same kind closes.
SIBLINGS = {"p", "li", "tr", "td", "th", "dt", "dd", "option"}
#: Elements whose start closes an open paragraph.
ENDS_PARAGRAPH = {
    "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hr", "main", "nav", "ol", "pre", "section", "table", "ul",
}
#: Words in tags, classes, ids and roles that tell what a part of a page is.
MAIN = {"article", "main", "content", "post", "entry", "story", "body-text"}
ASIDE = {
    "head", "nav", "navigation", "menu", "header", "footer", "aside", "sidebar", "form", "button", "select", "ad",
    "ads", "advert", "advertisement", "banner", "sponsored", "promo", "cookie", "notice", "consent", "comment",
    "comments", "breadcrumb", "breadcrumbs", "share", "social", "related", "popup", "newsletter", "widget",
}
PATHS, WORDS, FIGURES, HIDDEN = 64, 32, 4, 16
INPUTS = PATHS + WORDS + FIGURES


def leaf_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Path (tags with their classes, ids and roles) and text of each non-empty block of a page."""
    blocks, stack, parts, path = [], [], [], ()

    def finish() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((path, text))
        parts.clear()

    for token in TOKEN.finditer(html or ""):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text:
            if not parts:
                path = tuple(name for _, names in stack for name in names)
            parts.append(text)
        elif tag == "br":
            parts.append(" ")
        elif tag:
            if tag not in INLINE:
                finish()
            if token["close"]:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if at is not None:
                    del stack[at:]
            elif tag not in VOID:
                if tag in SIBLINGS or tag in ENDS_PARAGRAPH:
                    close_open(stack, tag if tag in SIBLINGS else "p")
                said = (a or b or c for a, b, c in NAMED.findall(token["rest"]))
                if not token["rest"].endswith("/"):
                    stack.append((tag, (tag, *(w.lower() for s in said for w in re.split(r"[\s_]+", s) if w))))
    finish()
    return blocks


def close_open(stack: list[tuple[str, tuple[str, ...]]], tag: str) -> None:
    """Close the open ``tag`` that a sibling or a larger block ends, unless a container lies between."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i][0] == tag:
            del stack[i:]
            return
        if stack[i][0] not in INLINE:
            return


def marked(path: tuple[str, ...]) -> int | None:
    """Label that the markup gives: 1 for main text, 0 for anything else, None where it says nothing."""
    names = {part for name in path for part in (name, *name.split("-"))}
    return 0 if names & ASIDE else 1 if names & MAIN else None


class Describer:
    """Turns blocks into input vectors, remembering paths and words."""

    def __init__(self) -> None:
        self._paths: dict[tuple[str, ...], np.ndarray] = {}
        self._words: dict[str, int] = {}

    def __call__(self, blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
        x = np.zeros((len(blocks), INPUTS), np.float32)
        for row, (path, text) in zip(x, blocks, strict=True):
            known = self._paths.get(path)
            if known is None:
                slots = [crc32(name.encode()) % PATHS for name in path]
                known = np.minimum(np.bincount(slots, minlength=PATHS), 2)
                if len(self._paths) < 100_000:
                    self._paths[path] = known
            words = text.split(" ")
            row[:PATHS] = known
            row[PATHS : PATHS + WORDS] = np.bincount([self._slot(w) for w in words], minlength=WORDS) / len(words)
            row[-FIGURES:] = (
                np.log1p(len(words)) / 5, np.log1p(len(text)) / 8, text[-1] in ".!?", "\N{COPYRIGHT SIGN}" in text,
            )
        return x

    def _slot(self, word: str) -> int:
        slot = self._words.get(word)
        if slot is None:
            slot = crc32(word.encode()) % WORDS
            if len(self._words) < 200_000:
                self._words[word] = slot
        return slot


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM layer read in one direction; arrays are (time, page, value)."""

    def __init__(self, rng: np.random.Generator):
        self.weights = (rng.normal(size=(INPUTS + HIDDEN, 4 * HIDDEN)) / (INPUTS + HIDDEN) ** 0.5).astype(np.float32)
        self.bias = np.zeros(4 * HIDDEN, np.float32)
        self.bias[:HIDDEN] = 1

    def read(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden state after each block; padding leaves the state as it is."""
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        c, out = h, np.zeros((*x.shape[:2], HIDDEN), np.float32)
        ready = x @ self.weights[:INPUTS] + self.bias
        for t in range(len(x)):
            gates = ready[t] + h @ self.weights[INPUTS:]
            forget, take, give = (sigmoid(gates[:, i * HIDDEN : (i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            m, last = mask[t][:, None], (h, c)
            c = m * (forget * c + take * new) + (1 - m) * c
            tanh = np.tanh(c)
            h = m * give * tanh + (1 - m) * h
            out[t] = h
            if keep is not None:
                keep.append((last, forget, take, give, new, tanh, m))
        return out

    def gradients(self, x: np.ndarray, kept: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of weights and bias from those of the hidden states."""
        weights, bias = np.zeros_like(self.weights), np.zeros_like(self.bias)
        dh = dc = np.zeros_like(wanted[0])
        for t in range(len(x) - 1, -1, -1):
            (h, c), forget, take, give, new, tanh, m = kept[t]
            dh = dh + wanted[t]
            own = m * dh
            inner = dc + own * give * (1 - tanh**2)
            cell = m * inner
            gates = np.hstack([
                cell * c * forget * (1 - forget), cell * new * take * (1 - take),
                own * tanh * give * (1 - give), cell * take * (1 - new**2),
            ])
            weights += np.hstack([x[t], h]).T @ gates
            bias += gates.sum(axis=0)
            dh = (1 - m) * dh + gates @ self.weights[INPUTS:].T
            dc = cell * forget + (1 - m) * inner
        return [weights, bias]


class BlockLabeller:
    """Bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.output = np.zeros(2 * HIDDEN + 1, np.float32)

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages as one (time, page, value) array and a mask of its real blocks."""
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        mask = np.zeros(x.shape[:2], np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i], mask[: len(page), i] = page, 1
        return x, mask

    def states(self, x: np.ndarray, mask: np.ndarray, keep: tuple[list, list] | tuple[None, None] = (None, None)):
        """Hidden states of both directions, and a constant."""
        back = self.back.read(x[::-1], mask[::-1], keep[1])[::-1]
        return np.concatenate([self.ahead.read(x, mask, keep[0]), back, np.ones((*x.shape[:2], 1), np.float32)], axis=2)

    def label(self, pages: list[np.ndarray], batch: int = 256) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            found = self.states(*self.padded([pages[i] for i in own])) @ self.output > 0
            for column, i in enumerate(own):
                labels[i] = found[: len(pages[i]), column]
        return labels

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 16) -> None:
        """Fit by Adam on cross-entropy; a label of -1 is unknown."""
        rng = np.random.default_rng(1)
        parameters = [self.ahead.weights, self.ahead.bias, self.back.weights, self.back.bias, self.output]
        first, second = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                x, mask = self.padded([pages[i] for i in own])
                y = self.padded([labels[i][:, None] for i in own])[0][:, :, 0]
                x[:, :, :PATHS] *= rng.random((*x.shape[:2], 1)) > 0.15
                kept: tuple[list, list] = ([], [])
                states = self.states(x, mask, kept)
                error = (sigmoid(states @ self.output) - y) * mask * (y >= 0)
                error = (error / max(1, np.count_nonzero(error))).astype(np.float32)
                wanted = error[:, :, None] * self.output
                gradients = [
                    *self.ahead.gradients(x, kept[0], wanted[:, :, :HIDDEN]),
                    *self.back.gradients(x[::-1], kept[1], wanted[::-1, :, HIDDEN : 2 * HIDDEN]),
                    np.einsum("tp,tph->h", error, states),
                ]
                step += 1
                for p, g, a, b in zip(parameters, gradients, first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    p -= 0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)


def fit(pages: DataFrame, html_col: str = "html", sample_pages: int = 400, longest: int = 200_000) -> Broadcast:
    """Train on ``sample_pages`` pages of up to ``longest`` characters, chosen by their hash."""
    html = F.col(html_col)
    chosen = pages.select(html.alias("html")).where(F.length("html").between(1, longest))
    share = min(1.0, 2 * sample_pages / max(1, chosen.count()))
    picked = chosen.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).limit(sample_pages)
    blocks = [b for row in picked.toLocalIterator() if (b := leaf_blocks(row["html"]))]
    labels = [np.array([-1 if (y := marked(path)) is None else y for path, _ in b], np.float32) for b in blocks]
    model = BlockLabeller()
    if blocks:
        describe = Describer()
        model.train([describe(b) for b in blocks], labels)
    return pages.sparkSession.sparkContext.broadcast(model)


def main_text(html: Column, model: Broadcast) -> Column:
    """Main text of each page."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        describe = Describer()
        for pages in batches:
            texts = []
            for at in range(0, len(pages), 1024):
                blocks = [leaf_blocks(page.as_py()) for page in pages[at : at + 1024]]
                labels = model.value.label([describe(b) for b in blocks])
                texts += [
                    "\n".join(text for (_, text), main in zip(b, own, strict=True) if main)
                    for b, own in zip(blocks, labels, strict=True)
                ]
            yield pa.array(texts, pa.string())

    return extract(html)
