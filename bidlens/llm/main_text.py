"""The main text of web pages, picked by a recurrent labeller of text blocks.

A page is cut into blocks of text between block-level tags. Each block becomes
a vector: its hashed tag path (tags, classes, ids), its hashed words, and a few
sizes. A bidirectional LSTM in numpy reads the blocks of the whole page in
both directions and says of each whether it belongs to the article.

The network is fitted on a bounded sample of pages: on their own markup where
it marks the article, and on made-up layouts of their blocks, which teach it
menus, sidebars, notices, forms and reader comments in many forms.

Defined results: a null or empty page, or one without article text, has an
empty text. Text after an unclosed comment, script or style is not shown by
browsers and is left out.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import sampled_values, with_computed
from bidlens.sources.tables import read_table

TRAINING_PAGES = 250
PATH_SIZE, WORD_SIZE, SIZES = 128, 24, 5
HIDDEN = 16

_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content isn't shown as text of the page.
_HIDDEN_CONTENT = set("script style title noscript template textarea iframe svg select".split())
# A quote sign opens a value only after an equals sign.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_OUTSIDE = re.compile(r"nav|menu|header|masthead|footer|aside|sidebar|\bads?\b|advert|banner|promo|notice|cookie|alert|form|comment|breadcrumb|related|newsletter", re.I)


@dataclass
class Block:
    """A run of text between block-level tags, with the elements around it."""

    path: tuple[str, ...]
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; character references decoded, white space joined."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []  # tag, and tag with its names
    current: Block | None = None
    links, at = 0, 0

    def add(piece: str) -> None:
        nonlocal current
        if current is None:
            if not piece or piece.isspace():
                return
            path = [names for _, names in stack]
            # A page may nest without end; the outermost and the innermost elements tell enough.
            current = Block(tuple(path if len(path) <= 40 else path[:20] + path[-20:]))
            out.append(current)
        current.pieces.append(piece)
        current.linked += len(piece) if links else 0

    while at < len(page):
        sign = page.find("<", at)
        if sign < 0:
            add(page[at:])
            break
        add(page[at:sign])
        if page.startswith("<!--", sign):
            end = page.find("-->", sign + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if page.startswith(("<!", "<?"), sign):
            end = page.find(">", sign)
            at = end + 1 if end >= 0 else len(page)
            continue
        tag = _TAG.match(page, sign)
        if not tag:
            add("<")
            at = sign + 1
            continue
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        at = tag.end()
        if name == "br":
            add(" ")
            continue
        if name not in _INLINE:
            current = None
        if closing:
            if any(name == t for t, _ in stack):
                while stack.pop()[0] != name:
                    pass
                links = sum(t == "a" for t, _ in stack)
        elif name in _HIDDEN_CONTENT and not attributes.endswith("/"):
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = page.find(">", end.start()) + 1 or len(page) if end else len(page)
        elif name not in _VOID:
            if name in ("p", "li", "tr", "td", "th", "dd", "dt", "option") and stack and name in [t for t, _ in stack[-3:]]:
                while stack.pop()[0] != name:
                    pass
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
            stack.append((name, f"{name} {names}" if names else name))
            links += name == "a"
    for block in out:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [b for b in out if b.text]


@lru_cache(maxsize=200_000)
def _place(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, sizes."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + SIZES), np.float32)
    for row, block in zip(out, blocks, strict=True):
        for names in block.path:
            tag, *own = names.split()
            for name in {tag, *(f".{n}" for n in own), *(f".{part}" for n in own for part in re.split(r"[-_]", n))}:
                row[_place(name, PATH_SIZE)] = 1
        words = block.text.split()
        for word in set(words):
            row[PATH_SIZE + _place(word, WORD_SIZE)] += 1
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] /= len(words)
        row[-SIZES:] = np.log1p(len(words)) / 5, min(1, block.linked / len(block.text)), block.text[-1] in ".!?", len(block.path) / 10, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for every block."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (inputs, 4 * hidden)).astype(np.float32)
            self.weights[f"{way}_own"] = rng.normal(0, 0.1, (hidden, 4 * hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.1, 2 * hidden + 1).astype(np.float32)

    def _read(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction; x is (step, page, input), there tells real blocks from padding."""
        steps, pages, _ = x.shape
        h = c = np.zeros((pages, self.hidden), np.float32)
        entering = x @ self.weights[f"{way}_in"]
        states, memory = np.zeros((steps, pages, self.hidden), np.float32), [None] * steps
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            i, f, o, g = np.split(entering[t] + h @ self.weights[f"{way}_own"], 4, 1)
            i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
            new = f * c + i * g
            squashed = np.tanh(new)
            memory[t] = (h, c, i, f, o, g, squashed)
            h, c = there[t] * o * squashed + (1 - there[t]) * h, there[t] * new + (1 - there[t]) * c
            states[t] = h
        return states, memory

    def _learn_back(self, x, there, way, memory, slope, gradients) -> None:
        own = self.weights[f"{way}_own"]
        dh = dc = np.zeros_like(memory[0][0])
        entering = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        for t in range(len(x) - 1, -1, -1) if way == "ahead" else range(len(x)):
            h, c, i, f, o, g, squashed = memory[t]
            dh = dh + slope[t]
            dnew_h, dnew_c = dh * there[t], dc * there[t]
            dnew_c = dnew_c + dnew_h * o * (1 - squashed**2)
            gates = np.concatenate([dnew_c * g * i * (1 - i), dnew_c * c * f * (1 - f), dnew_h * squashed * o * (1 - o), dnew_c * i * (1 - g**2)], 1)
            entering[t] = gates
            gradients[f"{way}_own"] += h.T @ gates
            dh, dc = dh * (1 - there[t]) + gates @ own.T, dc * (1 - there[t]) + dnew_c * f
        gradients[f"{way}_in"] += np.tensordot(x, entering, ([0, 1], [0, 1]))

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        there = np.zeros((*x.shape[:2], 1), np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k], there[: len(page), k] = page, 1
        return x, there

    def _chances(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        return _sigmoid(np.concatenate([ahead, back], 2) @ self.weights["out"][:-1] + self.weights["out"][-1])

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 260, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over random batches of pages."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pages), batch)
            x, there = self._padded([pages[k] for k in chosen])
            wanted = self._padded([labels[k][:, None] for k in chosen])[0][:, :, 0]
            ahead, ahead_memory = self._read(x, there, "ahead")
            back, back_memory = self._read(x, there, "back")
            miss = (self._chances(ahead, back) - wanted) * there[:, :, 0] / there.sum()
            gradients = {k: np.zeros_like(v) for k, v in self.weights.items()}
            gradients["out"] = np.append(np.tensordot(miss, np.concatenate([ahead, back], 2), ([0, 1], [0, 1])), miss.sum()).astype(np.float32)
            slope = miss[:, :, None] * self.weights["out"][:-1]
            self._learn_back(x, there, "ahead", ahead_memory, slope[:, :, : self.hidden], gradients)
            self._learn_back(x, there, "back", back_memory, slope[:, :, self.hidden :], gradients)
            for k, gradient in gradients.items():
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def label(self, pages: list[np.ndarray], most: int = 40_000) -> list[np.ndarray]:
        """Whether each block of each page is article text; pages of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            size = max(1, most // len(pages[order[-1]]))
            group, order = order[-size:], order[:-size]
            x, there = self._padded([pages[k] for k in group])
            chances = self._chances(self._read(x, there, "ahead")[0], self._read(x, there, "back")[0])
            for place, k in enumerate(group):
                out[k] = chances[: len(pages[k]), place] >= 0.5
        return out


# Made-up layouts: what may hold an article, and what stands around or inside one without belonging to it.
_ARTICLES = (
    "article", "main", 'div class="content"', 'div class="post-body"', 'div id="article"', 'section class="entry-content"', 'div class="story"',
    'article class="post"', 'div role="main"',
)
_OTHERS = (
    "nav", "header", "footer", "aside", "form", 'div class="sidebar"', 'div class="ad"', 'div class="advert"', 'div class="banner"',
    'div class="cookie-notice"', 'div class="notice"', 'div class="alert"', 'section id="comments"', 'div class="comments"', 'div class="comment"', 'ul class="menu"',
    'div class="related"', 'div class="newsletter"', 'div class="breadcrumbs"', 'div id="header"', 'div id="footer"', 'div class="promo"',
)


def made_up_page(texts: list[str], rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page laid out at random from given texts, and whether each of its blocks is article text."""
    out, labels = ["<html><body>"], []

    def put(holder: str, count: int, label: int, inner: str = "p") -> None:
        out.append(f"<{holder}>")
        for _ in range(count):
            text = html.escape(texts[rng.integers(len(texts))])
            out.append(f'<{inner}><a href="/">{text}</a></{inner}>' if not label and rng.random() < 0.4 else f"<{inner}>{text}</{inner}>")
            labels.append(label)
        out.append(f"</{holder.split()[0]}>")

    other = lambda: put(_OTHERS[rng.integers(len(_OTHERS))], rng.integers(1, 5), 0, ("p", "li", "div")[rng.integers(3)])
    for _ in range(rng.integers(0, 4)):
        other()
    holder = _ARTICLES[rng.integers(len(_ARTICLES))]
    out.append(f"<{holder}>")
    put("div", 1, 1, "h1")
    for _ in range(rng.integers(1, 4)):
        put("div", rng.integers(1, 6), 1)
        if rng.random() < 0.3:
            other()
    out.append(f"</{holder.split()[0]}>")
    for _ in range(rng.integers(0, 4)):
        other()
    return "".join(out) + "</body></html>", labels


def train(pages: list[str], seed: int = 7) -> BlockLabeller:
    """Fits a labeller on the given pages: their own markup where it names the article, and made-up layouts."""
    rng = np.random.default_rng(seed)
    vectors, labels, texts = [], [], []
    for blocks in map(page_blocks, pages):
        texts += [b.text for b in blocks]
        inside = np.array([any(n.split()[0] in ("article", "main") for n in b.path) and not any(map(_OUTSIDE.search, b.path)) for b in blocks], np.float32)
        if inside.any():
            vectors.append(block_vectors(blocks))
            labels.append(inside)
    for _ in range(2 * TRAINING_PAGES):
        page, own = made_up_page(texts or ["A text."], rng)
        vectors.append(block_vectors(page_blocks(page)))
        labels.append(np.array(own, np.float32))
    model = BlockLabeller(PATH_SIZE + WORD_SIZE + SIZES, seed=seed)
    model.fit(vectors, labels)
    return model


def fit(pages: DataFrame, html_column: str = "html", id_column: str = "page_id", max_pages: int = TRAINING_PAGES) -> BlockLabeller:
    """Fits a labeller on at most ``max_pages`` pages, chosen by a hash of their id."""
    return train(sampled_values(pages, id_column, html_column, max_pages))


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The pages with ``text``: their article blocks, joined by empty lines."""

    def compute(batch: list[bytes]) -> list[list]:
        blocks = [page_blocks(page.decode()) for page in batch]
        chosen = model.label([block_vectors(b) for b in blocks])
        return [["\n\n".join(b.text for b, own in zip(page, marks, strict=True) if own) for page, marks in zip(blocks, chosen, strict=True)]]

    return with_computed(pages, html_column, compute, "text string", keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page.

    One row per page: page_id, url, text, n_chars.
    """
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit(pages), keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
