"""Extract the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is a vector of its hashed tag path (tags, class and id words
of all enclosing elements) and its hashed words. A bidirectional LSTM reads the sequence from both ends, so
each block is judged in the context of the whole page, as main text or as something around it.

Pages carry no labels, so the labeller learns from layouts it can label itself: blocks of a bounded sample of pages are
set in many common page layouts, where the place of every block is known.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHED = 256  # buckets for path tokens, and as many for words
STATE = 16  # LSTM cells in each direction
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template iframe object svg math select textarea".split())
# Of these, a page may leave some open; the parser itself finds the end of the others.
UNCLOSED = HIDDEN - {"script", "style"}
DEPTH = 100  # enclosing elements that describe a block
# A start tag of the first kind ends open elements of the second.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


class _Blocks(HTMLParser):
    """Collects (path tokens, text, inside an element marked ``data-main``) for every block with text."""

    def __init__(self, shown: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.hides = HIDDEN - shown
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.text: list[str] = []
        self.hidden = 0
        self.blocks: list[tuple[tuple[str, ...], str, bool]] = []

    def flush(self):
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            path = tuple(t for _, tokens, _ in self.open[-DEPTH:] for t in tokens)
            self.blocks.append((path, text, bool(self.open) and self.open[-1][2]))

    def handle_starttag(self, tag, attrs):
        if self.hidden or tag in self.hides:  # what is inside a hidden element closes nothing around it
            self.hidden += tag in self.hides
            if tag not in INLINE and tag not in VOID:
                self.open.append((tag, (), False))
            return
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag in VOID:
            if tag == "hr":
                self.flush()
            return
        self.flush()
        names = [t for t, *_ in self.open[-DEPTH:]]
        if "p" in names:  # a block ends an open paragraph
            del self.open[names[::-1].index("p") * -1 - 1 :]
        while self.open and self.open[-1][0] in CLOSES.get(tag, ()):
            self.open.pop()
        known = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(known.get(k) or "" for k in ("class", "id", "role")).lower())
        inside = bool(self.open) and self.open[-1][2]
        self.open.append((tag, (f"<{tag}>", *words), inside or "data-main" in known))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag not in self.hides:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE or tag in VOID:
            return
        names = [t for t, *_ in self.open]
        if tag in names:
            if not self.hidden:
                self.flush()
            at = len(names) - 1 - names[::-1].index(tag)
            self.hidden -= sum(t in self.hides for t in names[at:])
            del self.open[at:]

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, bool]]:
    """The page's text blocks in order: path tokens, text with single spaces, and the training mark."""
    shown: frozenset[str] = frozenset()
    while True:
        parser = _Blocks(shown)
        parser.feed(html or "")
        parser.close()
        left_open = {t for t, *_ in parser.open} & parser.hides & UNCLOSED
        if not left_open:
            parser.flush()
            return parser.blocks
        shown |= left_open  # an element without an end must not hide the rest of the page


def block_vectors(blocks: list[tuple[tuple[str, ...], str, bool]]) -> np.ndarray:
    """One row per block: which path tokens it has, its share of words per bucket, and its length."""
    x = np.zeros((len(blocks), 2 * HASHED + 1), np.float32)
    for row, (path, text, _) in zip(x, blocks):
        row[[zlib.crc32(t.encode()) % HASHED for t in path]] = 1
        words = text.lower().encode("utf-8", "surrogatepass").split()
        buckets = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % HASHED
        row[HASHED:-1] = np.bincount(buckets, minlength=HASHED) / len(words)
        row[-1] = np.log1p(len(words)) / 5
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(z: np.ndarray, mask: np.ndarray, u: np.ndarray, learning: bool):
    """One LSTM over ``z`` (time, page, 4 x state), with what its gradient needs if it is ``learning``."""
    h = c = np.zeros((z.shape[1], STATE), np.float32)
    out = np.zeros((*z.shape[:2], STATE), np.float32)
    kept = []
    for t in range(len(z)):
        a = z[t] + h @ u
        gates = _sigmoid(a[:, : 3 * STATE])
        i, f, o, g = gates[:, :STATE], gates[:, STATE : 2 * STATE], gates[:, 2 * STATE :], np.tanh(a[:, 3 * STATE :])
        before = (h, c)
        c = (f * c + i * g) * mask[t]
        tc = np.tanh(c)
        h = o * tc * mask[t]
        out[t] = h
        if learning:
            kept.append((*before, i, f, o, g, tc))
    return out, kept


def _back(d_out: np.ndarray, mask: np.ndarray, u: np.ndarray, kept: list):
    """Gradients with respect to ``z`` and ``u``."""
    dz, du = np.zeros((*d_out.shape[:2], 4 * STATE), np.float32), np.zeros_like(u)
    dh = dc = np.zeros(d_out.shape[1:], np.float32)
    for t in reversed(range(len(d_out))):
        h0, c0, i, f, o, g, tc = kept[t]
        dh = (dh + d_out[t]) * mask[t]
        dc = (dc + dh * o * (1 - tc * tc)) * mask[t]
        da = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], 1)
        dz[t], du = da, du + h0.T @ da
        dh, dc = da @ u.T, dc * f
    return dz, du


@dataclass
class Labeller:
    """Weights of the two LSTMs and of the output that reads both."""

    w: list[np.ndarray]  # w_forward, u_forward, w_backward, u_backward, output, bias

    def scores(self, pages: list[np.ndarray], grads: list[np.ndarray] | None = None) -> np.ndarray:
        """Log-odds of main text (time, page) for pages given as block vectors; with ``grads`` = [truth], its gradients instead."""
        wf, uf, wb, ub, v, bias = self.w
        longest = max(map(len, pages))
        mask = np.zeros((longest, len(pages), 1), np.float32)
        z = np.zeros((2, longest, len(pages), 4 * STATE), np.float32)
        for k, x in enumerate(pages):
            mask[: len(x), k] = 1
            z[0, : len(x), k], z[1, : len(x), k] = x @ wf, x @ wb
        ahead, kept_f = _run(z[0], mask, uf, grads is not None)
        behind, kept_b = _run(z[1, ::-1], mask[::-1], ub, grads is not None)
        both = np.concatenate([ahead, behind[::-1]], 2)
        out = (both @ v + bias)[..., 0]
        if grads is None:
            return out
        error = (_sigmoid(out) - grads[0])[..., None] * mask / mask.sum()
        d_both = error @ v.T
        dzf, duf = _back(d_both[..., :STATE], mask, uf, kept_f)
        dzb, dub = _back(d_both[::-1, :, STATE:], mask[::-1], ub, kept_b)
        dzb = dzb[::-1]
        dwf = sum(x.T @ dzf[: len(x), k] for k, x in enumerate(pages))
        dwb = sum(x.T @ dzb[: len(x), k] for k, x in enumerate(pages))
        return [dwf, duf, dwb, dub, np.einsum("tbi,tbj->ij", both, error), error.sum((0, 1))]


# Common names of page parts, for layouts to learn from.
MAIN = ("article", "main", "div class=content", "div class=post-body", "div class=entry-content", "div id=main-content", "section class=story", "div class='article text'")
AROUND = {
    "menu": ("nav", "div class=menu", "ul class=navigation", "div id=navbar", "div class=breadcrumbs"),
    "head": ("header", "div id=header", "div class=site-header", "div class=masthead"),
    "side": ("aside", "div class=sidebar", "div id=side-column", "div class='widget related'"),
    "notice": ("div class=cookie-notice", "div class=banner", "div role=alert", "div class=consent", "div class=notice"),
    "advert": ("div class=ad", "div class=advert", "div id=ads", "div class='promo sponsored'", "section class=advertisement"),
    "form": ("form", "div class=newsletter", "form class=login", "div class='subscribe signup'", "form id=search"),
    "comments": ("section id=comments", "div class=comments", "ol class=comment-list", "div class='reader responses comment'"),
    "foot": ("footer", "div id=footer", "div class=site-footer", "div class=copyright"),
}


def made_page(texts: list[str], rng: np.random.Generator) -> str:
    """A page in a random common layout, filled with ``texts``; its main part is marked ``data-main``."""
    pick = lambda items: items[int(rng.integers(len(items)))]

    def words(n: int) -> str:
        w = pick(texts).split()
        at = int(rng.integers(max(1, len(w) - n + 1)))
        return escape(" ".join(w[at : at + n]))

    def prose(most: int) -> str:
        return "".join(f"<p>{words(int(rng.integers(2, 120)))}</p>" for _ in range(int(rng.integers(1, most))))

    def several(tag: str, longest: int) -> str:
        return "".join(f"<{tag}>{words(int(rng.integers(1, longest)))}</{tag}>" for _ in range(int(rng.integers(1, 8))))

    def piece() -> str:
        """Anything but a paragraph that articles hold."""
        rows = "".join(f"<tr>{several(pick(('td', 'td', 'th')), 8)}</tr>" for _ in range(int(rng.integers(1, 6))))
        return pick(
            (
                f"<ul>{several('li', 30)}</ul>", f"<ol>{several('li', 30)}</ol>", f"<ul><li>{prose(3)}</li></ul>", f"<table>{rows}</table>",
                f"<blockquote>{words(30)}</blockquote>", f"<blockquote>{prose(3)}</blockquote>", f"<pre>{words(20)}</pre>",
                f"<figure><img src=x><figcaption>{words(9)}</figcaption></figure>", f"<dl><dt>{words(2)}</dt><dd>{words(15)}</dd></dl>",
                f"<{(h := pick(('h2', 'h3', 'h4', 'h5')))}>{words(4)}</{h}>", f"<div>{words(40)}</div>", f"<section>{prose(4)}</section>",
            )
        )

    def story(most: int) -> str:
        """Paragraphs, in many pages with other pieces between them, all marked as main text."""
        mixed = rng.random() < 0.6
        pieces = [piece() if mixed and rng.random() < 0.4 else prose(3) for _ in range(int(rng.integers(1, most)))]
        return "".join(re.sub(r"<(\w+)", r"<\1 data-main", p, count=1) if not p.startswith("<p>") else p.replace("<p>", "<p data-main>") for p in pieces)

    def part(kind: str) -> str:
        tag = pick(AROUND[kind])
        links = "<ul>" + "".join(f"<li><a href=#>{words(int(rng.integers(1, 4)))}</a></li>" for _ in range(int(rng.integers(2, 9)))) + "</ul>"
        plain = words(int(rng.integers(1, 40)))
        inside = {
            "menu": links,
            "comments": pick((prose(5), f"<ul>{several('li', 40)}</ul>", prose(3) + piece())),
            "side": pick((links, prose(3), f"<h3>{words(3)}</h3>" + links, piece())),
        }
        return f"<{tag}>{inside.get(kind, pick((plain, f'<p>{plain}</p>', f'<p>{plain}</p>' + links)))}</{tag.split()[0]}>"

    title = words(int(rng.integers(2, 12)))
    tag = pick(MAIN)
    nested = part("advert") if rng.random() < 0.15 else ""
    # Adverts can stand inside the article, so the mark is on its own elements.
    main = f"<{tag}><h1 data-main>{title}</h1>{story(9)}{nested}{story(4) if nested else ''}</{tag.split()[0]}>"
    above = [part(k) for k in ("head", "notice", "menu", "advert", "form", "side") if rng.random() < 0.45]
    below = [part(k) for k in ("comments", "side", "advert", "form", "notice", "foot") if rng.random() < 0.45]
    page = "".join([*above, main, *below])
    if rng.random() < 0.3:
        page = f"<div class={pick(('wrapper', 'container', 'page'))}>{page}</div>"
    return f"<html><head><title>{title}</title></head><body>{page}</body></html>"


def sample_blocks(pages: DataFrame, most: int) -> list[str]:
    """Block texts of at most ``most`` pages, chosen by a hash, at most 20,000 characters of each."""
    key = F.xxhash64("page_id", "url").alias("key")
    rows = pages.where(F.length("html") > 0).select(key, F.substring("html", 1, 20_000).alias("h"))
    # The last key is found first, so tasks send the driver the chosen pages alone instead of a full sample each.
    last = rows.select("key").orderBy("key").limit(most).agg(F.max("key")).first()[0]
    chosen = rows.where(F.col("key") <= F.lit(last)).orderBy("key").limit(most).collect()
    return [t for r in chosen for _, t, _ in page_blocks(r["h"])]


def train(texts: list[str], *, pages: int = 1000, epochs: int = 8, seed: int = 3) -> Labeller:
    """Fit the labeller by Adam on ``pages`` made pages. The same texts give the same weights."""
    rng = np.random.default_rng(seed)
    made = [page_blocks(made_page(texts or ["no text"], rng)) for _ in range(pages)]
    x, y = [block_vectors(b) for b in made], [np.array([m for *_, m in b], np.float32) for b in made]
    size = 2 * HASHED + 1
    shapes = [(size, 4 * STATE), (STATE, 4 * STATE)] * 2 + [(2 * STATE, 1), (1,)]
    w = [rng.normal(0, 0.15, s).astype(np.float32) for s in shapes]
    m, v, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for epoch in range(epochs):
        order = rng.permutation(pages)
        for at in range(0, pages, 32):
            batch = sorted(order[at : at + 32], key=lambda i: len(x[i]))
            truth = np.zeros((len(x[batch[-1]]), len(batch)), np.float32)
            for k, i in enumerate(batch):
                truth[: len(y[i]), k] = y[i]
            step += 1
            for k, g in enumerate(Labeller(w).scores([x[i] for i in batch], [truth])):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                w[k] = w[k] - 0.02 * (1 - epoch / epochs) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return Labeller([a.astype(np.float32) for a in w])


def _together(sizes: list[int], pages: int = 64, blocks: int = 20_000) -> Iterator[slice]:
    """Groups of neighbouring pages, by ascending number of blocks, that stay small when all are as long as the last; a longer page is alone."""
    lo = 0
    for i, size in enumerate(sizes):
        if i > lo and (i - lo == pages or size * (i - lo + 1) > blocks):
            yield slice(lo, i)
            lo = i
    if sizes:
        yield slice(lo, len(sizes))


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``pages`` with the column ``text``: the blocks of ``html`` labelled as main text, in page order, joined by spaces.

    Character references are decoded and white space inside a block is one space. Null, empty and text-free pages give an
    empty text. The whole page is read, whatever its length; other columns stay, but an input column ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        out = [""] * len(html)
        for at in range(0, len(html), 512):
            blocks = {i: b for i in range(at, min(at + 512, len(html))) if (b := page_blocks(html.iloc[i]))}
            order = sorted(blocks, key=lambda i: len(blocks[i]))
            for group in _together([len(blocks[i]) for i in order]):
                some = order[group]
                scores = labeller.scores([block_vectors(blocks[i]) for i in some])
                for k, i in enumerate(some):
                    out[i] = " ".join(b[1] for b, s in zip(blocks[i], scores[:, k]) if s > 0)
        return pd.Series(out)

    return pages.withColumn("text", extract("html"))
