"""Find stretches of text that repeat with a fixed period of words, as stuck generators and looping menus write them.

Internal pattern matching: a stretch that holds three periods also holds, for some power of two, an aligned block of that
many words that occurs again one period further on. So every block asks for its occurrences in the window next to it. The
positions of a block are a range of the suffix array, and a wavelet tree over the array finds the first, second and last of them
inside the window. Occurrences that close together form an arithmetic progression, which leaves at most
three candidate periods per block; each is checked word by word through the classes that sorted the suffixes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.text import whole_text

BATCH_WORDS = 250_000  # texts are searched together up to this many words; a longer text is searched on its own


def suffix_classes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``symbols``, and for 1, 2, 4, ... symbols the class of the string that starts at each position.

    A class is the first place of its strings in the suffix array. The last symbol must occur once. Each round sorts
    only the strings that are not yet told apart, and the rounds end when all are.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots, key = np.arange(n), symbols[order]
    rank, classes, width = np.zeros(n, np.int32), [], 1
    while True:
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(heads, len(key)))
        rank = rank.copy()
        rank[order[slots]] = np.repeat(slots[heads], sizes)
        classes.append(rank)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order, classes
        at = order[slots]
        key = rank[at].astype(np.int64) * n + rank[at + width]
        by = np.argsort(key, kind="stable")
        order[slots], key = at[by], key[by]
        width *= 2


class WaveletTree:
    """Counts and orders the values inside any range of an array of numbers below ``2 ** bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            one = (values >> b & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(one)])
            self.levels.append((b, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[~one], values[one]])

    def below(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each range ``[lo, hi)`` are smaller than its bound."""
        count = np.zeros(len(lo), np.int64)
        for b, ones, zeros in self.levels:
            lo1, hi1, one = ones[lo], ones[hi], (bound >> b & 1).astype(bool)
            count += np.where(one, hi - lo - hi1 + lo1, 0)
            lo, hi = np.where(one, zeros + lo1, lo - lo1), np.where(one, zeros + hi1, hi - hi1)
        return count

    def nth(self, lo: np.ndarray, hi: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in each range."""
        value = np.zeros(len(lo), np.int64)
        for b, ones, zeros in self.levels:
            lo1, hi1 = ones[lo], ones[hi]
            small = hi - lo - hi1 + lo1
            one = n >= small
            value |= one.astype(np.int64) << b
            n = np.where(one, n - small, n)
            lo, hi = np.where(one, zeros + lo1, lo - lo1), np.where(one, zeros + hi1, hi - hi1)
        return value


def _equal_after(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on, for different positions."""
    start = a
    for k in range(len(classes) - 1, -1, -1):
        step = (classes[k][a] == classes[k][b]).astype(np.int64) << k
        a, b = a + step, b + step
    return a - start


def _equal_before(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols before ``a`` equal those before ``b``, for ``a < b``."""
    start = a
    for k in range(len(classes) - 1, -1, -1):
        back = np.maximum(a - (1 << k), 0)
        step = ((a >= 1 << k) & (classes[k][back] == classes[k][b - (a - back)])).astype(np.int64) << k
        a, b = a - step, b - step
    return start - a


def find_runs(symbols: np.ndarray, min_length: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in ``symbols``, by start, then period.

    A run has at least ``min_length`` symbols and three periods, and neither neighbour continues it. Symbols
    that occur once, as the last one must, belong to no run.
    """
    none = (np.zeros(0, np.int64),) * 3
    order, classes = suffix_classes(symbols)
    # A run of min_length symbols holds a block of this size and the block one period on, for all shorter periods.
    least = ((min_length + 2) // 3).bit_length() - 1
    if least >= len(classes):
        return none
    n, queries = len(symbols), []
    repeated = np.bincount(classes[least], minlength=n)[classes[least]][order] > 1
    if not repeated.any():
        return none
    packed = np.concatenate([[0], np.cumsum(repeated)])  # the tree holds only positions whose block occurs again
    tree = WaveletTree(order[repeated].astype(np.int64), n.bit_length())
    for k in range(least, len(classes)):
        block, size = np.arange(0, n, 1 << k), np.bincount(classes[k], minlength=n)
        first = classes[k][block].astype(np.int64)
        many = size[first] > 1
        block, first = block[many], first[many]
        windows = [(1 << k, 2 << k)] + [(1, 1 << k)] * (k == least)
        queries += [(block, first, first + size[first], block + a, np.minimum(block + b, n)) for a, b in windows]
    block, lo, hi, begin, end = (np.concatenate(c) for c in zip(*queries))
    lo, hi = packed[lo], packed[hi]
    before, upto = tree.below(lo, hi, np.minimum(begin, n)), tree.below(lo, hi, end)
    hit = upto > before
    block, lo, hi, before, upto = (x[hit] for x in (block, lo, hi, before, upto))
    near, far = tree.nth(lo, hi, before), tree.nth(lo, hi, upto - 1)
    # One or two occurrences name the period themselves.
    starts, periods = [block, block], [near - block, far - block]
    # More of them, d apart, lie in one stretch of period d. The block lies in another, which begins or ends a period earlier.
    row = np.flatnonzero(upto - before > 2)
    if len(row):
        a, b = block[row], near[row]
        d = tree.nth(lo[row], hi[row], before[row] + 1) - b
        left = _equal_before(classes, a, a + d) - _equal_before(classes, b, b + d)
        right = _equal_after(classes, b, b + d) - _equal_after(classes, a, a + d)
        starts += [a, a, a]
        periods += [d, b - a + left, b - a + right]
    at, period = np.concatenate(starts), np.concatenate(periods)
    fits = (period > 0) & (at + period < n)
    at, period = np.unique(np.stack([at[fits], period[fits]]), axis=1)
    start = at - _equal_before(classes, at, at + period)
    end = at + period + _equal_after(classes, at, at + period)
    long = end - start >= np.maximum(min_length, 3 * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))  # multiples of a period give the same stretch
    start, end, period = start[by], end[by], period[by]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


class _Numbers(dict):
    """Numbers words from 0 in order of first use."""

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n


def _search(texts: list[list[bytes]], min_length: int) -> list[tuple[list[dict], bytes]]:
    """The runs of each text, and its words less repetitions, joined by one space."""
    sizes = np.array([len(t) for t in texts])
    edges = np.concatenate([[0], np.cumsum(sizes + 1)])  # a symbol of its own ends every text
    symbols, used = np.zeros(edges[-1], np.int64), 0
    for words, a in zip(texts, edges.tolist()):
        numbers = _Numbers()  # per text, so that no string is shared between texts
        symbols[a : a + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) + used
        symbols[a + len(words)] = used + len(numbers)
        used += len(numbers) + 1
    start, end, period = find_runs(symbols, min_length)
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts, out = np.searchsorted(start, edges), []
    for i, words in enumerate(texts):
        a, (lo, hi) = edges[i], cuts[i : i + 2]
        columns = zip((start[lo:hi] - a).tolist(), (end - start)[lo:hi].tolist(), period[lo:hi].tolist())
        left = compress(words, kept[a : a + len(words)].tolist()) if hi > lo else words
        out.append(([{"start": s, "length": n, "period": p} for s, n, p in columns], b" ".join(left)))
    return out


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """``docs`` with a struct column ``periodic``: the text's ``runs`` and the text without their repetitions, ``collapsed``.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch of words with smallest period ``period`` that
    no neighbouring word continues, of at least ``min_length`` words and three periods. ``runs`` holds ``start``, ``length`` and
    ``period`` by start, then period. ``collapsed`` joins by one space the words that no run repeats: each run keeps its first period.

    Texts are read whole, each in one task; memory grows with the longest text. Null and empty texts have no runs and
    an empty ``collapsed``. Rows are independent of each other, so repeated rows give repeated results. A column
    ``periodic`` of the input is replaced.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for text in texts.cast(pa.binary()):
            waiting.append(text.as_py().split())
            size += len(waiting[-1])
            if size >= BATCH_WORDS:
                found += _search(waiting, min_length)
                waiting, size = [], 0
        found += _search(waiting, min_length)
        runs = pa.array([r for r, _ in found], pa.list_(RUN))
        return pa.StructArray.from_arrays([runs, pa.array([t for _, t in found], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn("periodic", search(whole_text("text")))
