"""Mine collocations: phrases of two or three words that occur together more often than their parts suggest.

A phrase can only be frequent if all phrases inside it are, so most phrases of a corpus need not be counted. By Toivonen's
method a sample proposes the frequent words and pairs. One pass over all texts then counts exactly what these allow: the
proposed phrases, and the negative border, that is phrases whose parts are all proposed though they themselves are not. Where a phrase
of the border turns out frequent, the sample had missed it: further passes count the phrases that contain it, until none is left.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.text import rows_of, stored, whole_text

SAMPLE = 4  # one text in this many is in the sample
BATCH_BYTES = 4_000_000  # text counted at a time
FILTER_LOG2 = 29  # most bits of a filter: 64 MB
UNKNOWN = "und"  # language of texts without one

# Phrases end at these characters; words are cut at spaces and tabs. No UTF-8 text holds the byte 255, which marks the ends.
END = b"\xff"
_TO_END = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))

COUNTED = "lang string, words int, phrase string, n long"


@dataclass(frozen=True)
class PhraseFilter:
    """A set of words and pairs as bits. It may hold others by chance, never fewer."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pair_hash(a, b):
    """The hash of a pair from its words' hashes."""
    return a ^ (b << np.uint64(1) | b >> np.uint64(63))


def phrase_filter(phrases: DataFrame, count: int) -> PhraseFilter:
    """The filter for ``count`` words and pairs (``lang``, ``phrase``), with 16 bits for each up to its greatest size."""
    log2 = min(max((16 * count).bit_length(), 16), FILTER_LOG2)
    word = lambda i: F.xxhash64("lang", F.get(F.split("phrase", " "), F.lit(i)))
    turned = F.shiftleft(word(1), 1).bitwiseOR(F.shiftrightunsigned(word(1), 63))
    h = F.when(F.contains("phrase", F.lit(" ")), word(0).bitwiseXOR(turned)).otherwise(word(0))
    slots = phrases.select(h.bitwiseAND(F.lit((1 << log2) - 1)).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << log2 - 6, np.uint64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(bits)


def _tally(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes' first places, each code's number among them, and their counts."""
    _, first, number, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    return first, number, counts


def _count(lang: str, tokens: list[bytes], filters: list[PhraseFilter] | None) -> list[pa.RecordBatch]:
    """The phrases that ``filters`` let through, with their numbers in ``tokens``.

    Without filters these are all words and pairs. With one, all words, and each longer phrase whose parts it holds; with more, the
    longer phrases whose parts all of them hold together, less those that the earlier ones let through.
    """
    numbers: dict[bytes, int] = {END: 0}
    ids = np.fromiter((numbers.setdefault(t, len(numbers)) for t in tokens), np.int64, len(tokens))
    words = pa.array(numbers, pa.binary())
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))
    held = lambda h, some: reduce(np.logical_or, [f.has(h) for f in some], np.zeros(len(h), bool))
    out = []

    def emit(size: int, parts: list[np.ndarray], counts: np.ndarray) -> None:
        phrase = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in parts), pa.scalar(b" ", pa.binary()))
        columns = [pa.array([lang] * len(counts)), pa.array(np.full(len(counts), size, np.int32)), phrase.cast(pa.string()), pa.array(counts)]
        out.append(pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"]))

    if filters is None or len(filters) == 1:
        counts = np.bincount(ids, minlength=len(numbers))[1:]
        emit(1, [np.arange(1, len(numbers))], counts)
        out.append(pa.RecordBatch.from_pydict({"lang": [lang], "words": pa.array([0], pa.int32()), "phrase": [""], "n": [int(counts.sum())]}))
    pair = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    if filters is not None:
        now, before = held(hashes, filters), held(hashes, filters[:-1])
        pair = pair[now[ids[pair]] & now[ids[pair + 1]]]
        old = before[ids[pair]] & before[ids[pair + 1]]
    else:
        old = np.zeros(len(pair), bool)
    first, number, counts = _tally(ids[pair] * len(numbers) + ids[pair + 1])
    left, right = ids[pair[first]], ids[pair[first] + 1]
    new = ~old[first]
    emit(2, [left[new], right[new]], counts[new])
    if filters is not None:
        both = _pair_hash(hashes[left], hashes[right])
        now, before = held(both, filters), held(both, filters[:-1]) & ~new
        follows = np.flatnonzero(np.diff(pair) == 1)  # pairs that overlap in their middle word
        a, b = number[follows], number[follows + 1]
        use = now[a] & now[b] & ~(before[a] & before[b])
        a, b = a[use], b[use]
        first, _, counts = _tally(a * len(left) + b)
        emit(3, [left[a[first]], right[a[first]], right[b[first]]], counts)
    return [b for b in out if b.num_rows]


def count_phrases(texts: DataFrame, filters: list[PhraseFilter] | None) -> DataFrame:
    """Exact counts over ``texts`` (``lang``, ``text`` as bytes) of the phrases that ``filters`` let through; see ``_count``."""

    def count(batches):
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in rows_of(batch):
                tokens = waiting[lang]
                tokens += text.lower().translate(_TO_END).replace(END, b" \xff ").split()
                tokens.append(END)
                size += len(text)
                if size >= BATCH_BYTES:
                    for lang in waiting:
                        yield from _count(lang, waiting[lang], filters)
                    waiting, size = defaultdict(list), 0
        for lang in waiting:
            yield from _count(lang, waiting[lang], filters)

    # Each batch has few phrases twice, so they are not added up again before they move.
    moved = texts.mapInArrow(count, COUNTED).repartition("lang", "words", "phrase")
    return moved.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = 10) -> DataFrame:
    """All phrases of one to three words that occur at least ``min_count`` times in the texts of a language, with exact counts.

    Returns ``lang``, ``words`` (their number), ``phrase`` and ``n``; the row with no words holds the language's word count. The
    sample is drawn by ``doc_id`` and grows with the table. It decides how many passes are needed, never the result.
    """
    columns = F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), whole_text("text").cast("binary").alias("text")
    texts, in_sample = docs.select(*columns), docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select(*columns)
    # Below its share of the threshold, so that chance hides few frequent phrases from the sample.
    lowered = max(1, int(0.8 * min_count / SAMPLE))
    proposed = stored(count_phrases(in_sample, None).where((F.col("n") >= lowered) & (F.col("words") > 0)), "proposed-phrases")
    missed, filters, found = proposed, [], []
    while (count := missed.count()) or not filters:
        filters.append(phrase_filter(missed, count))
        counted = count_phrases(texts, filters).where((F.col("n") >= min_count) | (F.col("words") == 0))
        found.append(stored(counted, "frequent-phrases"))
        missed = found[-1].where(F.col("words").between(1, 2))
        if len(filters) == 1:
            missed = stored(missed.join(proposed, ["lang", "phrase"], "left_anti"), "missed-phrases")
    return reduce(DataFrame.unionByName, found)


def _part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` of the phrase, or to its end."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together far more often than apart.

    ``docs`` has ``doc_id``, ``lang`` (null: ``und``) and ``text`` (null: empty); A-Z count as lower case. Phrases have two or three
    words, do not cross punctuation or line ends, and occur ``a`` times, at least ``min_count``. Cut after its first words, a
    phrase has parts that occur ``l`` and ``r`` times, and scores ``a * a / (l * r)`` in millionths, rounded down; of its cuts the
    lowest counts, on a tie the first. A pair is left out if at least half of its occurrences lie in one frequent phrase of three
    words. Returned are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``, ranked by score, then
    ``a``, then phrase. Repeated rows count as often as they occur. An empty table gives an empty result.
    """
    found = frequent_phrases(docs, min_count)
    phrases = found.where("words > 1")
    cut = lambda k: F.struct(F.lit(k).alias("k"), _part(1, k).alias("left"), _part(k + 1, 3).alias("right"))
    cuts = F.slice(F.array(cut(1), cut(2)), F.lit(1), F.col("words") - 1)
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(cuts).alias("cut"))
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(f"cut.{name}").alias("part"))
    parts = cuts.select("lang", "phrase", "words", "a", "cut.k", F.explode(F.array(side("left"), side("right"))).alias("s"))
    counts = found.where("words between 1 and 2").select("lang", F.col("phrase").alias("part"), F.col("n").alias("m"))
    sized = parts.select("lang", "phrase", "words", "a", "k", "s.*").join(counts, ["lang", "part"])
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("m")))
    scored = sized.groupBy("lang", "phrase", "words", "a", "k").agg(of("left").alias("l"), of("right").alias("r"))
    # Products of counts pass 64 bits, so they are taken as decimals.
    score = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    scored = scored.groupBy("lang", "phrase", "words", "a").agg(lowest)
    inside = phrases.where("words = 3").select("lang", F.explode(F.array(_part(1, 2), _part(2, 3))).alias("phrase"), F.col("n").alias("most"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    open_ = F.col("most").isNull() | (100 * F.col("most") < 50 * F.col("a"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(open_).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    # A language's phrases are first ranked in parts, so that no task sees more than the best of each.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
