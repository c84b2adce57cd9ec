"""Remove every long string that occurs more than once in a corpus, found with suffix arrays.

A suffix array over the whole corpus would need all text in one place. Instead, each window of ``WIDTH`` bytes
is assigned to the smallest hash among the short strings inside it, its anchor. Equal windows have equal anchors,
so text around anchors that occur once cannot repeat and is left out. The rest is cut into fragments, one per
anchor, and dealt to shards by anchor. Each shard sorts its suffixes by Larsson-Sadakane refinement and measures
neighbours' common prefixes as Kasai does. An anchor too frequent for one shard is split over several,
whose windows are then merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.text import rows_of, stored, whole_text

WIDTH = 200  # bytes of a string whose repetition counts
GRAM = 64  # bytes hashed for an anchor
REACH = WIDTH - GRAM + 1  # anchor candidates in a window
BUFFER = 1_000_000  # bytes hashed at a time
SHARD = 1_500_000  # bytes under one suffix array
FILTER_LOG2 = 27  # bits of the filter for repeated anchors

_ODD = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD, BUFFER + WIDTH), _powers(pow(_ODD, -1, 2**64), BUFFER + WIDTH)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbouring bytes."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _DOWN[:n], out=sums[1:])
    h = (sums[width:] - sums[:-width]) * _UP[: n - width + 1]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _buffers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[int], list[int], np.ndarray]]:
    """Texts joined into buffers: each piece's row key, its offset in the text, where it starts, and the bytes."""
    keys, offsets, starts, parts, size = [], [], [0], [], 0
    for batch in batches:
        for key, text in rows_of(batch):
            data = text.encode("utf-8", "surrogatepass")
            for at in range(0, max(len(data) - WIDTH + 1, 0), BUFFER - WIDTH + 1):  # pieces overlap by a window less one byte
                piece = data[at : at + BUFFER]
                if size + len(piece) > BUFFER:
                    yield keys, offsets, starts, np.frombuffer(b"".join(parts), np.uint8)
                    keys, offsets, starts, parts, size = [], [], [0], [], 0
                keys.append(key)
                offsets.append(at)
                parts.append(piece)
                size += len(piece)
                starts.append(size)
    if parts:
        yield keys, offsets, starts, np.frombuffer(b"".join(parts), np.uint8)


def anchor_runs(data: np.ndarray, starts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same anchor: first window, number of windows, and the anchor's hash."""
    h = rolling_hashes(data, GRAM)
    place = np.uint64(2**24 - 1)  # of equal hashes, the leftmost is the anchor
    x = (h & ~place) | np.arange(len(h), dtype=np.uint64)
    grid = np.concatenate([x, np.full(-len(x) % REACH, 2**64 - 1, np.uint64)]).reshape(-1, REACH)
    n = len(data) - WIDTH + 1
    to_left = np.minimum.accumulate(grid, 1).ravel()
    to_right = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(to_right[:n], to_left[REACH - 1 : REACH - 1 + n])
    inside = np.ones(n, bool)
    for edge in starts[1:-1]:
        inside[max(0, edge - WIDTH + 1) : edge] = False
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
    count = np.diff(np.append(first, n))
    use = inside[first]
    return first[use], count[use], h[(least[first[use]] & place).astype(np.int64)].view(np.int64)


def _slot(h: np.ndarray) -> np.ndarray:
    """The filter's bit for an anchor, from its low bits: being smallest in a window, anchors have similar high bits."""
    return h.view(np.uint64) & np.uint64((1 << FILTER_LOG2) - 1)


def suffix_order(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions with ``WIDTH`` bytes before their fragment's end, sorted by those bytes; and each byte's end.

    Larsson-Sadakane refinement: positions sorted by their first n bytes are sorted by 2n through the rank of the
    position n bytes on, and only groups of more than one are touched again.
    """
    size = len(data)
    end = np.repeat(ends, np.diff(np.concatenate([[0], ends])))
    left = end - np.arange(size)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = np.zeros(size, np.uint64)
    for i in range(8):
        word = word << np.uint64(8) | padded[i : i + size]
    rank = np.zeros(size, np.int64)
    live, key, known = np.flatnonzero(left >= 8), None, 8
    key = word[live]
    base = np.zeros(len(live), np.int64)
    while True:
        order = np.lexsort((key, base)) if base.any() else np.argsort(key, kind="stable")
        live, key, base = live[order], key[order], base[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (base[1:] != base[:-1])]) if len(live) else np.zeros(0, bool)
        head = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        # Ranks stay inside the range that the group had, so they compare with ranks given earlier.
        old = np.flatnonzero(np.concatenate([[True], base[1:] != base[:-1]])) if len(live) else head
        within = head[group] - old[np.searchsorted(old, np.arange(len(live)), "right") - 1]
        rank[live] = base + within
        if known == WIDTH:
            break
        longer = min(2 * known, WIDTH)
        many = np.diff(np.append(head, len(live)))[group] > 1
        live = live[many & (left[live] >= longer)]
        base, key = rank[live], rank[live + longer - known]
        known = longer
    whole = np.flatnonzero(left >= WIDTH)
    return whole[np.argsort(rank[whole], kind="stable")], word


def repeated_windows(fragments: list[bytes]) -> list[np.ndarray]:
    """For every fragment, which of its windows of ``WIDTH`` bytes also start anywhere else in the fragments."""
    ends = np.cumsum([len(f) for f in fragments])
    data = np.frombuffer(b"".join(fragments), np.uint8)
    order, word = suffix_order(data, ends)
    size = len(data)
    before = np.full(size + 1, -1)
    before[order[1:]] = order[:-1]
    at = np.full(size + 1, -1)
    at[order] = np.arange(len(order))
    # Kasai: from one position to the next, the common prefix with the neighbour in the order shrinks by one at most.
    # All fragments advance together.
    begins = ends - [len(f) for f in fragments]
    windows = ends - begins - WIDTH + 1
    twice = np.zeros(size, bool)
    common = np.zeros(len(fragments), np.int64)
    last = np.full(len(fragments), -1)
    for step in range(int(windows.max())):
        on = np.flatnonzero(windows > step)
        p = begins[on] + step
        q = before[p]
        moved = last[on] + 1
        carried = (last[on] >= 0) & (at[moved] >= 0) & (at[moved] < at[p])
        n = np.where(carried, np.maximum(common[on] - 1, 0), 0)
        n[q < 0] = 0
        for jump, differs in ((8, word), (1, data)):
            go = np.flatnonzero((q >= 0) & (n + jump <= WIDTH))
            while len(go):
                go = go[differs[p[go] + n[go]] == differs[q[go] + n[go]]]
                n[go] += jump
                go = go[n[go] + jump <= WIDTH]
        same = n >= WIDTH
        twice[p[same]] = True
        twice[q[same]] = True
        common[on], last[on] = n, q
    return [twice[b : b + w] for b, w in zip(begins.tolist(), windows.tolist())]


def _edges(flags: np.ndarray) -> list[int]:
    """Start and end of every run of true flags, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).tolist()


def _in_both(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which values of ``a`` occur in the sorted array ``b``, by binary search."""
    at = np.searchsorted(b, a)
    return (at < len(b)) & (b[np.minimum(at, len(b) - 1)] == a) if len(b) else np.zeros(len(a), bool)


def repeated_spans(docs: DataFrame, crowd: int = 2000) -> DataFrame:
    """``key`` (MD5 of a text) and ``spans``: byte ranges covered by repeated windows, for texts that have some.

    ``docs`` has the column ``text``. Ranges may overlap and come in no order. Anchors with more than ``crowd``
    different fragments are split over several shards.
    """
    texts = docs.select(F.md5(F.encode(whole_text("text"), "UTF-8")).alias("key"), whole_text("text").alias("text"))

    def anchors(batches):
        for _, _, starts, data in _buffers(batches):
            yield pa.RecordBatch.from_arrays([pa.array(anchor_runs(data, starts)[2])], ["anchor"])

    counts = texts.select(F.lit("").alias("key"), "text").mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n"))
    repeated = stored(counts.where("n > 1"), "repeated-anchors")
    # The filter has a fixed size: a corpus with more repeated anchors passes more text on, never less.
    slot = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_LOG2) - 1))
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    words = repeated.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = np.zeros(1 << FILTER_LOG2 - 6, np.uint64)
    known[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def fragments(batches):
        for keys, offsets, starts, data in _buffers(batches):
            first, count, anchor = anchor_runs(data, starts)
            slots = _slot(anchor)
            use = np.flatnonzero(known[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            whole = data.tobytes()
            row = np.searchsorted(starts, first[use], "right") - 1
            cut = [whole[a : a + n + WIDTH - 1] for a, n in zip(first[use].tolist(), count[use].tolist())]
            begin = first[use] - np.array(starts)[row] + np.array(offsets, np.int64)[row]
            for lo in range(0, len(use), 20_000):
                part = slice(lo, lo + 20_000)
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": anchor[use][part],
                        "digest": [hashlib.md5(c).digest() for c in cut[part]],
                        "fragment": cut[part],
                        "key": [keys[i] for i in row[part]],
                        "begin": begin[part],
                    }
                )

    found = texts.mapInArrow(fragments, "anchor long, digest binary, fragment binary, key string, begin long")
    found = stored(found, "text-fragments")
    distinct = found.groupBy("anchor", "digest", "fragment").agg(F.count("*").alias("copies"))
    kinds = found.select("anchor", "digest").distinct().groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    crowded = stored(kinds.select("anchor", F.ceil(F.col("n") / crowd).cast("int").alias("parts")), "crowded-anchors")
    part = F.pmod(F.xxhash64("digest"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = distinct.join(crowded, "anchor", "left").withColumn("part", part)
    dealt = dealt.select("anchor", "part", "digest", "fragment", "copies", F.col("parts").isNotNull().alias("split"))

    def search(batches):
        """Suffix arrays over whole (anchor, part) groups; from split anchors also all windows' hashes, for merging."""
        waiting, size, last = [], 0, None

        def shard(rows):
            group = pd.MultiIndex.from_arrays([[r[0] for r in rows], [r[1] for r in rows]])
            alone = ~group.duplicated(keep=False)
            todo = [i for i, a in enumerate(alone) if not a]
            flags = [np.full(len(r[3]) - WIDTH + 1, r[4] > 1) for r in rows]
            if todo:
                for i, twice in zip(todo, repeated_windows([rows[i][3] for i in todo])):
                    flags[i] = flags[i] | twice
            # Copies of a window in one part are known by now, so one of them stands for all in the merge.
            seen, sent = set(), [([], []) for _ in rows]
            for r, (at, hashes) in zip(rows, sent):
                if r[5]:
                    for i, h in enumerate(rolling_hashes(np.frombuffer(r[3], np.uint8), WIDTH).view(np.int64).tolist()):
                        if (r[1], h) not in seen:
                            seen.add((r[1], h))
                            at.append(i)
                            hashes.append(h)
            keep = [i for i in range(len(rows)) if sent[i][0] or flags[i].any()]
            return pa.RecordBatch.from_pydict(
                {
                    "digest": pa.array([rows[i][2] for i in keep], pa.binary()),
                    "lo": pa.array([_edges(flags[i])[::2] for i in keep], pa.list_(pa.int64())),
                    "hi": pa.array([_edges(flags[i])[1::2] for i in keep], pa.list_(pa.int64())),
                    "part": pa.array([rows[i][1] for i in keep], pa.int32()),
                    "at": pa.array([sent[i][0] for i in keep], pa.list_(pa.int64())),
                    "hash": pa.array([sent[i][1] for i in keep], pa.list_(pa.int64())),
                }
            )

        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD and r[:2] != last:
                    yield shard(waiting)
                    waiting, size = [], 0
                waiting.append(r)
                size += len(r[3])
                last = r[:2]
        if waiting:
            yield shard(waiting)

    grouped = dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    searched = stored(grouped.mapInArrow(search, "digest binary, lo array<long>, hi array<long>, part int, at array<long>, hash array<long>"), "shard-repeats")

    def merge(windows: pa.Table) -> pa.Table:
        """Windows of one range of hashes that more than one part of a split anchor holds."""
        part, h = windows["part"].to_numpy(), windows["hash"].to_numpy()
        both = np.zeros(len(h), bool)
        order = np.lexsort((h, part))
        edges = np.flatnonzero(np.diff(part[order])) + 1
        runs = np.split(order, edges)
        for way in (runs, runs[::-1]):  # each run against all before it, then against all after it
            merged = np.zeros(0, np.int64)
            for run in way:
                both[run] |= _in_both(h[run], merged)
                merged = np.union1d(merged, h[run])
        return windows.filter(pa.array(both)).select(["digest", "at"])

    windows = searched.select("digest", "part", F.explode(F.arrays_zip("at", "hash")).alias("w")).select("digest", "part", "w.*")
    windows = windows.withColumn("bucket", F.shiftright("hash", 50))
    crossing = windows.groupBy("bucket").applyInArrow(merge, "digest binary, at long")
    local = searched.select("digest", F.explode(F.arrays_zip("lo", "hi")).alias("r")).select("digest", "r.lo", "r.hi")
    across = crossing.select("digest", F.col("at").alias("lo"), (F.col("at") + 1).alias("hi"))
    verdicts = local.unionByName(across).groupBy("digest").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))

    # Stored first, so that the join can split the places of a fragment that very many texts share.
    verdicts = stored(verdicts, "repeat-verdicts")
    places = found.select("digest", "key", "begin").distinct()
    spans = places.join(verdicts, "digest").select("key", "begin", F.explode("ranges").alias("r"))
    span = F.struct((F.col("begin") + F.col("r.lo")).alias("start"), (F.col("begin") + F.col("r.hi") + WIDTH - 1).alias("end"))
    return spans.groupBy("key").agg(F.collect_list(span).alias("spans"))


def without_repeats(docs: DataFrame, crowd: int = 2000) -> DataFrame:
    """``docs`` with a struct column ``unique``: the text's bytes less all repeated strings.

    A byte goes if a string of ``WIDTH`` bytes that covers it also starts anywhere else in the corpus, the same text
    included; all copies go, and strings are judged on the texts as given. ``unique`` has ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes, joined). Null counts as empty. Texts under ``WIDTH`` bytes stay whole.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lo, hi in zip(texts, starts, ends):
            data = text.encode("utf-8", "surrogatepass")
            runs: list[list[int]] = []
            for a, b in sorted(zip(lo, hi)) if lo is not None else ():
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], b)
                else:
                    runs.append([a, b])
            edges = [0, *(x for r in runs for x in r), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(runs), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, crowd).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    keyed = docs.withColumn("_own", F.md5(F.encode(whole_text("text"), "UTF-8")))
    joined = keyed.join(spans, F.col("_own") == F.col("_key"), "left")
    return joined.withColumn("unique", cut(whole_text("text"), "_spans.start", "_spans.end")).drop("_own", "_key", "_spans")
