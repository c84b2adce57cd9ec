"""Near-duplicates by SimHash: fingerprints that differ in few bits share blocks of equal bits.

A text's fingerprint takes, bit by bit, the majority of its shingles' hashes. Cut into ``distance + 2`` blocks,
two fingerprints within ``distance`` bits agree in at least two blocks. Distinct fingerprints are joined on every
pair of blocks and the candidates' differing bits are counted. Copies share one fingerprint, so
a group of copies costs no more than one document.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.text import stored
from lakestage.operators.graph import connected_components

SEED = 42
CHUNK = 1 << 16  # hashes unpacked into bits at a time


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit number; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - k + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[k - 1 :] - 1).tolist())], dtype="<u8"
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, words_per_shingle: int) -> Column:
    """Column of fingerprints. Words are split at ASCII white space, with A-Z in lower case; fewer words make one shingle."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return of(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(prints: DataFrame, distance: int, crowd: int = 32) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints (``fp``) within ``distance`` bits of each other.

    Blocks shared by up to ``crowd`` fingerprints are joined with themselves. In a more crowded block the
    pairs would grow with its square, so its members are linked another way, just as exact: two
    fingerprints are within an even distance d if and only if some value is within d/2 of both. Every member
    lists the values around it, and those that list the same value are linked to the smallest of them.
    """
    if distance not in (0, 2, 4):
        raise ValueError("distance must be 0, 2 or 4")
    cut = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cut, cut[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keyed = prints.select(
        "fp",
        F.explode(
            F.array(*[
                F.struct(F.lit(k).alias("pair"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                for k, m in enumerate(masks)
            ])
        ).alias("block"),
    ).select("fp", "block.pair", "block.bits")
    shared = keyed.groupBy("pair", "bits").agg(F.count("*").alias("members")).where("members > 1")
    keyed = keyed.join(shared, ["pair", "bits"])

    few = keyed.where(F.col("members") <= crowd).select("pair", "bits", "fp")
    other = few.withColumnRenamed("fp", "dst")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("dst"))) <= distance
    joined = few.join(other, ["pair", "bits"]).where((F.col("fp") < F.col("dst")) & near).select(F.col("fp").alias("src"), "dst")

    def around(mask: int) -> Column:
        free = [1 << b for b in range(64) if not mask >> b & 1]
        flips = [sum(c) for n in range(distance // 2 + 1) for c in combinations(free, n)]
        return F.array(*[F.lit(_signed(f)) for f in flips])

    flips = F.element_at(F.array(*[around(m) for m in masks]), F.col("pair") + 1)
    listed = keyed.where(F.col("members") > crowd).select(
        "pair", "fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("value")
    )
    hubs = listed.groupBy("pair", "value").agg(F.min("fp").alias("dst"), F.count("*").alias("n")).where("n > 1")
    starred = listed.join(hubs, ["pair", "value"]).where(F.col("fp") != F.col("dst")).select(F.col("fp").alias("src"), "dst")
    return joined.unionByName(starred).distinct()


def groups(prints: DataFrame, distance: int) -> DataFrame:
    """One row per distinct ``fp``: its ``group`` (a fingerprint all members share) and ``component_id``.

    ``prints`` has ``doc_id`` and ``fp``, one row per document. ``component_id`` is the smallest doc_id that links
    reach, the own one included; null ids count only if there are no others.
    """
    first = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    links = stored(close_pairs(first.select("fp"), distance), "close-fingerprints")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    roots = connected_components(linked, links).select(F.col("node").alias("fp"), "component")
    grouped = first.join(roots, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))
    lowest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return grouped.select("fp", "group").join(lowest, "group")


def one_per_group(docs: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    """``docs`` with one row left of every group of near-duplicates, the one with the smallest doc_id; columns unchanged.

    Repeated rows count as copies. Texts without words are copies of each other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col("doc_id").alias("doc_id"), simhash("text", words_per_shingle).alias("fp"))
    rows = stored(rows, "fingerprinted-documents")
    found = groups(rows.select("doc_id", "fp"), distance)
    kept = rows.join(found, "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return kept.dropDuplicates(["group"]).select("row.*")
