"""Exact top-k search by inner product, with most vectors ruled out by bounds.

Vectors are taken by descending length. Rotated to the axes of their singular vectors, the first few
coordinates hold most of a product, and by Cauchy-Schwarz the rest adds at most the product of the remaining
lengths. A vector whose bound is below a query's k-th best score is skipped; products of the others are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.text import stored

HELD = 0.8  # share of squared length in the rotated coordinates summed before the bound is tried
STEP = 2048  # vectors compared at a time
LARGEST = 2**63 - 1


def usable(vectors: DataFrame, scale: int, embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: every component x as floor(scale * x). Rows whose vector or id is null, or that hold null or non-finite components, go."""
    x = F.col(embedding)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull()).where(F.forall(x, lambda c: F.coalesce(finite(c), F.lit(False))))
    return rows.select("vec_id", F.transform(x, lambda c: F.floor(scale * c.cast("double"))).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _lengths(m: np.ndarray) -> np.ndarray:
    return np.sqrt((m.astype(np.float64) ** 2).sum(1))


def _below(score: float) -> float:
    """A floating-point number under ``score``, however large it is."""
    return float(np.nextafter(float(score), -np.inf))


def products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``q`` with all of ``v``, in the fastest arithmetic that holds them; at most the limits of a long."""
    if not len(q) or not len(v):
        return np.zeros((len(q), len(v)), np.int64)
    most = _lengths(q).max() * _lengths(v).max()
    kind = np.float64 if most < 2**52 else np.int64 if most < 2**62 else object
    scores = q.astype(kind) @ v.astype(kind).T
    return np.clip(scores, -LARGEST, LARGEST).astype(np.int64) if kind is object else scores


@dataclass
class Rotation:
    """The axes of some vectors' singular vectors, and how many of them hold most of the length."""

    axes: np.ndarray
    head: int

    @staticmethod
    def of(vectors: np.ndarray) -> Rotation:
        m = vectors.astype(np.float64)
        axes, weight, _ = np.linalg.svd(m.T @ m)
        held = np.cumsum(weight) >= HELD * weight.sum()
        return Rotation(axes, int(held.argmax()) + 1 if len(held) else 0)

    def split(self, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of each row, and the length of the others."""
        turned = m.astype(np.float64) @ self.axes
        return turned[:, : self.head], _lengths(turned[:, self.head :])


def least_scores(queries: pd.DataFrame, ids: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that its ``k`` best reach for certain: the k-th best among ``some`` vectors other than its own."""
    out = np.full(len(queries), -np.inf)
    own, known = queries["vec_id"].to_numpy(), some.astype(np.float64)
    longest = _lengths(some).max(initial=0.0)
    for lo in range(0, len(queries), 256):
        q = _matrix(queries["vector"].iloc[lo : lo + 256], some.shape[1])
        scores = q.astype(np.float64) @ known.T
        scores[own[lo : lo + 256, None] == ids] = -np.inf
        if scores.shape[1] >= k:
            out[lo : lo + 256] = np.partition(scores, -k, axis=1)[:, -k] - 1e-9 * (1 + _lengths(q) * longest)
    return np.minimum(out, _below(LARGEST))


def best_in_shard(queries: pd.DataFrame, vectors: pd.DataFrame, rotation: Rotation, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors of one shard, less those below its ``least`` score: ``query_id``, ``vec_id``, ``score``."""
    width = len(rotation.axes)
    q, v = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    length = _lengths(v)
    order = np.argsort(-length, kind="stable")
    v, length, ids = v[order], length[order], vectors["vec_id"].to_numpy()[order]
    own, q_length = queries["vec_id"].to_numpy(), _lengths(q)
    head_q, rest_q = rotation.split(q)
    floor = queries["least"].to_numpy(np.float64).copy()
    best: list[list[tuple[int, int]]] = [[] for _ in range(len(q))]
    for lo in range(0, len(v), STEP):
        slack = 1e-9 * (1 + q_length * length[lo])  # rounding of the rotated sums
        live = np.flatnonzero(q_length * length[lo] + slack >= floor)
        if not len(live):
            break
        head_v, rest_v = rotation.split(v[lo : lo + STEP])
        bound = head_q[live] @ head_v.T + np.outer(rest_q[live], rest_v)
        near = lo + np.flatnonzero((bound + slack[live, None] >= floor[live, None]).any(0))
        scores = products(q[live], v[near])
        for row, i in enumerate(live):
            hits = np.flatnonzero((scores[row] >= floor[i]) & (ids[near] != own[i]))
            if len(hits):
                best[i] = sorted(best[i] + [(-int(scores[row, j]), int(ids[near[j]])) for j in hits])[:k]
                if len(best[i]) == k:
                    floor[i] = max(floor[i], _below(-best[i][-1][0]))
    rows = [(int(own[i]), n, -s) for i, found in enumerate(best) for s, n in found]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_k(
    vectors: DataFrame, is_query: Callable[[Column], Column], k: int, *, shard_rows: int = 16384, query_rows: int = 2048, sample: int = 4096
) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has whole-numbered vectors as ``usable`` gives them; queries are the rows whose id satisfies
    ``is_query``. Ties go to the smaller id. Shorter vectors count as zero beyond their end. A repeated row is a
    candidate each time; rows with the query's own id are not. An id with several vectors asks with the smallest of them.
    Scores beyond the range of a long are given as its limit. No vectors, or no queries, give no rows.

    Vectors are dealt to shards of similar length and queries to blocks. The ``sample`` longest vectors give the rotation and
    a score that each query's results must reach; a query goes only to shards long enough for it, and a shard's vectors
    only to blocks that hold such queries. The sample affects only how much is skipped.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = vectors.select("vec_id", "vector", length.alias("length"))
    cuts = [i / 16 for i in range(1, 16)]
    is_q = F.count_if(is_query(F.col("vec_id"))).alias("queries")
    seen = rows.agg(F.percentile_approx("length", cuts).alias("cuts"), F.max(F.size("vector")).alias("width"), is_q).first()
    if not seen["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    some = rows.orderBy(F.desc("length"), F.xxhash64("vec_id")).limit(sample).select("vec_id", "vector").toPandas()
    longest, longest_ids = _matrix(some["vector"], seen["width"]), some["vec_id"].to_numpy()
    rotation = Rotation.of(longest)

    level = sum((F.when(F.col("length") < c, 1).otherwise(0) for c in sorted(set(seen["cuts"]))), F.lit(0))
    rows = rows.withColumn("level", level)
    levels = rows.groupBy("level").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy("level").collect()
    parts = {r["level"]: -(-r["n"] // shard_rows) for r in levels}  # many vectors may have one length
    first = {i: sum(parts[j] for j in parts if j < i) for i in parts}
    pick = lambda d: F.element_at(F.create_map(*[F.lit(x) for i in d.items() for x in i]), F.col("level"))
    shard = (pick(first) + F.pmod(F.xxhash64("vec_id"), pick(parts))).cast("int")

    def with_least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(least=least_scores(batch, longest_ids, longest, k))

    asked = rows.where(is_query(F.col("vec_id"))).groupBy("vec_id").agg(F.min(F.struct("vector", "length")).alias("q")).select("vec_id", "q.*")
    asked = asked.mapInPandas(with_least, "vec_id long, vector array<long>, length double, least double")
    reach = lambda r: F.col("length") * r["longest"] * (1 + 1e-9) + 1 >= F.col("least")
    of_level = lambda i: F.sequence(F.lit(first[i]), F.lit(first[i] + parts[i] - 1))
    shards = F.flatten(F.array(*[F.when(reach(r), of_level(r["level"])).otherwise(F.array().cast("array<int>")) for r in levels]))
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(-(-seen["queries"] // query_rows))).cast("int")
    asked = stored(asked.select("vec_id", "vector", "least", shards.alias("shards"), block.alias("block")), "asked-vectors")
    asked = asked.withColumn("shard", F.explode("shards")).drop("shards")
    blocks = asked.groupBy("shard").agg(F.collect_set("block").alias("blocks"))
    dealt = rows.select("vec_id", "vector", shard.alias("shard")).join(blocks, "shard").withColumn("block", F.explode("blocks")).drop("blocks")
    found = (
        asked.groupBy("shard", "block")
        .cogroup(dealt.groupBy("shard", "block"))
        .applyInPandas(lambda q, v: best_in_shard(q, v, rotation, k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
