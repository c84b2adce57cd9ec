"""Mixing, sharding and vector search on small rows made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakestage.llm import mixture, neighbours, shards

ROWS = [(i, "w " * (i % 40), None if i % 7 == 0 else f"s{i % 5}", "en") for i in range(300)]
ROWS += [(1, "w w", "s1", None)] * 3 + [(None, None, None, None), (400, "w " * 20_000, "big", "fr"), (401, "", "empty", "fr")]
SCHEMA = "doc_id long, text string, source string, lang string"


def filled(sizes, share=1.5, most=2.0):
    """Targets by handing out the excess of full sources again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        part = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in open_:
            target[s] += part * weight[s]
            left += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


def test_mixture_meets_targets(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = mixture.mix(mixture.word_sizes(docs), buckets=8).collect()
    assert len(rows) == len(ROWS)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"] and (r["first_at"] is None or 0 <= r["first_at"] <= 1)
    want = filled(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 0.5 + 1e-6
    again = mixture.mix(mixture.word_sizes(docs), buckets=8).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= sum(r["taken"] > 0 for r in rows)
    assert mixture.mixed_documents(docs.limit(0)).count() == 0


def test_mixed_documents_repeat_as_planned(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    options = {"share": 2.6, "most": 3.0}
    plan = mixture.plan_uses(mixture.word_sizes(docs), **options).collect()
    assert max(len(r["uses"]) for r in plan) == 3
    assert all(sum(r["uses"][k] <= r["uses"][k + 1] for k in range(len(r["uses"]) - 1)) == max(0, len(r["uses"]) - 1) for r in plan)
    want = Counter()
    for r in plan:
        want[r["doc_id"]] += len(r["uses"])
    got = Counter(r["doc_id"] for r in mixture.mixed_documents(docs, **options).collect())
    assert got == +want


def test_moment_inverts_the_schedule(spark):
    used = spark.range(101).select((F.col("id") / 100).alias("u"))
    for drift in (-1.0, -0.5, 0.0, 0.5, 1.0):
        for u, t in used.select("u", mixture.moment(F.col("u"), F.lit(drift))).collect():
            assert (1 - drift) * t + drift * t * t == pytest.approx(u, abs=1e-6)


def test_curve_steps_are_neighbours(spark):
    cells = spark.range(4096).selectExpr("int(id % 16) x", "int(id div 16 % 16) y", "int(id div 256) z")
    h = shards.hilbert_index(F.col("x"), F.col("y"), F.col("z"))
    path = cells.withColumn("h", h).orderBy("h").collect()
    assert [r["h"] for r in path] == list(range(4096))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))


@pytest.mark.parametrize("count", [1, 7, 40, 500])
def test_shards_are_even(spark, count):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = shards.curve_shards(shards.described(docs), count).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[i]) for i in range(count)]
    assert sum(sizes) == len(ROWS) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert shards.curve_shards(shards.described(docs.limit(0)), count).count() == 0


def test_shards_tell_long_source_names_apart(spark):
    docs = spark.createDataFrame([(i, "w", f"https://example.org/{i % 8}", "en") for i in range(800)], SCHEMA)
    rows = shards.curve_shards(shards.described(docs), 8).collect()
    sources = defaultdict(set)
    for r in rows:
        sources[r["shard"]].add(r["by_source"])
    assert [len(sources[i]) for i in range(8)] == [1] * 8


@pytest.mark.parametrize("shard_rows,query_rows", [(50, 3), (16384, 2048)])
def test_search_equals_brute_force(spark, shard_rows, query_rows):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=20) * (1 + i % 3)]) for i in range(600)]
    rows += [(600 + i, rows[5][1]) for i in range(60)]  # ties
    odd = [(700, None), (701, [1.0, None]), (702, [float("nan")]), (703, [float("inf")]), (710, []), (711, [2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = neighbours.usable(df, 1024)
    got = neighbours.top_k(whole, lambda i: i % 10 == 0, 7, shard_rows=shard_rows, query_rows=query_rows).collect()
    pad = {r["vec_id"]: np.array([*r["vector"], *[0] * (20 - len(r["vector"]))], np.int64) for r in whole.collect()}
    assert set(pad) == {*range(660), 710, 711}
    want = []
    for q in (i for i in pad if i % 10 == 0):
        best = sorted((-int(pad[q] @ pad[i]), i) for i in pad if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert neighbours.top_k(whole.limit(0), lambda i: i % 10 == 0, 7).count() == 0


def test_search_with_very_long_vectors(spark):
    rows = [(i, [10**8 + i, -(10**8) * (i % 3), 7 * i]) for i in range(40)] + [(i, [i, 1, 2]) for i in range(40, 80)]
    rows += [(90, [2**40, 2**41, 1]), (91, [2**40, -(2**41), 1])]
    whole = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = neighbours.top_k(whole, lambda i: i % 10 == 0, 5, shard_rows=20).collect()
    want, limit = [], 2**63 - 1
    for q, a in rows:
        if q % 10 == 0:
            scores = ((i, sum(x * y for x, y in zip(a, b))) for i, b in rows if i != q)
            best = sorted((-max(-limit, min(limit, s)), i) for i, s in scores)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_skips_short_vectors(monkeypatch):
    rng = np.random.default_rng(5)
    m = (rng.normal(size=(20_000, 16)) * np.geomspace(1, 1000, 20_000)[:, None]).astype(np.int64)
    vectors = pd.DataFrame({"vec_id": range(len(m)), "vector": list(m)})
    queries = vectors.iloc[::1000].reset_index(drop=True)
    queries["least"] = neighbours.least_scores(queries, np.arange(19_000, 20_000), m[19_000:], 10)
    compared = []
    exact = neighbours.products
    monkeypatch.setattr(neighbours, "products", lambda q, v: compared.append(len(q) * len(v)) or exact(q, v))
    got = neighbours.best_in_shard(queries, vectors, neighbours.Rotation.of(m[19_000:]), 10)
    assert sum(compared) < 0.25 * len(queries) * len(m)
    for q, found in got.groupby("query_id"):
        scores = m @ m[q]
        assert sorted(zip(-found["score"], found["vec_id"])) == sorted((-int(scores[i]), i) for i in range(len(m)) if i != q)[:10]
