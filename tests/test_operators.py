"""Row index, upsert, type inference, union and the classifier on tables built here or from the data."""

import pytest
from pyspark.sql import functions as F

from lakestage.operators.dedupe import dedupe_exact, latest_version, split_repeated
from lakestage.operators.indexing import with_row_index
from lakestage.operators.infer import infer_types, apply_types
from lakestage.operators.union import union_by_name
from lakestage.plans.merge import merge_latest, read_merged
from lakestage.session import session_conf


def test_row_index_dense_with_ties(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v")).repartition(7)
    out = with_row_index(df, ["k", "v"]).collect()
    assert sorted(r["row_index"] for r in out) == list(range(5000))
    ordered = sorted(out, key=lambda r: r["row_index"])
    assert [(r["k"], r["v"]) for r in ordered] == sorted((r["k"], r["v"]) for r in out)
    # Identical rows still get distinct indexes.
    same = spark.createDataFrame([("a",)] * 50, "x string")
    assert sorted(r["row_index"] for r in with_row_index(same, ["x"]).collect()) == list(range(50))


def test_infer_types_rules(spark):
    # Made-up columns covering the inference rules.
    rows = [("02134", "4D", "1", "1.5", "NA", "9223372036854775808"),
            ("00001", "7", "NA", "2", None, "1"),
            ("12", "2F", "3", "-3e2", "", "2")]
    df = spark.createDataFrame(rows, "zip string, apt string, n string, x string, empty string, big string")
    t = infer_types(df)
    assert t == {"zip": "bigint", "apt": "string", "n": "bigint", "x": "double", "empty": "string", "big": "double"}
    typed = apply_types(df, t).collect()
    assert typed[0]["zip"] == 2134 and typed[1]["n"] is None and typed[2]["x"] == -300.0


def test_union_by_name_widens(spark):
    a = spark.createDataFrame([(1, "x")], "k bigint, s string")
    b = spark.createDataFrame([("2", 1.5)], "K string, f double")
    c = spark.createDataFrame([(3, 2)], "k int, f bigint")
    out = union_by_name(a, b, c)
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "string", "double"]
    assert sorted(r["k"] for r in out.collect()) == ["1", "2", "3"]


def test_one_bucket_is_written_by_several_tasks(spark, scratch):
    import os

    rows = spark.range(200_000).selectExpr("id", "1 AS ts", "sha2(string(id), 256) AS v").repartition(8)
    small = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with session_conf(spark, small, "1m"):
        merge_latest(spark, scratch, rows, "id", "ts", buckets=1)
    files = [f for f in os.listdir(f"{scratch}/_bucket=0") if f.endswith(".parquet")]
    assert len(files) > 1 and read_merged(spark, scratch).count() == 200_000


def test_merge_latest_is_idempotent_and_keeps_newest(spark, scratch):
    import datetime as dt

    t = lambda d: dt.datetime(2025, 1, d)
    # Made-up versions of three keys.
    b1 = spark.createDataFrame([("a", t(1), "v1"), ("b", t(2), "v1"), ("a", t(3), "v2")], "id string, ts timestamp, v string")
    b2 = spark.createDataFrame([("a", t(2), "old"), ("c", t(5), "v1"), ("b", t(4), "v2")], "id string, ts timestamp, v string")
    merge_latest(spark, scratch, b1, "id", "ts", buckets=4)
    merge_latest(spark, scratch, b2, "id", "ts", buckets=4)
    first = sorted(tuple(r) for r in read_merged(spark, scratch).collect())
    merge_latest(spark, scratch, b2, "id", "ts", buckets=4)
    again = sorted(tuple(r) for r in read_merged(spark, scratch).collect())
    assert first == again
    assert [(r[0], r[2]) for r in first] == [("a", "v2"), ("b", "v2"), ("c", "v1")]


def test_qualify_classifier_quality(spark, data_dir):
    from lakestage.jobs.people import qualify_probability

    out = qualify_probability(spark, f"{data_dir}/sf0.1").collect()
    scored = [(r["p_yes"], r["qualify"] == "yes") for r in out if r["score"] is not None]
    assert all(r["p_yes"] is None for r in out if r["score"] is None)
    assert all(0 <= p <= 1 for p, _ in scored)
    pos = [p for p, y in scored if y]
    neg = [p for p, y in scored if not y]
    import bisect

    neg.sort()
    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.85
    by_attempts = {}
    for r in out:
        if r["score"] is not None:
            by_attempts.setdefault(r["attempts"], []).append((r["score"], r["p_yes"]))
    for pts in by_attempts.values():
        pts.sort()
        assert all(b[1] >= a[1] - 1e-12 for a, b in zip(pts, pts[1:]))


def test_classifier_held_out(spark, data_dir):
    from lakestage.jobs.people import exam_results
    from lakestage.operators.classify import fit_and_score

    df = exam_results(spark, f"{data_dir}/sf0.1").withColumn("_fold", F.rand(7) < 0.7)
    out = fit_and_score(df, ["score", "attempts"], F.col("qualify") == "yes",
                        trainable=F.col("score").isNotNull() & F.col("_fold"),
                        scorable=F.col("score").isNotNull(), increasing="score")
    test = [(r["p_yes"], r["qualify"] == "yes") for r in out.where("NOT _fold AND score IS NOT NULL").collect()]
    assert len(test) > 100
    pos = [p for p, y in test if y]
    neg = [p for p, y in test if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85


def test_operators_take_names_literally(spark):
    from lakestage.operators.columns import drop_columns
    from lakestage.operators.dedupe import latest_version
    from lakestage.operators.profile import profile_columns

    df = spark.createDataFrame([("1", "x", 1), ("1", "y", 2)], "`a.b` string, `c d` string, t int")
    assert drop_columns(df, ["C D"]).columns == ["a.b", "t"]
    assert [r["column_name"] for r in profile_columns(df).collect()] == ["a.b", "c d", "t"]
    assert latest_version(df, "a.b", "t").first()["c d"] == "y"
    assert union_by_name(df, df.select("t")).count() == 4
    assert infer_types(df) == {"a.b": "bigint", "c d": "string", "t": "bigint"}


def test_prefix_sum_and_file_row_index(spark):
    from lakestage.operators.indexing import prefix_sum, with_file_row_index

    df = spark.createDataFrame([(f"k{i:03d}", i % 7) for i in range(300)], "k string, v long").repartition(5)
    got = {r["k"]: r["offset"] for r in prefix_sum(df, ["k"], "v").collect()}
    running, expected = 0, {}
    for i in range(300):
        expected[f"k{i:03d}"] = running
        running += i % 7
    assert got == expected
    # Made-up "files": positions are consecutive within each file, as a whole-file scan assigns them.
    rows = [(f"file:/z/{f}.csv", 1000 * n + j) for n, f in enumerate(["b", "a", "é", "c"]) for j in range(n + 2)]
    out = with_file_row_index(spark.createDataFrame(rows, "f string, pos long"), "f", "pos").collect()
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    assert sorted((r["row_index"], r["f"], r["pos"]) for r in out) == [(i, f, p) for i, (f, p) in enumerate(order)]


def test_only_rows_with_repeated_keys_are_set_aside(spark):
    rows = [(i, "x") for i in range(2000)] + [(7, "y"), (None, "y"), (None, "y"), (8, "x")]
    df = spark.createDataFrame(rows, "k long, v string").repartition(3)
    single, repeated = split_repeated(df, ["k"])
    aside = [r["k"] for r in repeated.collect()]
    assert {None, 7, 8} <= set(aside) and len(aside) < 50
    assert sorted(map(str, single.union(repeated).collect())) == sorted(map(str, df.collect()))
    assert sorted(map(str, dedupe_exact(df).collect())) == sorted(map(str, {*df.collect()}))
    newest = {r["k"]: r["v"] for r in latest_version(df, "k", "v").collect()}
    assert len(newest) == latest_version(df, "k", "v").count() == 2001 and newest[7] == newest[None] == "y" and newest[8] == "x"
