"""Bronze jobs whose results have no single exact form: checked against exact counts or brute force."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from lakestage.jobs import bronze as B

from helpers import bag


def rows_of(data_dir, scale, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW immunization AS SELECT * FROM read_parquet('{data_dir}/{scale}/immunization.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_clients_within_five_percent(spark, data_dir, scale):
    got = {r["administered_at"]: r["approx_clients"] for r in B.approx_distinct_clients(spark, f"{data_dir}/{scale}").collect()}
    exact = dict(rows_of(data_dir, scale, "SELECT administered_at, count(DISTINCT client_id) FROM immunization GROUP BY 1"))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k
        if n == 1:
            assert got[k] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_cardinality_within_five_percent(spark, data_dir, scale):
    got = {r["column_name"]: r["approx_distinct"] for r in B.approx_column_cardinality(spark, f"{data_dir}/{scale}").collect()}
    cols = [r[0] for r in rows_of(data_dir, scale, "SELECT column_name FROM (DESCRIBE immunization)")]
    assert set(got) == set(cols)
    for c in cols:
        n = rows_of(data_dir, scale, f'SELECT count(DISTINCT "{c}") FROM immunization')[0][0]
        assert abs(got[c] - n) <= 0.05 * n, c


def test_note_length_quantiles_rank_error(spark, data_dir):
    got = {r["q"]: r["length"] for r in B.approx_note_length_quantiles(spark, f"{data_dir}/sf0.01").collect()}
    lengths = sorted(r[0] for r in rows_of(data_dir, "sf0.01", "SELECT length(patient_notes) FROM immunization WHERE patient_notes IS NOT NULL"))
    n = len(lengths)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_frequent_values(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {(r["column_name"], r["value"]): r["approx_rows"] for r in B.frequent_values_per_column(spark, tables).collect()}
    n = rows_of(data_dir, "sf0.01", "SELECT count(*) FROM immunization")[0][0]
    cols = [r[0] for r in rows_of(data_dir, "sf0.01", "SELECT column_name FROM (DESCRIBE immunization) WHERE column_type = 'VARCHAR'")]
    for c in cols:
        for v, k in rows_of(data_dir, "sf0.01", f'SELECT "{c}", count(*) FROM immunization WHERE "{c}" IS NOT NULL GROUP BY 1'):
            if k >= 0.05 * n:
                assert abs(got[(c, v)] - k) <= 0.01 * n
            elif k <= 0.04 * n:
                assert (c, v) not in got
    assert ("client_id", "000000000") in got


def test_sample_size_within_bounds(spark, data_dir):
    n = rows_of(data_dir, "sf0.1", "SELECT count(*) FROM immunization")[0][0]
    k = B.sample_one_percent(spark, f"{data_dir}/sf0.1").count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_version_is_the_newest_row(spark, data_dir, scale):
    got = B.latest_immunization_version(spark, f"{data_dir}/{scale}").collect()
    newest = dict(rows_of(data_dir, scale, "SELECT immunization_id, max(ingested_at) FROM immunization GROUP BY 1"))
    assert len(got) == len(newest) == len({r["immunization_id"] for r in got})
    for r in got:
        assert r["ingested_at"].replace(tzinfo=None) == newest[r["immunization_id"]].replace(tzinfo=None)


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, scale):
    got = {r["client_id"]: r["cluster_id"] for r in B.client_identity_clusters(spark, f"{data_dir}/{scale}").collect()}
    rows = rows_of(data_dir, scale, "SELECT trim(client_id), replace(client_ssn, '-', '') FROM immunization")
    clients = {c for c, _ in rows if c is not None and c != "000000000"}
    by_ssn = defaultdict(set)
    for c, s in rows:
        if c in clients and s is not None and len(s) == 9 and s.isdigit() and s != "000000000":
            by_ssn[s].add(c)
    pairs = [(min(g), c) for g in by_ssn.values() for c in g]
    assert got == _components(pairs, clients)


def test_connected_components_follow_long_chains(spark):
    from lakestage.operators.graph import connected_components

    # Made-up graph: one chain of 40 nodes, one triangle, one isolated node.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    tri = [("t1", "t2"), ("t2", "t3"), ("t3", "t1")]
    nodes = {x for e in chain + tri for x in e} | {"solo"}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(chain + tri, "src string, dst string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _components(chain + tri, nodes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_exact_rows(spark, data_dir, scale):
    got = B.dedupe_exact_rows(spark, f"{data_dir}/{scale}").collect()
    expected = rows_of(data_dir, scale, "SELECT DISTINCT * FROM immunization")
    assert bag(got) == bag(expected)
    assert Counter(bag(got).values()) == Counter({1: len(expected)})
