"""Landing-zone jobs against a plain-Python reading of the same files."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakestage.jobs import landing as L
from lakestage.layout import KNOWN_COLUMNS, MISSING_TOKENS
from lakestage.sources.landing import file_headers

import landing_reference as R
from helpers import bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def zone_case(request, spark, data_dir):
    from lakestage.session import fresh_dir

    rows = R.load_rows(f"{data_dir}/{request.param}")
    root = fresh_dir(spark, "landing-test")
    R.write_files(rows, root.removeprefix("file:"))
    return L.LandingZone(spark, root), rows


def test_merged_records_match_python_csv(zone_case):
    zone, rows = zone_case
    got = zone.records()
    cols = got.columns
    expected = Counter()
    for _, _, _, _, recs in R.merged(rows):
        for rec in recs:
            expected[tuple(rec.get(c) for c in cols)] += 1
    assert bag(got.collect()) == expected
    union = {h for _, _, header, _, _ in R.merged(rows) for h in header}
    assert set(cols) == union


def test_row_index_is_dense_and_in_file_order(zone_case):
    zone, rows = zone_case
    got = L.landing_row_index(zone)
    cols = [c for c in got.columns if c != "row_index"]
    ordered = [tuple(rec.get(c) for c in cols) for *_, recs in R.merged(rows) for rec in recs]
    result = sorted(got.collect(), key=lambda r: r["row_index"])
    assert [r["row_index"] for r in result] == list(range(len(ordered)))
    assert [tuple(r[c] for c in cols) for r in result] == ordered


def test_rows_per_file_and_ragged_records(zone_case, scratch):
    zone, rows = zone_case
    loads = zone.spark.createDataFrame([(p, l) for p, l, _, _ in rows], "path string, load_id long")
    got = {r["path"]: r for r in L.rows_per_landing_file(zone, loads).collect()}
    ragged = {(r["path"], r["record_number"]): r for r in L.quarantine_ragged_rows(zone, scratch).collect()}
    expected_ragged = {}
    for path, load_id, header, records, _ in R.merged(rows):
        assert got[path]["records"] == len(records)
        assert got[path]["header_columns"] == len(header)
        assert got[path]["load_id"] == load_id
        for i, r in enumerate(records, start=1):
            if len(r) != len(header):
                expected_ragged[(path, i)] = (len(header), len(r))
    assert len(got) == len(R.merged(rows))
    assert {k: (v["expected_fields"], v["actual_fields"]) for k, v in ragged.items()} == expected_ragged
    side = zone.spark.read.csv(scratch, header=True, multiLine=True, escape="\"")
    assert side.count() == len(expected_ragged)


def test_header_drift_and_drop_list_audit(zone_case):
    zone, rows = zone_case
    got = {r["path"]: r for r in L.header_drift_report(zone).collect()}
    files = R.merged(rows)
    contents = {p: c for p, _, _, c in rows}
    for path, _, header, _, _ in files:
        r = got[path]
        raw = R.parse(contents[path])[0]
        assert r["header_columns"] == len(header)
        assert r["missing_known"] == sorted(set(KNOWN_COLUMNS) - set(header))
        assert r["extra_columns"] == sorted(set(header) - set(KNOWN_COLUMNS))
        pos = [KNOWN_COLUMNS.index(h) for h in header if h in KNOWN_COLUMNS]
        assert r["reordered"] == (pos != sorted(pos))
        assert r["has_bom"] == contents[path].startswith("﻿")
        original = contents[path].removeprefix("﻿").split("\n", 1)[0]
        assert r["upper_case"] == (original != original.lower())
        assert len(raw) == len(header)
    audit = {r["column_name"]: r for r in L.drop_list_audit(zone).collect()}
    assert set(audit) == set(KNOWN_COLUMNS)
    for c in KNOWN_COLUMNS:
        with_it = sum(1 for _, _, h, _, _ in files if c in h)
        assert (audit[c]["files_with"], audit[c]["files_without"]) == (with_it, len(files) - with_it)


def test_listing_and_ignored_files(zone_case):
    zone, rows = zone_case
    listed = {r["path"]: r for r in L.list_landing_files(zone).collect()}
    assert set(listed) == {p for p, _, _, _ in rows}
    for p, _, modified, content in rows:
        assert listed[p]["length"] == len((content or "").encode("utf-8"))
    ignored = {r["path"]: r["reason"] for r in L.ignored_landing_files(zone).collect()}
    expected = {}
    for p, _, _, c in rows:
        if p.rsplit("/", 1)[-1].startswith("_"):
            expected[p] = "marker"
        elif not c:
            expected[p] = "empty"
    assert ignored == expected


def test_inferred_types_and_token_census(zone_case):
    zone, rows = zone_case
    files = R.merged(rows)
    cols = sorted({h for _, _, header, _, _ in files for h in header})
    values = {c: [rec.get(c) for *_, recs in files for rec in recs] for c in cols}
    got = {r["column_name"]: r["inferred_type"] for r in L.infer_landing_types(zone).collect()}
    assert got == {c: R.infer(values[c]) for c in cols}
    census = {(r["column_name"], r["token"]): r["occurrences"] for r in L.missing_token_census(zone).collect()}
    expected = Counter()
    for c in cols:
        for v in values[c]:
            if v is None or (v in MISSING_TOKENS and v != ""):
                expected[(c, v)] += 1
    assert census == dict(expected)


def test_type_conflicts(zone_case):
    zone, rows = zone_case
    files = R.merged(rows)
    per_col = {}
    for *_, recs in files:
        header = recs[0].keys() if recs else []
        for c in header:
            vals = [r.get(c) for r in recs]
            if any(v is not None and v not in MISSING_TOKENS for v in vals):
                per_col.setdefault(c, set()).add(R.infer(vals))
    expected = {c: sorted(t) for c, t in per_col.items() if len(t) > 1}
    got = {r["column_name"]: r["file_types"] for r in L.schema_type_conflicts(zone).collect()}
    assert got == expected


def test_stage_landing_dataset_reads_back(zone_case, scratch):
    from lakestage.sources.lake import Lake

    zone, rows = zone_case
    out = L.stage_landing_dataset(zone, Lake(zone.spark, scratch))
    assert out.columns[:2] == ["immunization_id", "client_id"]
    assert out.columns[-2:] == ["client_full_name", "Address"]
    expected = Counter()
    for *_, recs in R.merged(rows):
        for rec in recs:
            first, last = rec.get("client_first_name"), rec.get("client_last_name")
            expected[(rec.get("immunization_id"), None if first is None or last is None else f"{first} {last}")] += 1
    got = Counter((r["immunization_id"], r["client_full_name"]) for r in out.collect())
    assert got == expected


def test_replay_load_log_matches_reference_sql(spark, data_dir):
    from helpers import duck

    tables = f"{data_dir}/sf0.1"
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    log = spark.read.parquet(f"{tables}/load_log.parquet")
    got = L.replay_load_log(files, log)
    cols, expected = duck(L.REPLAY_LOAD_LOG_SQL, tables, ["landing_files", "load_log"])
    assert got.columns == cols
    assert bag(got.collect()) == bag(expected)
    assert F is not None


def _typed(v, t):
    if v is None or v in MISSING_TOKENS:
        return None
    return int(v) if t == "bigint" else float(v) if t == "double" else v


def test_typed_scan_converts_each_column_to_its_type(zone_case):
    zone, rows = zone_case
    files = R.merged(rows)
    got = L.typed_landing_scan(zone)
    cols = got.columns
    values = {c: [rec.get(c) for *_, recs in files for rec in recs] for c in cols}
    types = {c: R.infer(values[c]) for c in cols}
    assert {f.name: f.dataType.simpleString() for f in got.schema} == types
    expected = Counter()
    for *_, recs in files:
        for rec in recs:
            expected[tuple(_typed(rec.get(c), types[c]) for c in cols)] += 1
    assert bag(got.collect()) == expected


def test_typed_file_stacking_widens_like_per_file_typed_frames(zone_case):
    zone, rows = zone_case
    files = R.merged(rows)
    got = L.typed_file_stacking(zone)
    cols = got.columns
    per_file = []
    col_types = {}
    for *_, recs in files:
        present = set(recs[0]) if recs else set()
        ftypes = {}
        for c in present:
            vals = [r.get(c) for r in recs]
            if any(v is not None and v not in MISSING_TOKENS for v in vals):
                ftypes[c] = R.infer(vals)
                col_types.setdefault(c, set()).add(ftypes[c])
        per_file.append((recs, ftypes))
    widened = {c: "string" if "string" in t else "double" if "double" in t else "bigint" for c, t in col_types.items()}

    def render(v, file_type, target):
        if v is None or v in MISSING_TOKENS:
            return None
        if target == "string":
            if file_type == "bigint":
                return str(int(v))
            if file_type == "double":
                return repr(float(v)) if "e" not in repr(float(v)) else None
            return v
        return int(v) if target == "bigint" else float(v)

    expected = Counter()
    for recs, ftypes in per_file:
        for rec in recs:
            expected[tuple(render(rec.get(c), ftypes.get(c, "string"), widened.get(c, "string")) for c in cols)] += 1
    assert bag(got.collect()) == expected


def test_type_conflicts_and_typed_stacking_on_made_up_files(spark, scratch):
    import os

    # Made-up landing files: zip_code is digits in one file and text in another; score-like column
    # po_box is integral in one file and decimal in another.
    folder = f"{scratch}/bronzehealth/immunization"
    os.makedirs(f"{folder}/l1")
    os.makedirs(f"{folder}/l2")
    with open(f"{folder}/l1/a.csv", "w") as f:
        f.write("immunization_id,zip_code,po_box\n1,02134,7\n2,NA,8\n")
    with open(f"{folder}/l2/b.csv", "w") as f:
        f.write("immunization_id,zip_code,po_box\n3,4D,1.5\n")
    zone = L.LandingZone(spark, scratch)
    got = {r["column_name"]: (r["file_types"], r["widened_type"]) for r in L.schema_type_conflicts(zone).collect()}
    assert got == {"zip_code": (["bigint", "string"], "string"), "po_box": (["bigint", "double"], "double")}
    stacked = L.typed_file_stacking(zone)
    types = {f.name: f.dataType.simpleString() for f in stacked.schema}
    assert types == {"immunization_id": "bigint", "zip_code": "string", "po_box": "double"}
    rows = sorted((r["immunization_id"], r["zip_code"], r["po_box"]) for r in stacked.collect())
    assert rows == [(1, "2134", 7.0), (2, None, 8.0), (3, "4D", 1.5)]


def test_headers_with_blank_and_repeated_names(spark, scratch):
    import os

    # Made-up file: a trailing comma in the header and a repeated name.
    folder = f"{scratch}/bronzehealth/immunization"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write('immunization_id,note,NOTE,\n1,"x, y",z,w\n')
    recs = L.LandingZone(spark, scratch).records()
    assert recs.columns == ["immunization_id", "note", "note_1", "_c3"]
    assert tuple(recs.first()) == ("1", "x, y", "z", "w")


def test_staging_a_subset_keeps_the_dataset_columns(spark, scratch):
    import os

    from lakestage.sources.lake import Lake

    # Made-up files: only the second carries facility_code.
    folder = f"{scratch}/zone/bronzehealth/immunization"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("immunization_id,client_id\n1,100000001\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("immunization_id,client_id,facility_code\n2,100000002,F1\n")
    zone = L.LandingZone(spark, f"{scratch}/zone")
    only_a = zone.data_files().where(F.col("path").endswith("/a.csv"))
    out = L.stage_landing_dataset(zone, Lake(spark, f"{scratch}/silver"), files=only_a)
    assert out.columns == ["immunization_id", "client_id", "facility_code", "client_full_name", "Address"]
    assert [tuple(r) for r in out.collect()] == [("1", "100000001", None, None, None)]


def test_many_headers_and_odd_paths_in_one_scan(spark, scratch):
    # Made-up files: 30 headers, folders with characters that URLs encode, a blank and a repeated column name.
    folder = Path(scratch) / "bronzehealth" / "immunization"
    for i in range(30):
        day = folder / f"load é {i}%20+#"
        day.mkdir(parents=True)
        names = ["city", f"extra_{i}", "status"] if i % 2 else ["status", f"extra_{i}", "city"]
        values = ["Elmton", str(i), "done"] if i % 2 else ["done", str(i), "Elmton"]
        (day / "part 0.csv").write_text(",".join(names) + "\n" + (",".join(values) + "\n") * 2)
    (folder / "last.csv").write_text("city,,city\nElmton,x,y\n")
    zone = L.LandingZone(spark, scratch)
    rows = zone.records()
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("csv") == 1
    got = rows.collect()
    assert len(got) == 61 and {r["city"] for r in got} == {"Elmton"}
    assert sorted(r["extra_7"] for r in got if r["extra_7"]) == ["7", "7"]
    assert [(r["_c1"], r["city_1"]) for r in got if r["_c1"]] == [("x", "y")]
    assert sorted(r["records"] for r in L.rows_per_landing_file(zone).collect()) == [1] + [2] * 30


def test_row_index_survives_other_file_packing(spark, scratch):
    folder = Path(scratch) / "bronzehealth" / "immunization"
    folder.mkdir(parents=True)
    for i in range(40):
        (folder / f"part-{i:02d}.csv").write_text("status\n" + "".join(f"{i * 5 + k}\n" for k in range(5)))
    indexed = L.landing_row_index(L.LandingZone(spark, scratch))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
        got = indexed.select("status", "row_index").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["row_index"], int(r["status"])) for r in got) == [(n, n) for n in range(200)]


def test_python_holds_few_headers_at_once(tmp_path):
    for i in range(450):
        (tmp_path / f"{i}.csv").write_text("a,b\n1,2\n")
    paths = pd.DataFrame({"path": [f"file:{tmp_path}/{i}.csv" for i in range(450)]})

    class Files:
        """Runs the function of a Python stage on one batch of paths."""

        def select(self, _):
            return self

        def mapInPandas(self, function, _):
            return list(function(iter([paths])))

    found = file_headers(Files(), str(tmp_path))
    assert [len(f) for f in found] == [200, 200, 50]
    assert list(pd.concat(found)["path"]) == list(paths["path"])
