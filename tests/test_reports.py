"""Reports over immunization records against plain Python over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
import regex

from lakestage.jobs import landing as L
from lakestage.jobs import reports as RP
from lakestage.jobs.identity import merge_client_registrations

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def rows_of(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT * FROM '{folder}/{name}.parquet'")
    names = [d[0] for d in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def day_of(text):
    for form, shape in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%m/%d/%Y", r"\d\d/\d\d/\d{4}")):
        if text and regex.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None
    return None


def completed(folder):
    """Different current rows of completed doses."""
    rows, latest = rows_of(folder, "immunization"), {}
    for r in rows:
        latest[r["immunization_id"]] = max(r["ingested_at"], latest.get(r["immunization_id"], r["ingested_at"]))
    current = {tuple(r.items()) for r in rows if r["ingested_at"] == latest[r["immunization_id"]]}
    return [r for r in map(dict, current) if (r["status"] or "").strip(" ").lower() == "completed"]


@SCALES
def test_value_formats(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    counts, filled = Counter(), Counter()
    for r in rows_of(folder, "immunization"):
        for c, v in r.items():
            if v is not None and c != "ingested_at":
                counts[c, regex.sub(r"[\p{L}\p{M}]+", "A", regex.sub("[0-9]", "9", v))] += 1
                filled[c] += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in RP.value_formats_per_column(spark, folder).collect()}
    assert got == {k: (n, n / filled[k[0]]) for k, n in counts.items()}


@SCALES
def test_renamed_columns(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"

    def plain(v):
        return v if isinstance(v, dt.datetime) else (str(v).strip(" ").lower() or None) if v is not None else None

    held = defaultdict(set)
    for r in rows_of(folder, "immunization"):
        for c, v in r.items():
            held[c].add(plain(v))
    registry, want = rows_of(folder, "client_registry"), {}
    for c in registry[0]:
        values = [v for r in registry if (v := plain(r[c])) is not None]
        scores = {t: sum(v in some for v in values) / len(values) for t, some in held.items()}
        best = max(scores, key=scores.get)
        want[c] = (best if scores[best] >= 0.5 else None, scores[best])
    assert {r[0]: tuple(r)[1:] for r in RP.map_renamed_columns(spark, folder).collect()} == want


def test_columns_without_values_have_no_counterpart(spark):
    export = spark.createDataFrame([(None, " ", "x"), (None, "", "y")], "a string, b string, c string")
    layout = spark.createDataFrame([("X", "x", None), ("q", "z", None)], "d string, e string, a string")
    assert sorted(map(tuple, RP.match_columns(export, layout).collect())) == [("a", None, 0.0), ("b", None, 0.0), ("c", "d", 0.5)]


@SCALES
def test_weekly_doses(spark, data_dir, scale):
    folder, weeks = f"{data_dir}/{scale}", defaultdict(Counter)
    for r in completed(folder):
        if day := day_of(r["administration_date"]):
            weeks[r["administered_at"]][day - dt.timedelta(day.weekday())] += 1
    want = set()
    for site, n in weeks.items():
        week, total = min(n), 0
        while week <= max(n):
            total += n[week]
            want.add((site, week, n[week], total))
            week += dt.timedelta(7)
    got = [tuple(r) for r in RP.weekly_doses_by_site(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@SCALES
def test_recall_contacts(spark, data_dir, scale):
    folder, dates = f"{data_dir}/{scale}", defaultdict(set)
    for r in completed(folder):
        client, lot, day = (r["client_id"] or "").strip(" "), (r["lot_number"] or "").strip(" ").upper(), day_of(r["administration_date"])
        if regex.fullmatch("[0-9]{9}", client) and client != "000000000" and lot and day and r["vaccine_code"] is not None:
            dates[lot, client].add(day)
    people = {c: p for p in merge_client_registrations(spark, folder).collect() for c in p["client_ids"]}
    got = {(r["lot"], r["client_id"]): r for r in RP.lot_recall_contacts(spark, folder).collect()}
    assert {k: r["dose_dates"] for k, r in got.items()} == {k: sorted(d) for k, d in dates.items()}
    for (_, client), r in got.items():
        person = people.get(int(client))
        assert all(r[c] == (person and person[c]) for c in ("person_id", "first_name", "phone", "city", "zip_code"))


def test_client_index_leads_to_all_records(spark, scratch):
    from pathlib import Path

    # Files made up for the test.
    folder = Path(scratch) / "zone" / "bronzehealth" / "immunization"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("client_id,status\n100000001,x\n 100000001 ,y\n000000000,z\n12,z\n")
    (folder / "b.csv").write_text("status,client_id\nx,100000002\n")
    (folder / "c.csv").write_text("status,client_id\nx,100000002\nw,100000001\n")
    zone = L.LandingZone(spark, f"{scratch}/zone")
    index = L.client_file_index(zone, f"{scratch}/index")
    at = "bronzehealth/immunization"
    assert sorted(map(tuple, index.collect())) == [
        ("100000001", f"{at}/a.csv", 2), ("100000001", f"{at}/c.csv", 1), ("100000002", f"{at}/b.csv", 1), ("100000002", f"{at}/c.csv", 1)
    ]
    (folder / "b.csv").unlink()  # not listed for this client, so not missed
    assert sorted(r["status"] for r in L.client_records(zone, index, "100000001").collect()) == ["w", "x", "y"]
