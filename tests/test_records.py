"""Corrected records and merged registrations, on small made-up rows and on the tables' own laws."""

import datetime as dt
from collections import defaultdict

import pytest

from lakestage.jobs import identity, records

REGISTRY = (
    "client_id bigint, first_name string, last_name string, birth_date date, street_address string, city string,"
    " state string, zip_code string, phone string, registered_at timestamp"
)


def registration(i, first, last, birth, street, phone, day=1):
    born = birth and dt.date.fromisoformat(birth)
    return (i, first, last, born, street, "Elmton", "MA", "02134", phone, dt.datetime(2026, 1, day))


def test_registrations_of_one_person_are_merged(spark):
    # Made-up people: 1-4 are one person with slips and moves, 5 a twin, 6 a parent, 7 and 8 nearly empty.
    rows = [
        registration(1, "Renée", "Okafor", "1980-05-14", "12 Elm St", "(617) 555-0101", 1),
        registration(2, "rene", "Okafro ", "1980-05-14", "9 Oak Ave", None, 5),
        registration(3, "Renee", "Okafor", "1980-05-24", "12 Elm St", "617.555.0101", 3),
        registration(4, "Renee", "Okafor", "1900-01-01", " ", "617-555-0101", 9),
        registration(5, "Tobias", "Okafor", "1980-05-14", "12 Elm St", "617.555.0101"),
        registration(6, "Amara", "Okafor", "1952-02-02", "12 Elm St", "617.555.0101"),
        registration(7, None, "", None, None, None),
        registration(8, None, "", None, None, None),
    ]
    got = {r["person_id"]: r for r in identity.client_master(spark.createDataFrame(rows, REGISTRY)).collect()}
    assert {k: r["client_ids"] for k, r in got.items()} == {1: [1, 2, 3, 4], 5: [5], 6: [6], 7: [7], 8: [8]}
    one = got[1]
    assert (one["first_name"], one["phone"]) == ("Renee", "617-555-0101")
    assert (one["birth_date"], one["street_address"]) == (dt.date(1980, 5, 14), "9 Oak Ave")
    assert got[7]["last_name"] is None and got[7]["city"] is None


def test_copies_of_a_registration_cost_one_link_each(spark):
    rows = [registration(i, "Ana", "Reyes", "1990-01-02", "1 Elm St", "617 555 0102") for i in range(300)]
    links = identity.near_duplicates(spark.createDataFrame(rows, REGISTRY)).collect()
    assert sorted(tuple(r) for r in links) == [(i, 0) for i in range(1, 300)]


def test_a_phone_on_many_registrations_still_links_namesakes(spark):
    # Made-up people: one registered 60 times and once more after a move, and another one with the same number.
    rows = [registration(i, "Ana", "Reyes", "1990-01-02", "1 Elm St", "617 555 0102") for i in range(60)]
    rows += [registration(60, "Ana", "Reyes", None, "7 Oak Ave", "617 555 0102"), registration(61, "Omar", "Haddad", None, "8 Oak Ave", "617 555 0102")]
    links = identity.near_duplicates(spark.createDataFrame(rows, REGISTRY)).collect()
    assert sorted(tuple(r) for r in links) == [(i, 0) for i in range(1, 61)]


def test_every_pair_of_one_person_is_compared(spark):
    # Made-up people, two registrations each: the slips and moves leave few details equal.
    rows = [
        registration(1, "Renee", "Okafor", "1980-05-14", "12 Elm St", None),
        registration(2, "Renee", "Okafr", "1900-01-01", "12 Elm St", None),  # birth date unknown, slip in the last name
        registration(3, "Tobias", "Lindqvist", "1971-03-02", None, "617 555 0103"),
        registration(4, "Tobias", "Lindkvist", None, None, "617 555 0103"),
        registration(5, "Amara", "Reyes", "1962-02-02", "3 Oak Ave", None),
        registration(6, "Amarra", "Reyes", "1952-02-02", "3 Oak Ave", None),  # slips in the birth year and the first name
        registration(7, "Karim", "Haddad", "1990-07-08", "5 Ash Rd", None),
        registration(8, "Carim", "Addad", "1990-07-08", "8 Fir Rd", None),  # both initials changed, after a move
        registration(9, "Milan", "Novak", "1985-11-12", "1 Bay Rd", None),
        registration(10, "Nilam", "Novac", "1985-11-12", "2 Bay Rd", None),  # letters swapped across the first name
    ]
    links = identity.near_duplicates(spark.createDataFrame(rows, REGISTRY)).collect()
    assert sorted(tuple(r) for r in links) == [(i + 1, i) for i in range(1, 10, 2)]


def test_blocks_carry_ids_only(spark):
    # Made-up profiles: the first two share a birth date and nearly a first name.
    rows = [(1, "anna", "lee", "1990-01-01", None, None), (2, "ana", "ray", "1990-01-01", None, None), (3, "bo", "lee", "1990-01-01", None, None)]
    met = identity.meetings(spark.createDataFrame(rows, "id long, first string, last string, birth string, street string, phone string"))
    assert [tuple(r) for r in met.collect()] == [(2, 1)]
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert all("last" not in line for line in plan.splitlines() if "Join" in line)


def test_only_alike_last_names_are_looked_up(spark):
    # Made-up profiles with one birth date and first name; the last names are one slip from the first, unknown, or others.
    last = ["marlow", "marlo", "marloww", "martow", "malrow", "zarlow", None, "benting", "quish", "oduya"]
    rows = [(i, "anna", name, "1990-01-01", None, None) for i, name in enumerate(last)]
    profiles = spark.createDataFrame(rows, "id long, first string, last string, birth string, street string, phone string")
    met = {tuple(r) for r in identity.meetings(profiles, alike=True).collect()}
    assert {(i, 0) for i in range(1, 7)} <= met  # no pair that may be one person is lost
    assert {(i, 6) for i in range(7, 10)} <= met
    assert not {(i, j) for i, j in met if i > 6 and j != 6}


def test_every_registration_is_in_one_person(spark, data_dir):
    people = identity.merge_client_registrations(spark, f"{data_dir}/sf0.01").collect()
    ids = [i for p in people for i in p["client_ids"]]
    registry = spark.read.parquet(f"{data_dir}/sf0.01/client_registry.parquet")
    assert sorted(ids) == sorted(r[0] for r in registry.select("client_id").collect())
    assert all(p["person_id"] == p["client_ids"][0] for p in people)
    assert len(people) < len(ids)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_lead_from_the_first_version_to_the_last(spark, data_dir, scale):
    rows = spark.read.parquet(f"{data_dir}/{scale}/immunization.parquet")
    versions = defaultdict(dict)
    for r in (r.asDict() for r in rows.collect()):
        one = versions[r.pop("immunization_id")].setdefault(r.pop("ingested_at"), {})
        for c, v in r.items():
            one[c] = max([x for x in (one.get(c), v) if x is not None], default=None)
    expected = set()
    for i, of in versions.items():
        times = sorted(of)
        for a, b in zip(times, times[1:]):
            expected |= {(i, b, c, of[a][c], of[b][c]) for c in of[a] if of[a][c] != of[b][c]}
    got = [tuple(r) for r in records.change_log(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_research_copy_names_no_client(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    source = spark.read.parquet(f"{tables}/immunization.parquet")
    copy = records.release_deidentified_records(spark, tables, scratch, secret=b"made up for this test")
    assert copy.count() == records.current_rows(source.dropDuplicates()).count()
    rows = copy.collect()
    assert max(r["age"] for r in rows if r["age"] is not None) <= 90
    assert {len(r["client_key"]) for r in rows if r["client_key"]} == {64}
    areas = defaultdict(set)
    for r in rows:
        areas[r["zip3"]].add(r["client_key"])
    assert all(len(keys - {None}) >= 5 for area, keys in areas.items() if area not in (None, "000"))
    clients = {r[0].strip() for r in source.select("client_id").where("client_id is not null").collect()} - {"000000000", ""}
    assert not clients & {r["client_key"] for r in rows}
    plan = records.deidentified(source, b"hidden-word")._jdf.queryExecution().toString()
    assert "hidden-word" not in plan
