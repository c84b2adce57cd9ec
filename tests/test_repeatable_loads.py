"""Loads that are repeated or die, and a staged dataset that follows its landing folder; all files are made up for the tests."""

from collections import Counter
from pathlib import Path

import pytest

from lakestage.jobs import landing as L
from lakestage.plans.mirror import StagedMirror
from lakestage.sources.committed import CommittedDataset


class Dying(CommittedDataset):
    def _complete(self, load):
        raise InterruptedError


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_loads_count_once_and_only_when_complete(spark, scratch):
    rows = lambda *i: spark.createDataFrame([(x,) for x in i], "id long")
    dataset = CommittedDataset(spark, scratch)
    assert dataset.read() is None and dataset.loads() == []
    assert dataset.load(rows(1, 2), "a") and not dataset.load(rows(1, 2), "a")
    with pytest.raises(InterruptedError):
        Dying(spark, scratch).load(rows(9), "b")
    assert ids(dataset.read()) == [1, 2]
    assert dataset.load(rows(3, 3), "b, ü/%")
    seen_before_reload = dataset.read()
    with pytest.raises(InterruptedError):
        Dying(spark, scratch).load(rows(9), "c", full_reload=True)
    assert ids(dataset.read()) == [1, 2, 3, 3]
    # A full reload may read what it replaces, and readers that have begun keep the old contents.
    assert dataset.load(dataset.read().where("id > 1"), "c", full_reload=True)
    assert ids(dataset.read()) == [2, 3, 3] and ids(seen_before_reload) == [1, 2, 3, 3]
    assert not dataset.load(rows(1, 2), "a") and dataset.load(rows().withColumnRenamed("id", "other"), "d")
    assert ids(dataset.read()) == [2, 3, 3]
    assert [load.load_id for load in dataset.loads()] == ["a", "b, ü/%", "c", "d"]


def test_many_loads_are_written_at_once_and_count_in_turn(spark, scratch):
    rows = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 30), (9, 90)], "load_id long, id long")
    dataset = CommittedDataset(spark, scratch)
    attempts = dataset.write_loads(rows, ["1", "2", "3", "4"])
    assert dataset.read() is None
    assert dataset.complete_loads([("1", False), ("1", False), ("4", False), ("2", False)], attempts) == [True, False, True, True]
    before = dataset.read()
    assert before.columns == ["load_id", "id"] and ids(before) == [10, 10, 20]
    with pytest.raises(InterruptedError):
        Dying(spark, scratch).complete_loads([("2", False), ("3", True)], attempts)
    assert ids(dataset.read()) == [10, 10, 20]
    assert dataset.complete_loads([("3", True), ("1", False)], attempts) == [True, False]
    assert ids(dataset.read()) == [30] and ids(before) == [10, 10, 20]
    assert not dataset.load(rows, "3") and dataset.load(rows.where("id = 90"), "5") and ids(dataset.read()) == [30, 90]


def test_mirror_follows_its_folder(spark, scratch):
    folder = Path(scratch) / "zone" / "bronzehealth" / "immunization"
    (folder / "l1").mkdir(parents=True)
    write = lambda name, text: (folder / name).write_text(text)
    names = "immunization_id,client_first_name,client_last_name"
    write("l1/a.csv", f"{names}\n1,Ann,Lee\n2,Bo,Ray\n")
    write("l1/b.csv", f"{names},extra\n3,Cy,Poe,x\n")
    write("l1/c.csv", f"{names}\n4,Di,Fox\n")
    write("l1/_SUCCESS", "")
    mirror = StagedMirror(spark, str(folder), f"{scratch}/mirror")

    def run():
        changes = {r["path"][-5]: r["change"] for r in mirror.run().collect()}
        zone = L.LandingZone(spark, f"{scratch}/zone")
        want = L.stage_records(zone.records(required=L.KNOWN_COLUMNS))
        got = mirror.read()
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
        assert sum(r["rows"] for r in mirror.listing().collect()) == got.count()
        return changes

    assert run() == dict.fromkeys("abc", "added")
    write("l1/a.csv", f"{names}\n1,Ann,Lee\n2,Bo,Roy\n")  # corrected, of the same length
    (folder / "l1/b.csv").unlink()
    write("l1/d.csv", f"{names}\n5,Ed,Kay\n5,Ed,Kay\n")
    write("l1/c.csv", f"{names}\n4,Di,Fox\n")  # written again, unchanged
    assert run() == {"a": "changed", "b": "removed", "c": "unchanged", "d": "added"}
    loads = len(mirror.rows.loads()), len(mirror.listings.loads())
    assert run() == dict.fromkeys("acd", "unchanged")
    assert loads == (len(mirror.rows.loads()), len(mirror.listings.loads()))
    for path in folder.glob("l1/*.csv"):
        path.unlink()
    assert set(mirror.run().toPandas()["change"]) == {"removed"} and mirror.read().count() == 0
