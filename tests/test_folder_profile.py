"""Profiles kept per file against a full profile of the merged records; all files are made up for the tests."""

import os
from pathlib import Path

import pytest

from lakestage.operators.profile import profile_columns
from lakestage.plans.profiles import FolderProfile
from lakestage.sources.landing import find_data_files, read_files_merged


@pytest.fixture
def folder(scratch) -> Path:
    root = Path(scratch) / "zone"
    (root / "l1").mkdir(parents=True)
    (root / "l1/a.csv").write_text('id,name,note\n1,Ann,"two\nlines"\n2,,""\n')
    (root / "l1/b.csv").write_text("ID,it's,name\n3,x,Éva\n3,x,Éva\n")
    (root / "l1/c.csv").write_text("id,empty\n")
    (root / "_SUCCESS").write_text("")
    return root


def full(spark, folder):
    """Position, name, non-missing and distinct values, smallest, largest and longest of every column, from all records."""
    records = read_files_merged(spark, find_data_files(spark, str(folder)), str(folder))
    rows = records.collect()
    counts = {r["column_name"]: (r["position"], r["non_missing"]) for r in profile_columns(records).collect()}
    out = []
    for i, c in enumerate(records.columns):
        values = [r[i] for r in rows if r[i] is not None]
        longest = max(map(len, values), default=None)
        out.append((counts[c][0], c, counts[c][1], len(set(values)), min(values, default=None), max(values, default=None), longest))
    return out


def stored(profile):
    rows = profile.read().orderBy("position").collect()
    return [(r["position"], r["column_name"], r["non_missing"], r["approx_distinct"], r["smallest"], r["largest"], r["longest"]) for r in rows]


def names(files):
    return sorted(Path(r["path"]).name for r in files.collect())


def test_profile_follows_its_folder(spark, scratch, folder):
    profile = FolderProfile(spark, str(folder), f"{scratch}/profile")
    assert profile.read().count() == 0
    assert names(profile.update()) == ["a.csv", "b.csv", "c.csv"]
    assert stored(profile) == full(spark, folder)
    assert names(profile.update()) == [] and len(profile.profiles.loads()) == 1

    (folder / "l1/d.csv").write_text("id,later\n10,z\n")
    (folder / "l1/a.csv").write_text("id,name\n7,Bo\n")
    assert names(profile.update()) == ["a.csv", "d.csv"]
    assert stored(profile) == full(spark, folder)
    (folder / "l1/b.csv").unlink()
    assert names(profile.update()) == []
    assert stored(profile) == full(spark, folder)


def test_known_files_are_not_opened(spark, scratch, folder):
    profile = FolderProfile(spark, str(folder), f"{scratch}/profile")
    profile.update()
    before = stored(profile)
    # Other bytes under the same length and time show whether the file is read again.
    file = folder / "l1/b.csv"
    times = file.stat()
    file.write_bytes(b"\xff" * times.st_size)
    os.utime(file, ns=(times.st_atime_ns, times.st_mtime_ns))
    (folder / "l1/e.csv").write_text("id\n3\n")
    assert names(profile.update()) == ["e.csv"]
    after = stored(profile)
    assert after[0][2] == before[0][2] + 1 and after[0][3] == before[0][3] and after[1:] == before[1:]
