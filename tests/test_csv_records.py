"""CSV files cut into records by many tasks against Python's csv module, on files made up for the tests."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakestage.sources.landing import find_data_files, ragged_records, read_files_indexed, read_files_merged
from lakestage.sources.records import count_ranges, csv_records, file_ranges

FIELDS = ["", "a", "Zoë 漢字 🙂", "x, y", 'say "hi"', "two\nlines", "\r\nblank\r\n\r\nlines\n", "  outer  ", '"', ",", "\n", "long " * 40]


def write(path: Path, rng: random.Random, rows: int, bom: str = "", end: str = "\r\n", last: bool = True) -> list[list[str]]:
    """A headered file of random fields with some empty lines in it; returns its data records."""
    records = [[rng.choice(FIELDS) for _ in range(3)] for _ in range(rows)]
    records = [r if any(r) else ["a", *r[1:]] for r in records]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["one", "two", "three"])
    for r in records:
        writer.writerow(r)
        if rng.random() < 0.1:
            out.write(end)
    text = out.getvalue()
    path.write_bytes((bom + (text if last else text.rstrip("\r\n") if not text.endswith('"' + end) else text[: -len(end)])).encode())
    return records


@pytest.mark.parametrize("range_bytes", [7, 64, 1000, 1 << 20])
def test_ranges_give_the_records_of_a_whole_read(spark, scratch, range_bytes):
    rng, want = random.Random(range_bytes), {}
    folder = Path(scratch)
    folder.mkdir()
    for i in range(12):
        path = folder / f"part-{i:02d}.csv"
        want[f"file:{path}"] = write(path, rng, 40 if range_bytes == 7 else 300, "﻿" * (i % 2), ["\n", "\r\n"][i % 3 == 0], i % 4 > 0)
    (folder / "header-only.csv").write_text("one,two,three")
    files = find_data_files(spark, scratch).checkpoint()
    got: dict[str, list] = {p: [] for p in want}
    for r in sorted(csv_records(files, scratch, range_bytes).collect()):
        got[r["path"]].append((r["number"], next(csv.reader(io.StringIO(r["record"], newline="")))))
    assert got == {p: list(enumerate(records, 1)) for p, records in want.items()}
    counts = count_ranges(file_ranges(files, range_bytes), scratch).groupBy("path").agg(F.sum("records").alias("n"))
    assert {r["path"]: r["n"] - 1 for r in counts.collect()} == {p: len(r) for p, r in want.items()} | {f"file:{folder}/header-only.csv": 0}


def test_large_file_is_read_by_many_tasks(spark, scratch, monkeypatch):
    from lakestage.sources import records

    monkeypatch.setattr(records, "TASK_BYTES", 20_000)
    monkeypatch.setattr(records, "RANGE_BYTES", 10_000)
    folder = Path(scratch)
    folder.mkdir()
    want = write(folder / "large.csv", random.Random(1), 8000)
    files = find_data_files(spark, scratch).checkpoint()
    rows = read_files_merged(spark, files, scratch)
    assert rows.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 8
    assert Counter(map(tuple, rows.collect())) == Counter(tuple(v or None for v in r) for r in want)
    indexed = read_files_indexed(spark, files, scratch, "i")
    assert [r[1] or "" for r in sorted(indexed.select("i", "two").collect())] == [r[1] for r in want]
    # Counts move between tasks, records never do: nothing above the step that cuts records deals rows anew.
    plan = indexed._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("MapInArrow")]
    assert not any(step in above for step in ("Window", "Sort", "Repartition", "Aggregate"))


def test_an_open_quote_ends_with_its_file(spark, scratch):
    folder = Path(scratch)
    folder.mkdir()
    (folder / "a.csv").write_text('x,y\n1,2\n3,"open\n4,5\n')
    (folder / "b.csv").write_text("x,y\n1\n1,2,3\n\"a,b\",\"c\"\"d\"\n")
    files = find_data_files(spark, scratch)
    got = [(r["path"][-5:], r["number"], r["record"]) for r in csv_records(files, scratch, 5).collect()]
    assert sorted(got)[:2] == [("a.csv", 1, "1,2"), ("a.csv", 2, '3,"open\n4,5')]
    ragged = ragged_records(files.where(F.col("path").endswith("b.csv")), scratch).collect()
    assert [tuple(r)[1:] for r in sorted(ragged)] == [(1, 2, 1, "1"), (2, 2, 3, "1,2,3")]
