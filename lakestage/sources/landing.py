"""Read a multi-file CSV dataset whose headers drift between files.

Spark's CSV reader applies one schema to all files by position, which silently swaps values when two
files order their columns differently. This reader instead:

1. lists the dataset folder (every file, at any depth) and keeps the data files: non-empty files whose
   name does not start with ``_`` or ``.``;
2. reads only the first line of each data file, in parallel, to learn its header;
3. cuts all files into records in parallel, lets Spark's CSV parser split each into numbered columns, and picks its
   values by the positions that its file's header gives to the names.

The plan stays the same however many headers there are. Quoted line breaks are kept, and large files are read by many tasks.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.layout import KNOWN_COLUMNS
from lakestage.operators.indexing import prefix_sum
from lakestage.session import CSV_READ_OPTIONS, work_root
from lakestage.sources.files import (
    filesystem,
    inner_path_of,
    is_hidden_name,
    read_first_line,
)
from lakestage.sources.records import count_ranges, csv_records, file_ranges

# Names of the bookkeeping columns the reader can add.
SOURCE_FILE = "_source_file"
SCAN_ORDER = "_scan_order"

HEADERS_AT_ONCE = 200  # held by a Python worker; a header has dozens of names

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("header_names", T.ArrayType(T.StringType()), True),
        T.StructField("has_bom", T.BooleanType(), True),
    ]
)


def parse_csv_line(line: str) -> list[str]:
    """Split one CSV line into fields (comma, double-quote quoting)."""
    rows = list(csv.reader(io.StringIO(line, newline="")))
    return rows[0] if rows else []


def data_files(listing: DataFrame) -> DataFrame:
    """Files a dataset read uses: non-empty and not named like a marker or hidden file."""
    return listing.where((F.col("length") > 0) & ~is_hidden_name(F.col("path")))


def find_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files under ``folder`` at any depth, found by Spark's own file index (JVM-side, listed
    in parallel for large folders): ``path``, ``length``, ``modification_time``. File contents are
    not read."""
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    return data_files(found)


def ignored_files(listing: DataFrame) -> DataFrame:
    """Files a dataset read skips, with the reason: ``marker`` for ``_``/``.`` names, else ``empty``."""
    return listing.select(
        "path",
        F.when(is_hidden_name(F.col("path")), F.lit("marker"))
        .when(F.col("length") == 0, F.lit("empty"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())


def file_headers(files: DataFrame, root: str) -> DataFrame:
    """``path``, ``header_names`` (as written, BOM removed) and ``has_bom`` of each file, read in parallel."""

    def sniff(batches):
        filesys, _ = filesystem(root)
        for batch in batches:
            for first in range(0, len(batch), HEADERS_AT_ONCE):
                out = []
                for p in batch["path"].iloc[first : first + HEADERS_AT_ONCE]:
                    line, bom = read_first_line(filesys, inner_path_of(p))
                    out.append((p, parse_csv_line(line.decode("utf-8", errors="replace")), bom))
                yield pd.DataFrame(out, columns=["path", "header_names", "has_bom"])

    return files.select("path").mapInPandas(sniff, HEADER_SCHEMA)


def canonical_order(headers: list[tuple[str, list[str]]], required: list[str] = ()) -> list[str]:
    """Merged column order: the known columns in their export order, then other names by first sighting.

    ``headers`` holds ``(path, lower-case names)``; files are taken in path order. Known columns in
    ``required`` are included even if no header has them.
    """
    seen: dict[str, tuple[str, int]] = {}
    for path, names in sorted(headers):
        for i, n in enumerate(names):
            seen.setdefault(n, (path, i))
    wanted = set(seen) | {c.lower() for c in required}
    known = [c for c in KNOWN_COLUMNS if c in wanted]
    others = sorted((pos, n) for n, pos in seen.items() if n not in set(KNOWN_COLUMNS))
    return known + [n for _, n in others]


@dataclass
class HeaderGroup:
    """Distinct header names in lower case and the first file, by path, that has them."""

    names: tuple[str, ...]
    first_path: str


def group_by_header(headers: DataFrame) -> list[HeaderGroup]:
    """Collect the distinct headers (never file lists or table data)."""
    names = F.transform("header_names", lambda c: F.lower(c)).alias("names")
    rows = headers.select(names, "path").groupBy("names").agg(F.min("path").alias("first")).collect()
    return [HeaderGroup(tuple(r["names"]), r["first"]) for r in rows]


def merged_columns(groups: list[HeaderGroup], required: list[str] = ()) -> list[str]:
    """The merged column order of files with these headers."""
    return canonical_order([(g.first_path, _dedupe_names(g.names)) for g in groups], required)


def _dedupe_names(names: tuple[str, ...]) -> list[str]:
    """Column names for a header: an empty name becomes ``_c<position>`` (as Spark names it) and a
    repeated name gets a numeric suffix."""
    out, seen = [], {}
    for i, n in enumerate(names):
        n = n or f"_c{i}"
        k = n
        while k in seen:
            seen[n] += 1
            k = f"{n}_{seen[n]}"
        seen[k] = 0
        out.append(k)
    return out


def read_files_merged(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    *,
    with_source: bool = False,
    columns: list[str] | None = None,
    required: list[str] | None = None,
    headers: DataFrame | None = None,
    records: DataFrame | None = None,
    broadcast_limit: int = 20_000,
) -> DataFrame:
    """Read the given data files (``path``, ``length``), each by its own header, stacked by lower-case column name.

    A column a file lacks is null for its records; ``required`` names columns that exist (as nulls)
    even when no file has them, placed in their known order. With ``with_source`` the result also carries the
    file path (``_source_file``) and the record's number in its file, from 1 (``_scan_order``). ``headers`` and ``records`` may pass
    the files' headers and their ``csv_records`` where these are already known. The files' column positions are broadcast for
    at most ``broadcast_limit`` files and joined by path beyond.
    """
    if headers is None:
        work_root(spark)
        headers = file_headers(files, root).checkpoint()
    groups = group_by_header(headers)
    order = columns or merged_columns(groups, required or [])
    if not groups:
        fields = [T.StructField(c, T.StringType()) for c in order]
        if with_source:
            fields += [T.StructField(SOURCE_FILE, T.StringType()), T.StructField(SCAN_ORDER, T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    width = max(1, *(len(g.names) for g in groups))
    places = []
    for g in groups:
        at = {n: i + 1 for i, n in enumerate(_dedupe_names(g.names))}
        places.append((list(g.names), [at.get(c) for c in order]))
    known = spark.createDataFrame(places, "names array<string>, _places array<int>")
    lower = F.transform("header_names", lambda c: F.lower(c))
    by_file = headers.select("path", lower.alias("names")).join(F.broadcast(known), "names").select("path", "_places")
    if headers.count() <= broadcast_limit:
        by_file = F.broadcast(by_file)
    if records is None:
        records = csv_records(files, root)
    # Landing files mark a missing value with an empty field, quoted or not.
    options = dict(CSV_READ_OPTIONS, header="false", nullValue="")
    values = F.from_csv("record", ", ".join(f"_p{i} STRING" for i in range(width)), options)
    rows = records.select(F.col("path").alias(SOURCE_FILE), F.col("number").alias(SCAN_ORDER), values.alias("_fields"))
    rows = rows.select(SOURCE_FILE, SCAN_ORDER, F.array(*[f"_fields._p{i}" for i in range(width)]).alias("_values"))
    rows = rows.join(by_file, F.col(SOURCE_FILE) == F.col("path"))
    extra = [SOURCE_FILE, SCAN_ORDER] if with_source else []
    return rows.selectExpr(*[f"get(_values, _places[{i}] - 1) AS {_quote(c)}" for i, c in enumerate(order)], *extra)


def read_files_indexed(
    spark: SparkSession, files: DataFrame, root: str, name: str, *, headers: DataFrame | None = None, broadcast_limit: int = 200_000
) -> DataFrame:
    """``read_files_merged`` with the column ``name``: rows numbered 0..n-1 by file (byte order of the path), then by place in the file.

    Only record counts are added up across files, one row per file; the records stay in the tasks that read them. The first
    index of each file is broadcast for at most ``broadcast_limit`` files and joined by path beyond.
    """
    work_root(spark)
    counted = count_ranges(file_ranges(files), root).checkpoint()
    per_file = counted.groupBy("path").agg((F.sum("records") - 1).alias("_n")).withColumn("_key", F.col("path").cast("binary"))
    first = prefix_sum(per_file, ["_key"], "_n", "_first").select(F.col("path").alias(SOURCE_FILE), "_first")
    first = F.broadcast(first) if first.count() <= broadcast_limit else first
    records = csv_records(files, root, counted=counted)
    rows = read_files_merged(spark, files, root, with_source=True, headers=headers, records=records).join(first, SOURCE_FILE)
    return rows.withColumn(name, F.col("_first") + F.col(SCAN_ORDER) - 1).drop(SOURCE_FILE, SCAN_ORDER, "_first")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dataset_folder(root: str, domain: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{domain}/{dataset}"


def read_landing(
    spark: SparkSession, root: str, domain: str, dataset: str, *, with_source: bool = False
) -> DataFrame:
    """All data files under ``<root>/<domain>/<dataset>/`` at any depth, each read by its own header."""
    folder = dataset_folder(root, domain, dataset)
    return read_files_merged(spark, find_data_files(spark, folder), folder, with_source=with_source)


def ragged_records(files: DataFrame, root: str, headers: DataFrame | None = None) -> DataFrame:
    """Records whose field count differs from their file's header: ``path``, 1-based ``record_number``, both counts and the ``record`` as it stands.

    Spark's CSV parser pads short records and truncates long ones without telling which. So fields are counted by the
    commas that are left once everything in quotes is taken out.
    """
    bare = F.regexp_replace("record", '"[^"]*"', "")
    actual = (F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1).cast("int")
    headers = file_headers(files, root) if headers is None else headers
    expected = headers.select("path", F.size("header_names").alias("expected_fields"))
    found = csv_records(files, root).select("path", F.col("number").alias("record_number"), actual.alias("actual_fields"), "record")
    found = found.join(expected, "path").where("actual_fields != expected_fields")
    return found.select("path", "record_number", "expected_fields", "actual_fields", "record")
