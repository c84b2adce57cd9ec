"""Column profiles of a landing folder that grow with its new files only.

Each file is profiled once, by itself, in a form that can be merged: counts, extremes and a distinct-count sketch per column.
The folder's profile is then put together from the stored profiles of the files it holds now, without opening any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.operators.columns import quote
from lakestage.session import work_root
from lakestage.sources.committed import CommittedDataset
from lakestage.sources.landing import SOURCE_FILE, file_headers, find_data_files, group_by_header, merged_columns, read_files_merged

VERSION = ["path", "length", "modification_time"]  # a file with another length or time is another file
COLUMN = "struct<column_name:string,non_missing:bigint,smallest:string,largest:string,longest:int,sketch:binary>"
PROFILED = f"path string, length long, modification_time timestamp, header_names array<string>, rows long, columns array<{COLUMN}>"
SKETCH_LG_K = 12  # relative standard error of distinct counts about 1.6%; at most some kilobytes a file and column


def column_summaries(records: DataFrame, columns: list[str]) -> DataFrame:
    """``path``, ``rows`` and ``columns``, the mergeable summary of each column, per source file of ``records``.

    The summaries are partial aggregates: each task folds its records into one summary per file before anything moves.
    """
    one = (
        "named_struct('column_name', '{name}', 'non_missing', count({c}), 'smallest', min({c}), 'largest', max({c}),"
        " 'longest', max(length({c})), 'sketch', hll_sketch_agg(concat('#', {c}), {k}))"  # the sketch skips empty strings
    )
    literal = lambda c: c.replace("\\", "\\\\").replace("'", "\\'")
    parts = ", ".join(one.format(name=literal(c), c=quote(c), k=SKETCH_LG_K) for c in columns)
    found = records.groupBy(F.col(SOURCE_FILE).alias("path")).agg(F.count(F.lit(1)).alias("rows"), F.expr(f"array({parts})").alias("columns"))
    return found.withColumn("columns", F.filter("columns", lambda c: c["non_missing"] > 0))


class FolderProfile:
    """The profile of all data files under ``landing_folder``, kept in ``folder``."""

    def __init__(self, spark: SparkSession, landing_folder: str, folder: str):
        self.spark = spark
        self.landing_folder = landing_folder.rstrip("/")
        self.profiles = CommittedDataset(spark, folder)

    def known(self) -> DataFrame:
        """The stored profiles of all file versions seen so far; of runs side by side that read the same file, one counts."""
        stored = self.profiles.read()
        return self.spark.createDataFrame([], PROFILED) if stored is None else stored.dropDuplicates(VERSION)

    def update(self) -> DataFrame:
        """Profile the files that are new or have changed since the last run, and return them: ``path``, ``length``, ``modification_time``.

        Files of the same length and time as before are not opened. A run that dies stores nothing.
        """
        work_root(self.spark)
        new = find_data_files(self.spark, self.landing_folder).select(*VERSION).join(self.known().select(*VERSION), VERSION, "left_anti").checkpoint()
        if new.isEmpty():
            return new
        headers = file_headers(new, self.landing_folder).select("path", "header_names").checkpoint()
        records = read_files_merged(self.spark, new, self.landing_folder, with_source=True, headers=headers)
        found = column_summaries(records, merged_columns(group_by_header(headers)))
        profiled = new.join(headers, "path").join(found, "path", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
        self.profiles.load(profiled.select("path", "length", "modification_time", "header_names", "rows", "columns"), uuid.uuid4().hex)
        return new

    def read(self) -> DataFrame:
        """One row per column of the files that the folder holds now, merged from their stored profiles.

        ``position`` and ``column_name`` as in a merged read; ``files`` whose records fill the column; ``non_missing``
        values; ``approx_distinct`` values; the ``smallest`` and ``largest`` as text; the length of the ``longest``. Columns
        without any value have counts of 0 and nulls. Call ``update`` first: files it has not seen are left out.
        """
        now = find_data_files(self.spark, self.landing_folder).select(*VERSION)
        current = self.known().join(now, VERSION, "left_semi")
        order = merged_columns(group_by_header(current.select("path", "header_names")))
        names = self.spark.createDataFrame([(i + 1, c) for i, c in enumerate(order)], "position int, column_name string")
        merged = (
            current.select(F.inline("columns"))
            .groupBy("column_name")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("non_missing").alias("non_missing"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
                F.min("smallest").alias("smallest"),
                F.max("largest").alias("largest"),
                F.max("longest").alias("longest"),
            )
        )
        return names.join(merged, "column_name", "left").fillna(0, ["files", "non_missing", "approx_distinct"]).select("position", *merged.columns)
