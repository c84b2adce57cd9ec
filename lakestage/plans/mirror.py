"""Keep a staged dataset equal to a landing folder whose files are added, corrected and withdrawn.

Every run compares the folder's listing with the one stored by the run before and stages only new and changed files. Staged rows
carry their file and the run that staged them; the stored listing says which run's rows count for each file. So rows of
corrected and withdrawn files leave the dataset without any data being rewritten.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.layout import KNOWN_COLUMNS
from lakestage.plans.staging import stage
from lakestage.session import work_root
from lakestage.sources.committed import CommittedDataset
from lakestage.sources.files import filesystem, inner_path_of
from lakestage.sources.landing import SCAN_ORDER, SOURCE_FILE, file_headers, find_data_files, group_by_header, merged_columns, read_files_merged

RUN = "_run"
LISTED = "path string, length long, modification_time timestamp, digest string, header_names array<string>, rows long, run string"


def file_digests(files: DataFrame, root: str) -> DataFrame:
    """``path`` and the MD5 ``digest`` of each file's bytes."""

    def digest(batches):
        filesys, _ = filesystem(root)
        for batch in batches:
            paths, digests = batch["path"].to_pylist(), []
            for path in paths:
                with filesys.open_input_stream(inner_path_of(path)) as f:
                    md5 = hashlib.md5()
                    while piece := f.read(1 << 20):
                        md5.update(piece)
                digests.append(md5.hexdigest())
            yield pa.RecordBatch.from_pydict({"path": paths, "digest": digests})

    return files.select("path").mapInArrow(digest, "path string, digest string")


class StagedMirror:
    """The staged form of all data files under ``landing_folder``, kept in ``folder``."""

    def __init__(self, spark: SparkSession, landing_folder: str, folder: str):
        self.spark = spark
        self.landing_folder = landing_folder.rstrip("/")
        self.rows = CommittedDataset(spark, f"{folder}/rows")
        self.listings = CommittedDataset(spark, f"{folder}/listings")

    def listing(self) -> DataFrame:
        """The files of the last run, with their rows in the dataset."""
        known = self.listings.read()
        return self.spark.createDataFrame([], LISTED) if known is None else known

    def run(self) -> DataFrame:
        """Bring the dataset up to date; returns ``path`` and ``change``: added, removed, changed or unchanged.

        Files of the same length and time as before are taken as unchanged and not opened. Others are compared by their bytes, and only
        those that differ are staged. A run that dies changes nothing, and one that finds no change writes nothing.
        """
        work_root(self.spark)
        before = self.listing()
        now = find_data_files(self.spark, self.landing_folder).checkpoint()
        same = now.join(before.select("path", "length", "modification_time"), ["path", "length", "modification_time"], "left_semi")
        opened = now.join(same.select("path"), "path", "left_anti")
        opened = opened.join(file_digests(opened, self.landing_folder), "path").checkpoint()
        old = before.select("path", F.col("digest").alias("old_digest"))
        compared = opened.join(old, "path", "left")
        change = F.when(F.col("old_digest").isNull(), "added").when(F.col("old_digest") != F.col("digest"), "changed").otherwise("unchanged")
        compared = compared.withColumn("change", change).drop("old_digest").checkpoint()
        removed = before.join(now, "path", "left_anti").select("path", F.lit("removed").alias("change"))
        changes = same.select("path", F.lit("unchanged").alias("change")).unionByName(compared.select("path", "change")).unionByName(removed).checkpoint()
        if changes.where("change != 'unchanged'").isEmpty():
            return changes

        run = uuid.uuid4().hex
        files = compared.where("change != 'unchanged'")
        headers = file_headers(files, self.landing_folder).select("path", "header_names").checkpoint()
        counts = self.spark.createDataFrame([], f"{SOURCE_FILE} string, rows long")
        if not files.isEmpty():
            records = read_files_merged(
                self.spark, files, self.landing_folder, with_source=True, required=KNOWN_COLUMNS, headers=headers
            )
            self.rows.load(stage(records.drop(SCAN_ORDER)).withColumn(RUN, F.lit(run)), run)
            counts = self.rows.read().where(F.col(RUN) == run).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))
        staged = files.join(headers, "path").join(counts.withColumnRenamed(SOURCE_FILE, "path"), "path", "left")
        staged = staged.withColumns({"rows": F.coalesce("rows", F.lit(0)), "run": F.lit(run)}).drop("change")
        kept = before.drop("length", "modification_time").join(now.join(files, "path", "left_anti"), "path")
        self.listings.load(staged.unionByName(kept), run, full_reload=True)
        return changes

    def read(self) -> DataFrame:
        """The staged rows of all files in the last listing, with the columns that these files give."""
        listing = self.listing()
        layout = merged_columns(group_by_header(listing), KNOWN_COLUMNS)
        columns = stage(self.spark.createDataFrame([], ", ".join(f"`{c}` string" for c in layout))).columns
        rows = self.rows.read()
        if rows is None:
            return self.spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
        counting = listing.select(F.col("path").alias(SOURCE_FILE), F.col("run").alias(RUN))
        return rows.join(counting, [SOURCE_FILE, RUN], "left_semi").select(*[F.col(f"`{c}`") for c in columns])
