"""Named CSV datasets in a data lake: ``<root>/<domain>/<dataset>/``.

A ``Lake`` reads datasets from one root and writes them under another (the two may be equal), exposes
them to SQL as catalog tables ``domain.dataset``, and writes loads as appends or full reloads.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from urllib.parse import unquote
from collections.abc import Mapping

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lakestage.session import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, fresh_dir
from lakestage.sources.files import filesystem, list_files
from lakestage.sources.single import can_fill, join_files

LOG = logging.getLogger(__name__)


class DatasetReadError(RuntimeError):
    """A dataset could not be read."""


class DatasetWriteError(RuntimeError):
    """A dataset could not be written."""


class SelfOverwriteError(DatasetWriteError):
    """A full reload would delete the files its own input is read from."""


def _norm(path: str) -> str:
    """A comparable form of a plain path: no trailing or doubled slashes, no ``file:`` prefix."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    scheme, sep, rest = path.rpartition("://")
    return scheme + sep + posixpath.normpath("/" + rest.lstrip("/") if not sep else rest)


class Lake:
    """Datasets under a read root and a write root.

    ``write_root`` defaults to ``read_root`` so that a written dataset can be read back. ``compression`` (such as ``gzip``)
    applies to the files of datasets written in parallel; ``merge_schema`` and ``row_index`` need uncompressed ones.
    """

    def __init__(self, spark: SparkSession, read_root: str, write_root: str | None = None, *, compression: str | None = None):
        self.spark = spark
        self.read_root = read_root.rstrip("/")
        self.write_root = (write_root or read_root).rstrip("/")
        self.compression = compression

    def path(self, domain: str, dataset: str, *, write: bool = False) -> str:
        root = self.write_root if write else self.read_root
        return f"{root}/{domain}/{dataset}"

    # -- reading -------------------------------------------------------------------------------

    def read_dataset(
        self,
        domain: str,
        dataset: str,
        *,
        schema: T.StructType | None = None,
        types: Mapping[str, str] | None = None,
        multiline: bool = True,
        mode: str = "PERMISSIVE",
        merge_schema: bool = False,
        row_index: str | None = None,
    ) -> DataFrame:
        """Scan a dataset's CSV files at any depth, column names from the header.

        Without ``schema`` every column is text; ``types`` then casts named columns (for example
        ``{"ingested_at": "timestamp"}``). With a schema, each file's header must match its names,
        so a file with reordered columns fails instead of shifting values. ``multiline=False`` lets
        Spark split large files at the cost of breaking quoted line breaks.

        ``merge_schema`` reads every file by its own header and stacks them by (lower-case) name, for
        datasets whose files disagree on columns. ``row_index`` names a column numbering the rows
        0..n-1 in file-path order, then line order within each file (implies ``merge_schema``).
        """
        if merge_schema or row_index:
            df = self._read_merged(domain, dataset, row_index)
            return self._apply_types(df, types)
        path = self.path(domain, dataset)
        options = dict(
            CSV_READ_OPTIONS,
            multiLine=str(multiline).lower(),
            recursiveFileLookup="true",
            enforceSchema="false",
            mode=mode,
        )
        try:
            reader = self.spark.read.options(**options)
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.csv(path)
            if not df.columns:
                raise DatasetReadError(f"dataset {domain}/{dataset} has no columns")
        except AnalysisException as e:
            raise DatasetReadError(f"cannot read dataset {domain}/{dataset}: {e}") from e
        return self._apply_types(df, types)

    @staticmethod
    def _apply_types(df: DataFrame, types: Mapping[str, str] | None) -> DataFrame:
        if not types:
            return df
        lowered = {k.lower(): v for k, v in types.items()}
        return df.withColumns(
            {c: F.col(c).cast(lowered[c.lower()]) for c in df.columns if c.lower() in lowered}
        )

    def _read_merged(self, domain: str, dataset: str, row_index: str | None) -> DataFrame:
        from lakestage.sources.landing import find_data_files, read_files_indexed, read_files_merged

        folder = self.path(domain, dataset)
        try:
            files = find_data_files(self.spark, folder).checkpoint()
        except AnalysisException as e:
            raise DatasetReadError(f"cannot read dataset {domain}/{dataset}: {e}") from e
        if not files.where(F.lower("path").rlike(r"\.(gz|bz2|lz4|snappy|deflate|zst)$")).isEmpty():
            raise DatasetReadError(f"cannot merge the headers of dataset {domain}/{dataset}: it has compressed files")
        if row_index:
            return read_files_indexed(self.spark, files, folder, row_index)
        return read_files_merged(self.spark, files, folder)

    def list_dataset_files(self, domain: str, dataset: str) -> DataFrame:
        """Every file of the dataset at any depth, with ``path``, ``length`` and ``modification_time``."""
        return list_files(self.spark, self.path(domain, dataset))

    # -- writing -------------------------------------------------------------------------------

    def write_dataset(
        self,
        df: DataFrame,
        domain: str,
        dataset: str,
        *,
        full_reload: bool = False,
        single_file: bool = False,
        user: str | None = None,
        max_records_per_file: int | None = 1_000_000,
    ) -> int:
        """Write ``df`` as headered CSV into the dataset and return the number of rows written.

        An append keeps earlier loads; a full reload replaces the dataset's files. A full reload whose
        input is read from the target itself is refused before anything is deleted, because Spark
        would remove the files and then fail to read them. ``single_file`` produces one file: many tasks
        write the rows to the work folder and join them there, or one task writes them all where files
        can only be written from front to end (object stores, HDFS). Appends are not
        idempotent and overwrites are not atomic: a job that must survive retries writes through the
        streaming stager instead. Catalog tables over the dataset are refreshed after the write.

        Files are cut at ``max_records_per_file`` rows: the dataset is read back with quoted line
        breaks kept, which makes each file one task, so bounded files keep later reads parallel.
        Ignored for ``single_file``.
        """
        target = self.path(domain, dataset, write=True)
        if full_reload:
            self.check_not_self_overwrite(df, target)
        joined = single_file and can_fill(target)
        if single_file and not joined:
            df = df.repartition(1)
        obs = Observation(f"write_{domain}_{dataset}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        mode = "overwrite" if full_reload else "append"
        try:
            if joined:
                self._write_joined(counted, target, mode)
            else:
                writer = counted.write.mode(mode).options(**CSV_WRITE_OPTIONS)
                if max_records_per_file and not single_file:
                    writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
                if self.compression and not single_file:
                    writer = writer.option("compression", self.compression)
                writer.csv(target)
        except Exception as e:
            raise DatasetWriteError(f"cannot write dataset {domain}/{dataset}: {e}") from e
        rows = obs.get["rows"]
        LOG.info("wrote %d rows to %s/%s (user %s, full_reload=%s)", rows, domain, dataset, user, full_reload)
        self.refresh(domain, dataset, target)
        return int(rows)

    def _write_joined(self, df: DataFrame, target: str, mode: str) -> None:
        """Write ``df`` as one file of the folder ``target``, by many tasks. Readers see the file once it is complete."""
        work = fresh_dir(self.spark, "single-file")
        self.spark.createDataFrame([], df.schema).write.options(**CSV_WRITE_OPTIONS).csv(f"{work}/header")
        df.write.options(**dict(CSV_WRITE_OPTIONS, header="false")).csv(f"{work}/rows")
        parts = []
        for folder in (f"{work}/header", f"{work}/rows"):
            filesys, inner = filesystem(folder)
            found = [f for f in filesys.get_file_info(pafs.FileSelector(inner)) if f.base_name.startswith("part-")]
            parts += sorted((f.path, f.size) for f in found)
        # A partitioned write without rows makes the folder, or empties it, and adds no data file.
        nothing = self.spark.createDataFrame([], "value string, part string")
        nothing.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("part").text(target)
        filesys, inner = filesystem(target)
        name = f"part-00000-{uuid.uuid4()}.csv"
        join_files(self.spark, parts, f"{inner}/_{name}")
        filesys.move(f"{inner}/_{name}", f"{inner}/{name}")

    def refresh(self, domain: str, dataset: str, location: str) -> None:
        """Drop cached file listings of the dataset so catalog tables over it see the new files."""
        self.spark.catalog.refreshByPath(location)
        name = f"{domain}.{dataset}"
        if self.spark.catalog.databaseExists(domain) and self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)

    @staticmethod
    def check_not_self_overwrite(df: DataFrame, target: str) -> None:
        """Raise ``SelfOverwriteError`` if any input file of ``df`` lies under ``target``."""
        base = _norm(target) + "/"
        # Spark names input files as URLs: spaces, accents and percent signs are encoded.
        clashing = [f for f in df.inputFiles() if (_norm(unquote(f)) + "/").startswith(base)]
        if clashing:
            raise SelfOverwriteError(
                f"refusing to replace {target}: the data to write is read from it ({clashing[0]})"
            )

    # -- catalog and SQL -----------------------------------------------------------------------

    def register_dataset(
        self, domain: str, dataset: str, *, schema: T.StructType | None = None
    ) -> str:
        """Create database ``domain`` if absent and register the dataset as table ``domain.dataset``.

        The table is external: it points at the dataset's files, and dropping it deletes nothing.
        Returns the table name.
        """
        name = f"{domain}.{dataset}"
        location = self.path(domain, dataset)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{domain}`")
        if self.spark.catalog.tableExists(name):
            existing = self.spark.catalog.getTable(name)
            if (existing.tableType or "").upper() != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table; it is left untouched")
            # Dropping an external table removes only its catalog entry, never its files.
            self.spark.sql(f"DROP TABLE `{domain}`.`{dataset}`")
        options = dict(CSV_READ_OPTIONS, recursiveFileLookup="true")
        if schema is None:
            schema = self.read_dataset(domain, dataset).schema
        self.spark.catalog.createTable(
            name, path=location, source="csv", schema=schema, **options
        )
        return name

    def sql(self, text: str) -> DataFrame:
        """Run SQL over registered datasets."""
        return self.spark.sql(text)
