"""Jobs over a landing zone: raw CSV files of a dataset under ``<root>/<domain>/<dataset>/``.

Files arrive in load folders, with headers that drift between loads, markers, empty files and ragged
records. Every job here takes the lake ``root`` and reports paths relative to it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.names import col
from lakestage.jobs.records import proper_client
from lakestage.layout import KNOWN_COLUMNS, MISSING_TOKENS
from lakestage.operators.columns import unpivot_text
from lakestage.operators.infer import inferred_types, typed_scan
from lakestage.operators.union import union_by_name
from lakestage.plans.staging import immunization_recipe, stage
from lakestage.session import CSV_WRITE_OPTIONS
from lakestage.sources.committed import CommittedDataset
from lakestage.sources.files import list_files, relative_path
from lakestage.sources.lake import Lake
from lakestage.sources.landing import (
    SCAN_ORDER,
    SOURCE_FILE,
    group_by_header,
    dataset_folder,
    file_headers,
    find_data_files,
    ignored_files,
    merged_columns,
    ragged_records,
    read_files_indexed,
    read_files_merged,
)

LOG = logging.getLogger(__name__)

DOMAIN = "bronzehealth"
DATASET = "immunization"


class LandingZone:
    """One dataset's landing folder: its listing, data files, headers and merged records."""

    def __init__(self, spark: SparkSession, root: str, domain: str = DOMAIN, dataset: str = DATASET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = dataset_folder(root, domain, dataset)
        self._listing: DataFrame | None = None
        self._data_files: DataFrame | None = None
        self._headers: DataFrame | None = None

    def rel(self, c):
        return relative_path(c, self.root)

    def listing(self) -> DataFrame:
        """The folder's files, listed once per zone and checkpointed, so every step of a job sees the
        same files even while new ones arrive."""
        if self._listing is None:
            self._listing = list_files(self.spark, self.folder).checkpoint()
        return self._listing

    def data_files(self) -> DataFrame:
        """Data files, found once per zone by Spark's file index and checkpointed."""
        if self._data_files is None:
            self._data_files = find_data_files(self.spark, self.folder).checkpoint()
        return self._data_files

    def headers(self) -> DataFrame:
        if self._headers is None:
            self._headers = file_headers(self.data_files(), self.folder).checkpoint()
        return self._headers

    def layout(self, required: list[str] | None = None) -> list[str]:
        """Merged column order over every data file of the dataset."""
        return merged_columns(group_by_header(self.headers()), required or [])

    def records(
        self,
        *,
        with_source: bool = False,
        files: DataFrame | None = None,
        required: list[str] | None = None,
        columns: list[str] | None = None,
    ) -> DataFrame:
        """Merged records of all data files, or of ``files`` (laid out as ``columns`` if given)."""
        if files is None:
            return read_files_merged(
                self.spark, self.data_files(), self.folder, with_source=with_source, required=required,
                headers=self.headers(), columns=columns,
            )
        return read_files_merged(
            self.spark, files, self.folder, with_source=with_source, required=required, columns=columns,
            headers=self.headers() if columns else None,  # which say more than is needed, but not the columns
        )


def list_landing_files(zone: LandingZone) -> DataFrame:
    """Every file at any depth, markers and empty files included: path, length, modification time."""
    return zone.listing().select(
        zone.rel(F.col("path")).alias("path"), "length", "modification_time"
    )


def ignored_landing_files(zone: LandingZone) -> DataFrame:
    """Files a dataset read skips, with the reason (``marker`` or ``empty``)."""
    return ignored_files(zone.listing()).select(zone.rel(F.col("path")).alias("path"), "reason")


def merged_records(zone: LandingZone) -> DataFrame:
    """All data records, each file read by its own header, columns stacked by lower-case name."""
    return zone.records()


def landing_row_index(zone: LandingZone) -> DataFrame:
    """Merged records numbered 0..n-1 by file path (byte order), then position within the file."""
    return read_files_indexed(zone.spark, zone.data_files(), zone.folder, "row_index", headers=zone.headers())


def infer_landing_types(zone: LandingZone) -> DataFrame:
    """Inferred type of each merged column after missing tokens are nulled."""
    return inferred_types(zone.records()).select("column_name", "inferred_type")


def typed_landing_scan(zone: LandingZone) -> DataFrame:
    """Merged records with tokens as null and each column converted to its inferred type."""
    return typed_scan(zone.records())


def missing_token_census(zone: LandingZone) -> DataFrame:
    """Occurrences of each missing-value token (and of null) per merged column."""
    recs = zone.records()
    tokens = [t for t in MISSING_TOKENS if t != ""]
    pairs = unpivot_text(recs, recs.columns, value="token")
    hits = pairs.where(F.col("token").isNull() | F.col("token").isin(tokens))
    return hits.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("occurrences"))


def rows_per_landing_file(zone: LandingZone, file_loads: DataFrame | None = None) -> DataFrame:
    """Per data file: path, load id (if ``file_loads`` maps relative paths to loads), header columns, records."""
    counts = (
        zone.records(with_source=True)
        .groupBy(F.col(SOURCE_FILE).alias("path"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    headers = zone.headers().select(
        "path", F.size("header_names").cast("int").alias("header_columns")
    )
    out = headers.join(counts, "path", "left").select(
        zone.rel(F.col("path")).alias("path"),
        "header_columns",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )
    if file_loads is not None:
        out = out.join(file_loads.select("path", "load_id"), "path", "left")
        out = out.select("path", "load_id", "header_columns", "records")
    return out


def _known_array():
    return F.array(*[F.lit(c) for c in KNOWN_COLUMNS])


def header_drift_report(zone: LandingZone) -> DataFrame:
    """How each data file's header departs from the known layout."""
    h = zone.headers()
    lower = F.transform("header_names", lambda x: F.lower(x))
    known = _known_array()
    positions = F.transform(
        F.filter(lower, lambda x: F.array_contains(known, x)), lambda x: F.array_position(known, x)
    )
    return h.select(
        zone.rel(F.col("path")).alias("path"),
        F.size("header_names").cast("int").alias("header_columns"),
        F.array_sort(F.array_except(known, lower)).alias("missing_known"),
        F.array_sort(F.array_distinct(F.filter(lower, lambda x: ~F.array_contains(known, x)))).alias(
            "extra_columns"
        ),
        (positions != F.array_sort(positions)).alias("reordered"),
        F.exists("header_names", lambda x: x != F.lower(x)).alias("upper_case"),
        F.col("has_bom"),
    )


def drop_list_audit(zone: LandingZone) -> DataFrame:
    """Per known column: data files whose header has it and data files that lack it."""
    h = zone.headers()
    total = h.count()
    names = h.select(
        "path", F.explode(F.array_distinct(F.transform("header_names", lambda x: F.lower(x)))).alias("column_name")
    )
    with_counts = names.groupBy("column_name").agg(F.count(F.lit(1)).alias("files_with"))
    known = zone.spark.createDataFrame([(c,) for c in KNOWN_COLUMNS], "column_name string")
    return known.join(with_counts, "column_name", "left").select(
        "column_name",
        F.coalesce("files_with", F.lit(0)).cast("long").alias("files_with"),
        (F.lit(total) - F.coalesce("files_with", F.lit(0))).cast("long").alias("files_without"),
    )


def schema_type_conflicts(zone: LandingZone) -> DataFrame:
    """Columns whose values infer to different types in different files, and their widened type."""
    per_file = inferred_types(zone.records(with_source=True).drop(SCAN_ORDER), by=[SOURCE_FILE])
    typed = per_file.where(F.col("present") > 0)
    grouped = typed.groupBy("column_name").agg(F.array_sort(F.collect_set("inferred_type")).alias("file_types"))
    return grouped.where(F.size("file_types") >= 2).select(
        "column_name",
        "file_types",
        F.when(F.array_contains("file_types", "string"), "string").otherwise("double").alias("widened_type"),
    )


def typed_file_stacking(zone: LandingZone, *, broadcast_limit: int = 20_000) -> DataFrame:
    """Records typed per file, as a single-machine reader types each file, then stacked with widening.

    A column typed ``bigint`` in one file and ``string`` in another ends up text, with the first file's
    values rendered from their numbers (``02134`` becomes ``2134``), exactly as stacking per-file typed
    frames does. Integer with float widens to double.
    """
    recs = zone.records(with_source=True).drop(SCAN_ORDER).checkpoint()
    columns = [c for c in recs.columns if c != SOURCE_FILE]
    per_file = inferred_types(recs, columns, by=[SOURCE_FILE]).where(F.col("present") > 0)
    widened = {
        r["column_name"]: r["t"]
        for r in per_file.groupBy("column_name")
        .agg(
            F.when(F.array_contains(F.collect_set("inferred_type"), "string"), "string")
            .when(F.array_contains(F.collect_set("inferred_type"), "double"), "double")
            .otherwise("bigint")
            .alias("t")
        )
        .collect()
    }
    file_types = per_file.groupBy(SOURCE_FILE).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "inferred_type"))).alias("_types")
    )
    n_files = file_types.count()
    side = F.broadcast(file_types) if n_files <= broadcast_limit else file_types
    joined = recs.join(side, SOURCE_FILE, "left")
    out = []
    for c in columns:
        v = F.when(~col(c).isin(MISSING_TOKENS), col(c))
        t = F.col("_types")[c]
        target = widened.get(c, "string")
        as_file_type = (
            F.when(t == "bigint", v.try_cast("bigint").cast("string"))
            .when(t == "double", v.try_cast("double").cast("string"))
            .otherwise(v)
        )
        out.append((as_file_type if target == "string" else v.try_cast(target)).alias(c))
    return joined.select(*out)


def quarantine_ragged_rows(zone: LandingZone, side_dir: str) -> DataFrame:
    """Records whose field count differs from their header; also written to ``side_dir`` as CSV."""
    ragged = ragged_records(zone.data_files(), zone.folder, zone.headers()).select(
        zone.rel(F.col("path")).alias("path"), "record_number", "expected_fields", "actual_fields", "record"
    ).checkpoint()
    ragged.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(side_dir)
    return ragged.drop("record")


def failed_load_files(zone: LandingZone, file_loads: DataFrame, load_log: DataFrame) -> DataFrame:
    """Files written by failed loads, with their data records (0 for empty files and markers).

    Only the failed loads' files are read.
    """
    failed = file_loads.select("path", "load_id").join(
        load_log.where(F.col("status") == "failed").select("load_id"), "load_id", "left_semi"
    ).checkpoint()
    listing = zone.data_files().withColumn("rel", zone.rel(F.col("path")))
    chosen = listing.join(failed.select(F.col("path").alias("rel")), "rel", "left_semi")
    counts = (
        zone.records(with_source=True, files=chosen.drop("rel"))
        .groupBy(zone.rel(F.col(SOURCE_FILE)).alias("path"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return failed.join(counts, "path", "left").select(
        "path", "load_id", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def replay_load_log(file_loads: DataFrame, load_log: DataFrame) -> DataFrame:
    """Files that make up each dataset now: successful loads applied in request order.

    An append adds its files; a full reload first removes the files of every earlier load of the same
    dataset (domain and dataset compared case-insensitively). Failed loads change nothing. Markers
    (names starting with ``_``) are not dataset files.
    """
    loads = load_log.where(F.col("status") == "succeeded").select(
        "load_id",
        F.lower("domain").alias("domain"),
        F.lower("dataset").alias("dataset"),
        "full_reload",
        F.struct("requested_at", "load_id").alias("_at"),
    )
    last_reload = (
        loads.where("full_reload")
        .groupBy("domain", "dataset")
        .agg(F.max("_at").alias("_reload_at"))
    )
    live = loads.join(last_reload, ["domain", "dataset"], "left").where(
        F.col("_reload_at").isNull() | (F.col("_at") >= F.col("_reload_at"))
    )
    files = file_loads.select("path", "load_id").where(
        ~F.regexp_extract("path", r"([^/]*)$", 1).startswith("_")
    )
    return files.join(live.select("load_id", "dataset"), "load_id").select("path", "load_id", "dataset")


def apply_load(
    zone: LandingZone, dataset: CommittedDataset, load_id: int, file_loads: DataFrame, *, full_reload: bool = False
) -> bool:
    """Load the records of the load's files into ``dataset``, with the column ``load_id``; only these files are read.

    Safe to repeat: False is returned, and nothing added, if the load was completed before.
    """
    wanted = file_loads.where(F.col("load_id") == load_id).select(F.col("path").alias("rel"))
    files = zone.data_files().withColumn("rel", zone.rel(F.col("path"))).join(wanted, "rel", "left_semi").drop("rel")
    records = zone.records(files=files, columns=zone.layout())
    return dataset.load(records.select(F.lit(load_id).cast("long").alias("load_id"), "*"), str(load_id), full_reload=full_reload)


def write_loads(zone: LandingZone, dataset: CommittedDataset, load_ids: list[int], file_loads: DataFrame, *, broadcast_limit: int = 200_000) -> dict[str, str]:
    """Write the records of all these loads' files for ``dataset.complete_loads``, each with its ``load_id``, in one job.

    The files' loads are broadcast for at most ``broadcast_limit`` files and joined by path beyond.
    """
    wanted = zone.spark.createDataFrame([(i,) for i in load_ids], "load_id long")
    wanted = file_loads.join(F.broadcast(wanted), "load_id").select(F.col("path").alias("rel"), F.col("load_id").cast("long").alias("load_id"))
    files = zone.data_files().withColumn("rel", zone.rel(F.col("path"))).join(wanted, "rel").drop("rel").checkpoint()
    columns = zone.layout()
    records = zone.records(files=files.drop("load_id"), columns=columns, with_source=True)
    of_file = files.select(F.col("path").alias(SOURCE_FILE), "load_id")
    of_file = F.broadcast(of_file) if of_file.count() <= broadcast_limit else of_file
    rows = records.join(of_file, SOURCE_FILE).select("load_id", *[F.col(f"`{c}`") for c in columns])
    return dataset.write_loads(rows, [str(i) for i in load_ids])


def load_reconciliation(zone: LandingZone, file_loads: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per load request: its status and kind, its data files and records, and how many of those
    records the dataset holds now (after full reloads and failed loads are applied).

    A failed load or a load replaced by a later full reload shows records but no live records.
    """
    per_file = rows_per_landing_file(zone, file_loads)
    live = replay_load_log(file_loads, load_log).select("path", F.lit(True).alias("_live"))
    files = per_file.join(live, "path", "left")
    per_load = files.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("data_files"),
        F.sum("records").cast("long").alias("records"),
        F.sum(F.when(F.col("_live"), F.col("records")).otherwise(0)).cast("long").alias("live_records"),
    )
    return load_log.select(
        "load_id",
        F.lower("domain").alias("domain"),
        F.lower("dataset").alias("dataset"),
        "user_id",
        "full_reload",
        "status",
        "requested_at",
    ).join(per_load, "load_id", "left").select(
        "load_id", "domain", "dataset", "user_id", "full_reload", "status", "requested_at",
        F.coalesce("data_files", F.lit(0)).cast("long").alias("data_files"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("live_records", F.lit(0)).cast("long").alias("live_records"),
    )


def client_file_index(zone: LandingZone, folder: str) -> DataFrame:
    """Write to ``folder``, and return, which files hold how many records of each client: ``client_id``, ``path``, ``records``.

    Records without a proper client id are in no entry. The index is sorted by client, so a lookup reads a small part of it.
    """
    records = zone.records(with_source=True).where(proper_client())
    index = records.groupBy(F.trim("client_id").alias("client_id"), zone.rel(F.col(SOURCE_FILE)).alias("path")).agg(F.count("*").alias("records"))
    index.repartitionByRange("client_id").sortWithinPartitions("client_id").write.parquet(folder)
    return zone.spark.read.parquet(folder)


def client_records(zone: LandingZone, index: DataFrame, client_id: str) -> DataFrame:
    """All records of one client, with their file in ``_source_file``; only the files that ``index`` lists for the client are read."""
    listed = index.where(F.col("client_id") == client_id).select(F.col("path").alias("rel"))
    files = zone.data_files().withColumn("rel", zone.rel(F.col("path"))).join(listed, "rel", "left_semi").drop("rel")
    found = zone.records(with_source=True, files=files, columns=zone.layout())
    return found.where(F.trim("client_id") == client_id).drop(SCAN_ORDER)


def bronze_union_landing(bronze: DataFrame, zone: LandingZone) -> DataFrame:
    """The bronze export and the merged landing records stacked by name into one table."""
    return union_by_name(bronze, zone.records())


def stage_records(records: DataFrame) -> DataFrame:
    """Staged landing records: ids, non-known columns, full name, address."""
    return stage(records, immunization_recipe())


def stage_landing_dataset(
    zone: LandingZone, lake: Lake, target=("silverhealth", "immunization_staged"), *, full_reload=False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Stage every data file of the landing dataset (or the given files) into ``target``; return it read back.

    The columns are those of the whole dataset, so staging a subset of its files yields the same
    columns as staging all of them.
    """
    layout = zone.layout(required=KNOWN_COLUMNS)
    staged = stage_records(zone.records(files=files, columns=layout))
    lake.write_dataset(staged, *target, full_reload=full_reload)
    return Lake(lake.spark, lake.write_root).read_dataset(*target)


def stage_current_dataset(
    zone: LandingZone, lake: Lake, file_loads: DataFrame, load_log: DataFrame,
    target=("silverhealth", "immunization_staged"),
) -> DataFrame:
    """Stage only the files that make up the dataset now, replacing the target's contents."""
    current = replay_load_log(file_loads, load_log).select(F.col("path").alias("rel"))
    listing = zone.data_files().withColumn("rel", zone.rel(F.col("path")))
    chosen = listing.join(current, "rel", "left_semi").drop("rel").checkpoint()
    return stage_landing_dataset(zone, lake, target, full_reload=True, files=chosen)



# Reference SQL (DuckDB dialect) for the load-log replay, over ``landing_files`` and ``load_log``.
REPLAY_LOAD_LOG_SQL = """
WITH loads AS (
  SELECT load_id, lower(domain) AS domain, lower(dataset) AS dataset, full_reload, requested_at
  FROM load_log WHERE status = 'succeeded'
), last_reload AS (
  SELECT domain, dataset, max((requested_at, load_id)) AS at FROM loads WHERE full_reload
  GROUP BY domain, dataset
), live AS (
  SELECT l.load_id, l.dataset FROM loads l LEFT JOIN last_reload r USING (domain, dataset)
  WHERE r.at IS NULL OR (l.requested_at, l.load_id) >= r.at
)
SELECT f.path, f.load_id, live.dataset FROM landing_files f JOIN live USING (load_id)
WHERE NOT starts_with(regexp_extract(f.path, '([^/]*)$', 1), '_')
"""
