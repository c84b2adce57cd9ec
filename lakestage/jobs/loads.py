"""Jobs that write datasets: appends, full reloads, single-file loads, round trips, catalog scans."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.layout import DROP_COLUMNS
from lakestage.session import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from lakestage.sources.files import is_hidden_name, list_files
from lakestage.sources.lake import Lake, SelfOverwriteError

LOG = logging.getLogger(__name__)



def read_back(lake: Lake, domain: str, dataset: str, like: T.StructType | None = None) -> DataFrame:
    """Read a dataset from the write root, with the column types of ``like`` where names match."""
    reader = Lake(lake.spark, lake.write_root)
    df = reader.read_dataset(domain, dataset)
    if like is not None:
        types = {f.name.lower(): f.dataType for f in like.fields}
        df = df.select(
            *[F.col(c).cast(types[c.lower()]).alias(c) if c.lower() in types else F.col(c) for c in df.columns]
        )
    return df


def append_loads(lake: Lake, loads: Sequence[DataFrame], target: tuple[str, str]) -> DataFrame:
    """Append each load to ``target`` in turn and return the dataset read back."""
    for load in loads:
        lake.write_dataset(load, *target)
    return read_back(lake, *target, like=loads[0].schema)


def reload_after_append(lake: Lake, first: DataFrame, second: DataFrame, target: tuple[str, str]) -> DataFrame:
    """Append ``first``, then replace the dataset with ``second``; return the dataset read back."""
    lake.write_dataset(first, *target)
    lake.write_dataset(second, *target, full_reload=True)
    return read_back(lake, *target, like=second.schema)


def refuse_self_overwrite(
    lake: Lake, rows: DataFrame, target: tuple[str, str], keep: "F.Column"
) -> DataFrame:
    """Load ``rows``, then try to replace the dataset with a filter of itself; that must be refused.

    Returns the dataset read back after the refused attempt, which still holds every loaded row.
    """
    lake.write_dataset(rows, *target)
    own = read_back(lake, *target, like=rows.schema)
    try:
        lake.write_dataset(own.where(keep), *target, full_reload=True)
    except SelfOverwriteError as e:
        LOG.info("refused as expected: %s", e)
    else:
        raise AssertionError("a full reload from the target itself was not refused")
    return read_back(lake, *target, like=rows.schema)


def single_file_write(lake: Lake, staged: DataFrame, target: tuple[str, str]) -> DataFrame:
    """Write ``staged`` as one data file; one row with the data file count and the rows read back."""
    lake.write_dataset(staged, *target, single_file=True)
    listing = list_files(lake.spark, lake.path(*target, write=True))
    n_files = listing.where(~is_hidden_name(F.col("path"))).count()
    # Files are read by their own headers here, which cuts a large one into many tasks.
    return Lake(lake.spark, lake.write_root).read_dataset(*target, merge_schema=True).agg(
        F.lit(n_files).cast("long").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def _blank_as_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            (F.when(F.col(f.name) != "", F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def csv_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headered CSV under ``folder``, read it back with ``df``'s schema and compare.

    One row: ``rows_written``, ``rows_read`` and ``rows_changed`` (read-back rows left after matching
    each with an equal input row one to one, an empty string equal to null). Rows are compared by a
    96-bit fingerprint of all their values: both sides are reduced to ``(fingerprint, +1/-1)`` and
    summed per fingerprint with partial aggregation, so the comparison shuffles a few bytes per row
    instead of whole rows.
    """
    spark = df.sparkSession
    written = Observation("round_trip_written")
    df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").options(
        **CSV_WRITE_OPTIONS
    ).csv(folder)
    back = spark.read.schema(df.schema).options(**CSV_READ_OPTIONS, enforceSchema="false").csv(folder)

    def fingerprints(side: DataFrame, sign: int) -> DataFrame:
        clean = _blank_as_null(side)
        # Spark's hashes skip nulls; hashing which columns are null tells a value from the same value one column on.
        cols = [x for c in clean.columns for x in (F.col(c), F.col(c).isNull())]
        return clean.select(
            F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"), F.lit(sign).alias("s")
        )

    per_fingerprint = (
        fingerprints(back, 1)
        .unionByName(fingerprints(df, -1))
        .groupBy("h1", "h2")
        .agg(F.sum("s").alias("d"), F.count(F.when(F.col("s") > 0, 1)).alias("r"))
    )
    summary = per_fingerprint.agg(
        F.coalesce(F.sum("r"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.greatest("d", F.lit(0))), F.lit(0)).alias("rows_changed"),
    ).first()
    return spark.createDataFrame(
        [(int(written.get["n"]), int(summary["rows_read"]), int(summary["rows_changed"]))],
        "rows_written bigint, rows_read bigint, rows_changed bigint",
    )


def staged_column_check(staged: DataFrame, rows_in: int, rows_out: int | None = None) -> DataFrame:
    """Validate a staging result: expected columns, no dropped column leaked, every row present.

    Fails when a dropped column is still present or the row counts differ.
    """
    dropped = {c.lower() for c in DROP_COLUMNS}
    leaked = [c for c in staged.columns if c.lower() in dropped]
    rows_out = staged.count() if rows_out is None else rows_out
    if leaked or rows_out != rows_in:
        raise RuntimeError(f"staging check failed: leaked={leaked}, rows_in={rows_in}, rows_out={rows_out}")
    spark = staged.sparkSession
    return spark.createDataFrame(
        [(list(staged.columns), leaked, rows_in, rows_out)],
        "staged_columns array<string>, leaked_columns array<string>, rows_in bigint, rows_out bigint",
    )


def register_and_scan(lake: Lake, domain: str, dataset: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Register the dataset as ``domain.dataset`` and scan it by name (types applied by name)."""
    schema = lake.read_dataset(domain, dataset, types=types).schema
    name = lake.register_dataset(domain, dataset, schema=schema)
    return lake.spark.table(name)


def sql_preview(spark: SparkSession, table_name: str, columns: Sequence[str], *, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """The SQL preview: chosen columns of ``n`` rows of a catalog table, ordered if asked."""
    cols = ", ".join(columns)
    order = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return spark.sql(f"SELECT {cols} FROM {table_name}{order} LIMIT {n}")

