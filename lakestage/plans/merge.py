"""Upsert batches into a keyed table: a new key is inserted, an existing key is replaced only by a
strictly later version.

The table is Parquet, partitioned by a hash bucket of the key. A merge rewrites only the buckets the
batch touches (dynamic partition overwrite), reading just those buckets through partition pruning. The
merged buckets are checkpointed before the overwrite, so the write never reads the files it replaces
and a failed task recomputes from the checkpoint. Merging the same batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakestage.operators.dedupe import latest_version
from lakestage.session import work_root
from lakestage.sources.files import filesystem

BUCKET = "_bucket"
_PRIORITY = "_existing"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if nothing was written there yet. Any other table or error is raised, never overwritten."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no data file in it
            return None
        raise
    if BUCKET not in df.columns:
        raise ValueError(f"{path} holds a table that was not written by merges; it is left untouched")
    return df


def merge_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str] | str,
    order: str,
    *,
    buckets: int | None = None,
) -> int:
    """Merge ``batch`` into the table at ``path``; returns the number of rows in the rewritten buckets.

    ``buckets`` is fixed when the table is first written (default: the session's shuffle partitions)
    and kept in the table's ``_buckets`` file, which readers skip.
    """
    work_root(spark)
    current = read_table(spark, path)
    buckets = _bucket_count(path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [key] if isinstance(key, str) else list(key)
    incoming = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    if current is not None:
        touched = incoming.select(BUCKET).distinct()
        # At most ``buckets`` rows: a bounded broadcast.
        affected = current.join(F.broadcast(touched), BUCKET, "left_semi")
        both = affected.withColumn(_PRIORITY, F.lit(1)).unionByName(incoming.withColumn(_PRIORITY, F.lit(0)))
    else:
        both = incoming.withColumn(_PRIORITY, F.lit(0))
    merged = latest_version(both, keys + [BUCKET], order, tie_breaker=_PRIORITY).drop(_PRIORITY)
    merged = merged.checkpoint()
    written = Observation("merged_rows")
    (
        merged.observe(written, F.count(F.lit(1)).alias("n"))
        .hint("rebalance", BUCKET)  # small buckets share a task, large ones are split over several
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    return int(written.get["n"])


def _bucket_count(path: str, default: int) -> int:
    """The table's bucket count, recorded on first use."""
    filesys, inner = filesystem(path)
    marker = f"{inner}/_buckets"
    if filesys.get_file_info(marker).type == pafs.FileType.File:
        with filesys.open_input_stream(marker) as f:
            return int(f.read().decode())
    filesys.create_dir(inner, recursive=True)
    with filesys.open_output_stream(marker) as f:
        f.write(str(default).encode())
    return default


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged table without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)
