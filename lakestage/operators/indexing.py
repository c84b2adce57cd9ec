"""A dense row index 0..n-1 in a given order, without a global window.

A window ``row_number()`` with no partitioning moves every row into one task. Instead the rows are
range-partitioned on the order, sorted within each partition and numbered there; the only global step
is a running total over one count per partition, which is as small as the partition count and so is
broadcast safely. The numbered rows are checkpointed so both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.session import work_root

_POS_BITS = 33  # monotonically_increasing_id puts the partition id above the low 33 bits


def with_row_index(
    df: DataFrame, order: Sequence[str], name: str = "row_index", *, partitions: int | None = None
) -> DataFrame:
    """Add ``name``, numbering the rows 0..n-1 by ``order`` (ties in any order, each row distinct)."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", _POS_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POS_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_off") + pos).cast("long"))
        .drop("_mid", "_part", "_off")
    )


def prefix_sum(df: DataFrame, order: Sequence[str], value: str, name: str = "offset") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order`` (exclusive).

    Same scheme as ``with_row_index``: range partitions, running sums inside each partition, and a
    running total over one row per partition.
    """
    spark = df.sparkSession
    work_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .checkpoint()
    )
    before = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_in", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        within.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("long"))
        .drop("_mid", "_part", "_in", "_off")
    )


def with_file_row_index(
    df: DataFrame, file_col: str, position_col: str, name: str = "row_index", *, broadcast_limit: int = 200_000
) -> DataFrame:
    """Number rows 0..n-1 by file (byte order of the path), then by position within the file.

    ``position_col`` increases within each file but may differ between two reads of the same files, as a
    ``monotonically_increasing_id`` taken at the scan does when files are packed into other tasks. So the first read only
    gives each file's row count, whose prefix sums are the files' first indexes, and the second numbers the rows
    inside each file. The per-file table is broadcast when it has at most ``broadcast_limit`` files;
    otherwise it is joined by file.
    """
    per_file = (
        df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_path_key", F.col(file_col).cast("binary"))
    )
    offsets = prefix_sum(per_file, ["_path_key"], "_n", "_file_offset").drop("_n", "_path_key")
    side = F.broadcast(offsets) if offsets.count() <= broadcast_limit else offsets
    within = F.row_number().over(Window.partitionBy(file_col).orderBy(position_col))
    return (
        df.withColumn("_within", within)
        .join(side, file_col)
        .withColumn(name, (F.col("_file_offset") + F.col("_within") - 1).cast("long"))
        .drop("_file_offset", "_within")
    )
