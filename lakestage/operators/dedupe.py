"""Duplicate removal and latest-version selection.

Most keys occur once, so only hashes of keys are shuffled to find the repeated ones; whole rows move only if their key may be
repeated. These are aggregated with a map-side partial step, so a key that holds a large share of the rows is collapsed inside each
task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.functions.names import col


FILTER_WORDS = 1 << 20  # of 64 bits each; with very many repeated keys more rows are taken for repeated, with the same results


def split_repeated(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` no other row has, and the rest: all rows with a repeated key and perhaps a few others.

    Hashes of repeated keys are marked in a bit table of at most ``FILTER_WORDS`` rows, which is broadcast, so neither part is shuffled.
    ``df`` is read several times and must give the same rows each time.
    """
    code = F.xxhash64(*[col(k) for k in key])
    word = F.shiftrightunsigned("_code", 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    repeated = df.select(code.alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    table = repeated.groupBy(word.alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_code & 63 as int)))").alias("_bits"))
    coded = df.withColumn("_code", code)
    marked = coded.join(F.broadcast(table), word == F.col("_word"), "left")
    again = F.expr("coalesce(getbit(_bits, cast(_code & 63 as int)), 0) = 1")
    rows = [col(c) for c in df.columns]
    return marked.where(~again).select(*rows), marked.where(again).select(*rows)


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; nulls equal nulls, text compared exactly."""
    single, repeated = split_repeated(df, df.columns)
    return single.union(repeated.dropDuplicates())


def latest_version(
    df: DataFrame, key: Sequence[str] | str, order: str, *, tie_breaker: str | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns unchanged.

    Implemented as ``max_by`` over a struct of the row, which Spark aggregates partially per task, so
    many versions of one key never have to sit in a single window partition. ``tie_breaker`` names a
    column whose greater value wins when ``order`` ties; otherwise which tied row wins is open.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    single, repeated = split_repeated(df, keys)
    rank = F.struct(F.col(order), F.col(tie_breaker)) if tie_breaker else F.col(order)
    picked = repeated.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(*[col(c) for c in cols]), rank).alias("_row")
    )
    return single.union(picked.select(*[F.col("_row")[c].alias(c) for c in cols]))
