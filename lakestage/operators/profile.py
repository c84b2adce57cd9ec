"""Inspection: row counts, per-column profiles, previews and schemas as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.functions.names import col


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``rows``: every row counts, repeats and rows with nulls included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _present(df: DataFrame, field: T.StructField) -> Column:
    c = col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def profile_columns(df: DataFrame, *, with_nullable: bool = True) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column_name``, ``data_type``, ``nullable``, ``non_missing``.

    ``non_missing`` counts values that are neither null nor NaN; empty strings and tokens such as
    ``NA`` count as present. All counts come from a single aggregation over the table.
    """
    entries = []
    for i, f in enumerate(df.schema.fields, start=1):
        parts = [
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        ]
        if with_nullable:
            parts.append(F.lit(f.nullable).alias("nullable"))
        parts.append(F.count(_present(df, f)).alias("non_missing"))
        entries.append(F.struct(*parts))
    return df.agg(F.array(*entries).alias("p")).select(F.inline("p"))


def preview(
    df: DataFrame,
    n: int = 5,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``n`` rows, optionally of chosen columns.

    Without ``order_by`` which rows come back is up to Spark (a limit stops the scan early). With it,
    the preview is repeatable and runs as a per-partition top-n, never a full sort.
    """
    out = df
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    out = out.limit(n)
    if columns:
        out = out.select(*columns)
    return out


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: ``position``, ``column_name``, ``data_type``, ``nullable``."""
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )
