"""Shared pieces of the corpus operators: what a word is, table reads, binding a value inside an expression."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.session import fresh_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared work area and read back.

    Later steps then start from files that every executor sees, so a lost executor costs no
    recomputation of what came before, and the planner knows the table's true size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(batch: pa.RecordBatch, step: int = 200) -> Iterator[tuple]:
    """The batch's rows as Python values, of which only ``step`` rows exist at a time."""
    for at in range(0, batch.num_rows, step):
        yield from zip(*(c.to_pylist() for c in batch.slice(at, step).columns))
