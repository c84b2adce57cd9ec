"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables as Parquet files
(``<tables_dir>/<name>.parquet``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one input table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
