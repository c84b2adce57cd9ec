"""Data-quality reports over bronze records. Each is one scan and at most one small aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.dates import parse_dose_date, utc_date
from lakestage.layout import ADDRESS, ADDRESS_PARTS, PLACEHOLDER_CLIENT_ID


def _nulls(c: str) -> Column:
    return F.col(c).isNull().cast("long")


def address_null_causes(df: DataFrame, parts: list[str] | None = None) -> DataFrame:
    """Per address input: rows where it is null, and rows where it is the only null input.

    A final row ``Address`` counts rows with any input null (its ``only_cause_rows`` is null).
    """
    parts = parts or ADDRESS_PARTS
    n_null = sum((_nulls(p) for p in parts), F.lit(0))
    entries = [
        F.struct(
            F.lit(p).alias("column_name"),
            F.sum(_nulls(p)).alias("null_rows"),
            F.sum(F.when(F.col(p).isNull() & (n_null == 1), 1).otherwise(0)).cast("long").alias("only_cause_rows"),
        )
        for p in parts
    ]
    entries.append(
        F.struct(
            F.lit(ADDRESS).alias("column_name"),
            F.sum((n_null > 0).cast("long")).alias("null_rows"),
            F.lit(None).cast("long").alias("only_cause_rows"),
        )
    )
    return df.agg(F.array(*entries).alias("a")).select(F.inline("a")).select(
        "column_name",
        F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
        "only_cause_rows",
    )


def name_null_causes(df: DataFrame, first: str = "client_first_name", last: str = "client_last_name") -> DataFrame:
    """Rows whose full name is null, split by which part is missing."""
    f, l_ = F.col(first).isNull(), F.col(last).isNull()
    return df.agg(
        F.count(F.when(f & ~l_, 1)).alias("null_first"),
        F.count(F.when(~f & l_, 1)).alias("null_last"),
        F.count(F.when(f & l_, 1)).alias("null_both"),
        F.count(F.when(f | l_, 1)).alias("null_full_name"),
    )


def client_id_kind(c: Column) -> Column:
    """First matching problem of a client id: null, placeholder, outer_space, malformed, else ok."""
    return (
        F.when(c.isNull(), "null")
        .when(c == PLACEHOLDER_CLIENT_ID, "placeholder")
        .when(c != F.trim(c), "outer_space")
        .when(~c.rlike(r"^[0-9]{9}\z"), "malformed")
        .otherwise("ok")
    )


def client_id_anomalies(df: DataFrame, column: str = "client_id") -> DataFrame:
    """Rows per kind of client-id problem; kinds with no row are absent."""
    return df.groupBy(client_id_kind(F.col(column)).alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def zip_issue(c: Column) -> Column:
    """``leading_zero``, ``zip_plus4`` or ``malformed`` for ZIP codes that type inference or parsers mangle."""
    return (
        F.when(c.rlike(r"^0[0-9]{4}\z"), "leading_zero")
        .when(c.rlike(r"^[0-9]{5}-[0-9]{4}\z"), "zip_plus4")
        .when(~c.rlike(r"^[0-9]{5}\z"), "malformed")
    )


def zip_code_risks(df: DataFrame, column: str = "zip_code") -> DataFrame:
    """Distinct ZIP values with an issue and the rows holding each; clean five-digit codes are omitted."""
    return (
        df.where(F.col(column).isNotNull())
        .select(F.col(column).alias("zip_code"), zip_issue(F.col(column)).alias("issue"))
        .where(F.col("issue").isNotNull())
        .groupBy("zip_code", "issue")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def with_dose_date(df: DataFrame, column: str = "administration_date") -> DataFrame:
    """Add ``dose_date`` (parsed, or null) and ``date_valid`` (null when the text is null)."""
    dose = parse_dose_date(F.col(column))
    return df.withColumns(
        {
            "dose_date": dose,
            "date_valid": F.when(F.col(column).isNotNull(), dose.isNotNull()),
        }
    )


def late_arrivals(df: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Records ingested more than ``min_lag_days`` days (UTC calendar) after their dose date."""
    dated = df.select(
        "immunization_id",
        parse_dose_date(F.col("administration_date")).alias("dose_date"),
        "ingested_at",
    )
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("dose_date"))
    return (
        dated.withColumn("lag_days", lag.cast("int"))
        .where(F.col("dose_date").isNotNull() & (F.col("lag_days") > min_lag_days))
    )
