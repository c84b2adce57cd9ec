"""Jobs over corrected immunization records: dose histories, coverage, an audit trail and a research copy.

A record may arrive several times under one ``immunization_id``; the row ingested last is the current one.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.dates import parse_dose_date
from lakestage.functions.names import col
from lakestage.jobs import table
from lakestage.layout import PLACEHOLDER_CLIENT_ID
from lakestage.operators.dedupe import split_repeated
from lakestage.session import fresh_dir

VERSION_KEYS = ["immunization_id", "ingested_at"]
OLDEST_EXACT_AGE = 90  # ages above it are released as this one
FEWEST_CLIENTS_PER_AREA = 5  # ZIP areas with fewer clients are released as "000"


def current_rows(records: DataFrame, *, distinct: bool = False) -> DataFrame:
    """The rows of each record's latest ingestion, ties included; with ``distinct``, fully identical ones once.

    Only rows of records with several rows are compared. The latest instants are a small aggregate, so a record with very many
    versions is never gathered in one task.
    """
    single, repeated = split_repeated(records.where("immunization_id is not null and ingested_at is not null"), ["immunization_id"])
    latest = repeated.groupBy(F.col("immunization_id").alias("_id")).agg(F.max("ingested_at").alias("_latest"))
    same = (F.col("immunization_id") == F.col("_id")) & (F.col("ingested_at") == F.col("_latest"))
    current = repeated.join(latest, same, "left_semi")
    return single.union(current.dropDuplicates() if distinct else current)


def proper_client() -> Column:
    """Whether ``client_id`` names one client: nine digits, outer spaces aside, and not the placeholder."""
    client = F.trim("client_id")
    return client.rlike(r"^[0-9]{9}\z") & (client != PLACEHOLDER_CLIENT_ID)


def dose_history(records: DataFrame) -> DataFrame:
    """Every client's completed doses per vaccine: ``client_id``, ``vaccine_code``, ``doses``, ``dose_dates``.

    Only current rows count, so a dose whose correction is no longer completed disappears. Rows without a proper client id,
    vaccine or date are left out; doses on one date are one dose.
    """
    client = F.trim("client_id")
    doses = current_rows(
        records.select(*VERSION_KEYS, "client_id", "vaccine_code", "administration_date", "status")
    ).where(
        (F.lower(F.trim("status")) == "completed")
        & proper_client()
        & F.col("vaccine_code").isNotNull()
    )
    dated = doses.select(client.alias("client_id"), "vaccine_code", parse_dose_date(F.col("administration_date")).alias("day"))
    dates = dated.where("day is not null").groupBy("client_id", "vaccine_code").agg(
        F.array_sort(F.collect_set("day")).alias("dose_dates")
    )
    return dates.select("client_id", "vaccine_code", F.size("dose_dates").alias("doses"), "dose_dates")


def client_dose_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vaccination record of every client."""
    return dose_history(table(spark, tables_dir, "immunization"))


def vaccination_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city and vaccine, the share of registered clients with at least one completed dose.

    The result holds every combination, so cities (few against clients) are paired with the list of vaccines.
    """
    history = dose_history(table(spark, tables_dir, "immunization")).select(
        F.col("client_id").cast("bigint").alias("client_id"), "vaccine_code"
    )
    city = F.lower(F.trim(F.coalesce("city", F.lit("")))).alias("city")
    clients = table(spark, tables_dir, "client_registry").select("client_id", city)
    residents = clients.groupBy("city").agg(F.count("*").alias("residents"))
    vaccinated = clients.join(history, "client_id").groupBy("city", "vaccine_code").agg(F.count("*").alias("n"))
    every = residents.crossJoin(history.select("vaccine_code").distinct())
    number = F.coalesce("n", F.lit(0))
    return every.join(vaccinated, ["city", "vaccine_code"], "left").select(
        "city", "vaccine_code", "residents", number.alias("vaccinated"), (number / F.col("residents")).alias("coverage")
    )


def change_log(records: DataFrame) -> DataFrame:
    """One row per column that changed between two successive versions of a record, with both values as text.

    A version is one ingestion instant of a record. Where its rows disagree, a column's greatest value counts.
    """
    values = [c for c in records.columns if c not in VERSION_KEYS]
    _, repeated = split_repeated(records, ["immunization_id"])  # a record with one row has no changes
    versions = repeated.groupBy(*VERSION_KEYS).agg(F.struct(*[F.max(col(c)).cast("string").alias(c) for c in values]).alias("now"))
    before = (
        "lag(now) over (partition by immunization_id order by ingested_at)"  # one row per version, not per repeated row
    )
    pairs = versions.withColumn("before", F.expr(before)).where("before is not null and not (before <=> now)")
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("before")[c].alias("old_value"),
                F.col("now")[c].alias("new_value"),
            )
            for c in values
        ]
    )
    rows = pairs.select("immunization_id", F.col("ingested_at").alias("changed_at"), F.inline(changes))
    return rows.where("not (old_value <=> new_value)")


def immunization_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit trail of corrected immunization records."""
    return change_log(table(spark, tables_dir, "immunization"))


def keyed_code(secret: bytes):
    """A column function giving the HMAC-SHA256 of a text; the secret travels in the function, never in the query plan."""

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        known = {i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return code


def deidentified(records: DataFrame, secret: bytes) -> DataFrame:
    """Current records without identifiers: clients become keyed codes, ages, places and dates become coarse.

    Ages above 90 read 90. ZIP areas of three digits with fewer than five clients read ``000``.
    """
    rows = current_rows(records, distinct=True)
    client = F.trim("client_id")
    zip_code = F.col("zip_code")
    coarse = rows.select(
        F.when((client != "") & (client != PLACEHOLDER_CLIENT_ID), client).alias("client"),
        F.when(F.col("client_age").rlike(r"^[0-9]{1,3}\z"), F.least(F.expr("try_cast(client_age as int)"), F.lit(OLDEST_EXACT_AGE))).alias("age"),
        F.when(zip_code.rlike("^[0-9]{5}"), F.substring(zip_code, 1, 3)).alias("zip3"),
        F.year(parse_dose_date(F.col("administration_date"))).alias("dose_year"),
        "vaccine_code",
        "status",
    )
    # At most 1,000 areas exist, so their table is always small.
    areas = coarse.groupBy("zip3").agg(F.count_distinct("client").alias("clients")).where(F.col("clients") >= FEWEST_CLIENTS_PER_AREA)
    area = F.when(F.col("zip3").isNotNull(), F.coalesce("_zip3", F.lit("000")))
    known = F.broadcast(areas.select(F.col("zip3").alias("_zip3")))
    return coarse.join(known, F.col("zip3") == F.col("_zip3"), "left").select(
        keyed_code(secret)("client").alias("client_key"), "age", area.alias("zip3"), "dose_year", "vaccine_code", "status"
    )


def release_deidentified_records(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, secret: bytes | None = None
) -> DataFrame:
    """Write the research copy as a Parquet dataset and return it read back.

    Pass the same ``secret`` to give clients the same codes in several releases; without one, a new secret is drawn and
    forgotten, so nobody can link this release to another or to client ids.
    """
    target = target_dir or fresh_dir(spark, "research-copy")
    copy = deidentified(table(spark, tables_dir, "immunization"), secret or secrets.token_bytes(32))
    copy.write.parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect) stating what the jobs return; tests compare the jobs with it.
_DOSES_SQL = """
WITH latest AS (SELECT * FROM immunization i WHERE ingested_at =
    (SELECT max(ingested_at) FROM immunization j WHERE j.immunization_id = i.immunization_id)),
doses AS (SELECT DISTINCT trim(client_id, ' ') AS client_id, vaccine_code,
    CASE WHEN regexp_full_match(administration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(administration_date, '%Y-%m-%d')::DATE
    WHEN regexp_full_match(administration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN try_strptime(administration_date, '%m/%d/%Y')::DATE END AS day
  FROM latest WHERE lower(trim(status, ' ')) = 'completed' AND vaccine_code IS NOT NULL
    AND regexp_full_match(trim(client_id, ' '), '[0-9]{9}') AND trim(client_id, ' ') <> '000000000')
"""
CLIENT_DOSE_HISTORY_SQL = (
    _DOSES_SQL
    + "SELECT client_id, vaccine_code, count(*)::INT AS doses, list(day ORDER BY day) AS dose_dates"
    " FROM doses WHERE day IS NOT NULL GROUP BY ALL"
)
VACCINATION_COVERAGE_SQL = (
    _DOSES_SQL
    + """, had AS (SELECT DISTINCT client_id::BIGINT AS client_id, vaccine_code FROM doses WHERE day IS NOT NULL),
clients AS (SELECT client_id, lower(trim(coalesce(city, ''), ' ')) AS city FROM client_registry)
SELECT city, v.vaccine_code, count(*) AS residents, count(had.client_id) AS vaccinated,
  count(had.client_id) / count(*) AS coverage
FROM clients CROSS JOIN (SELECT DISTINCT vaccine_code FROM had) v
LEFT JOIN had ON had.client_id = clients.client_id AND had.vaccine_code = v.vaccine_code GROUP BY ALL"""
)
