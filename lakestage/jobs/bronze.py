"""Jobs over the bronze immunization records: projections, derived text, counts and quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.text import concat_text, full_name, postal_address
from lakestage.jobs import table
from lakestage.layout import ADDRESS, BRONZE_SCHEMA, DROP_COLUMNS, FULL_NAME
from lakestage.jobs import identity
from lakestage.operators import approx, dedupe, profile, quality
from lakestage.operators.columns import derive_columns, drop_columns, select_columns
from lakestage.plans.staging import immunization_recipe, stage
from lakestage.session import fresh_dir, CSV_WRITE_OPTIONS

LOG = logging.getLogger(__name__)

# Columns the notebook preview and the interactive SQL preview show.
PREVIEW_COLUMNS = ["immunization_id", "client_id", "client_first_name", "status"]


def immunization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "immunization")


def select_preview_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four preview columns of every record."""
    return select_columns(immunization(spark, tables_dir), PREVIEW_COLUMNS)


def derive_name_and_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its full name and postal address appended."""
    return derive_columns(
        immunization(spark, tables_dir), {FULL_NAME: full_name(), ADDRESS: postal_address()}
    )


def drop_known_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the 50 known personal, address, contact and dose columns; absent names are ignored."""
    return drop_columns(immunization(spark, tables_dir), DROP_COLUMNS + ["client_email"])


def drop_known_columns_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the 50 known columns, failing on any listed name the table lacks."""
    return drop_columns(immunization(spark, tables_dir), DROP_COLUMNS, strict=True)


def record_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``immunization_id:client_id:status``, null when a part is null."""
    return immunization(spark, tables_dir).select(
        "immunization_id",
        concat_text("immunization_id", F.lit(":"), "client_id", F.lit(":"), "status").alias("label"),
    )


def client_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return immunization(spark, tables_dir).select("immunization_id", full_name().alias(FULL_NAME))


def postal_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return immunization(spark, tables_dir).select("immunization_id", postal_address().alias(ADDRESS))


def postal_addresses_nan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses where a missing apartment, street number, PO box or ZIP prints as ``nan``."""
    return immunization(spark, tables_dir).select(
        "immunization_id", postal_address(null_text="nan").alias(ADDRESS)
    )


def bronze_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.row_count(immunization(spark, tables_dir))


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(immunization(spark, tables_dir))


def preview_first_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five records by id then ingestion time, all columns."""
    return profile.preview(immunization(spark, tables_dir), 5, order_by=["immunization_id", "ingested_at"])


def preview_client_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any five records: client id, first name and status."""
    return profile.preview(
        immunization(spark, tables_dir), 5, columns=["client_id", "client_first_name", "status"]
    )


def sample_one_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sample_rows(immunization(spark, tables_dir), 0.01)


def address_null_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.address_null_causes(immunization(spark, tables_dir))


def name_null_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_null_causes(immunization(spark, tables_dir))


def zip_code_risks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zip_code_risks(immunization(spark, tables_dir))


def client_id_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.client_id_anomalies(immunization(spark, tables_dir))


def parse_administration_dates(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Parse dose dates; rows whose date text is present but invalid go to a quarantine dataset.

    Returns every row with ``dose_date`` and ``date_valid``. The quarantine write is the only action.
    """
    parsed = quality.with_dose_date(immunization(spark, tables_dir)).select(
        "immunization_id", "administration_date", "dose_date", "date_valid"
    )
    target = quarantine_dir or fresh_dir(spark, "quarantine-administration-date")
    parsed.where(F.col("date_valid") == F.lit(False)).write.mode("append").options(
        **CSV_WRITE_OPTIONS
    ).csv(target)
    LOG.info("quarantined invalid dose dates under %s", target)
    return parsed


def late_arriving_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(immunization(spark, tables_dir))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_exact(immunization(spark, tables_dir))


def latest_immunization_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.latest_version(immunization(spark, tables_dir), "immunization_id", "ingested_at")


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client ids per administering site."""
    return approx.approx_distinct_by(
        immunization(spark, tables_dir), "administered_at", "client_id", alias="approx_clients"
    )


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.column_cardinality(immunization(spark, tables_dir))


def approx_note_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper quantiles of patient note length in characters."""
    notes = immunization(spark, tables_dir).where(F.col("patient_notes").isNotNull())
    return approx.approx_quantiles(notes, F.char_length("patient_notes"), [0.5, 0.9, 0.99])


def frequent_values_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values held by at least 5% of records, per column (timestamps excluded)."""
    df = immunization(spark, tables_dir)
    columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return approx.frequent_values(df, columns, min_share=0.05, candidate_share=0.04)


def staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged form of every bronze record, without writing it."""
    return stage(immunization(spark, tables_dir), immunization_recipe())



def client_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids grouped by shared social security numbers, as connected components."""
    return identity.ssn_clusters(immunization(spark, tables_dir))


# Reference SQL (DuckDB dialect; ``||`` propagates nulls like Spark's ``concat``) stating what each job
# returns, over the input tables registered as views under their names. Tests compare jobs with it.
_FULL_NAME_SQL = "client_first_name || ' ' || client_last_name"
_ADDRESS_SQL = (
    "'Apt ' || {apartment} || ' St ' || {street_number} || ' ' || primary_direction || ' ' || street_name"
    " || ' ' || street_type || ' ' || secondary_direction || ' Post ' || {po_box} || ' ' || city || state"
    " || ' ZIP: ' || {zip_code}"
)
_PLAIN_PARTS = {p: p for p in ("apartment", "street_number", "po_box", "zip_code")}
_NAN_PARTS = {p: f"coalesce({p}, 'nan')" for p in _PLAIN_PARTS}

SELECT_PREVIEW_COLUMNS_SQL = "SELECT immunization_id, client_id, client_first_name, status FROM immunization"
DERIVE_NAME_AND_ADDRESS_SQL = (
    f"SELECT *, {_FULL_NAME_SQL} AS client_full_name, {_ADDRESS_SQL.format(**_PLAIN_PARTS)} AS Address "
    "FROM immunization"
)
DROP_KNOWN_COLUMNS_SQL = (
    "SELECT immunization_id, client_id, vaccine_code, administration_date, ingested_at FROM immunization"
)
RECORD_LABEL_SQL = (
    "SELECT immunization_id, immunization_id || ':' || client_id || ':' || status AS label FROM immunization"
)
CLIENT_FULL_NAMES_SQL = f"SELECT immunization_id, {_FULL_NAME_SQL} AS client_full_name FROM immunization"
POSTAL_ADDRESSES_SQL = (
    f"SELECT immunization_id, {_ADDRESS_SQL.format(**_PLAIN_PARTS)} AS Address FROM immunization"
)
POSTAL_ADDRESSES_NAN_TEXT_SQL = (
    f"SELECT immunization_id, {_ADDRESS_SQL.format(**_NAN_PARTS)} AS Address FROM immunization"
)
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM immunization"
ADDRESS_NULL_CAUSES_SQL = (
    "WITH f AS (SELECT "
    + ", ".join(f"({p} IS NULL)::INT AS {p}" for p in ("apartment", "street_number", "primary_direction",
        "street_name", "street_type", "secondary_direction", "po_box", "city", "state", "zip_code"))
    + " FROM immunization), g AS (SELECT *, apartment + street_number + primary_direction + street_name"
    " + street_type + secondary_direction + po_box + city + state + zip_code AS n FROM f) "
    + " UNION ALL ".join(
        f"SELECT '{p}' AS column_name, sum({p})::BIGINT AS null_rows,"
        f" sum(CASE WHEN {p} = 1 AND n = 1 THEN 1 ELSE 0 END)::BIGINT AS only_cause_rows FROM g"
        for p in ("apartment", "street_number", "primary_direction", "street_name", "street_type",
                  "secondary_direction", "po_box", "city", "state", "zip_code")
    )
    + " UNION ALL SELECT 'Address', sum((n > 0)::INT)::BIGINT, NULL::BIGINT FROM g"
)
NAME_NULL_CAUSES_SQL = (
    "SELECT count(*) FILTER (WHERE client_first_name IS NULL AND client_last_name IS NOT NULL) AS null_first,"
    " count(*) FILTER (WHERE client_first_name IS NOT NULL AND client_last_name IS NULL) AS null_last,"
    " count(*) FILTER (WHERE client_first_name IS NULL AND client_last_name IS NULL) AS null_both,"
    " count(*) FILTER (WHERE client_first_name IS NULL OR client_last_name IS NULL) AS null_full_name"
    " FROM immunization"
)
ZIP_CODE_RISKS_SQL = (
    "SELECT zip_code, issue, count(*) AS rows FROM (SELECT zip_code, CASE"
    " WHEN regexp_full_match(zip_code, '0[0-9]{4}') THEN 'leading_zero'"
    " WHEN regexp_full_match(zip_code, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus4'"
    " WHEN NOT regexp_full_match(zip_code, '[0-9]{5}') THEN 'malformed' END AS issue"
    " FROM immunization WHERE zip_code IS NOT NULL) WHERE issue IS NOT NULL GROUP BY zip_code, issue"
)
CLIENT_ID_ANOMALIES_SQL = (
    "SELECT kind, count(*) AS rows FROM (SELECT CASE WHEN client_id IS NULL THEN 'null'"
    " WHEN client_id = '000000000' THEN 'placeholder' WHEN client_id <> trim(client_id) THEN 'outer_space'"
    " WHEN NOT regexp_full_match(client_id, '[0-9]{9}') THEN 'malformed' ELSE 'ok' END AS kind"
    " FROM immunization) GROUP BY kind"
)
_DOSE_DATE_SQL = (
    "CASE WHEN regexp_full_match(administration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN try_strptime(administration_date, '%Y-%m-%d')::DATE"
    " WHEN regexp_full_match(administration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')"
    " THEN try_strptime(administration_date, '%m/%d/%Y')::DATE END"
)
PARSE_ADMINISTRATION_DATES_SQL = (
    f"SELECT immunization_id, administration_date, {_DOSE_DATE_SQL} AS dose_date,"
    f" CASE WHEN administration_date IS NOT NULL THEN ({_DOSE_DATE_SQL}) IS NOT NULL END AS date_valid"
    " FROM immunization"
)
LATE_ARRIVING_RECORDS_SQL = (
    f"SELECT immunization_id, dose_date, ingested_at, lag_days FROM (SELECT immunization_id,"
    f" {_DOSE_DATE_SQL} AS dose_date, ingested_at,"
    f" (CAST(timezone('UTC', ingested_at) AS DATE) - ({_DOSE_DATE_SQL}))::INT AS lag_days FROM immunization)"
    " WHERE dose_date IS NOT NULL AND lag_days > 30"
)
DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM immunization"
PREVIEW_FIRST_RECORDS_SQL = "SELECT * FROM immunization ORDER BY immunization_id, ingested_at LIMIT 5"
BRONZE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type,"
    f" true AS nullable, count({f.name}) AS non_missing FROM immunization"
    for i, f in enumerate(BRONZE_SCHEMA.fields, start=1)
)
