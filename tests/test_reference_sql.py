"""Each job equals its reference SQL, run by DuckDB over the same tables, as a multiset of rows."""

import pytest

from lakestage.jobs import bronze as B
from lakestage.jobs import people as P
from lakestage.jobs import records as R
from lakestage.jobs import reports as RP

from helpers import bag, duck

CASES = [
    (B.select_preview_columns, B.SELECT_PREVIEW_COLUMNS_SQL),
    (B.derive_name_and_address, B.DERIVE_NAME_AND_ADDRESS_SQL),
    (B.drop_known_columns, B.DROP_KNOWN_COLUMNS_SQL),
    (B.drop_known_columns_strict, B.DROP_KNOWN_COLUMNS_SQL),
    (B.record_label, B.RECORD_LABEL_SQL),
    (B.client_full_names, B.CLIENT_FULL_NAMES_SQL),
    (B.postal_addresses, B.POSTAL_ADDRESSES_SQL),
    (B.postal_addresses_nan_text, B.POSTAL_ADDRESSES_NAN_TEXT_SQL),
    (B.bronze_row_count, B.ROW_COUNT_SQL),
    (B.address_null_causes, B.ADDRESS_NULL_CAUSES_SQL),
    (B.name_null_causes, B.NAME_NULL_CAUSES_SQL),
    (B.zip_code_risks, B.ZIP_CODE_RISKS_SQL),
    (B.client_id_anomalies, B.CLIENT_ID_ANOMALIES_SQL),
    (B.late_arriving_records, B.LATE_ARRIVING_RECORDS_SQL),
    (B.dedupe_exact_rows, B.DEDUPE_EXACT_ROWS_SQL),
    (R.client_dose_history, R.CLIENT_DOSE_HISTORY_SQL),
    (R.vaccination_coverage, R.VACCINATION_COVERAGE_SQL),
    (RP.fill_address_gaps, RP.FILL_ADDRESS_GAPS_SQL),
    (RP.reaction_signals, RP.REACTION_SIGNALS_SQL),
    (P.people, P.PEOPLE_SQL),
    (P.people_full_name, P.PEOPLE_FULL_NAME_SQL),
    (P.salary_as_text, P.SALARY_AS_TEXT_SQL),
    (P.exam_results, P.EXAM_RESULTS_SQL),
    (P.profile_exam_results, P.PROFILE_EXAM_RESULTS_SQL),
    (P.people_schema_rows, P.PEOPLE_SCHEMA_ROWS_SQL),
    (B.bronze_profile, B.BRONZE_PROFILE_SQL),
    (B.preview_first_records, B.PREVIEW_FIRST_RECORDS_SQL),
]
TABLES = ["immunization", "people", "exam_results", "landing_files", "load_log", "client_registry"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    tables = f"{data_dir}/{scale}"
    got = job(spark, tables)
    cols, expected = duck(sql, tables, TABLES)
    assert got.columns == cols
    assert bag(got.collect()) == bag(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_date_parse_matches_reference_sql(spark, data_dir, scale, scratch):
    tables = f"{data_dir}/{scale}"
    got = B.parse_administration_dates(spark, tables, quarantine_dir=scratch)
    cols, expected = duck(B.PARSE_ADMINISTRATION_DATES_SQL, tables, TABLES)
    assert got.columns == cols
    assert bag(got.collect()) == bag(expected)
    quarantined = spark.read.csv(scratch, header=True)
    assert quarantined.count() == sum(1 for r in expected if r[3] is False)
