"""Column layout of the immunization dataset and the text constants the staging job depends on.

The bronze immunization export has no declared schema. These are the columns the staging job knows
by name; any other column passes through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The two identifier columns that survive staging.
ID_COLUMNS = ["immunization_id", "client_id"]

# The 50 columns the staging job drops, in the job's order: name inputs, identity, demographics and SSN,
# care provider, patient record, address inputs, contact, precautions, dose.
DROP_COLUMNS = [
    "client_first_name",
    "client_last_name",
    "client_suffix",
    "client_age",
    "client_alias_last_name",
    "client_alias_first_name",
    "client_alias_middle_name",
    "client_marital_status",
    "primary_race",
    "race_2",
    "race_3",
    "race_4",
    "race_5",
    "ethnicity",
    "client_ssn",
    "primary_care_first_name",
    "primary_care_middle_name",
    "primary_care_last_name",
    "primary_care_suffix",
    "patient_program_close_date",
    "patient_program_close_reason",
    "mother_maiden_name",
    "patient_notes",
    "street_number",
    "primary_direction",
    "street_name",
    "street_type",
    "secondary_direction",
    "po_box",
    "apartment",
    "city",
    "state",
    "zip_code",
    "primary_contact_last_name",
    "primary_contact_first_name",
    "primary_contact_relationship_type",
    "primary_contact_home_phone",
    "primary_contact_cell_phone",
    "primary_contact_work_phone",
    "patient_precautions_contraindications_type",
    "precautions_contraindications_effective_date",
    "lot_number",
    "administration_site",
    "observation_period",
    "reaction",
    "status",
    "administered_indicator",
    "administered_by",
    "administered_at",
    "dose_sequence",
]

# All 52 known columns in their export order.
KNOWN_COLUMNS = ID_COLUMNS + DROP_COLUMNS

# Name parts of the derived full name.
NAME_PARTS = ["client_first_name", "client_last_name"]

# Inputs of the derived postal address, in the order the address-quality report lists them.
ADDRESS_PARTS = [
    "apartment",
    "street_number",
    "primary_direction",
    "street_name",
    "street_type",
    "secondary_direction",
    "po_box",
    "city",
    "state",
    "zip_code",
]

# Address parts that the staging job renders through a cast to text; the single-machine rendering
# prints a missing one of these as ``nan``.
NUMERIC_LIKE_ADDRESS_PARTS = ["apartment", "street_number", "po_box", "zip_code"]

# Names of the two derived columns.
FULL_NAME = "client_full_name"
ADDRESS = "Address"

# Missing-value tokens of the single-machine CSV reader, matched exactly (case and spaces count).
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Client id used as a catch-all for records that match no patient.
PLACEHOLDER_CLIENT_ID = "000000000"

# Bronze export: the 52 known columns as text, then the columns the export adds.
BRONZE_EXTRA_FIELDS = [
    T.StructField("vaccine_code", T.StringType()),
    T.StructField("administration_date", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
]
BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KNOWN_COLUMNS] + BRONZE_EXTRA_FIELDS
)

# People table built from literal rows with an explicit, fully nullable schema.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("firstname", T.StringType(), True),
        T.StructField("middlename", T.StringType(), True),
        T.StructField("lastname", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("salary", T.IntegerType(), True),
    ]
)
