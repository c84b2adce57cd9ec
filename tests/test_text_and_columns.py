"""Text functions and projections on small tables built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from lakestage.functions.text import concat_text, full_name, postal_address, to_text
from lakestage.layout import ADDRESS_PARTS, DROP_COLUMNS
from lakestage.operators.columns import MissingColumnsError, derive_columns, drop_columns
from lakestage.sources.literal import from_columns, from_rows
from lakestage.layout import PEOPLE_SCHEMA

# Made-up address parts.
ADDR = {
    "apartment": "4D", "street_number": "12", "primary_direction": "N", "street_name": "Élan", "street_type": "Ave",
    "secondary_direction": "NW", "po_box": "7", "city": "Town", "state": "AA", "zip_code": "02134",
}


def addr_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ADDRESS_PARTS))


def test_postal_address_template_and_nulls(spark):
    full = tuple(ADDR[c] for c in ADDRESS_PARTS)
    no_apt = tuple(None if c == "apartment" else ADDR[c] for c in ADDRESS_PARTS)
    no_city = tuple(None if c == "city" else ADDR[c] for c in ADDRESS_PARTS)
    blank = tuple("" for _ in ADDRESS_PARTS)
    df = addr_df(spark, [full, no_apt, no_city, blank])
    got = [r[0] for r in df.select(postal_address()).collect()]
    assert got[0] == "Apt 4D St 12 N Élan Ave NW Post 7 TownAA ZIP: 02134"
    assert got[1] is None and got[2] is None
    assert got[3] == "Apt  St      Post   ZIP: "
    nan = [r[0] for r in df.select(postal_address(null_text="nan")).collect()]
    assert nan[1] == "Apt nan St 12 N Élan Ave NW Post 7 TownAA ZIP: 02134"
    assert nan[2] is None
    sep = df.select(postal_address(city_state_sep=", ")).first()[0]
    assert "Town, AA" in sep


def test_full_name_and_concat(spark):
    # Made-up names: outer spaces, an empty last name, nulls, other scripts.
    df = spark.createDataFrame(
        [("Ana", "Reyes"), ("Zoë ", ""), (None, "X"), ("Y", None), ("李", "王")], "a string, b string"
    )
    got = [r[0] for r in df.select(full_name("a", "b")).collect()]
    assert got == ["Ana Reyes", "Zoë  ", None, None, "李 王"]
    lab = [r[0] for r in df.select(concat_text("a", F.lit(":"), "b")).collect()]
    assert lab == ["Ana:Reyes", "Zoë :", None, None, "李:王"]


def test_to_text(spark):
    df = spark.createDataFrame([(5200,), (-1,), (None,)], "s int")
    assert [r[0] for r in df.select(to_text("s")).collect()] == ["5200", "-1", None]
    assert [r[0] for r in df.select(to_text("s", "nan")).collect()] == ["5200", "-1", "nan"]


def test_drop_columns_modes(spark):
    df = spark.createDataFrame([("1", "2", "x", "y")], "immunization_id string, client_id string, client_ssn string, Extra string")
    assert drop_columns(df, ["CLIENT_SSN", "nope"]).columns == ["immunization_id", "client_id", "Extra"]
    with pytest.raises(MissingColumnsError, match="client_email"):
        drop_columns(df, ["client_ssn", "client_email"], strict=True)
    assert drop_columns(df, DROP_COLUMNS).columns == ["immunization_id", "client_id", "Extra"]


def test_derive_replaces_case_insensitively(spark):
    df = spark.createDataFrame([("a", "old")], "k string, address string")
    out = derive_columns(df, {"Address": F.lit("new"), "n": F.lit(1)})
    assert [c.lower() for c in out.columns] == ["k", "address", "n"]
    assert out.first()[1] == "new"
    assert df.first()[1] == "old"


def test_from_rows_and_from_columns(spark):
    # Made-up rows with the traits of the people table: empty strings, -1, a null.
    people = from_rows(spark, [("Ada", "", "Stone", "00417", "F", 5200), ("Di", None, "Vale", "77102", "F", -1)], PEOPLE_SCHEMA)
    assert people.schema == PEOPLE_SCHEMA
    assert people.collect()[0]["middlename"] == ""
    exam = from_columns(spark, {"name": ["Ada", "Bo", "Cy"], "score": [11.5, 7, float("nan")], "attempts": [1, 2, 3], "qualify": ["yes", "no", "no"]})
    assert [f.dataType.simpleString() for f in exam.schema] == ["string", "double", "bigint", "string"]
    assert [r["score"] for r in exam.collect()] == [11.5, 7.0, None]
