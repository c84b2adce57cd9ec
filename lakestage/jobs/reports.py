"""Reports over immunization records: formats, renamed columns, address gaps, reactions, weekly doses and recalls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestage.functions.dates import parse_dose_date
from lakestage.functions.text import postal_address
from lakestage.jobs import table
from lakestage.jobs.identity import merge_client_registrations
from lakestage.jobs.records import current_rows, proper_client
from lakestage.layout import ADDRESS
from lakestage.operators.columns import unpivot_text

SHARED_BY_ZIP = 0.9  # a ZIP code determines a city or state that this share of its rows agree on
SAME_COLUMN = 0.5  # a column has a counterpart if this share of its values occur there


def value_formats(df: DataFrame, columns: list[str]) -> DataFrame:
    """How the values of each column are written: ``column_name``, ``format``, ``rows`` and their ``share``.

    In a format every digit is a 9 and every run of letters one A, so ``4D`` and ``7B`` share the format ``9A``.
    """
    shape = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), r"[\p{L}\p{M}]+", "A")
    values = unpivot_text(df, columns).where("value is not null")
    counts = values.groupBy("column_name", shape.alias("format")).agg(F.count("*").alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("total"))  # one row per column
    return counts.join(F.broadcast(totals), "column_name").select("column_name", "format", "rows", (F.col("rows") / F.col("total")).alias("share"))


def value_formats_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formats in which each bronze column but the ingestion time is written."""
    bronze = table(spark, tables_dir, "immunization")
    return value_formats(bronze, [c for c in bronze.columns if c != "ingested_at"])


def _comparable(df: DataFrame, c: str) -> Column:
    """A value as text for comparison across tables; instants are marked, so that no text equals one."""
    if df.schema[c].dataType.typeName().startswith("timestamp"):
        return F.concat(F.lit("\0"), F.unix_micros(F.col(f"`{c}`").cast("timestamp")).cast("string"))
    return F.nullif(F.lower(F.trim(F.col(f"`{c}`").cast("string"))), F.lit(""))


def match_columns(export: DataFrame, layout: DataFrame) -> DataFrame:
    """For every column of ``export`` the column of ``layout`` that holds most of its values: ``source_column``, ``target_column``, ``score``.

    The score is the share of the column's filled rows whose value occurs in the other column; names play no part. Below
    ``SAME_COLUMN`` there is no target; on a tie the first column counts. Both tables are reduced to distinct values before they meet.
    """
    long = lambda df: df.select(*[_comparable(df, c).alias(c) for c in df.columns])
    values = unpivot_text(long(export), export.columns, name="source_column").where("value is not null")
    values = values.groupBy("source_column", "value").agg(F.count("*").alias("n"))
    held = unpivot_text(long(layout), layout.columns, name="target_column").where("value is not null").distinct()
    hits = values.join(held, "value").groupBy("source_column", "target_column").agg(F.sum("n").alias("hits"))
    totals = values.groupBy("source_column").agg(F.sum("n").alias("total"))
    order = F.array_position(F.array(*map(F.lit, layout.columns)), F.col("target_column"))
    best = hits.groupBy("source_column").agg(F.max(F.struct("hits", (-order).alias("order"), "target_column")).alias("best"))
    every = export.sparkSession.createDataFrame([(c,) for c in export.columns], "source_column string")
    score = F.coalesce(F.col("best.hits") / F.col("total"), F.lit(0.0)).alias("score")
    scored = every.join(totals, "source_column", "left").join(best, "source_column", "left").select("source_column", "best.target_column", score)
    return scored.select("source_column", F.when(F.col("score") >= SAME_COLUMN, F.col("target_column")).alias("target_column"), "score")


def map_renamed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the columns of the client registry onto the bronze layout."""
    return match_columns(table(spark, tables_dir, "client_registry"), table(spark, tables_dir, "immunization"))


def fill_by_zip(records: DataFrame, columns: tuple[str, ...] = ("city", "state")) -> DataFrame:
    """``records`` with missing values of ``columns`` taken from the ZIP code where it determines them, and ``<column>_filled`` flags.

    A ZIP code determines the value that at least ``SHARED_BY_ZIP`` of its rows with a value agree on. Empty text is a value.
    """
    start = F.left("zip_code", F.lit(5))
    keyed = records.withColumn("_zip", F.when(start.rlike(r"^[0-9]{5}\z"), start))
    for c in columns:
        counts = keyed.where(F.col("_zip").isNotNull() & F.col(c).isNotNull()).groupBy("_zip", c).agg(F.count("*").alias("n"))
        usual = counts.groupBy("_zip").agg(F.sum("n").alias("all"), F.max(F.struct("n", F.col(c).alias("value"))).alias("top"))
        # Five digits make at most 100,000 ZIP codes.
        usual = usual.where(F.col("top.n") / F.col("all") >= SHARED_BY_ZIP).select("_zip", F.col("top.value").alias("_usual"))
        keyed = keyed.join(F.broadcast(usual), "_zip", "left")
        keyed = keyed.withColumn(f"{c}_filled", F.col(c).isNull() & F.col("_usual").isNotNull())
        keyed = keyed.withColumn(c, F.coalesce(c, "_usual")).drop("_usual")
    return keyed.drop("_zip")


def fill_address_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of all bronze records with missing cities and states filled in."""
    filled = fill_by_zip(table(spark, tables_dir, "immunization"))
    return filled.select("immunization_id", "city", "state", "city_filled", "state_filled", postal_address().alias(ADDRESS))


def completed_rows(records: DataFrame) -> DataFrame:
    """The current rows of completed doses, fully identical ones once."""
    return current_rows(records, distinct=True).where(F.lower(F.trim("status")) == "completed")


def reaction_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vaccine and reaction, how much more often it is reported than after all other vaccines together."""
    doses = completed_rows(table(spark, tables_dir, "immunization")).select("vaccine_code", F.lower(F.trim("reaction")).alias("reaction"))
    counts = doses.where("vaccine_code is not null and reaction is not null").groupBy("vaccine_code", "reaction").agg(F.count("*").alias("cases"))
    # From here on there is one row per vaccine and reaction.
    over = lambda *by: F.sum("cases").over(Window.partitionBy(*by))
    sums = counts.withColumns({"doses": over("vaccine_code"), "of_reaction": over("reaction"), "all": over()})
    others = F.nullif(F.col("all") - F.col("doses"), F.lit(0))
    rates = sums.where("reaction not in ('', 'none')").select(
        "vaccine_code", "reaction", "doses", "cases",
        (F.col("cases") / F.col("doses")).alias("rate"), ((F.col("of_reaction") - F.col("cases")) / others).alias("other_rate"),
    )
    return rates.withColumn("ratio", F.col("rate") / F.nullif("other_rate", F.lit(0.0)))


def weekly_doses_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's completed doses week by week, with its running total; weeks without doses are included."""
    doses = completed_rows(table(spark, tables_dir, "immunization")).select("administered_at", parse_dose_date(F.col("administration_date")).alias("day"))
    week = F.to_date(F.date_trunc("week", "day")).alias("week_start")
    counts = doses.where("day is not null").groupBy("administered_at", week).agg(F.count("*").alias("n"))
    span = F.sequence(F.min("week_start"), F.max("week_start"), F.expr("interval 7 days")).alias("weeks")
    weeks = counts.groupBy("administered_at").agg(span).select("administered_at", F.explode("weeks").alias("week_start"))
    counts = counts.select(F.col("administered_at").alias("_site"), F.col("week_start").alias("_week"), "n")
    every = weeks.join(counts, F.col("administered_at").eqNullSafe(F.col("_site")) & (F.col("week_start") == F.col("_week")), "left")
    so_far = F.sum("doses").over(Window.partitionBy("administered_at").orderBy("week_start"))
    return every.select("administered_at", "week_start", F.coalesce("n", F.lit(0)).alias("doses")).withColumn("doses_to_date", so_far)


def lot_recall_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every lot, the clients who received doses from it and the latest contact details of these persons."""
    lot, day = F.upper(F.trim("lot_number")), parse_dose_date(F.col("administration_date"))
    doses = current_rows(table(spark, tables_dir, "immunization"))
    doses = doses.where((F.lower(F.trim("status")) == "completed") & proper_client() & F.col("vaccine_code").isNotNull() & (lot != ""))
    doses = doses.select(lot.alias("lot"), F.trim("client_id").alias("client_id"), day.alias("day")).where("day is not null")
    received = doses.groupBy("lot", "client_id").agg(F.array_sort(F.collect_set("day")).alias("dose_dates"))
    details = ["person_id", "first_name", "last_name", "phone", "street_address", "city", "state", "zip_code"]
    people = merge_client_registrations(spark, tables_dir).select(F.explode("client_ids").alias("_client"), *details)
    reached = received.join(people, F.col("client_id").cast("bigint") == F.col("_client"), "left")
    return reached.select("lot", "client_id", "dose_dates", *details)


# Reference SQL (DuckDB dialect) for the reports above, over the same tables.
_CURRENT = "(SELECT * FROM immunization i WHERE ingested_at = (SELECT max(ingested_at) FROM immunization j WHERE j.immunization_id = i.immunization_id))"
_COMPLETED = f"(SELECT DISTINCT * FROM {_CURRENT} WHERE lower(trim(status, ' ')) = 'completed')"
FILL_ADDRESS_GAPS_SQL = """
WITH rows AS (SELECT *, CASE WHEN regexp_full_match(left(zip_code, 5), '[0-9]{5}') THEN left(zip_code, 5) END AS zip FROM immunization),
cities AS (SELECT zip, city AS value FROM (SELECT zip, city, count(*) AS n, sum(count(*)) OVER (PARTITION BY zip) AS total
  FROM rows WHERE zip IS NOT NULL AND city IS NOT NULL GROUP BY zip, city) WHERE 10 * n >= 9 * total),
states AS (SELECT zip, state AS value FROM (SELECT zip, state, count(*) AS n, sum(count(*)) OVER (PARTITION BY zip) AS total
  FROM rows WHERE zip IS NOT NULL AND state IS NOT NULL GROUP BY zip, state) WHERE 10 * n >= 9 * total),
filled AS (SELECT rows.* REPLACE (coalesce(city, cities.value) AS city, coalesce(state, states.value) AS state),
  city IS NULL AND cities.value IS NOT NULL AS city_filled, state IS NULL AND states.value IS NOT NULL AS state_filled
  FROM rows LEFT JOIN cities USING (zip) LEFT JOIN states USING (zip))
SELECT immunization_id, city, state, city_filled, state_filled,
  'Apt ' || apartment || ' St ' || street_number || ' ' || primary_direction || ' ' || street_name || ' ' || street_type || ' '
  || secondary_direction || ' Post ' || po_box || ' ' || city || state || ' ZIP: ' || zip_code AS Address FROM filled
"""
REACTION_SIGNALS_SQL = f"""
WITH doses AS (SELECT vaccine_code, lower(trim(reaction, ' ')) AS reaction FROM {_COMPLETED} WHERE vaccine_code IS NOT NULL AND reaction IS NOT NULL),
pairs AS (SELECT DISTINCT vaccine_code AS v, reaction AS r FROM doses WHERE reaction NOT IN ('', 'none')),
counted AS (SELECT v, r, count(*) FILTER (vaccine_code = v) AS doses, count(*) FILTER (vaccine_code = v AND reaction = r) AS cases,
  count(*) FILTER (vaccine_code <> v) AS others, count(*) FILTER (vaccine_code <> v AND reaction = r) AS other_cases
  FROM pairs, doses GROUP BY v, r)
SELECT v AS vaccine_code, r AS reaction, doses, cases, cases / doses AS rate, other_cases / nullif(others, 0) AS other_rate,
  (cases / doses) / nullif(other_cases / nullif(others, 0), 0) AS ratio FROM counted
"""
