"""Jobs over the small literal-style tables: people (explicit schema) and exam results (column mapping)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.text import full_name, to_text
from lakestage.jobs import table
from lakestage.layout import PEOPLE_SCHEMA
from lakestage.operators import profile
from lakestage.operators.classify import fit_and_score
from lakestage.sources.literal import conform, normalize_missing


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table under its explicit, fully nullable schema; values unchanged."""
    return conform(table(spark, tables_dir, "people"), PEOPLE_SCHEMA)


def people_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).select(
        "firstname", "lastname", full_name("firstname", "lastname").alias("full_name")
    )


def salary_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary rendered as text, once keeping nulls and once printing ``nan`` for them."""
    return people(spark, tables_dir).select(
        "firstname",
        "salary",
        to_text("salary").alias("salary_text"),
        to_text("salary", "nan").alias("salary_text_nan"),
    )


def people_schema_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people schema as rows, as ``printSchema`` shows it."""
    return profile.schema_rows(spark, people(spark, tables_dir).schema)


EXAM_COLUMNS = ["name", "score", "attempts", "qualify"]


def exam_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam results with inferred column types: whole scores as doubles, NaN scores as null."""
    df = table(spark, tables_dir, "exam_results")
    typed = df.select(
        F.col("name").cast("string"),
        F.col("score").cast("double"),
        F.col("attempts").cast("bigint"),
        F.col("qualify").cast("string"),
    )
    return normalize_missing(typed)


def profile_exam_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing values per exam column, NaN counted as missing."""
    df = table(spark, tables_dir, "exam_results").select(*EXAM_COLUMNS)
    return profile.profile_columns(df, with_nullable=False)


def qualify_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a result qualifies, from score and attempts; null when the score is missing."""
    df = exam_results(spark, tables_dir)
    return fit_and_score(
        df,
        ["score", "attempts"],
        F.col("qualify") == "yes",
        trainable=F.col("score").isNotNull(),
        increasing="score",
    ).select(*EXAM_COLUMNS, "p_yes")


# Reference SQL (DuckDB dialect) over the input tables registered as views under their names.
PEOPLE_SQL = (
    "SELECT firstname, middlename, lastname, id, gender, CAST(salary AS INTEGER) AS salary FROM people"
)
PEOPLE_FULL_NAME_SQL = "SELECT firstname, lastname, firstname || ' ' || lastname AS full_name FROM people"
SALARY_AS_TEXT_SQL = (
    "SELECT firstname, salary, CAST(salary AS VARCHAR) AS salary_text,"
    " coalesce(CAST(salary AS VARCHAR), 'nan') AS salary_text_nan FROM people"
)
EXAM_RESULTS_SQL = (
    "SELECT name, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, attempts, \"qualify\" FROM exam_results"
)
PROFILE_EXAM_RESULTS_SQL = (
    "SELECT 1 AS position, 'name' AS column_name, 'string' AS data_type, count(name) AS non_missing FROM exam_results"
    " UNION ALL SELECT 2, 'score', 'double', count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) FROM exam_results"
    " UNION ALL SELECT 3, 'attempts', 'bigint', count(attempts) FROM exam_results"
    " UNION ALL SELECT 4, 'qualify', 'string', count(\"qualify\") FROM exam_results"
)
PEOPLE_SCHEMA_ROWS_SQL = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,"
    " CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' END AS data_type,"
    " true AS nullable FROM (DESCRIBE people)"
)
