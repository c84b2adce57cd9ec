"""Type inference for text columns, as a single-machine CSV reader would type them, but in one pass.

Missing-value tokens are nulled first; then a column is ``bigint`` if every remaining value is an
optional sign and digits that fit 64 bits, else ``double`` if every value is a decimal number, else
``string``. A column with no remaining value is ``string``. Unlike Spark's ``inferSchema``, ``4D``
stays text and one ``NA`` does not turn a numeric column into strings.

All columns are decided by one aggregation of three booleans per column; grouped by file, the same
aggregation yields per-file types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.names import col
from lakestage.operators.columns import unpivot_text
from lakestage.layout import MISSING_TOKENS

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def null_tokens(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The value, or null when it is one of ``tokens`` (matched exactly)."""
    return F.when(~c.isin(list(tokens)), c)


def _value_checks(c: Column) -> list[Column]:
    """Per column: every present value integral, every present value numeric, count of present values."""
    is_int = F.when(c.isNull(), True).otherwise(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull())
    is_num = F.when(c.isNull(), True).otherwise(c.rlike(DECIMAL_TEXT))
    return [F.bool_and(is_int), F.bool_and(is_num), F.count(c)]


def type_of(all_int: Column, all_num: Column, present: Column) -> Column:
    return (
        F.when(present == 0, "string")
        .when(all_int, "bigint")
        .when(all_num, "double")
        .otherwise("string")
    )


def inferred_types(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    tokens: Sequence[str] = MISSING_TOKENS,
    by: Sequence[str] = (),
) -> DataFrame:
    """``column_name``, ``inferred_type`` and ``present`` per column (and per group of ``by``, if given).

    Rows are unpivoted to ``(column_name, value)`` inside the scan and aggregated per column, so the
    aggregation holds three small values per group whatever the number of columns.
    """
    columns = list(columns or [c for c in df.columns if c not in by])
    pairs = unpivot_text(df, columns, ids=by, value="raw").select(
        *by, "column_name", null_tokens(F.col("raw"), tokens).alias("v")
    )
    all_int, all_num, present = _value_checks(F.col("v"))
    out = pairs.groupBy(*by, "column_name").agg(
        all_int.alias("_int"), all_num.alias("_num"), present.alias("present")
    )
    return out.select(
        *by,
        "column_name",
        type_of(F.col("_int"), F.col("_num"), F.col("present")).alias("inferred_type"),
        "present",
    )


def infer_types(df: DataFrame, *, tokens: Sequence[str] = MISSING_TOKENS) -> dict[str, str]:
    """Inferred type of every column, as a dict (one small row per column reaches the driver)."""
    rows = inferred_types(df, tokens=tokens).select("column_name", "inferred_type").collect()
    return {r["column_name"]: r["inferred_type"] for r in rows}


def apply_types(
    df: DataFrame, types: dict[str, str], *, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Null the tokens and convert each column to its type. Values of an inferred column all convert."""
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None:
            out.append(col(c))
            continue
        v = null_tokens(col(c), tokens)
        out.append((v if t == "string" else v.try_cast(t)).alias(c))
    return df.select(*out)


def typed_scan(df: DataFrame, *, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Tokens as null and every column converted to its inferred type (one pass to infer, one to read)."""
    return apply_types(df, infer_types(df, tokens=tokens), tokens=tokens)


def widen(types: Sequence[str]) -> str:
    """The common type of several inferred types: string beats double beats bigint."""
    s = set(types)
    if "string" in s:
        return "string"
    if "double" in s:
        return "double"
    return "bigint"
