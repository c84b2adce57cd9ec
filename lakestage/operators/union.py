"""UNION ALL by column name across tables whose columns and types drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.functions.names import col

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """Widen two column types: equal stays; integers widen to bigint; integer with float gives double;
    anything else meets at string."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        return T.DoubleType()
    return T.StringType()


def union_by_name(*dfs: DataFrame, case_insensitive: bool = True) -> DataFrame:
    """Stack tables by column name. Repeats stay; a column a table lacks is null for its rows.

    Columns appear in first-seen order; conflicting types widen (see ``common_type``) before the union,
    because under ANSI mode Spark would otherwise cast text to the other side's type and fail at run
    time. Names match case-insensitively, keeping the first spelling seen.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one table")
    key = (lambda n: n.lower()) if case_insensitive else (lambda n: n)
    names: dict[str, str] = {}
    types: dict[str, T.DataType] = {}
    for df in dfs:
        for f in df.schema.fields:
            k = key(f.name)
            if k not in names:
                names[k] = f.name
                types[k] = f.dataType
            else:
                types[k] = common_type(types[k], f.dataType)
    aligned = []
    for df in dfs:
        have = {key(c): c for c in df.columns}
        aligned.append(
            df.select(
                *[
                    (col(have[k]) if k in have else F.lit(None)).cast(types[k]).alias(names[k])
                    for k in names
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out
