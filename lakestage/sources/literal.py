"""Tables from literal values: rows under an explicit schema, or a name-to-values mapping.

For literal data held by the caller (small by nature). To give an existing DataFrame the same shape,
use ``conform`` and ``normalize_missing``, which run on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.functions.names import col


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A table from tuples under an explicit schema; empty strings and -1 stay values."""
    return spark.createDataFrame(list(rows), schema)


def _infer_column(values: Sequence) -> T.DataType:
    present = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    kinds = {type(v) for v in present}
    floats = any(isinstance(v, float) for v in values)
    if kinds <= {bool} and present:
        return T.BooleanType()
    if kinds and kinds <= {int}:
        return T.DoubleType() if floats else T.LongType()
    if kinds and kinds <= {int, float}:
        return T.DoubleType()
    if not kinds and floats:
        return T.DoubleType()
    return T.StringType()


def from_columns(spark: SparkSession, mapping: Mapping[str, Sequence]) -> DataFrame:
    """A table from a column-name-to-values mapping with inferred types.

    Integers mixed with floats widen to double; NaN becomes null (Spark would otherwise count it as a
    value); other values are kept. All columns must have the same length.
    """
    mapping = {n: v.tolist() if hasattr(v, "tolist") else [x.item() if hasattr(x, "item") else x for x in v] for n, v in mapping.items()}
    names = list(mapping)
    lengths = {len(mapping[n]) for n in names}
    if len(lengths) > 1:
        raise ValueError("all columns need the same number of values")
    types = {n: _infer_column(mapping[n]) for n in names}

    def clean(v, t):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(t, T.DoubleType):
            return float(v)
        if isinstance(t, T.StringType):
            return str(v)
        return v

    rows = [
        tuple(clean(mapping[n][i], types[n]) for n in names) for i in range(lengths.pop() if lengths else 0)
    ]
    schema = T.StructType([T.StructField(n, types[n], True) for n in names])
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``, by name, in the schema's order."""
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_missing(df: DataFrame) -> DataFrame:
    """NaN becomes null in floating-point columns; other columns pass through."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)
