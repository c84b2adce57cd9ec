"""Approximate statistics with bounded memory: distinct counts, quantiles, heavy hitters, samples.

Each runs as partial aggregation per task followed by a merge of small sketches, so no value set or
group is ever gathered whole in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakestage.functions.names import col
from lakestage.operators.columns import quote, unpivot_text


# HyperLogLog sketch size (log2 of buckets): relative standard error about 1.04 / sqrt(2**14) = 0.8%.
# Small sets are held exactly, so a group with one value estimates 1.
SKETCH_LG_K = 14


def _sketch_input(c):
    """The value as text with a fixed one-character prefix: the sketch skips empty strings, and the
    prefix keeps ``''`` countable without merging any two distinct values."""
    return F.concat(F.lit("#"), c.cast("string"))


def approx_distinct_by(
    df: DataFrame, group: str, column: str, *, lg_k: int = SKETCH_LG_K, alias: str = "approx_distinct"
) -> DataFrame:
    """Per value of ``group`` (null its own group): estimated distinct non-null values of ``column``.

    Each task folds its rows into one HyperLogLog sketch per group and only the sketches are
    shuffled and merged, so a group holding a large share of the rows costs one sketch, not its rows.
    """
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(col(column)), lg_k)).cast("double").alias(alias)
    )


def column_cardinality(df: DataFrame, *, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per column: ``column_name`` and ``approx_distinct`` of its non-null values (as text).

    One pass: a HyperLogLog sketch per column, merged across tasks.
    """
    text = df.selectExpr(*[f"concat('#', CAST({quote(c)} AS STRING)) AS {quote(c)}" for c in df.columns])
    estimates = text.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(quote(c), lg_k)).cast("double").alias(c) for c in df.columns]
    )
    return unpivot_text(estimates, df.columns, value="approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("double").alias("approx_distinct")
    )


def approx_quantiles(
    df: DataFrame, value, quantiles: Sequence[float], *, accuracy: int = 10_000
) -> DataFrame:
    """One row per ``q``: a value whose rank is within ``1/accuracy`` of ``q`` times the count."""
    qs = list(quantiles)
    agg = df.agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    return agg.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                F.col("v").cast("array<double>").alias("length"),
            )
        )
    )


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    *,
    min_share: float = 0.05,
    candidate_share: float = 0.04,
) -> DataFrame:
    """Per column, every non-null value held by at least ``min_share`` of the rows, with its row count.

    Pass 1 finds candidates with Spark's frequent-items sketch (Karp et al.): per column at most
    ``1/candidate_share`` values, a superset of all values above that share. Pass 2 counts only the
    candidates exactly, matching each row against a candidate table whose size is bounded by
    ``columns / candidate_share`` rows, so it is broadcast safely. The result holds values at or above
    ``min_share`` with exact counts.
    """
    columns = list(columns)
    text = df.selectExpr(*[f"CAST({quote(c)} AS STRING) AS {quote(c)}" for c in columns])
    rows_seen = Observation("frequent_values_rows")
    sketch = (
        text.observe(rows_seen, F.count(F.lit(1)).alias("n"))
        .stat.freqItems(columns, support=candidate_share)
        .collect()[0]
    )
    candidates = [
        (c, v) for c in columns for v in (sketch[f"{c}_freqItems"] or []) if v is not None
    ]
    n = int(rows_seen.get["n"])
    spark = df.sparkSession
    if not candidates or n == 0:
        return spark.createDataFrame([], "column_name string, value string, approx_rows bigint")
    cand = spark.createDataFrame(candidates, "column_name string, value string")
    pairs = unpivot_text(text, columns)
    counted = (
        pairs.join(F.broadcast(cand), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    return counted.where(F.col("approx_rows") >= F.lit(min_share * n))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling per task)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
