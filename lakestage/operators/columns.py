"""Projections: keep, derive and drop columns by name. Each is one lazy projection, no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame

from lakestage.functions.names import col


class MissingColumnsError(ValueError):
    """A strict column operation named columns the table does not have."""


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns in the order given.

    A name that already exists (compared case-insensitively, as Spark resolves names) is replaced in
    place. The input DataFrame is immutable and so stays unchanged.
    """
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, names: Iterable[str], *, strict: bool = False) -> DataFrame:
    """Remove columns and keep the rest in order. Names match case-insensitively.

    An absent name is ignored unless ``strict`` is set, in which case the call fails with an error that
    names every absent column. Strict mode catches typos that would otherwise leave a sensitive column
    in the output.
    """
    names = list(names)
    present = {c.lower() for c in df.columns}
    if strict:
        missing = [n for n in names if n.lower() not in present]
        if missing:
            raise MissingColumnsError(
                "cannot drop columns the table lacks: " + ", ".join(missing)
            )
    wanted = {n.lower() for n in names}
    return df.select(*[col(c) for c in df.columns if c.lower() not in wanted])


def quote(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def unpivot_text(
    df: DataFrame, columns: Iterable[str], *, ids: Iterable[str] = (), name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Long form of ``columns``: one row per input row and column, ``(ids..., name, value)``, values as text.

    Built with one projection and Spark's ``unpivot``, so wide tables cost no more to plan than
    narrow ones; the rows are produced inside the scan's stage, with no shuffle.
    """
    ids, columns = list(ids), list(columns)
    cols = [f"CAST({quote(c)} AS STRING) AS {quote(c)}" for c in columns]
    text = df.selectExpr(*[quote(i) for i in ids], *cols)
    return text.unpivot([quote(i) for i in ids], [quote(c) for c in columns], name, value)
