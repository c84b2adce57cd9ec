"""Promote a dataset to the next layer of the lake: read, derive, drop, write.

The staging plan is a single scan followed by one projection and the write: no shuffle and no Python
evaluation. Column pruning means the dropped columns that feed no derived column are not materialised
past the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakestage.functions.text import full_name, postal_address
from lakestage.layout import ADDRESS, DROP_COLUMNS, FULL_NAME
from lakestage.operators.columns import derive_columns, drop_columns
from lakestage.sources.lake import DatasetReadError, Lake

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """What staging does to a table: columns to derive (in order), then columns to drop."""

    derive: Callable[[], Mapping[str, Column]]
    drop: list[str] = field(default_factory=list)
    strict_drop: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        derived = derive_columns(df, self.derive())
        return drop_columns(derived, self.drop, strict=self.strict_drop)


def immunization_recipe(*, null_text: str | None = None, strict: bool = False) -> Recipe:
    """Derive the client's full name and postal address, then drop the 50 personal and dose columns.

    Derivation comes first because every input of the two derived columns is on the drop list. With
    ``null_text='nan'`` a missing apartment, street number, PO box or ZIP prints as ``nan``.
    """
    return Recipe(
        derive=lambda: {
            FULL_NAME: full_name(),
            ADDRESS: postal_address(null_text=null_text),
        },
        drop=DROP_COLUMNS,
        strict_drop=strict,
    )


def stage(df: DataFrame, recipe: Recipe | None = None) -> DataFrame:
    """The staged form of a table: surviving columns in input order, then the derived columns."""
    return (recipe or immunization_recipe()).apply(df)


@dataclass
class StagingReport:
    rows_in: int
    rows_written: int
    preview: list


@contextmanager
def reading(domain: str, dataset: str) -> Iterator[None]:
    """Name the dataset in errors that its files cause once they are scanned, which may be as late as during a write."""
    try:
        yield
    except DatasetReadError:
        raise
    except Exception as e:
        if any(condition in str(e) for condition in ("FAILED_READ_FILE", "MALFORMED_RECORD_IN_PARSING")):
            raise DatasetReadError(f"cannot read dataset {domain}/{dataset}: {e}") from e
        raise


def stage_dataset(
    lake: Lake,
    source: tuple[str, str],
    target: tuple[str, str],
    recipe: Recipe | None = None,
    *,
    types: Mapping[str, str] | None = None,
    full_reload: bool = False,
    single_file: bool = False,
    user: str | None = None,
    preview_rows: int = 5,
) -> StagingReport:
    """Read ``source``, stage it with ``recipe`` and write it to ``target``.

    Reports a preview and the input row count. The count is observed while the write streams the
    rows, so the input is scanned once; the job fails if fewer or more rows were written than read.
    """
    with reading(*source):
        df = lake.read_dataset(*source, types=types)
        preview = df.limit(preview_rows).collect() if preview_rows else []
        LOG.info("previewed %d rows of columns %s", len(preview), df.columns)  # values may identify people
        seen = Observation("staging_input")
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        staged = stage(counted, recipe)
        written = lake.write_dataset(
            staged, *target, full_reload=full_reload, single_file=single_file, user=user
        )
    rows_in = int(seen.get["rows"])
    LOG.info("input total record count %d", rows_in)
    if rows_in != written:
        raise RuntimeError(f"staging read {rows_in} rows but wrote {written}")
    return StagingReport(rows_in, written, preview)


# Column types of a staged immunization dataset beyond text.
STAGED_TYPES = {"ingested_at": "timestamp"}
