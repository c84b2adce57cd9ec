"""Date expressions for text dates and UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of a dose date: ISO ``YYYY-MM-DD`` and US ``MM/DD/YYYY``, exact digit counts.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def parse_dose_date(text: Column) -> Column:
    """A date written as ``YYYY-MM-DD`` or ``MM/DD/YYYY``; null for anything else or a non-existent day."""
    iso = F.when(
        text.rlike(ISO_DATE),
        F.concat_ws(
            "-",
            F.regexp_extract(text, ISO_DATE, 1),
            F.regexp_extract(text, ISO_DATE, 2),
            F.regexp_extract(text, ISO_DATE, 3),
        ),
    ).when(
        text.rlike(US_DATE),
        F.concat_ws(
            "-",
            F.regexp_extract(text, US_DATE, 3),
            F.regexp_extract(text, US_DATE, 1),
            F.regexp_extract(text, US_DATE, 2),
        ),
    )
    return F.try_to_date(iso, "yyyy-MM-dd") if hasattr(F, "try_to_date") else iso.try_cast("date")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
