"""Column expressions that build text: concatenation, rendering values as text, full names, addresses.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestage.layout import ADDRESS_PARTS, NUMERIC_LIKE_ADDRESS_PARTS


def _as_column(part) -> Column:
    return part if isinstance(part, Column) else F.col(part)


def concat_text(*parts) -> Column:
    """Concatenate columns and literals; the result is null as soon as one part is null.

    Strings name columns; wrap literal text in ``F.lit``. Unlike ``concat_ws`` no part is skipped.
    """
    return F.concat(*[_as_column(p) for p in parts])


def to_text(part, null_text: str | None = None) -> Column:
    """Render a value as text. A null stays null unless ``null_text`` is given, which replaces it."""
    rendered = _as_column(part).cast("string")
    if null_text is None:
        return rendered
    return F.coalesce(rendered, F.lit(null_text))


def full_name(first="client_first_name", last="client_last_name") -> Column:
    """First name, one space, last name, exactly as stored; null when either part is null."""
    return concat_text(first, F.lit(" "), last)


def postal_address(
    columns: dict[str, str] | None = None,
    *,
    null_text: str | None = None,
    city_state_sep: str = "",
) -> Column:
    """Format a postal address from ten parts.

    Template: ``Apt {apartment} St {street_number} {primary_direction} {street_name} {street_type}
    {secondary_direction} Post {po_box} {city}{state} ZIP: {zip_code}``. City and state are joined with
    ``city_state_sep`` (nothing by default). The apartment, street number, PO box and ZIP are rendered
    through ``to_text``; with ``null_text='nan'`` a missing one of them prints as ``nan``, as a
    single-machine rendering does. A null in any other part makes the whole address null.

    ``columns`` maps a part name to the column holding it, for tables whose names differ.
    """
    names = {p: p for p in ADDRESS_PARTS}
    names.update(columns or {})

    def part(p: str) -> Column:
        if p in NUMERIC_LIKE_ADDRESS_PARTS:
            return to_text(names[p], null_text)
        return F.col(names[p])

    return concat_text(
        F.lit("Apt "),
        part("apartment"),
        F.lit(" St "),
        part("street_number"),
        F.lit(" "),
        part("primary_direction"),
        F.lit(" "),
        part("street_name"),
        F.lit(" "),
        part("street_type"),
        F.lit(" "),
        part("secondary_direction"),
        F.lit(" Post "),
        part("po_box"),
        F.lit(" "),
        part("city"),
        F.lit(city_state_sep),
        part("state"),
        F.lit(" ZIP: "),
        part("zip_code"),
    )
