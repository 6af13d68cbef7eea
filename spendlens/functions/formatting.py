"""Number formatting for display. All formats apply half-even rounding to the exact value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    replace,
    sort_array,
    transform,
    trim,
    when,
)

from spendlens.functions.parsing import parse_amount
from spendlens.schema import FIELDS, get_header_variants


def format_amount(amount: Column | str) -> Column:
    """Format as an integer with ``.`` thousands separators (``1.234.568``), or ``""`` for null."""
    return coalesce(replace(format_number(amount, 0), lit(","), lit(".")), lit(""))


def format_amount_text(text: Column | str) -> Column:
    """Apply ``format_amount`` to a string column, leaving non-numeric values unchanged."""
    amount = parse_amount(text)
    return when(amount.isNotNull(), format_amount(amount)).otherwise(
        coalesce(text, lit(""))
    )


def format_extra(extra: Column | str) -> Column:
    """Format a line's populated extra cells as sorted, semicolon-separated ``header=value`` pairs.

    Columns that duplicate a ledger field are omitted. Null becomes an empty string.
    """
    field_headers = [
        variant for field in FIELDS for variant in get_header_variants(field)
    ]

    def format_cell(cell: Column) -> Column:
        header = trim(cell["header"])
        return when(
            ~header.isin(field_headers), concat(header, lit("="), cell["value"])
        )

    return concat_ws("; ", sort_array(transform(extra, format_cell)))


def format_score(score: Column | str) -> Column:
    """Format a score to two decimal places, treating null as zero."""
    return _format_decimal(coalesce(score, lit(0.0)), 2)


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage with one decimal place, or ``N/A`` for null."""
    return coalesce(concat(_format_decimal(ratio * 100, 1), lit("%")), lit("N/A"))


def _format_decimal(number: Column, decimal_places: int) -> Column:
    return replace(format_number(number, decimal_places), lit(","))
