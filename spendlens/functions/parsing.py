"""Permissive parsers that return null for malformed input instead of failing the job."""

import sys
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    date_add,
    floor,
    lit,
    regexp_substr,
    reverse,
    rlike,
    split,
    substring,
    trim,
    when,
)

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = (
    r"\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?: ?(?:Z|[+-]\d{2}(?::?\d{2})?))?"
)
_DOTTED_DATE_PATTERN = r"\d{2}\.\d{2}\.(?!0000)\d{4}"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Epochs of the 1900 and 1904 spreadsheet date systems.
_EPOCH_1900 = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)


def _is_full_match(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A{pattern}\z"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return regexp_substr(text, lit(rf"\A{_ISO_DATE_PATTERN}\z")).try_cast("date")


def parse_date(text: Column | str) -> Column:
    """Parse a payment date as ``dd.MM.yyyy``, or ``yyyy-MM-dd`` with an optional, ignored time."""
    text = trim(text)
    iso_text = array_join(reverse(split(text, r"\.")), "-")
    return (
        when(
            _is_full_match(text, f"{_ISO_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?"),
            substring(text, 1, 10),
        )
        .when(_is_full_match(text, _DOTTED_DATE_PATTERN), iso_text)
        .try_cast("date")
    )


def parse_amount(text: Column | str) -> Column:
    """Parse a finite number, ignoring locale: ``1.234`` is a decimal and ``1,5`` yields null."""
    text = trim(text)
    number = when(_is_full_match(text, _DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_serial_date(serial: Column, uses_1904_epoch: Column) -> Column:
    """Convert a spreadsheet serial number to a date, discarding the time of day."""
    days = floor(
        serial + when(uses_1904_epoch, (_EPOCH_1904 - _EPOCH_1900).days).otherwise(0)
    )
    in_date_range = days.between(
        (date.min - _EPOCH_1900).days, (date.max - _EPOCH_1900).days
    )
    return when(in_date_range, date_add(lit(_EPOCH_1900), days.cast("int")))
