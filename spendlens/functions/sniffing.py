"""Detect file formats from names and content, since declared content types are unreliable.

These functions take column names as arguments.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from spendlens.schema import get_header_variants

FORMAT_SAMPLE_BYTES = 2048
ENCODING_SAMPLE_BYTES = 4096
# In order of preference.
DELIMITERS = [",", ";", "\t", "|"]

# Hex patterns for UTF-16 code units, by byte order: high surrogate, low surrogate, U+FFFD.
_UTF16_UNITS = {
    "UTF-16BE": ("D[89AB]..", "D[C-F]..", "FFFD"),
    "UTF-16LE": ("..D[89AB]", "..D[C-F]", "FDFF"),
}


def file_extension(file_name: str) -> Column:
    """Return the lowercase file extension, or an empty string if there is none."""
    return expr(rf"lower(regexp_extract({file_name}, r'\.([^./]*)\z', 1))")


def detect_format(content: str, content_type: str) -> Column:
    """Detect ``zip``, ``json``, ``tsv`` or ``csv`` from content, falling back to content type."""
    sample = f"decode(substring({content}, 1, {FORMAT_SAMPLE_BYTES}), 'ISO-8859-1')"
    return expr(rf"""CASE
            WHEN {sample} RLIKE r'\A\s*+PK' THEN 'zip'
            WHEN {sample} RLIKE r'\A\s*+[{{\[]' THEN 'json'
            WHEN {sample} RLIKE r'\A\s*+(?=[^\t]*+\t)(?=[^\n]*+\n)' THEN 'tsv'
            WHEN {content_type} ILIKE '%zip%' THEN 'zip'
            WHEN {content_type} ILIKE '%json%' THEN 'json'
            ELSE 'csv'
        END""")


def detect_encoding(content: str) -> Column:
    """Detect UTF-16 and its byte order from zero bytes near the start, else use UTF-8 or Latin-1.

    UTF-8 is chosen only if the whole file is valid UTF-8. Counting zero bytes is slow, so it is
    done only for the rare file that has them at both even and odd offsets.
    """
    sample = f"substring({content}, 1, {ENCODING_SAMPLE_BYTES})"
    sample_text = f"decode({sample}, 'ISO-8859-1')"
    nonzero_even_bytes_pattern = r"(?:[^\x00].?+)*+\z"
    code_units = f"regexp_replace(hex({sample}), '.{{1,4}}', '<$0>')"
    return expr(rf"""CASE
            WHEN NOT contains({sample}, X'00')
                THEN if(is_valid_utf8(string({content})), 'utf-8', 'latin-1')
            WHEN {sample_text} RLIKE r'(?s)\A{nonzero_even_bytes_pattern}' THEN 'utf-16-le'
            WHEN {sample_text} RLIKE r'(?s)\A.{nonzero_even_bytes_pattern}' THEN 'utf-16-be'
            ELSE CASE signum(regexp_count({code_units}, '<00') - regexp_count({code_units}, '<..00>'))
                WHEN 1 THEN 'utf-16-be' WHEN -1 THEN 'utf-16-le' ELSE 'utf-16'
            END
        END""")


def decode_text(content: str, encoding: str) -> Column:
    """Decode with the ``detect_encoding`` result and strip the BOM. Invalid bytes become U+FFFD."""
    return expr(rf"""regexp_replace(
            CASE {encoding}
                WHEN 'utf-8' THEN string({content})
                WHEN 'latin-1' THEN decode({content}, 'ISO-8859-1')
                WHEN 'utf-16-be' THEN {_decode_utf16(content, "UTF-16BE")}
                ELSE {_decode_utf16(content, "UTF-16LE")}
            END,
            r'\A\x{{FEFF}}',
            ''
        )""")


def _decode_utf16(content: str, charset: str) -> str:
    """Decode UTF-16, replacing lone surrogates and any odd trailing byte, which Spark rejects."""
    high_surrogate, low_surrogate, replacement = _UTF16_UNITS[charset]
    valid_pattern = f"(?:{high_surrogate}{low_surrogate}|(?!{high_surrogate}|{low_surrogate})....)*+"
    invalid_pattern = rf"(?:{high_surrogate}..\z|....|..\z)"
    sanitized_hex = rf"regexp_replace(hex({content}), r'\G({valid_pattern}){invalid_pattern}', '$1{replacement}')"
    return f"decode(unhex({sanitized_hex}), '{charset}')"


def detect_delimiter(text: str) -> Column:
    """Return the most frequent delimiter in the first line."""
    first_line = rf"substring_index({text}, '\n', 1)"
    candidates = (
        f"(length(replace({first_line}, '{delimiter}')) AS rest, {priority} AS place, '{delimiter}' AS mark)"
        for priority, delimiter in enumerate(DELIMITERS)
    )
    return expr(f"least({', '.join(candidates)}).mark")


def looks_like_html(text: str) -> Column:
    """Check whether the text is HTML, such as an error page served instead of an export."""
    return col(text).rlike(r"\A\p{IsWhite_Space}*+(?i:<!doctype|<html)")


def find_column_index(field: str, headers: str) -> Column:
    """Return the zero-based index of a ledger field in a header array, or null if missing."""
    trimmed = f"transform({headers}, header -> trim(header))"
    positions = (
        f"nullif(array_position({trimmed}, '{name}'), 0)"
        for name in get_header_variants(field)
    )
    return expr(f"int(coalesce({', '.join(positions)})) - 1")
