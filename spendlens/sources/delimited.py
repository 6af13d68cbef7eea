"""Parse CSV and other delimited text with Spark's regex functions.

Spark's CSV reader requires one delimiter, encoding and column order across all files, but these
vary between exports. They are therefore detected per file, and each file is parsed in the task that
reads it. Records end with LF or CRLF. A field that starts with a double quote may contain
delimiters, line breaks and doubled quotes; backslash is not an escape character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, expr, get, struct, when

from spendlens.functions.arrays import let
from spendlens.functions.parsing import parse_amount, parse_date
from spendlens.functions.sniffing import (
    find_column_index,
    detect_delimiter,
    decode_text,
    file_extension,
    looks_like_html,
    detect_encoding,
)
from spendlens.schema import FIELDS

# Commas in these patterns are placeholders for the delimiter. Possessive quantifiers ensure linear
# matching time and constant stack depth regardless of field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:[,]{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+'
_CLOSED_RECORD_PATTERN = rf"\A(?:{_CLOSED_FIELD_PATTERN}[,])*+\z"


def _substitute_delimiter(pattern: str) -> str:
    return f"replace(r'{pattern}', ',', delimiter)"


_RECORDS_SQL = f"array_remove(regexp_extract_all(text, {_substitute_delimiter(_RECORD_PATTERN)}, 1), '')"

# Unescape the quoted content and append any text after the closing quote unchanged.
_UNQUOTED_FIELD_SQL = rf"""concat(
    replace(substr(regexp_substr(field, '{_QUOTED_PATTERN}'), 2), '""', '"'),
    regexp_replace(field, r'\A{_QUOTED_PATTERN}"', '')
)"""

# Split a record into fields, or return null if it has an unterminated quote.
_RECORD_FIELDS_SQL = rf"""CASE
    WHEN NOT contains(record, '"') THEN split(record, '\\' || delimiter)
    WHEN regexp_instr(record || delimiter, {_substitute_delimiter(_CLOSED_RECORD_PATTERN)}) = 1
    THEN transform(
        regexp_extract_all(record || delimiter, {_substitute_delimiter(f"({_CLOSED_FIELD_PATTERN})[,]")}, 1),
        field -> if(startswith(field, '"'), {_UNQUOTED_FIELD_SQL}, field)
    )
END"""


def with_decoded_text(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add each file's ``encoding``, decoded ``text``, ``delimiter`` and ``is_html`` flag."""
    delimiter = when(file_extension("file_name") == "tsv", "\t").otherwise(
        detect_delimiter("text")
    )
    return (
        files.withColumn("encoding", detect_encoding(content_col))
        .withColumn("text", decode_text(content_col, "encoding"))
        .withColumns({"delimiter": delimiter, "is_html": looks_like_html("text")})
    )


def parse_delimited_table() -> Column:
    """Parse ``with_decoded_text`` output into ``header`` and well-formed ``records``.

    Returns null for HTML content.
    """
    rows = expr(f"transform({_RECORDS_SQL}, record -> {_RECORD_FIELDS_SQL})")

    def build_table(rows: Column) -> Column:
        header = get(rows, 0)
        records = F.filter(
            rows,
            lambda row, index: (index > 0) & (array_size(row) == array_size(header)),
        )
        return struct(header.alias("header"), records.alias("records"))

    return when(~col("is_html"), let(rows, build_table))


def _explode_data_records(files: DataFrame) -> DataFrame:
    """Return one row per data ``record``, with its ``fields`` and the file's ``header``."""
    return (
        with_decoded_text(files)
        .selectExpr(
            "file_id", "delimiter", f"if(is_html, array(), {_RECORDS_SQL}) AS records"
        )
        .selectExpr(
            "*",
            f"get(transform(slice(records, 1, 1), record -> {_RECORD_FIELDS_SQL}), 0) AS header",
        )
        .selectExpr(
            "* EXCEPT (records)", "explode(slice(records, 2, size(records))) AS record"
        )
        .selectExpr("*", f"{_RECORD_FIELDS_SQL} AS fields")
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return the records dropped during parsing, with their raw text and rejection reason."""
    return (
        _explode_data_records(files)
        .selectExpr(
            "*", "size(header) AS expected_fields", "array_size(fields) AS found_fields"
        )
        .filter("NOT found_fields <=> expected_fields")
        .selectExpr(
            "file_id",
            "CASE WHEN found_fields IS NULL THEN 'open_quote' "
            "WHEN found_fields < expected_fields THEN 'too_few' ELSE 'too_many' END AS reason",
            "expected_fields",
            "found_fields",
            r"regexp_replace(record, r'\r?\n\z', '') AS record_text",
        )
    )


def detect_column_types(files: DataFrame) -> DataFrame:
    """Infer the data type and matching ledger field of each column in each file.

    A number with a leading zero is treated as a code, so its column is inferred as a string.
    """
    value = col("value")
    has_leading_zero = value.rlike(r"\A *[+-]?0\d")
    value_type = (
        when(value == "", None)
        .when(~has_leading_zero & value.rlike(r"\A *[+-]?\d{1,18} *\z"), "bigint")
        .when(~has_leading_zero & parse_amount(value).isNotNull(), "double")
        .when(parse_date(value).isNotNull(), "date")
        .otherwise("string")
    )
    column_types = (
        _explode_data_records(files)
        .selectExpr(
            "file_id",
            "header",
            "posexplode(if(array_size(fields) = size(header), fields, NULL)) AS (place, value)",
        )
        .select("file_id", "header", "place", value_type.alias("type"))
        .groupBy("file_id", "header", "place")
        .agg(
            expr("count(type) AS value_count"),
            expr("""CASE
                    WHEN every(type = 'bigint') THEN 'bigint'
                    WHEN every(type IN ('bigint', 'double')) THEN 'double'
                    WHEN every(type = 'date') THEN 'date'
                    ELSE 'string'
                END AS inferred_type"""),
        )
    )
    index = col("place")
    mapped_field = coalesce(
        *(when(find_column_index(field, "header") == index, field) for field in FIELDS)
    )
    return column_types.withColumn("maps_to", mapped_field).selectExpr(
        "file_id",
        "place + 1 AS column_no",
        "header[place] AS header",
        "maps_to",
        "value_count",
        "inferred_type",
    )
