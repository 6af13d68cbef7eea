"""Parse JSON exports: an array of objects, a single object, or JSON Lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    flatten,
    format_string,
    from_json,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_keys,
    regexp_count,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from spendlens.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON strings cannot contain raw newlines, so this only matches between two documents.
_JSONL_BOUNDARY_PATTERN = r"\}[ \t\r]*+\n\s*+\{"
_NEXT_LINE_PATTERN = r"\n[ \t\r]*+\S"

# Match a number that Spark would reformat (e.g. 1.50), and the text preceding the next such value.
_DECIMAL_PATTERN = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
)
_DECIMAL_PREFIX_PATTERN = (
    rf'(?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_DECIMAL_PATTERN}))*+:\s*+'
)


def decode_json_text(content_col: str) -> Column:
    """Decode bytes as UTF-8, stripping any byte order mark and leading whitespace."""
    text = make_valid_utf8(col(content_col).cast("string"))
    return regexp_replace(text, r"\A\x{FEFF}?\s*+", "")


def parse_json_table(content_col: str) -> Column:
    """Parse a file into ``header`` (all keys) and ``records`` (raw values); null if malformed."""

    def to_table(objects: Column) -> Column:
        def build_table(header: Column) -> Column:
            records = transform(
                objects,
                lambda obj: transform(header, lambda key: try_element_at(obj, key)),
            )
            return struct(header.alias("header"), records.alias("records"))

        keys = array_distinct(flatten(transform(objects, lambda obj: map_keys(obj))))
        return let(keys, lambda header: when(header.isNotNull(), build_table(header)))

    is_utf8 = is_valid_utf8(col(content_col).cast("string"))
    quoted = regexp_replace(
        decode_json_text(content_col),
        rf"\G({_DECIMAL_PREFIX_PATTERN})({_DECIMAL_PATTERN})",
        '$1"$2"',
    )
    return when(is_utf8, let(let(quoted, _parse_objects), to_table))


def _parse_objects(text: Column) -> Column:
    """Parse all JSON objects in the text, or return null if it is malformed.

    Spark's parser stops after one document and ignores the rest, so each document is converted to
    an array of objects and nested in one outer array. A hash of the text is appended as a sentinel,
    which only appears at the expected index if the parser consumed everything before it.
    """
    is_array = text.startswith("[")
    sentinel = xxhash64(text).cast("string")
    lines = concat(
        lit("["), regexp_replace(text, _JSONL_BOUNDARY_PATTERN, "}],[{"), lit("]")
    )
    outer_array = format_string(
        '[%s,[{"end":%s}]]', when(is_array, text).otherwise(lines), sentinel
    )
    expected_count = when(is_array, 1).otherwise(
        regexp_count(text, lit(_JSONL_BOUNDARY_PATTERN)) + 1
    )

    def validate_and_flatten(documents: Column) -> Column:
        count = array_size(documents) - 1
        is_complete = (count == expected_count) & (
            get(get(documents, count), 0)["end"] == sentinel
        )
        one_per_line = (count == 1) | (
            regexp_count(text, lit(_NEXT_LINE_PATTERN)) == count - 1
        )
        objects = flatten(F.slice(documents, 1, count))
        is_delimited = is_array | (one_per_line & (array_size(objects) <= count))
        return when(is_complete & is_delimited, objects)

    return let(
        from_json(
            outer_array, "array<array<map<string, string>>>", _STRICT_JSON_OPTIONS
        ),
        validate_and_flatten,
    )
