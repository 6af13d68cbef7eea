"""Unit tests for the parsing, formatting and date helpers."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from spendlens.functions import dates, formatting, parsing
from spendlens.functions.sniffing import decode_text, detect_encoding
from tests import plain


def apply_column_function(spark, function, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_cases(spark, function, data_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_parse_amount_accepts_only_finite_decimals(spark):
    valid = {" 12 ": 12, "1e3": 1000, "1.234": 1.234, "-.5": -0.5, "+5.": 5, "007": 7}
    invalid = [
        "1.234,56",
        "1.234.567",
        "1,5",
        "1d",
        "1f",
        "0x10",
        "1_000",
        "NaN",
        "Infinity",
    ]
    invalid += ["1e999", "12\n", "\t12", "١٢", ".", "-", "e3", "", None]
    assert_cases(spark, parsing.parse_amount, "string", valid | dict.fromkeys(invalid))


def test_parse_date_accepts_iso_and_dotted_formats(spark):
    valid = [
        "2024-02-29",
        " 29.02.2024 ",
        "2024-02-29 00:00:00",
        "2024-02-29T23:45:10.5-08:00",
    ]
    invalid = [
        "2023-02-29",
        "31.04.2024",
        "0000-01-01",
        "2024-02",
        "2024-2-9",
        "02/29/2024",
    ]
    invalid += [
        "2024-02-29T",
        "2024-02-29 noon",
        "29.02.2024 10:00",
        "2024-02-29\n",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert_cases(spark, parsing.parse_date, "string", cases)


@pytest.mark.parametrize("from_1904, serial", [(False, 44409.0), (True, 42947.0)])
def test_parse_serial_date_uses_workbook_epoch(spark, from_1904, serial):
    day = date(2021, 8, 1)
    cases = {serial: day, serial + 0.999: day, 1e300: None, -1e7: None, None: None}
    assert_cases(
        spark,
        lambda value: parsing.parse_serial_date(value, lit(from_1904)),
        "double",
        cases,
    )


def test_amounts_round_half_to_even(spark):
    cases = {0.5: "0", 1.5: "2", 2.5: "2", -0.4: "-0", 1234567.5: "1.234.568", None: ""}
    assert_cases(spark, formatting.format_amount, "double", cases)
    assert_cases(
        spark,
        formatting.format_amount_text,
        "string",
        {"1e3": "1.000", "abc": "abc", None: ""},
    )


def test_score_and_percent_rounding_matches_python(spark):
    values = [n / 2000 for n in range(-3000, 3000)] + [12345.675, 1e9 / 3]
    scores = {value: f"{value:.2f}" for value in values} | {None: "0.00"}
    percents = {value: f"{value * 100:.1f}%" for value in values} | {None: "N/A"}
    assert_cases(spark, formatting.format_score, "double", scores)
    assert_cases(spark, formatting.format_percent, "double", percents)


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
def test_malformed_utf16_decodes_with_replacement_characters(spark, encoding):
    # Generate random bytes with many lone surrogates and truncated characters.
    rng = random.Random(0)
    contents = [
        bytes(rng.choices(b"\x00\x41\xd8\xdc\xfe\xff", k=n % 12)) for n in range(600)
    ]
    decoded = apply_column_function(
        spark, lambda _: decode_text("value", f"'{encoding}'"), "binary", contents
    )
    assert decoded == [
        c.decode(encoding, "replace").removeprefix("\N{BOM}") for c in contents
    ]


def test_detect_encoding_uses_null_byte_positions(spark):
    # Generate random inputs with null bytes at even offsets, odd offsets, both or neither.
    rng = random.Random(0)
    contents = [bytes(rng.choices(b"\x00\n\x41\xc3\xb0", k=n % 9)) for n in range(900)]
    contents += [b"a" * 4095 + b"\0\0\0", b"a" * 4096 + b"\0", b"a" * 5000 + b"\xff"]
    encodings = apply_column_function(
        spark, lambda _: detect_encoding("value"), "binary", contents
    )
    assert encodings == [plain.profile("", content)[1] for content in contents]


@pytest.mark.parametrize("start", ["2024-03-02", "2024-02-30", "20240101", None])
def test_rejects_invalid_date_ranges(start):
    with pytest.raises(ValueError):
        dates.validate_date_range(start, "2024-03-01")


def test_date_ranges_expand_to_full_months():
    start, end = date(2023, 12, 31), date(2024, 2, 1)
    assert dates.expand_to_full_months(start, end) == (
        date(2023, 12, 1),
        date(2024, 2, 29),
    )
    assert dates.month_starts(start, end) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
