"""Tests comparing file ingestion queries with reference readers that parse one file at a time."""

from datetime import date
from hashlib import sha256

import pytest

from spendlens.plans import explorer, ingest, maintenance, streams
from tests import plain
from tests.support import assert_same_rows, data_dir, read_rows


@pytest.fixture(scope="module")
def raw_files(folder):
    files = read_rows(folder, "raw_files")
    for file in files:
        file["kind"] = plain.detect_file_format(file["file_name"])
        file["status"], file["lines"] = plain.read_file(
            file["file_name"], file["content"]
        )
    return files


@pytest.fixture(scope="module")
def text_records(raw_files):
    profiles = {
        file["file_id"]: plain.profile(file["file_name"], file["content"])
        for file in raw_files
        if file["kind"] == "delimited" and file["status"] != "html"
    }
    return {
        file_id: plain.split_records(text, delimiter)
        for file_id, (text, _, delimiter, _) in profiles.items()
    }


@pytest.mark.parametrize(
    "kind, query",
    [
        ("delimited", ingest.read_delimited_exports),
        ("json", ingest.read_json_exports),
        ("workbook", ingest.read_workbook_exports),
    ],
)
def test_parsed_lines(spark, folder, raw_files, kind, query):
    files = [file for file in raw_files if file["kind"] == kind]
    expected = [(file["file_id"], *line) for file in files for line in file["lines"]]
    assert expected
    assert_same_rows(query(spark, folder), expected)


def test_file_summaries(spark, folder, raw_files):
    expected = []
    for file in raw_files:
        dates = plain.non_null_values(file["lines"], 0)
        amounts = plain.non_null_values(file["lines"], 5)
        summary = (file["file_id"], file["kind"], file["status"], len(file["lines"]))
        date_range = (min(dates, default=None), max(dates, default=None))
        expected.append((*summary, *date_range, sum(amounts) if amounts else None))
    assert_same_rows(ingest.raw_files_to_chunks(spark, folder), expected)


def test_text_profiles(spark, folder, raw_files):
    expected = [
        (
            f["file_id"],
            len(f["content"]),
            *plain.profile(f["file_name"], f["content"])[1:],
        )
        for f in raw_files
        if f["kind"] == "delimited"
    ]
    assert_same_rows(ingest.text_file_profile(spark, folder), expected)


def test_file_has_data(spark, folder, raw_files):
    expected = [
        (
            file["file_id"],
            file["file_name"],
            plain.has_data(file["file_name"], file["content"]),
        )
        for file in raw_files
    ]
    assert_same_rows(ingest.file_has_data(spark, folder), expected)


def test_rejected_records(spark, folder, text_records):
    expected = []
    for file_id, records in text_records.items():
        for text, fields in records[1:]:
            expected_count = len(records[0][1])
            actual_count = fields and len(fields)
            if actual_count != expected_count:
                reason = (
                    "open_quote"
                    if not actual_count
                    else "too_few" if actual_count < expected_count else "too_many"
                )
                expected.append((file_id, reason, expected_count, actual_count, text))
    assert {row[1] for row in expected} == {"open_quote", "too_few", "too_many"}
    assert_same_rows(ingest.delimited_rejects(spark, folder), expected)


def test_column_type_inference(spark, folder, text_records):
    expected = []
    for file_id, records in text_records.items():
        rows = [
            fields
            for _, fields in records
            if fields and len(fields) == len(records[0][1])
        ]
        for column_index, (header, *values) in enumerate(
            zip(*rows) if len(rows) > 1 else []
        ):
            field = dict(zip(plain.find_field_indices(rows[0]), plain.FIELDS)).get(
                column_index
            )
            values = [value for value in values if value]
            column_type = plain.infer_column_type(values)
            expected.append(
                (file_id, column_index + 1, header, field, len(values), column_type)
            )
    assert_same_rows(ingest.infer_column_types(spark, folder), expected)


def test_export_landing(spark, folder):
    expected = []
    for response in read_rows(folder, "export_responses"):
        *metadata, content = plain.land_response(response)
        size_and_hash = (
            (None, None)
            if content is None
            else (len(content), sha256(content).hexdigest())
        )
        expected.append(
            (response["response_id"], response["load_id"], *metadata, *size_and_hash)
        )
    assert_same_rows(ingest.export_landing(spark, folder), expected)


def test_load_outcomes_and_loaded_lines(spark, folder, raw_files):
    responses = read_rows(folder, "export_responses")
    loads = [
        plain.run_load(r, raw_files, responses)
        for r in read_rows(folder, "load_requests")
    ]
    outcomes = [outcome for outcome, _ in loads]
    assert {outcome[1] for outcome in outcomes} == {
        "loaded",
        "failed",
        "no_data",
        "invalid_range",
    }
    assert_same_rows(ingest.load_outcomes(spark, folder), outcomes)
    lines = [
        (outcome[0], label, *line) for outcome, rows in loads for label, line in rows
    ]
    assert_same_rows(ingest.ledger_load(spark, folder), lines)


def test_earliest_export_probe(spark, folder, raw_files):
    responses = read_rows(folder, "export_responses")
    requests = read_rows(folder, "load_requests")
    expected = [plain.probe_load(request, raw_files, responses) for request in requests]
    assert {row[1] for row in expected} == {
        "found",
        "failed",
        "no_data",
        "invalid_range",
    }
    assert_same_rows(ingest.earliest_export_probe(spark, folder), expected)


def test_streaming_file_ingestion(spark, folder, raw_files):
    expected = [
        (f["load_id"], f["file_id"], *line) for f in raw_files for line in f["lines"]
    ]
    assert_same_rows(streams.stream_raw_file_ingest(spark, folder), expected)


def test_streaming_window_replacement(spark, folder):
    expected = plain.expected_latest_windows(read_rows(folder, "export_responses"))
    assert_same_rows(streams.stream_window_replace(spark, folder), expected)


def test_explorer_pages_from_raw_files(spark, folder, raw_files):
    def format_amount(amount: float | None) -> str:
        return "" if amount is None else f"{amount:,.0f}".replace(",", ".")

    def matches_filters(line: tuple, filters: list) -> bool:
        values = (line[0] and line[0].year, *line[1:4])
        return all(
            filter_value in (None, value)
            for filter_value, value in zip(filters, values)
        )

    def format_line(line: plain.ParsedLine) -> tuple:
        names = (fixes.get(name, name) for name in line[1:4])
        return line[0], *names, line[4], format_amount(line[5]), line.extra_text

    def date_desc_sort_key(line: tuple) -> list:
        values = [line[0] and -line[0].toordinal(), *line[1:], line.extra_text]
        return [(value is None, value) for value in values]

    fixes = {
        fix["bad_name"]: fix["good_name"] for fix in read_rows(folder, "name_fixes")
    }
    lines = sorted(
        (line for file in raw_files for line in file["lines"]), key=date_desc_sort_key
    )
    expected = []
    for view_id, *filters, page, page_size in (
        v.values() for v in read_rows(folder, "explorer_views")
    ):
        filtered = [line for line in lines if matches_filters(line, filters)]
        amounts = plain.non_null_values(filtered, 5)
        sums = [
            sum(amounts),
            sum(max(a, 0) for a in amounts),
            sum(-a for a in amounts if a < 0),
        ]
        totals, page_size = (len(filtered), *map(format_amount, sums)), max(
            50 if page_size is None else page_size, 1
        )
        page_lines = filtered[(max(page or 1, 1) - 1) * page_size :][:page_size]
        rows = [(pos, *format_line(line)) for pos, line in enumerate(page_lines, 1)]
        expected += [(view_id, *row, *totals) for row in rows or [(0, *[None] * 7)]]
    assert any(row[8] for row in expected)
    assert_same_rows(explorer.exports_to_explorer(spark, folder), expected)


def test_ledger_refresh_from_sample_exports(spark):
    folder = data_dir("sf0.01")
    first_month = date(2025, 11, 1)
    tables = ("ledger_lines", "refresh_requests", "refresh_files", "refresh_responses")
    stored, requests, files, responses = (read_rows(folder, name) for name in tables)
    expected = [
        (row["chunk_from"].replace(day=1), *(row[name] for name in plain.FIELDS), "")
        for row in stored
        if row["chunk_from"] < first_month
    ]
    for request in requests:
        request |= {"date_from": str(first_month), "date_to": "2026-01-28"}
        outcome, rows = plain.run_load(request, files, responses)
        assert outcome[1] != "failed"
        for label, line in rows:
            day = line[0] if label == "fallback" else date.fromisoformat(label[:8])
            in_range = day and first_month <= day <= date(2026, 1, 28)
            month = day.replace(day=1) if in_range else first_month
            expected.append((month, *line, line.extra_text))
    assert any(row[-1] for row in expected)
    assert_same_rows(maintenance.ledger_refresh_from_exports(spark, folder), expected)
