"""Tests with hand-computed results covering nulls, ties and boundaries. All names are fictional."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlens import recorded_fetcher
from spendlens.jobs.probe import probe_first_windows
from spendlens.plans import anomalies, anomaly_views, explorer, names, quality, reports
from tests import files, plain
from tests.odd_inputs import FIXED_TIMESTAMP
from tests.support import (
    assert_same_rows,
    make_df,
    make_ledger_line,
    make_yearly_lines,
    collect_tuples,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_inputs(tmp_path, **tables))


def fixes(*pairs: tuple[str, str]) -> list[dict]:
    return [
        {"bad_name": bad_name, "good_name": good_name} for bad_name, good_name in pairs
    ]


def test_proposed_fixes_target_only_clean_names_not_already_remapped(run):
    names_by_vendor_id = {
        1: ["ROPES EHF."] * 3 + ["Ropes ehf.", "Ropes  ehf."],
        2: ["Nets "] * 3 + ["Nets\N{NO-BREAK SPACE}"] * 2 + ["Nets"],
        3: ["Beta", "Alpha", None],
        4: ["?s", "Ós"],
        5: ["Shared", "Own", "Own"],
        6: ["Shared", "Shared", "SHARED", "SHARED", "SHARED"],
        None: ["Stray", "stray"],
    }
    lines = [
        {"vendor_id": vendor_id, "vendor": name}
        for vendor_id in names_by_vendor_id
        for name in names_by_vendor_id[vendor_id]
    ]
    existing_fixes = fixes(("ROPES EHF.", "Ropes ehf."))
    assert_same_rows(
        run(
            names.provider_name_fixes, provider_lines=lines, name_fixes=existing_fixes
        ).drop("dim"),
        [
            (1, "Ropes  ehf.", "Ropes ehf.", 1, 1),
            (2, "Nets ", "Nets", 3, 1),
            (2, "Nets\N{NO-BREAK SPACE}", "Nets", 2, 1),
            (3, "Beta", "Alpha", 1, 1),
            (6, "SHARED", "Shared", 3, 2),
        ],
    )


def test_validation_counts_failures_per_check(run):
    window = {"chunk_from": date(2024, 1, 1), "chunk_to": date(2024, 1, 31)}
    lines = [
        make_ledger_line("2024-01-31", 1, invoice_no="", **window),
        *[make_ledger_line("2024-02-01", -10, vendor="R?pes", **window)] * 2,
        make_ledger_line(None, 100, **window),
        make_ledger_line("2024-01-01", None, category=None, **window),
    ]
    result_df = run(quality.ledger_validation, ledger_lines=lines).drop(*window)
    failed_checks = [("outside_window", 5, 2, 20.0), ("damaged_name", 5, 2, 20.0)]
    failed_checks += [("no_date", 5, 1, 100.0), ("unscorable", 5, 2, 100.0)]
    failed_checks += [("no_category", 5, 1, 0.0), ("no_amount", 5, 1, 0.0)]
    passed_checks = [
        (check, 5, 0, 0.0) for check in ("no_buyer", "no_vendor", "no_invoice")
    ]
    assert_same_rows(result_df, failed_checks + passed_checks)


def test_validation_rejects_missing_and_mistyped_columns(spark, tmp_path):
    invalid_table = pa.Table.from_pylist(
        [make_ledger_line("2024-01-05", True, invoice_no=7)]
    ).drop_columns("vendor")
    pq.write_table(invalid_table, tmp_path / "ledger_lines.parquet")
    with pytest.raises(
        ValueError, match="vendor string, invoice_no string, amount double"
    ):
        quality.ledger_validation(spark, str(tmp_path))


def test_probe_stops_early_and_fails_on_error_page(spark):
    request = {"date_from": "2024-01-01", "date_to": "2024-12-31"}
    labels = plain.window_labels(request)
    empty_csv = files.delimited([files.HEADER])
    nonempty_csv = empty_csv + b"2024-02-01,b,v,c,1,1"
    error_page = b"<html>\n<p>Down for maintenance"
    bodies_by_load_id = {
        1: [nonempty_csv] * 12,
        2: [empty_csv, *[nonempty_csv] * 11],
        3: [empty_csv, error_page, nonempty_csv],
        4: [],
    }
    responses = [
        {
            "response_id": 100 * load_id + i,
            "load_id": load_id,
            "window_label": labels[i],
        }
        | {"fetched_at": FIXED_TIMESTAMP, "http_status": 200, "content": body}
        for load_id in bodies_by_load_id
        for i, body in enumerate(bodies_by_load_id[load_id])
    ]
    requested_load_ids = []

    def fetch(windows_df):
        requested_load_ids.extend(row.load_id for row in windows_df.collect())
        return recorded_fetcher(make_df(spark, "export_responses", responses))(
            windows_df
        )

    requests_df = make_df(
        spark,
        "load_requests",
        [request | {"load_id": load_id} for load_id in bodies_by_load_id],
    )
    result_df = probe_first_windows(requests_df, make_df(spark, "raw_files", []), fetch)
    assert_same_rows(
        result_df.selectExpr("load_id", "status", "month(start_date)"),
        [(1, "found", 1), (2, "found", 2), (3, "failed", 2), (4, "failed", 1)],
    )
    assert sorted(requested_load_ids) == [1, 2, 2, 2, 3, 3, 3, 4]


def test_audit_counts_late_arriving_lines(run):
    def make_provider_line(
        published_at: str, booked_on: str, amount: str | None
    ) -> dict:
        return {
            "published_at": datetime.fromisoformat(published_at).replace(tzinfo=UTC),
            "booked_on": date.fromisoformat(booked_on),
            "amount_text": amount,
        }

    lines = [
        make_provider_line("2024-03-10T23:59:59", "2024-03-10", "1"),
        make_provider_line("2024-03-10T08:00:00", "2024-01-01", "2"),
        make_provider_line("2024-03-11T00:00:00", "2024-03-10", "4"),
        *[make_provider_line("2024-03-11T12:00:00", "2024-03-01", "-8")] * 2,
        make_provider_line("2024-03-11T12:00:00", "2024-02-29", None),
    ]
    assert sorted(
        collect_tuples(run(quality.late_line_audit, provider_lines=lines))
    ) == [
        (date(2024, 3, 10), None, 2, 0, 0, 0.0, 0),
        (date(2024, 3, 11), date(2024, 3, 10), 4, 3, 1, -16.0, 10),
    ]


def test_detects_month_gaps_per_buyer(run):
    days = ["2023-10-31", "2023-11-01", "2023-11-01", None, "2024-02-29", "2024-04-01"]
    lines = [make_ledger_line(day, None) for day in days] + [
        make_ledger_line(day, 1, buyer=None) for day in days
    ]
    assert sorted(
        collect_tuples(run(quality.buyer_month_gaps, ledger_lines=lines))
    ) == [
        ("Harbour", date(2023, 12, 1), date(2024, 1, 1), 2, 2, 1),
        ("Harbour", date(2024, 3, 1), date(2024, 3, 1), 1, 1, 1),
    ]


def test_reconciliation_reports_surplus_and_missing_lines(run):
    def make_provider_line(amount: str, day: str = "2024-01-31", **overrides) -> dict:
        provider_fields = {
            "paid_text": day,
            "amount_text": amount,
            "booked_on": date.fromisoformat(day),
        }
        return make_ledger_line(day, None, **overrides) | provider_fields

    ledger_lines = [make_ledger_line("2024-01-31", amount) for amount in (0.0, 5, 5, 7)]
    ledger_lines += [
        make_ledger_line("2024-01-31", None, vendor=None),
        make_ledger_line("2023-12-31", 1),
    ]
    provider_lines = [
        *map(make_provider_line, ["-0", "5", "8"]),
        make_provider_line("n/a", vendor=None),
    ]
    provider_lines += [make_provider_line("1", "2024-02-01")]
    result_df = run(
        quality.ledger_provider_reconcile,
        ledger_lines=ledger_lines,
        provider_lines=provider_lines,
    )
    assert_same_rows(
        result_df.select("amount", "stored_count", "provider_count", "status"),
        [(5.0, 2, 1, "surplus"), (7.0, 1, 0, "surplus"), (8.0, 0, 1, "missing")],
    )


def test_explorer_totals_cube(run):
    null_dims = {"vendor": None, "category": None}
    lines = [make_ledger_line("2023-12-31", 5, **null_dims)] * 2 + [
        make_ledger_line("2024-01-01", -3, **null_dims)
    ]
    lines += [make_ledger_line(None, None, buyer=None, **null_dims)]
    assert_same_rows(
        run(explorer.explorer_totals_cube, ledger_lines=lines).drop(*null_dims),
        [
            (0, None, None, 4, 7.0, 10.0, 3.0),
            (4, None, "Harbour", 3, 7.0, 10.0, 3.0),
            (8, 2023, None, 2, 10.0, 10.0, 0.0),
            (8, 2024, None, 1, -3.0, 0.0, 3.0),
            (12, 2023, "Harbour", 2, 10.0, 10.0, 0.0),
            (12, 2024, "Harbour", 1, -3.0, 0.0, 3.0),
        ],
    )


def test_sweep_thresholds_are_inclusive(run):
    totals = [19.8, 19.9, 20, 25]
    lines = [
        row
        for vendor in ("Ropes", "Nets", None)
        for row in make_yearly_lines(totals, vendor=vendor)
    ]
    result_rows = run(anomalies.anomaly_threshold_sweep, ledger_lines=lines).collect()
    assert len(result_rows) == 81
    for row in result_rows:
        meets_thresholds = row.min_ratio <= 0.25 and row.min_change <= 5_000_000
        assert row[4:] == ((2, 2, 1, 1e7) if meets_thresholds else (0, 0, 0, 0.0))


def test_rollups_exclude_nulls_only_in_their_own_grouping_keys(run):
    vendor_totals = [9.9, 9.95, 10, 12.5]
    lines = (
        make_yearly_lines(vendor_totals)
        + make_yearly_lines(vendor_totals, vendor=None)
        + [make_ledger_line(None, 1e9)]
    )
    expected_metrics = (2.5e7, 2e7, 5e6, 0.25, 5e6, "increase", 0.25)
    assert_same_rows(
        run(anomalies.anomaly_rollup_levels, ledger_lines=lines),
        [
            ("buyer", 2021, "Harbour", None, None, *expected_metrics),
            ("category", 2021, None, None, "Gear", *expected_metrics),
            ("buyer_category", 2021, "Harbour", None, "Gear", *expected_metrics),
        ],
    )


def test_invoice_drivers_for_decrease_come_from_previous_year(run):
    invoices = [
        ("b", 8),
        ("b", 8),
        ("a", -4),
        (None, 4),
        ("c", 4),
        ("e", 1),
        ("d", -1),
        ("f", 0),
    ]
    lines = make_yearly_lines([18, 19]) + make_yearly_lines([2], 2021)
    lines += [
        make_ledger_line("2020-12-31", amount * 1e6, invoice_no=invoice_no)
        for invoice_no, amount in invoices
    ]
    result_df = run(anomaly_views.anomaly_invoice_drivers, ledger_lines=lines)
    assert sorted(row[4:] for row in collect_tuples(result_df)) == [
        (1, 2020, "b", 2, 16e6, 0.8),
        (2, 2020, "a", 1, -4e6, -0.2),
        (3, 2020, "c", 1, 4e6, 0.2),
        (4, 2020, None, 1, 4e6, 0.2),
        (5, 2020, "d", 1, -1e6, -0.05),
    ]


def test_display_table_applies_name_fixes_and_rounding_after_aggregation(run):
    category_amounts = [
        ("Gear", 1234.5),
        ("G?ar", 2.5),
        ("Boats", 2.5),
        ("Rent", -0.25),
        (None, None),
    ]
    result_df = run(
        reports.report_display_table,
        ledger_lines=[
            make_ledger_line("2024-01-01", amount, category=category)
            for category, amount in category_amounts
        ],
        report_views=[{"view_id": 1}],
        name_fixes=fixes(("G?ar", "Gear"), ("Gear", "Tackle")),
    )
    assert sorted(row[1:] for row in collect_tuples(result_df)) == [
        (0, None, None, "1.239", "1.240", "-0", 5),
        (1, "Gear", "Tackle", "1.234", "1.234", "0", 1),
        (2, "Boats", "Boats", "2", "2", "0", 1),
        (3, "G?ar", "Gear", "2", "2", "0", 1),
        (4, "Rent", "Rent", "-0", "0", "-0", 1),
        (5, "(empty)", "(empty)", "", "0", "0", 1),
    ]
