"""Compare every query that has a SQL equivalent against its reference SQL run in DuckDB."""

import pytest

from spendlens.plans import (
    anomalies,
    anomaly_views,
    drilldown,
    explorer,
    maintenance,
    names,
    quality,
    reports,
    requests,
    streams,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    requests.month_windows: requests.MONTH_WINDOWS_SQL,
    requests.invalid_requests: requests.INVALID_REQUESTS_SQL,
    requests.pending_windows: requests.PENDING_WINDOWS_SQL,
    requests.provider_window_manifest: requests.PROVIDER_WINDOW_MANIFEST_SQL,
    requests.earliest_date_search: requests.EARLIEST_DATE_SEARCH_SQL,
    requests.type_provider_lines: requests.TYPE_PROVIDER_LINES_SQL,
    maintenance.write_month_partitions: maintenance.MONTH_PARTITIONS_SQL,
    maintenance.latest_date: maintenance.LATEST_DATE_SQL,
    maintenance.ledger_backfill: maintenance.LEDGER_BACKFILL_SQL,
    maintenance.ledger_range_reload: maintenance.LEDGER_RANGE_RELOAD_SQL,
    maintenance.ledger_refresh: maintenance.REFRESHED_LEDGER_SQL,
    maintenance.ledger_merge_loads: maintenance.MERGED_LEDGER_SQL,
    maintenance.refresh_and_rescore: maintenance.REFRESHED_FLAGS_SQL,
    maintenance.anomaly_refresh_diff: maintenance.ANOMALY_REFRESH_DIFF_SQL,
    anomalies.anomaly_build: anomalies.ANOMALY_FLAGS_SQL,
    anomalies.series_yearly_changes: anomalies.SERIES_YEARLY_CHANGES_SQL,
    anomalies.series_robust_stats: anomalies.SERIES_ROBUST_STATS_SQL,
    anomalies.anomaly_gate_audit: anomalies.ANOMALY_GATE_AUDIT_SQL,
    anomalies.anomaly_threshold_sweep: anomalies.ANOMALY_THRESHOLD_SWEEP_SQL,
    anomalies.anomaly_year_to_date: anomalies.ANOMALY_YEAR_TO_DATE_SQL,
    anomalies.anomaly_after_name_repair: anomalies.ANOMALY_AFTER_NAME_REPAIR_SQL,
    anomalies.anomaly_rollup_levels: anomalies.ANOMALY_ROLLUP_LEVELS_SQL,
    anomalies.anomaly_backtest: anomalies.ANOMALY_BACKTEST_SQL,
    anomalies.series_starts_and_stops: anomalies.SERIES_STARTS_AND_STOPS_SQL,
    anomalies.anomaly_vendor_switches: anomalies.ANOMALY_VENDOR_SWITCHES_SQL,
    anomaly_views.anomaly_page: anomaly_views.ANOMALY_PAGE_SQL,
    anomaly_views.anomaly_row_labels: anomaly_views.ANOMALY_ROW_LABELS_SQL,
    anomaly_views.anomaly_export_csv: anomaly_views.ANOMALY_EXPORT_CSV_SQL,
    anomaly_views.anomaly_trend: anomaly_views.ANOMALY_TREND_SQL,
    anomaly_views.anomaly_history: anomaly_views.ANOMALY_HISTORY_SQL,
    anomaly_views.anomaly_page_history: anomaly_views.ANOMALY_PAGE_HISTORY_SQL,
    anomaly_views.anomaly_invoice_drivers: anomaly_views.ANOMALY_INVOICE_DRIVERS_SQL,
    explorer.explorer_page: explorer.EXPLORER_PAGE_SQL,
    explorer.explorer_facets: explorer.EXPLORER_FACETS_SQL,
    explorer.explorer_totals_cube: explorer.EXPLORER_TOTALS_CUBE_SQL,
    explorer.ledger_display_pages: explorer.LEDGER_DISPLAY_PAGES_SQL,
    drilldown.drilldown_selection: drilldown.DRILLDOWN_SELECTION_SQL,
    drilldown.drilldown_page: drilldown.DRILLDOWN_PAGE_SQL,
    drilldown.drilldown_yearly: drilldown.DRILLDOWN_YEARLY_SQL,
    drilldown.drilldown_records: drilldown.DRILLDOWN_RECORDS_SQL,
    drilldown.drilldown_export_csv: drilldown.DRILLDOWN_EXPORT_CSV_SQL,
    drilldown.drilldown_all_parents: drilldown.DRILLDOWN_ALL_PARENTS_SQL,
    reports.report_page: reports.REPORT_PAGE_SQL,
    reports.report_display_table: reports.REPORT_DISPLAY_TABLE_SQL,
    reports.report_option_totals: reports.REPORT_OPTION_TOTALS_SQL,
    reports.report_yearly_series: reports.REPORT_YEARLY_SERIES_SQL,
    reports.report_top_series_grid: reports.REPORT_TOP_SERIES_GRID_SQL,
    reports.buyer_change_bridge: reports.BUYER_CHANGE_BRIDGE_SQL,
    reports.buyer_vendor_concentration: reports.BUYER_VENDOR_CONCENTRATION_SQL,
    names.dimension_options: names.DIMENSION_OPTIONS_SQL,
    names.name_search: names.NAME_SEARCH_SQL,
    names.corrupt_name_candidates: names.CORRUPT_NAME_CANDIDATES_SQL,
    names.provider_name_fixes: names.PROVIDER_NAME_FIXES_SQL,
    names.name_fix_closure: names.NAME_FIX_CLOSURE_SQL,
    quality.ledger_validation: quality.LEDGER_VALIDATION_SQL,
    quality.chunk_overlap_repair: quality.CHUNK_OVERLAP_REPAIR_SQL,
    quality.ledger_provider_reconcile: quality.LEDGER_PROVIDER_RECONCILE_SQL,
    quality.late_line_audit: quality.LATE_LINE_AUDIT_SQL,
    quality.buyer_month_gaps: quality.BUYER_MONTH_GAPS_SQL,
    quality.repeated_invoice_payments: quality.REPEATED_INVOICE_PAYMENTS_SQL,
    streams.stream_ledger_append: streams.PUBLISHED_MONTHS_SQL,
    streams.stream_report_totals: streams.PUBLISHED_TOTALS_SQL,
    streams.stream_anomaly_flags: anomalies.ANOMALY_FLAGS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, STATEMENTS[query])


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql_on_empty_ledger(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, STATEMENTS[query])
