"""Tests for single page requests, their CSV exports and the CLI."""

import csv
import json
from pathlib import Path

import pytest

from spendlens import Drilldown, Explorer, FlagBrowser, Report, find_anomalies
from spendlens.jobs.csv_exports import export_drilldowns
from spendlens.plans import anomaly_views, drilldown, explorer, reports
from spendlens.schema import FIELDS
from spendlens.sources.csv_export import number_records, read_csv_exports, write_exports
from spendlens.sources.exports import read_exports, read_folder
from spendlens.sources.inputs import read_input_ledger, read_input
from tests.files import HEADER
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    make_ledger_line,
    read_rows,
    run_sql,
    collect_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def ledger(spark, odd_dir):
    return read_input_ledger(spark, odd_dir).select(*FIELDS)


@pytest.fixture
def as_saved(tmp_path):
    """Provide a helper that stores a request as a saved view and returns a reference SQL runner."""

    def save_view(table_name: str, view: dict):
        input_dir = write_inputs(
            tmp_path / "saved",
            **generate_edge_case_tables() | {table_name: [view | {"view_id": 0}]},
        )
        return lambda sql: run_sql(input_dir, sql).drop_columns("view_id")

    return save_view


def test_explorer_matches_reference_sql(spark, odd_dir, ledger, as_saved):
    filters = {"year": 2021, "buyer": "Höfn"}
    run_reference = as_saved("explorer_views", filters | {"page": 2, "page_size": 7})
    view = Explorer(ledger, **filters)
    assert_same_rows(view.page(2, 7), run_reference(explorer.EXPLORER_PAGE_SQL))
    fixes_df = read_input(spark, odd_dir, "name_fixes")
    assert_same_rows(view.facets(fixes_df), run_reference(explorer.EXPLORER_FACETS_SQL))


def test_explorer_preserves_extra_columns(spark):
    lines_df = make_df(spark, "ledger_lines", [make_ledger_line("2024-01-01", 1)])
    lines_df = lines_df.selectExpr(
        "*", "'late' AS `Aths. 1`", "1999 AS year", "'p. 4' AS page"
    )
    row = Explorer(lines_df).page().first()
    assert (row["Aths. 1"], row["year"], row["page"]) == ("late", 1999, "p. 4")


@pytest.mark.parametrize("parent_value", ["Leiga", "nobody"])
def test_drilldown_matches_reference_sql(ledger, as_saved, parent_value):
    params = {"parent_dim": "category", "parent_value": parent_value, "year": 2024}
    run_reference = as_saved("drilldown_views", params | {"page": 99})
    view = Drilldown(ledger, **params)
    assert_same_rows(view.selection(), run_reference(drilldown.DRILLDOWN_SELECTION_SQL))
    assert_same_rows(view.children(), run_reference(drilldown.DRILLDOWN_PAGE_SQL))
    assert_same_rows(view.yearly(), run_reference(drilldown.DRILLDOWN_YEARLY_SQL))
    assert_same_rows(view.records(99), run_reference(drilldown.DRILLDOWN_RECORDS_SQL))


def test_flag_browser_matches_reference_sql(tmp_path, ledger, as_saved):
    filters = {"direction": "increase", "dim": "buyer", "dim_value": "Höfn"}
    run_reference = as_saved("anomaly_views", filters)
    browser = FlagBrowser(find_anomalies(ledger), **filters)
    expected_page = run_reference(anomaly_views.ANOMALY_PAGE_SQL)
    assert_same_rows(browser.page().select(expected_page.column_names), expected_page)
    assert_same_rows(browser.trend(), run_reference(anomaly_views.ANOMALY_TREND_SQL))
    assert_same_rows(
        browser.export(f"{tmp_path}/csv"),
        run_reference(anomaly_views.ANOMALY_EXPORT_CSV_SQL),
    )


@pytest.mark.parametrize(
    "choices",
    [
        {"mode": "by_category", "category": "(empty)", "buyer": "Lón", "year": 2022},
        {"mode": "by_buyer", "buyer": "nobody", "category": "Þrif"},
    ],
)
def test_report_matches_reference_sql(ledger, as_saved, choices):
    run_reference = as_saved("report_views", choices)
    report = Report(ledger, **choices)
    assert_same_rows(report.table(), run_reference(reports.REPORT_PAGE_SQL))
    assert_same_rows(report.yearly(), run_reference(reports.REPORT_YEARLY_SERIES_SQL))
    assert_same_rows(
        report.top_series(), run_reference(reports.REPORT_TOP_SERIES_GRID_SQL)
    )


def test_report_keeps_category_filter_matching_only_other_buyers(spark):
    lines = [
        make_ledger_line("2024-01-01", 1),
        make_ledger_line("2024-01-01", 2, buyer="School", category="Books"),
    ]
    report = Report(
        make_df(spark, "ledger_lines", lines), buyer="Harbour", category="Books"
    )
    assert collect_tuples(report.chart()) == [("[]", '["2024"]', "[]", 0)]


def test_chart_json_matches_top_series_grid(spark, folder):
    series = collect_tuples(run_sql(folder, reports.REPORT_YEARLY_SERIES_SQL))
    grid = sorted(collect_tuples(run_sql(folder, reports.REPORT_TOP_SERIES_GRID_SQL)))
    lines = read_rows(folder, "ledger_lines")
    lines = [
        row | {"category": "(empty)"} if row["category"] is None else row
        for row in lines
    ]
    charts = {
        view_id: rest
        for view_id, *rest in collect_tuples(reports.report_chart_json(spark, folder))
    }
    for view in read_rows(folder, "report_views"):
        labels, year_options, datasets, series_count = charts.pop(view["view_id"])
        years = {row[2] for row in series if row[0] == view["view_id"]}
        assert labels == json.dumps(
            [str(year) for year in sorted(years)], separators=",:"
        )

        dim = "category" if view["mode"] == "by_category" else "buyer"
        scoped_lines = [
            row for row in lines if view[dim] is not None and row[dim] == view[dim]
        ] or lines
        years = {row["paid_on"].year for row in scoped_lines if row["paid_on"]}
        assert year_options == json.dumps(
            [str(year) for year in sorted(years)], separators=",:"
        )

        series_totals = {}
        for _, _, name, _, _, total in (
            row for row in grid if row[0] == view["view_id"]
        ):
            series_totals.setdefault(name, []).append(total)
        assert json.loads(datasets) == [
            {"label": name, "data": series_totals[name]} for name in series_totals
        ]
        assert series_count == len(series_totals)
    assert not charts


def test_filter_options_include_unselected_values(spark):
    lines = [
        make_ledger_line("2024-01-01", 1),
        make_ledger_line("2019-01-01", 2, buyer="Abbey"),
        make_ledger_line(None, 4, buyer=None),
    ]
    ledger_df = make_df(spark, "ledger_lines", lines)
    assert collect_tuples(Explorer(ledger_df, year=2024, buyer="Harbour").years()) == [
        (2019,),
        (2024,),
    ]
    assert collect_tuples(Drilldown(ledger_df, parent_value="Harbour").parents()) == [
        ("Abbey",),
        ("Harbour",),
    ]
    assert collect_tuples(
        Report(ledger_df, buyer="Harbour").options().select("name", "total_sum")
    ) == [
        (None, 3),
        ("Abbey", 2),
        ("Harbour", 1),
        ("Gear", 7),
    ]


def test_invalid_arguments_raise_value_error(ledger):
    with pytest.raises(ValueError, match="parent_dim"):
        Drilldown(ledger, parent_dim="amount")
    with pytest.raises(ValueError, match="child_dim"):
        Drilldown(ledger, parent_dim="vendor", child_dim="vendor")
    with pytest.raises(ValueError, match="category"):
        Report(ledger.drop("category")).table()
    with pytest.raises(ValueError):
        Explorer(ledger, year="last").page()


def test_exports_are_standard_csv_sorted_across_part_files(
    spark, tmp_path, odd_dir, ledger, settings
):
    views_df = read_input(spark, odd_dir, "drilldown_views")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_drilldowns(ledger, views_df, f"{tmp_path}/csv")
    exported_rows, max_part_count = [], 0
    for view in read_rows(odd_dir, "drilldown_views"):
        part_files = sorted(
            Path(tmp_path, "csv", f"view_id={view['view_id']}").glob("*.csv")
        )
        tables = [
            list(csv.reader(path.open(encoding="utf-8", newline="")))
            for path in part_files
        ]
        assert tables and all(table[0] == HEADER for table in tables)
        records = [record for table in tables for record in table[1:]]
        assert records == sorted(records, key=lambda record: record[0], reverse=True)
        exported_rows += [
            (view["view_id"], *(field or None for field in row)) for row in records
        ]
        max_part_count = max(max_part_count, len(part_files))
    assert max_part_count > 1
    assert_same_rows(
        exported_rows, run_sql(odd_dir, drilldown.DRILLDOWN_EXPORT_CSV_SQL)
    )


def test_record_numbers_are_contiguous_across_part_files(
    spark, tmp_path, settings, nothing_is_small
):
    df = spark.range(0, 500, numPartitions=12).selectExpr(
        "id DIV 200 AS view_id", "id % 200 + 1 AS place", r"'two\nlines' AS note"
    )
    with settings({"spark.sql.files.maxRecordsPerFile": "7"}):
        write_exports(df, spark.range(4).toDF("view_id"), f"{tmp_path}/csv", {})
    records_df = read_csv_exports(spark, f"{tmp_path}/csv", "place bigint, note string")
    assert_same_rows(
        number_records(records_df).select("view_id", "pos", "note"), collect_tuples(df)
    )


def test_unformatted_export_round_trips(spark, tmp_path, ledger):
    Drilldown(ledger, parent_value="Lón").export(
        f"{tmp_path}/csv", format_amounts=False
    )
    loaded_df = read_exports(read_folder(spark, f"{tmp_path}/csv/view_id=0"))
    assert_same_rows(
        loaded_df.select(*FIELDS), ledger.filter("buyer = 'Lón'").replace("", None)
    )
