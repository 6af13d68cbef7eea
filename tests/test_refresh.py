"""Tests for backfill, reload and refresh from a provider table and from downloads."""

from datetime import date

import pytest

from spendlens import (
    ExportError,
    MonthlyLedger,
    ServiceProvider,
    Table,
    TableProvider,
    backfill,
    build_anomalies,
    find_anomalies,
    refresh,
    reload_range,
    update,
    url_fetcher,
)
from spendlens.jobs.anomalies import merge_flags
from spendlens.jobs.refresh import repair_overlaps
from spendlens.operators.anomalies import yearly_totals
from spendlens.schema import FIELDS
from tests import files
from tests.support import (
    assert_same_rows,
    make_df,
    make_ledger_line,
    make_yearly_lines,
    collect_tuples,
)

DAYS = ["2024-01-10", "2024-02-15", "2024-02-15", "2024-02-16", "2024-04-30"]


def make_provider(spark, lines: list[dict], **ids) -> TableProvider:
    def to_provider_line(row: dict) -> dict:
        text_fields = {
            "paid_text": str(row["paid_on"]),
            "amount_text": str(row["amount"]),
        }
        return row | text_fields | {"booked_on": row["chunk_from"]}

    return TableProvider(
        make_df(spark, "provider_lines", list(map(to_provider_line, lines))), **ids
    )


def collect_paid_dates(ledger: MonthlyLedger) -> list[str]:
    return sorted(
        str(day) for (day,) in collect_tuples(ledger.read().select("paid_on"))
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return MonthlyLedger(spark, f"{tmp_path}/ledger")


@pytest.fixture
def source(spark):
    return make_provider(spark, [make_ledger_line(day, 1) for day in DAYS])


def test_incremental_refresh_matches_full_load(ledger, source):
    assert refresh(ledger, source, "2024-02-15") == date(2024, 1, 1)
    january_files = [
        path for path in ledger.read().inputFiles() if "2024-01-01" in path
    ]
    assert refresh(ledger, source, "2024-05-31") == date(2024, 2, 1)
    assert collect_paid_dates(ledger) == DAYS
    assert refresh(ledger, source, "2024-05-31") == date(2024, 4, 1)
    assert refresh(ledger, source, "2024-04-29") is None
    assert collect_paid_dates(ledger) == DAYS
    assert set(january_files) < set(ledger.read().inputFiles())


def test_refresh_rejects_org_filter_on_unfiltered_ledger(spark, ledger, source):
    refresh(ledger, source, "2024-05-31")
    with pytest.raises(ValueError, match="org_id"):
        refresh(ledger, make_provider(spark, [], org_id=7), "2024-05-31")
    assert collect_paid_dates(ledger) == DAYS


def test_reload_clears_month_missing_from_source(spark, ledger, source):
    refresh(ledger, source, "2024-05-31")
    updated_provider = make_provider(spark, [make_ledger_line("2024-03-31", 5)])
    months_df = reload_range(
        ledger, updated_provider, "2024-02-20", "2024-03-02"
    ).orderBy("part_month")
    assert [row.action for row in months_df.collect()] == [
        "kept",
        "cleared",
        "added",
        "kept",
    ]
    reload_range(ledger, updated_provider, "2024-02-20", "2024-03-02")
    assert collect_paid_dates(ledger) == ["2024-01-10", "2024-03-31", "2024-04-30"]


def test_backfill_starts_at_first_month_matching_id_filter(spark, ledger):
    lines = [
        make_ledger_line("2024-01-10", 1, org_id=1),
        make_ledger_line("2024-02-10", 2, org_id=2),
    ]
    expected = [
        ("20240201_20240229", 1, 0, 2.0, date(2024, 2, 10)),
        ("20240301_20240305", 0, 0, 0.0, None),
    ]
    for _ in range(2):
        assert_same_rows(
            backfill(ledger, make_provider(spark, lines, org_id=2), "2024-03-05"),
            expected,
        )


def test_interrupted_backfill_resumes_from_failed_step(ledger, source, monkeypatch):
    requested_months = []
    original_export = source.export

    def fail_once_in_march(start: date, end: date):
        requested_months.append(start.month)
        if requested_months == [1, 3]:
            raise ExportError("the service is down")
        return original_export(start, end)

    monkeypatch.setattr(source, "export", fail_once_in_march)
    with pytest.raises(ExportError):
        backfill(ledger, source, "2024-05-20", months_per_step=2)
    assert collect_paid_dates(ledger) == DAYS[:4]
    backfill(ledger, source, "2024-05-20", months_per_step=2)
    assert (requested_months, collect_paid_dates(ledger)) == ([1, 3, 3, 5], DAYS)
    backfill(ledger, source, "2024-05-20")
    assert (requested_months[4:], collect_paid_dates(ledger)) == ([1], DAYS)


def test_earliest_date_is_clamped_to_search_range(source):
    assert source.earliest("2024-01-02", "2024-12-31") == date(2024, 1, 2)
    assert source.earliest("2024-01-02", "2024-12-31", exact=True) == date(2024, 1, 10)
    assert source.earliest("2024-05-01", "2024-12-31") is None


def test_adopting_ledger_without_chunk_columns_preserves_undated_lines(
    spark, tmp_path, ledger, source
):
    legacy_lines = [
        make_ledger_line("2023-12-01", 1),
        make_ledger_line("2024-02-15", 1),
        make_ledger_line(None, 1),
    ]
    make_df(spark, "ledger_lines", legacy_lines).select(*FIELDS).write.parquet(
        f"{tmp_path}/old"
    )
    refresh(ledger.adopt(f"{tmp_path}/old"), source, "2024-05-31")
    assert collect_paid_dates(ledger) == ["2023-12-01", *DAYS[1:], "None"]


@pytest.mark.parametrize("stopped_at", ["ledger", "yearly", "flags"])
def test_interrupted_update_can_be_retried(
    spark, tmp_path, ledger, stop_publishing, stopped_at
):
    spike_provider = make_provider(spark, make_yearly_lines([10, 11, 12, 13, 40]))
    table_paths = (f"{tmp_path}/yearly", f"{tmp_path}/flags")
    assert update(ledger, spike_provider, "2021-12-31", *table_paths).flag_rows == 0
    with stop_publishing(stopped_at):
        update(ledger, spike_provider, "2022-12-31", *table_paths)
    assert Table(spark, table_paths[1]).read().count() == 0
    result = update(ledger, spike_provider, "2022-12-31", *table_paths)
    assert (ledger.read().count(), result.yearly_rows, result.flag_rows) == (5, 5, 1)


def test_update_reaggregates_only_changed_years(spark, tmp_path, ledger, monkeypatch):
    from_years = []

    def spy_build_anomalies(*args):
        from_years.append(args[-1])
        return build_anomalies(*args)

    def check_update(lines: list[dict]) -> None:
        table_paths = (f"{tmp_path}/yearly", f"{tmp_path}/flags")
        result = update(ledger, make_provider(spark, lines), "2022-12-31", *table_paths)
        assert_same_rows(result.yearly, yearly_totals(ledger.read()).drop("line_count"))
        assert_same_rows(result.flags, find_anomalies(ledger.read()))

    monkeypatch.setattr("spendlens.jobs.refresh.build_anomalies", spy_build_anomalies)
    spike_lines = make_yearly_lines([10, 11, 12, 13, 40])
    check_update(spike_lines)
    check_update(
        [*spike_lines, make_ledger_line("2020-03-01", 9e7, chunk_from=date(2022, 7, 1))]
    )
    check_update(spike_lines)
    check_update(spike_lines)
    reload_range(ledger, make_provider(spark, []), "2018-01-01", "2018-12-31")
    check_update(spike_lines)
    assert from_years == [None, 2020, 2020, 2022, None]


def test_build_anomalies_requires_existing_ledger(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no ledger"):
        build_anomalies(
            spark, f"{tmp_path}/ledger", f"{tmp_path}/yearly", f"{tmp_path}/flags"
        )


def test_merge_flags_is_idempotent(spark, tmp_path):
    def make_flags(**latest_totals):
        lines = (
            make_yearly_lines([10, 11, 12, 13, total], vendor=name)
            for name, total in latest_totals.items()
        )
        return find_anomalies(make_df(spark, "ledger_lines", sum(lines, [])))

    table = Table(spark, str(tmp_path))
    table.overwrite(make_flags(same=40, changed=40, withdrawn=40, new=14))
    new_flags_df = make_flags(same=40, changed=50, withdrawn=14, new=40)
    statuses = collect_tuples(
        merge_flags(table, new_flags_df).select("vendor", "status")
    )
    assert len(statuses) == 4 and all(vendor == status for vendor, status in statuses)
    assert_same_rows(table.read(), new_flags_df)
    assert collect_tuples(
        merge_flags(table, new_flags_df).select("status").distinct()
    ) == [("same",)]
    assert table.version() == 2


def test_overlap_repair_saves_dropped_lines_and_is_idempotent(spark, tmp_path):
    first_chunk = {"chunk_from": date(2025, 1, 1), "chunk_to": date(2025, 1, 7)}
    second_chunk = {"chunk_from": date(2025, 1, 7), "chunk_to": date(2025, 1, 31)}
    lines = [
        make_ledger_line("2025-01-07", 1, **first_chunk),
        make_ledger_line(None, 2, **first_chunk),
        make_ledger_line("2025-01-09", 3, **first_chunk),
    ]
    lines += [make_ledger_line("2025-01-07", 4, **second_chunk)] * 2
    repaired_table = Table(spark, f"{tmp_path}/repaired")
    dropped_table = Table(spark, f"{tmp_path}/dropped")
    repair_overlaps(
        make_df(spark, "ledger_lines", lines), repaired_table, dropped_table
    )
    assert_same_rows(dropped_table.read().select("amount"), [(1.0,)])
    repair_overlaps(repaired_table.read(), repaired_table, dropped_table)
    assert_same_rows(
        repaired_table.read().select("amount"), [(2.0,), (3.0,), (4.0,), (4.0,)]
    )


@pytest.fixture
def mirror(tmp_path):
    """Create a directory that mocks the export service for December 2023 through April 2024."""
    labels = [
        "20231201_20231231",
        "20240101_20240131",
        "20240201_20240229",
        "20240301_20240331",
    ]
    labels += [
        "20240401_20240430",
        *(f"202401{day:02}_202401{day:02}" for day in range(1, 32)),
    ]
    (tmp_path / "mirror").mkdir()
    for label in labels:
        days = [day for day in DAYS if label[:8] <= day.replace("-", "") <= label[9:]]
        rows = [files.HEADER, *([day, "b", "v", "c", "1", "1"] for day in days)]
        (tmp_path / "mirror" / label).write_bytes(
            files.archive({"a.csv": files.delimited(rows)})
        )
    return tmp_path / "mirror"


def test_refresh_from_downloads(spark, ledger, mirror):
    provider = ServiceProvider(
        spark, url_fetcher(f"{mirror.as_uri()}/{{window_label}}")
    )
    assert provider.earliest("2023-12-01", "2024-04-30", exact=True) == date(
        2024, 1, 10
    )
    refresh(ledger, provider, "2024-04-30", search_from="2023-12-01")
    assert collect_paid_dates(ledger) == DAYS

    with pytest.raises(ExportError, match="20240501_20240531 is unusable: failed"):
        refresh(ledger, provider, "2024-05-31")
    (mirror / "20240401_20240430").write_text("<html>Down for maintenance")
    with pytest.raises(ExportError, match="html"):
        refresh(ledger, provider, "2024-04-30")
    assert collect_paid_dates(ledger) == DAYS
