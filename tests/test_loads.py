"""Tests for single loads from raw files and downloads: caching, forcing, fallback and resuming."""

from datetime import date
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from spendlens import (
    Explorer,
    ExportError,
    FileProvider,
    MonthlyLedger,
    Table,
    load_range,
    merge_load,
    read_ledger,
    refresh_from_exports,
    url_fetcher,
)
from spendlens.operators.windows import split_into_months
from spendlens.sources.downloads import EXPORT_QUERY, download, fill_template
from tests import files
from tests.support import assert_same_rows, make_df, make_ledger_line, collect_tuples

JANUARY = "20240131_20240131"
FEBRUARY = "20240201_20240205"


def export(amount: int) -> list[list]:
    return [files.HEADER, ["2024-01-31", "Höfn", "Net", "Leiga", "1", str(amount)]]


@pytest.fixture
def serve(tmp_path):
    def write_export(label: str, amount: int, org_id="") -> None:
        (tmp_path / f"{org_id}-{label}").write_bytes(files.delimited(export(amount)))

    return write_export


@pytest.fixture
def load(spark, tmp_path):
    fetch = url_fetcher(
        f"{tmp_path.as_uri()}/{{org_id}}-{{window_label}}", connections=2
    )

    def run_load(**options) -> list[float]:
        lines_df = load_range(
            spark, "2024-01-31", "2024-02-05", fetch, f"{tmp_path}/out", **options
        )
        return sorted(amount for (amount,) in collect_tuples(lines_df.select("amount")))

    return run_load


def test_raw_files_and_downloads_are_reused_unless_forced(spark, tmp_path, serve, load):
    serve(JANUARY, 1)
    serve(FEBRUARY, 2)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / f"payments_{JANUARY}.json").write_bytes(
        files.json_array(export(10))
    )
    assert load(raw_dir=f"{tmp_path}/raw") == [2, 10]
    serve(FEBRUARY, 3)
    assert load(raw_dir=f"{tmp_path}/raw") == [2, 10]
    assert load(raw_dir=f"{tmp_path}/raw", force_download=True) == [1, 3]
    assert read_ledger(spark, f"{tmp_path}/out/ledgers").count() == 2


def test_resumed_forced_load_does_not_download_again(serve, load, stop_publishing):
    serve(JANUARY, 1)
    serve(FEBRUARY, 2)
    with stop_publishing("run_log"):
        load(force_download=True)
    serve(FEBRUARY, 3)
    assert load(force_download=True) == [1, 2]


def test_resumed_load_skips_already_fetched_years(spark, tmp_path, serve):
    labels = ["20241231_20241231", "20250101_20250101"]
    requested_labels = []
    for label in labels:
        serve(label, 1)

    def flaky_fetch(windows):
        for (label,) in collect_tuples(windows.select("window_label")):
            requested_labels.append(label)
            if requested_labels == labels:
                raise RuntimeError("stopped by the test")
        return url_fetcher(f"{tmp_path.as_uri()}/-{{window_label}}", connections=1)(
            windows
        )

    with pytest.raises(RuntimeError, match="stopped by the test"):
        load_range(spark, "2024-12-31", "2025-01-01", flaky_fetch, f"{tmp_path}/out")
    assert (
        load_range(
            spark, "2024-12-31", "2025-01-01", flaky_fetch, f"{tmp_path}/out"
        ).count()
        == 2
    )
    assert requested_labels == [*labels, labels[1]]


def test_downloads_and_data_files_are_isolated_by_org_id(spark, tmp_path, serve, load):
    stored_files = []
    for org_id in (7, 8):
        serve(JANUARY, org_id, org_id)
        serve(FEBRUARY, org_id, org_id)
        assert load(org_id=org_id) == [org_id, org_id]
        stored_files.append(
            set(Table(spark, f"{tmp_path}/out/ledgers").read().inputFiles())
        )
    assert stored_files[0] < stored_files[1]


def test_failed_load_publishes_nothing_and_is_logged(spark, tmp_path, serve, load):
    serve(JANUARY, 1)
    with pytest.raises(ExportError, match=FEBRUARY):
        load()
    assert Table(spark, f"{tmp_path}/out/ledgers").read().isEmpty()
    serve(FEBRUARY, 2)
    assert load() == [1, 2]
    run_log_df = Table(spark, f"{tmp_path}/out/run_log").read().orderBy("run_no")
    assert collect_tuples(run_log_df.select("status")) == [("failed",), ("loaded",)]


def test_load_falls_back_to_workbook_when_first_window_fails(tmp_path, serve, load):
    serve(FEBRUARY, 2)
    (tmp_path / "saved.xlsx").write_bytes(files.workbook(export(50)))
    assert load(fallback_workbook=f"{tmp_path}/saved.xlsx") == [50]


def test_loads_merge_into_monthly_ledger(spark, tmp_path, serve, load):
    ledger = MonthlyLedger(spark, f"{tmp_path}/ledger")
    existing_lines = [
        make_ledger_line("2023-12-05", 9),
        make_ledger_line("2024-02-03", 8),
        make_ledger_line("2024-02-06", 4),
    ]
    ledger.overwrite(make_df(spark, "ledger_lines", existing_lines))

    def collect_stored_rows() -> list[tuple]:
        return sorted(
            collect_tuples(ledger.read().selectExpr("string(chunk_from)", "amount"))
        )

    paid_dates = ["2023-12-05", "2024-02-04", ""]
    rows = [
        files.HEADER,
        *(
            [day, "Höfn", "Net", "Leiga", "1", amount]
            for amount, day in enumerate(paid_dates, 5)
        ),
    ]
    (tmp_path / "saved.xlsx").write_bytes(files.workbook(rows))
    assert load(fallback_workbook=f"{tmp_path}/saved.xlsx", into=ledger) == [5, 6, 7]
    assert collect_stored_rows() == [
        ("2023-12-05", 9),
        ("2024-01-31", 7),
        ("2024-02-01", 6),
        ("2024-02-06", 4),
    ]
    serve(JANUARY, 1)
    serve(FEBRUARY, 2)
    load(into=ledger)
    assert collect_stored_rows() == [
        ("2023-12-05", 9),
        ("2024-01-31", 1),
        ("2024-02-01", 2),
        ("2024-02-06", 4),
    ]


def test_partial_month_loads_do_not_drop_or_duplicate_lines(spark, tmp_path):
    # The second line arrives late: it is booked on the 12th but has an earlier payment date.
    paid_dates = {5: "2024-01-05", 12: "2023-12-24", 20: "2024-01-20"}
    for start_day, end_day in [(1, 15), (16, 31), (1, 31)]:
        rows = [
            [paid_dates[day], "b", "v", "c", "1", day]
            for day in paid_dates
            if start_day <= day <= end_day
        ]
        content = files.delimited([files.HEADER, *rows])
        (tmp_path / f"202401{start_day:02}_202401{end_day}").write_bytes(content)
    fetch = url_fetcher(f"{tmp_path.as_uri()}/{{window_label}}", connections=1)
    ledger = MonthlyLedger(spark, f"{tmp_path}/ledger")
    for start_day, end_day, expected in [
        (1, 15, [5, 12]),
        (16, 31, [5, 12, 20]),
        (10, 18, [5, 12, 20]),
    ]:
        date_range = date(2024, 1, start_day), date(2024, 1, end_day)
        load_range(spark, *date_range, fetch, f"{tmp_path}/out", into=ledger)
        assert sorted(row.amount for row in ledger.read().collect()) == expected
    chunks_df = Table(spark, f"{tmp_path}/out/chunks").read()
    assert chunks_df.select("window_label").distinct().count() == 3


def test_load_skips_completed_windows_and_unneeded_workbook(
    spark, tmp_path, serve, load, stop_publishing
):
    serve(JANUARY, 1)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / f"payments_{FEBRUARY}.csv").touch()
    (tmp_path / "raw" / "export.xlsx").write_bytes(files.workbook(export(50)))
    with stop_publishing("ledgers"):
        load(raw_dir=f"{tmp_path}/raw")
    assert load(raw_dir=f"{tmp_path}/raw") == [1]
    chunk_history_df = spark.read.parquet(f"{tmp_path}/out/chunks/_data").select(
        "window_label", "status"
    )
    assert sorted(collect_tuples(chunk_history_df)) == [
        (JANUARY, "ok"),
        (FEBRUARY, "empty"),
    ]


def test_refresh_from_exports_is_atomic_and_caches_downloads(spark, tmp_path, serve):
    ledger = MonthlyLedger(spark, f"{tmp_path}/ledger")
    january_label = "20240101_20240131"
    ledger.overwrite(
        make_df(
            spark,
            "ledger_lines",
            [make_ledger_line("2023-12-05", 9), make_ledger_line("2024-01-03", 8)],
        )
    )
    december_files = [
        path for path in ledger.read().inputFiles() if "2023-12-01" in path
    ]
    fetch = url_fetcher(f"{tmp_path.as_uri()}/-{{window_label}}", connections=1)
    provider = FileProvider.for_ids(spark, fetch, f"{tmp_path}/exports")

    serve(january_label, 1)
    assert not refresh_from_exports(ledger, provider, "2024-02-05")
    assert collect_tuples(provider.failures().drop("load_id")) == [(FEBRUARY, "failed")]
    assert ledger.table.version() == 1

    serve(january_label, 100)
    header, row = export(2)
    (tmp_path / f"-{FEBRUARY}").write_bytes(
        files.delimited([[*header, "Nr. `1`"], [*row, "007"]])
    )
    assert refresh_from_exports(ledger, provider, "2024-02-05")
    display_df = (
        Explorer(read_ledger(spark, ledger.path))
        .display()
        .select("amount_text", "extra_text")
    )
    assert collect_tuples(display_df) == [("1", ""), ("2", "Nr. `1`=007"), ("9", "")]
    assert set(december_files) < set(ledger.read().inputFiles())
    assert not refresh_from_exports(ledger, provider, "2023-12-31")


def test_merge_load_replaces_only_matching_dates_and_ids(spark, tmp_path):
    def make_provider_df(amount: int, *keys: tuple):
        rows = [
            {"booked_on": date(2024, 1, day), "org_id": org_id} for day, org_id in keys
        ]
        return make_df(
            spark,
            "provider_lines",
            [row | {"amount_text": str(amount)} for row in rows],
        )

    ledger = MonthlyLedger(spark, f"{tmp_path}/ledger")
    keys = [(9, 0), (10, 0), (10, 0), (15, 0), (15, 8), (15, None), (16, 0)]
    merge_load(
        ledger, make_provider_df(1, *keys, (12, 0)), "2024-01-01", "2024-01-31", 1
    )
    for _ in range(2):
        merge_load(
            ledger, make_provider_df(2, *keys), "2024-01-10", "2024-01-15", 2, org_id=0
        )
    stored_df = ledger.read().selectExpr(
        "day(booked_on)", "org_id", "load_id", "amount"
    )
    expected_load_ids = [1, 2, 2, 2, 1, 1, 1]
    assert_same_rows(
        stored_df,
        [
            (*key, load_id, float(load_id))
            for key, load_id in zip(keys, expected_load_ids)
        ],
    )

    ledger.overwrite(
        make_df(spark, "ledger_lines", [make_ledger_line("2024-01-05", 1)])
    )
    with pytest.raises(ValueError, match="does not know its lines' ids"):
        merge_load(ledger, make_provider_df(3), "2024-01-01", "2024-01-31", 3)


def test_load_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError, match="after its end"):
        load_range(
            spark, "2024-02-01", "2024-01-31", url_fetcher("file:///"), str(tmp_path)
        )


def test_export_query_contains_ids_and_dot_separated_dates(spark):
    request = {
        "load_id": 1,
        "date_from": "2024-02-03",
        "date_to": "2024-02-29",
        "vendor_id": 5,
    }
    windows_df = split_into_months(make_df(spark, "load_requests", [request]))
    assert collect_tuples(windows_df.select(fill_template(EXPORT_QUERY))) == [
        ("org_id=&vendor_id=5&type_id=&timabil_fra=03.02.2024&timabil_til=29.02.2024",)
    ]


@pytest.mark.parametrize(
    "replies, status",
    [([503, None, 200], 200), ([404], 404), ([429, 500, 502], 502), ([None] * 3, None)],
)
def test_download_retries_only_transient_errors(monkeypatch, replies, status):
    remaining_replies = list(replies)

    def fake_urlopen(request, timeout):
        status_code = remaining_replies.pop(0)
        if status_code is None:
            raise TimeoutError
        if status_code >= 400:
            raise HTTPError(request.full_url, status_code, "refused", {}, None)
        return addinfourl(BytesIO(b"lines"), {}, request.full_url, status_code)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr("spendlens.sources.downloads.RETRY_SECONDS", (0, 0))
    # Placeholder URL; urlopen is mocked, so no request is sent.
    assert download("https://provider.invalid/export", {}).get("http_status") == status
    assert not remaining_replies
