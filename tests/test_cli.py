"""End-to-end tests for the command-line interface."""

import pytest

from spendlens import Table
from spendlens.cli import main
from spendlens.plans import catalog
from spendlens.plans.anomalies import ANOMALY_FLAGS_SQL
from spendlens.plans.quality import BUYER_MONTH_GAPS_SQL
from tests import files
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(command.split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_end_to_end_workflow(run, tmp_path, odd_dir):
    provider = f"--provider-table {odd_dir}/provider_lines.parquet --to 2026-01-28"
    ledger = f"--ledger {tmp_path}/ledger"
    flags = f"--flags {tmp_path}/flags"
    tables = f"{ledger} {flags} --yearly {tmp_path}/yearly"
    assert run(f"earliest {provider} --exact") == "2024-01-31\n"
    assert "20260101_20260128" in run(f"backfill --ledger {tmp_path}/new {provider}")
    update_output = run(
        f"update {tables} {provider} --adopt {odd_dir}/ledger_lines.parquet"
    )
    assert run(f"refresh {ledger} {provider} --from 2026-01-05").startswith(
        "Loaded 2026-01-01"
    )
    assert run(f"anomalies {tables} --min-change 1e12").endswith(" 0 flags\n")
    assert run(f"anomalies {tables}") == update_output
    assert "cleared" in run(
        f"reload {ledger} {provider} --from 2024-08-05 --to 2024-08-06"
    )
    assert "sum_total" in run(f"explore {ledger} --year 2021")
    assert "Höfn (" in run(f"explore {ledger} --show facets")
    assert "Leiga" in run(f"drilldown {ledger} --parent-value Lón --child-dim category")
    assert "Leiga" in run(f"report {ledger} --buyer Lón")
    assert "blank" in run(
        f"report {ledger} --show options --fixes {odd_dir}/name_fixes.parquet"
    )
    assert "Lón" in run(f"search {ledger} --text ÓN")
    assert "increase" in run(f"flags {flags}")
    assert "[{2017" in run(f"flags {flags} --history {tmp_path}/yearly")
    assert "increase" in run(f"flags {flags} --sort-by direction --descending --rows 1")
    assert "Leiga" in run(f"flags {flags} --show names")
    assert " flags in " in run(f"flags {flags} --export {tmp_path}/csv")
    assert "exists already" in run(f"flags {flags} --export {tmp_path}/csv", status=1)


def test_merge_then_display(run, tmp_path, odd_dir):
    ledger = f"--ledger {tmp_path}"
    fixes = f"--fixes {odd_dir}/name_fixes.parquet"
    provider = f"--provider-table {odd_dir}/provider_lines.parquet"
    assert "0 invalid" in run(
        f"merge {ledger} {provider} --from 2024-01-31 --to 2024-02-10"
    )
    assert "total_text" in run(f"explore {ledger} --show display {fixes}")
    assert "blank" in run(f"report {ledger} --mode by_category --show display {fixes}")


def test_refresh_falls_back_to_workbook(run, tmp_path):
    (tmp_path / "saved.xlsx").write_bytes(
        files.workbook([files.HEADER, ["2020-01-01", *"bvc12"]])
    )
    source = f"--url {tmp_path.as_uri()}/{{window_label}} --fallback-workbook {tmp_path}/saved.xlsx"
    command = (
        f"refresh --ledger {tmp_path}/ledger {source} --from 2024-01-09 --to 2024-02-10"
    )
    assert "--exports" in run(command, status=1)
    assert run(f"{command} --exports {tmp_path}/exports").startswith(
        "Loaded 2024-01-01"
    )
    assert "2024-01-31" in run(f"explore --ledger {tmp_path}/ledger --year 2020")


def test_stream_processes_available_data(spark, run, tmp_path, odd_dir):
    run(
        f"stream --job flags --source {odd_dir}/ledger_lines.parquet --folder {tmp_path}"
    )
    assert_matches_sql(
        Table(spark, f"{tmp_path}/flags").read(), odd_dir, ANOMALY_FLAGS_SQL
    )


def test_catalog_query_writes_output_table(spark, run, tmp_path, odd_dir):
    assert " rows in " in run(
        f"run --query buyer_month_gaps --data {odd_dir} --out {tmp_path}"
    )
    assert_matches_sql(
        Table(spark, str(tmp_path)).read(), odd_dir, BUYER_MONTH_GAPS_SQL
    )
    assert all(query.__doc__ for query in catalog().values())


def test_invalid_arguments_print_error_messages(run, tmp_path):
    ledger = f"--ledger {tmp_path}/nowhere"
    assert "There is no ledger" in run(f"explore {ledger}", status=1)
    assert "--url or --provider-table" in run(f"refresh {ledger}", status=1)
    assert "--from" in run(f"reload {ledger} --url file:///mirror", status=1)
