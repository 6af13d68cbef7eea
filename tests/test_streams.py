"""Test that streaming jobs match batch results with out-of-order input and after a restart."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendlens import Table, read_ledger
from spendlens.plans.anomalies import ANOMALY_FLAGS_SQL
from spendlens.plans.requests import TYPE_PROVIDER_LINES_SQL
from spendlens.plans.streams import PUBLISHED_TOTALS_SQL
from spendlens.schema import FIELDS
from spendlens.streaming import ledger, totals
from spendlens.streaming.runner import GRACE_BATCHES, replay_table, watch
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_rows,
    run_sql,
    make_yearly_lines,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows as one file in the source directory, then run a job on all available input."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_run(job, table_name: str, rows: list[dict] | None) -> None:
        if rows is not None:
            pq.write_table(
                make_arrow_table(table_name, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        job(
            watch(spark, str(source_dir), table_name), f"{tmp_path}/job"
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: Table(spark, f"{tmp_path}/job/{table_name}").read()


@pytest.fixture
def interrupted(tmp_path, odd_dir, deliver, stop_publishing):
    """Stream a table's rows in random order as three batches, simulating a failure in the second.

    The job fails before publishing table ``stop_at`` if given, or else just before the batch commit.
    """

    def run_with_failure(
        job, table_name: str, stop_at: str | None = None
    ) -> list[dict]:
        rows = read_rows(odd_dir, table_name)
        random.Random(0).shuffle(rows)
        deliver(job, table_name, rows[0::3])
        if stop_at:
            with stop_publishing(stop_at):
                deliver(job, table_name, rows[1::3])
        else:
            deliver(job, table_name, rows[1::3])
            for commit_file in ("1", ".1.crc"):
                (tmp_path / "job" / "checkpoint" / "commits" / commit_file).unlink()
        deliver(job, table_name, rows[2::3])
        deliver(job, table_name, None)
        return rows

    return run_with_failure


def test_published_lines_are_appended_exactly_once(
    spark, tmp_path, odd_dir, interrupted
):
    interrupted(ledger.append_published_lines, "provider_lines")
    expected = run_sql(odd_dir, TYPE_PROVIDER_LINES_SQL).select(FIELDS)
    # Simulate an uncommitted file left behind by an aborted task.
    committed_file = next((tmp_path / "job" / "ledger").glob("part_month=*/*.parquet"))
    shutil.copy(committed_file, committed_file.with_name("part-stopped.parquet"))
    assert_same_rows(
        ledger.published_lines(spark, f"{tmp_path}/job").select(*FIELDS), expected
    )
    assert_same_rows(
        read_ledger(spark, f"{tmp_path}/job/ledger").select(*FIELDS), expected
    )


def test_landed_files_are_appended_exactly_once(spark, tmp_path, interrupted):
    files = interrupted(ledger.append_landed_files, "raw_files")
    parsed_files = {
        file["file_id"]: plain.read_file(file["file_name"], file["content"])
        for file in files
    }
    assert_same_rows(
        ledger.read_landed_lines(spark, f"{tmp_path}/job").select("file_id", *FIELDS),
        [
            (file_id, *line)
            for file_id, (_, lines) in parsed_files.items()
            for line in lines
        ],
    )
    assert_same_rows(
        ledger.read_rejected_files(spark, f"{tmp_path}/job").select(
            "file_id", "status"
        ),
        [
            (file_id, status)
            for file_id, (status, _) in parsed_files.items()
            if status != "ok"
        ],
    )


def test_file_with_old_modification_time_is_not_skipped(
    spark, tmp_path, odd_dir, deliver
):
    rows = read_rows(odd_dir, "provider_lines")[:5]
    deliver(ledger.append_published_lines, "provider_lines", rows)
    os.utime(
        shutil.copy(tmp_path / "inbox/0.parquet", tmp_path / "inbox/old.parquet"),
        (1e9, 1e9),
    )
    deliver(ledger.append_published_lines, "provider_lines", None)
    assert ledger.published_lines(spark, f"{tmp_path}/job").count() == 10


def test_latest_export_replaces_its_window(spark, tmp_path, interrupted):
    responses = interrupted(
        ledger.replace_windows, "export_responses", stop_at="ledger"
    )
    windows_df = ledger.describe_windows(spark, f"{tmp_path}/job")
    assert_same_rows(windows_df, plain.expected_latest_windows(responses))


def test_report_totals_count_each_line_exactly_once(odd_dir, interrupted, stored):
    interrupted(totals.maintain_report_totals, "provider_lines", stop_at="totals")
    assert_same_rows(stored("totals"), run_sql(odd_dir, PUBLISHED_TOTALS_SQL))


def test_incremental_flags_match_full_recompute(odd_dir, interrupted, stored):
    interrupted(totals.maintain_flags, "ledger_lines", stop_at="flags")
    expected = run_sql(odd_dir, ANOMALY_FLAGS_SQL)
    assert len(expected) > 20
    assert_same_rows(stored("flags"), expected)


def test_later_lines_retract_flag_for_earlier_year(deliver, stored):
    spike = [10, 11, 12, 40]
    deliver(
        totals.maintain_flags,
        "ledger_lines",
        make_yearly_lines(spike) + make_yearly_lines(spike, vendor="Other"),
    )
    assert stored("flags").count() == 2
    deliver(
        totals.maintain_flags,
        "ledger_lines",
        make_yearly_lines([10, 35, 8, 30], first_year=2022),
    )
    assert collect_tuples(stored("flags").select("vendor", "year")) == [("Other", 2021)]


@pytest.mark.parametrize(
    "job, name, table",
    [
        (totals.maintain_flags, "ledger_lines", "yearly"),
        (totals.maintain_report_totals, "provider_lines", "totals"),
        (ledger.replace_windows, "export_responses", "ledger"),
    ],
)
def test_single_row_rewrites_only_one_bucket(
    odd_dir, deliver, stored, job, name, table
):
    rows = read_rows(odd_dir, name)
    deliver(job, name, rows)
    files_before = set(stored(table).inputFiles())
    new_row = rows[0] | make_yearly_lines([1])[0]
    if name == "export_responses":
        new_row = next(row for row in rows if plain.read_response(row)[0] == "ok")
        new_row = new_row | {
            "response_id": 10**6,
            "fetched_at": max(row["fetched_at"] for row in rows),
        }
    deliver(job, name, [new_row])
    changed_files = files_before ^ set(stored(table).inputFiles())
    assert (
        len(files_before) > 20
        and len({Path(path).parent.name for path in changed_files}) == 1
    )


def test_stream_cleans_up_old_versions_and_scratch_data(spark, tmp_path, stored):
    for year in range(2015, 2023):
        partition_dir = tmp_path / "lines" / f"delivery={year}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("ledger_lines", make_yearly_lines([1], year)),
            partition_dir / "lines.parquet",
        )
    scratch_before = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))
    stream_df = replay_table(spark, f"{tmp_path}/lines", "ledger_lines", 8)
    totals.maintain_flags(stream_df, f"{tmp_path}/job").awaitTermination()
    assert (
        Table(spark, f"{tmp_path}/job/yearly").version()
        == stored("yearly").count()
        == 8
    )
    assert len(list(tmp_path.glob("job/yearly/_data/*"))) == GRACE_BATCHES + 1
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*")) == scratch_before
    )
