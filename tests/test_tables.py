"""Tests for publishing, overwriting and reading versioned tables and the ledger."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spendlens import MonthlyLedger, Table, read_ledger
from spendlens.operators.quality import validate_chunks
from spendlens.schema import FIELDS
from spendlens.storage.scratch import materialize, scratch_root, scratch_scope
from tests.support import assert_same_rows, make_df, make_ledger_line, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "year int, name string, total int"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), partition_by="year")
    table.overwrite(
        rows((2020, "a", 1), (2021, "a", 2), (2021, None, 3), (None, "a", 4))
    )
    return table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_replace_partitions_can_empty_a_partition(table, rows):
    table.replace_partitions(rows((2021, "b", 5)), [2021, None])
    assert_same_rows(table.read(), [(2020, "a", 1), (2021, "b", 5)])
    assert sorted(Path(partition_dir).name for partition_dir in table.superseded()) == [
        "year=2021",
        "year=__HIVE_DEFAULT_PARTITION__",
    ]


def test_merge_upserts_and_deletes_only_in_affected_partitions(table, rows):
    unaffected_files = [
        path for path in table.read().inputFiles() if "year=2020" in path
    ]
    updates_df = rows((2021, None, 30), (2022, "new", 6))
    table.merge(
        updates_df, updates_df.union(rows((None, "a", 0))).drop("total"), batch_id=1
    )
    assert_same_rows(
        table.read(),
        [(2020, "a", 1), (2021, "a", 2), (2021, None, 30), (2022, "new", 6)],
    )
    assert set(unaffected_files) < set(table.read().inputFiles())
    assert table.notes() == {"batch_id": 1}


def test_merge_finds_affected_partitions_from_keys(table, rows):
    keys_df = rows((0, None, 0)).select("name")
    table.merge(rows((2020, None, 9)), keys_df)
    assert_same_rows(
        table.read(), [(2020, "a", 1), (2020, None, 9), (2021, "a", 2), (None, "a", 4)]
    )
    assert [Path(partition_dir).name for partition_dir in table.superseded()] == [
        "year=2021"
    ]


def test_every_write_increments_version(table, rows):
    for version in range(2, 10):
        table.append(rows())
        assert table.version() == version


def test_append_rejects_mismatched_partitioning(spark, table, rows):
    with pytest.raises(ValueError, match="partition_by='year'"):
        Table(spark, table.path).append(rows())


def test_failed_write_leaves_table_unchanged(table):
    rows_before = collect_tuples(table.read())
    failing_df = table.read().filter("assert_true(total < 4) IS NULL")
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), rows_before)


def test_in_progress_write_is_not_listed_as_superseded(table, rows, stop_publishing):
    with stop_publishing("table"):
        table.append(rows((2030, "a", 1)))
    assert table.superseded() == []
    table.append(rows())
    assert [Path(partition_dir).name for partition_dir in table.superseded()] == [
        "year=2030"
    ]


def test_reader_keeps_its_snapshot_after_overwrite(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows())
    assert (snapshot_df.count(), table.read().count()) == (4, 0)
    assert table.read().columns == ["year", "name", "total"]


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_its_own_intermediate_files(spark):
    def exists_on_disk(rows) -> bool:
        return Path(rows.inputFiles()[0].removeprefix("file://")).exists()

    existing_df = materialize(spark.range(1))
    with scratch_scope(spark) as retain:
        intermediate_df = materialize(existing_df)
        result_df = retain(intermediate_df)
    assert [exists_on_disk(df) for df in (existing_df, intermediate_df, result_df)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(session)


def test_direct_parquet_read_fails_instead_of_counting_superseded_rows(spark, table):
    table.overwrite(table.read())
    for reader in (spark.read, spark.read.schema("name string")):
        with pytest.raises(Exception, match="READ_WITH_spendlens"):
            reader.parquet(table.path).count()


def test_clean_up_removes_only_superseded_dirs_written_by_current_process(table, rows):
    other_run_dir = Path(table.path, "_data", "write=v1-another-run", "year=2020")
    other_run_dir.mkdir(parents=True)
    table.replace_partitions(rows((2021, "b", 5)), [2021])
    snapshot_df = table.read()
    table.replace_partitions(rows((2021, "c", 6)), [2021])
    table.clean_up(earlier_versions=1)
    assert snapshot_df.count() == 3 and len(table.superseded()) == 2
    table.clean_up()
    assert table.superseded() == [str(other_run_dir)]
    assert_same_rows(table.read(), [(2020, "a", 1), (2021, "c", 6), (None, "a", 4)])


def test_append_with_missing_column_keeps_column_in_schema(table, rows):
    table.append(rows((2030, "z", 1)).drop("total"))
    assert table.read().filter("total IS NOT NULL").count() == 4


def test_read_ledger_conforms_export_headers_to_schema(spark, tmp_path):
    # The headers deliberately include both kinds of encoding error: "?" replacement and mojibake.
    columns = {
        "Dags.grei?slu": [datetime(2021, 8, 1, 23, 30)],
        " Kaupandi": ["Höfn"],
        "Tegund": ["Leiga"],
        "Númer reiknings": [70],
        "Upphæð línu".encode().decode("latin-1"): ["1e3"],
        "Nr. línu": [1],
    }
    pq.write_table(pa.table(columns), tmp_path / "old.parquet")
    ledger_df = read_ledger(spark, str(tmp_path / "old.parquet"))
    assert collect_tuples(ledger_df.select(*FIELDS, "`Nr. línu`")) == [
        (date(2021, 8, 1), "Höfn", None, "Leiga", "70", 1000.0, 1)
    ]
    with pytest.raises(ValueError, match="chunk_from date, chunk_to date"):
        validate_chunks(ledger_df)


def test_read_ledger_raises_on_missing_path_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no ledger"):
        read_ledger(spark, str(tmp_path / "ledger"))
    pq.write_table(
        pa.table({"paid_on": ["2021-08-01"], "Tegund": ["x"]}), tmp_path / "ledger"
    )
    with pytest.raises(ValueError, match="buyer, amount"):
        read_ledger(spark, str(tmp_path / "ledger"))


def test_replace_months_rejects_out_of_range_lines(spark, tmp_path):
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.overwrite(
        make_df(
            spark,
            "ledger_lines",
            [make_ledger_line("2024-01-05", 1), make_ledger_line("2024-02-05", 2)],
        )
    )
    replacement_df = make_df(
        spark,
        "ledger_lines",
        [make_ledger_line("2024-02-06", 3), make_ledger_line("2024-01-06", 4)],
    )
    with pytest.raises(PySparkException, match="outside the months"):
        ledger.replace_months(replacement_df, date(2024, 2, 1), date(2024, 2, 29))
    assert_same_rows(ledger.read().select("amount"), [(1.0,), (2.0,)])


@pytest.mark.parametrize("month, file_count", [("id div 200", 8), ("id % 4", 4)])
def test_large_ledger_is_shuffled_only_when_months_are_interleaved(
    spark, tmp_path, monkeypatch, month, file_count
):
    monkeypatch.setattr("spendlens.storage.scratch.BYTES_PER_TASK", 1)
    lines_df = spark.range(0, 800, numPartitions=8).selectExpr(
        f"make_date(2024, int({month}) + 1, 1) AS paid_on", "id"
    )
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.overwrite(lines_df)
    assert len(ledger.read().inputFiles()) == file_count
    assert_same_rows(ledger.read().drop("part_month"), lines_df)


def test_read_ledger_ignores_unpublished_write(spark, tmp_path, stop_publishing):
    lines_df = make_df(spark, "ledger_lines", [make_ledger_line("2024-01-05", 1)])
    with stop_publishing("ledger"):
        MonthlyLedger(spark, f"{tmp_path}/ledger").overwrite(lines_df)
    with pytest.raises(FileNotFoundError):
        read_ledger(spark, f"{tmp_path}/ledger")


def test_overwrite_rejects_dir_with_non_table_files(spark, tmp_path):
    lines_df = make_df(spark, "ledger_lines", [make_ledger_line("2024-01-05", 1)])
    lines_df.write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError):
        MonthlyLedger(spark, f"{tmp_path}/plain").overwrite(lines_df)
    assert read_ledger(spark, f"{tmp_path}/plain").count() == 1
