"""Queries that parse downloads and raw files into typed ledger lines.

SQL cannot read these formats, so the tests compare results against their own reference readers.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import ingest
from spendlens.jobs.loads import LoadRun, run_loads
from spendlens.jobs.probe import probe_first_windows
from spendlens.operators.windows import WINDOW_KEY
from spendlens.schema import FIELDS
from spendlens.sources import exports
from spendlens.sources.delimited import detect_column_types
from spendlens.sources.downloads import Fetcher, recorded_fetcher
from spendlens.sources.inputs import read_input
from spendlens.storage.scratch import scratch_path, ensure_parallelism


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_files")


def _read_lines_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    chunks = ingest.convert_files(
        _read_raw_files(spark, data_dir), scratch_path(spark, kind), [kind]
    )
    return chunks.filter("status = 'ok'").select("file_id", *FIELDS)


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Fetcher]:
    fetcher = recorded_fetcher(read_input(spark, data_dir, "export_responses"))
    return (
        read_input(spark, data_dir, "load_requests"),
        _read_raw_files(spark, data_dir),
        fetcher,
    )


def _run_loads(spark: SparkSession, data_dir: str) -> LoadRun:
    return run_loads(*_load_inputs(spark, data_dir), scratch_path(spark, "loads"))


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests and return the ledger lines from successful loads.

    Each month is read from a raw file if one exists, otherwise from its latest download. If the
    first month fails to download or is empty, the load's fallback workbook is used for all months.
    Otherwise, any unusable month fails the load, since an undetected gap in the ledger would show
    false drops in spending.
    """
    return _run_loads(spark, data_dir).ledgers.select(*WINDOW_KEY, *FIELDS)


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests and return their outcomes from the run log.

    ``status`` is ``loaded``, ``no_data``, ``failed`` or ``invalid_range``. A failed load reports
    the first failing window and the reason. Each row also includes the number of windows read from
    raw files and whether the fallback workbook was used.
    """
    return _run_loads(spark, data_dir).outcomes


def earliest_export_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's earliest month with data, using only raw files and downloads.

    Equivalent to ``earliest_date_search`` for a provider that cannot be queried directly. A month
    that cannot be fetched or parsed (e.g. an error page) fails the search, as it might have data.
    """
    return probe_first_windows(*_load_inputs(spark, data_dir))


def export_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write response bodies to the landing zone and return the status of each response.

    The format is detected from the content because declared content types are often wrong. For
    archives other than workbooks, only the first member is stored. A ``landed`` response includes
    the file name, size and checksum; the other statuses are ``failed`` and ``bad_archive``.
    """
    landing_dir = scratch_path(spark, "landing")
    responses = read_input(spark, data_dir, "export_responses")
    return ingest.store_downloads(
        responses, f"{landing_dir}/files", f"{landing_dir}/log"
    ).select(
        "response_id",
        "load_id",
        "status",
        "format",
        "file_name",
        "byte_count",
        "sha256",
    )


def raw_files_to_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw files to typed ledger lines and return one status row per file.

    Only ``ok`` files produce lines, which are summarized by count, dates and total amount. Other
    files are marked ``skipped`` (still downloading), ``unreadable``, ``html``, ``empty`` or
    ``missing_columns`` (no date, buyer, category or amount).
    """
    chunks = ingest.convert_files(
        _read_raw_files(spark, data_dir), scratch_path(spark, "chunks")
    )
    return exports.summarize_files(chunks, ["file_id"])


def read_delimited_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV, TSV and other delimited exports into typed ledger lines.

    Encoding and delimiter are detected per file, and columns are mapped by header. Records with the
    wrong field count or an unclosed quote are dropped; ``delimited_rejects`` lists them. HTML pages
    and files missing required columns are recorded as rejected.
    """
    return _read_lines_of_kind(spark, data_dir, "delimited")


def read_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON exports into typed ledger lines, one per object.

    Supports arrays, single objects and JSON Lines. A truncated or malformed file produces no lines,
    so a partial month is never treated as complete. These files, and those missing required keys,
    are recorded as rejected.
    """
    return _read_lines_of_kind(spark, data_dir, "json")


def read_workbook_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all XLSX exports into typed ledger lines, one per non-empty row of the active sheet.

    The first non-empty row is the header. Formulas use their cached values, and serial dates use
    the workbook's epoch. Corrupt workbooks and those missing required columns are recorded as
    rejected.
    """
    return _read_lines_of_kind(spark, data_dir, "workbook")


def delimited_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed records from delimited exports.

    The raw text is preserved for manual correction. ``reason`` is ``too_few`` or ``too_many`` if
    the field count differs from the header, or ``open_quote`` if an unclosed quote consumes the
    rest of the file.
    """
    return ingest.quarantine_records(
        _read_raw_files(spark, data_dir), scratch_path(spark, "quarantine")
    )


def text_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, encoding and delimiter of each text export.

    ``is_html`` flags error and login pages returned instead of an export.
    """
    return exports.profile_text_files(
        ensure_parallelism(_read_raw_files(spark, data_dir))
    )


def file_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw file appears to contain data after its header.

    This is a lightweight landing zone check with no validation, so an HTML page or a truncated file
    can pass.
    """
    probe_results = exports.probe_files(
        ensure_parallelism(_read_raw_files(spark, data_dir))
    )
    return probe_results.select("file_id", "file_name", "has_data")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delimited export to track the provider's schema drift.

    Each row gives the ledger field that the header maps to, if any, and the narrowest of
    ``bigint``, ``double``, ``date`` and ``string`` that fits all the column's values in the file.
    """
    return detect_column_types(
        exports.filter_by_kind(
            ensure_parallelism(_read_raw_files(spark, data_dir)), ["delimited"]
        )
    )
