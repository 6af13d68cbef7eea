"""Run load requests over their date ranges, producing one ledger per load.

All loads run together as one chain of Spark jobs, and failures are isolated per load.
The output folder holds four tables: ``downloads``, ``chunks``, ``ledgers`` and ``run_log``.
"""

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    unix_micros,
    when,
)

from spendlens.functions.dates import (
    validate_date_range,
    chunk_bounds,
    parse_window_label,
)
from spendlens.operators.windows import WINDOW_KEY, plan_downloads
from spendlens.schema import FIELDS, ID_FIELDS
from spendlens.sources.downloads import Fetcher
from spendlens.sources.exports import (
    FILE_KINDS,
    USABLE_STATUSES,
    read_exports,
    read_folder,
)
from spendlens.sources.inputs import create_input_row
from spendlens.sources.landing import land_responses
from spendlens.sources.providers import ExportError
from spendlens.storage.ledger import MonthlyLedger
from spendlens.storage.lookup import with_keys, without_keys
from spendlens.storage.scratch import (
    materialize,
    materialize_for_join,
    scratch_scope,
    ensure_parallelism,
)
from spendlens.storage.table import Table

log = logging.getLogger(__name__)

# A load falls back to the workbook with this name if its first window fails or is empty.
FALLBACK_NAME = "export.xlsx"
FALLBACK_LABEL = "fallback"
_WORKBOOK_FILTER = f"window_label = '{FALLBACK_LABEL}'"

# A chunk is keyed by its window and its source (a raw file or a download).
_CHUNK_COLUMNS = [*WINDOW_KEY, "origin"]
_FILE_COLUMNS = [*_CHUNK_COLUMNS, "file_name", "content"]
_MAX_FAILURES_SHOWN = 5


class LoadRun(NamedTuple):
    """The lines of all published loads, by ``load_id``, and the outcome of each load in this run."""

    ledgers: DataFrame
    outcomes: DataFrame


def run_loads(
    requests: DataFrame,
    raw_files: DataFrame,
    fetch: Fetcher,
    folder: str,
    num_batches: int = 1,
) -> LoadRun:
    """Run every request, reusing its raw files and fetching the windows that have none.

    A load is published only if all its windows could be read. A rerun in the same folder fetches
    only what has not landed yet, parses only files that have no chunk yet, and overwrites a load's
    lines instead of appending. A fallback workbook is opened only when needed. Downloads are split
    by year into ``num_batches`` batches, so an interruption loses at most the current batch.
    """
    spark = requests.sparkSession
    chunks = Table(spark, f"{folder}/chunks", partition_by="run_no")
    ledgers = Table(spark, f"{folder}/ledgers", partition_by="run_no")
    run_log = Table(spark, f"{folder}/run_log")
    run_no = run_log.version() + 1
    upsert_chunks = partial(
        _upsert_chunks, chunks, run_no=run_no, resumed=chunks.exists()
    )

    with scratch_scope(spark):
        plan = materialize(plan_downloads(requests, raw_files))
        downloads = _download(
            plan.filter("action = 'download'"), fetch, folder, run_no, num_batches
        )
        downloads = downloads.withColumn("origin", expr("'download ' || attempt"))
        landed = ensure_parallelism(
            downloads.filter("status = 'landed'").select(*_FILE_COLUMNS)
        )
        chunk_statuses = upsert_chunks(
            _join_raw_files(plan, raw_files).union(landed), FILE_KINDS
        )
        not_landed = downloads.filter("status != 'landed'").selectExpr(
            *_CHUNK_COLUMNS, "status", "0L"
        )
        window_summary = materialize(
            _summarize_windows(plan, chunk_statuses.union(not_landed))
        )

        workbook_statuses = upsert_chunks(
            _get_fallback_workbooks(window_summary, raw_files), ["workbook"]
        )
        outcomes = materialize(
            _get_load_outcomes(
                requests, window_summary, workbook_statuses.filter(_WORKBOOK_FILTER)
            )
        )
        loaded = outcomes.filter("status = 'loaded'").select("load_id", "used_fallback")
        ledgers.merge(
            _read_loaded_lines(loaded, plan, chunks, run_no), loaded.select("load_id")
        )
        run_log.append(outcomes.withColumn("run_no", lit(run_no)))
    log.info("Run %d has published its ledgers and outcomes in %s", run_no, folder)
    outcomes = run_log.read().filter(col("run_no") == run_no)
    return LoadRun(ledgers.read().drop("run_no"), outcomes.drop("run_no"))


def build_single_load(
    spark: SparkSession,
    raw_dir: str,
    fallback_workbook: str | None = None,
    force_download: bool = False,
    **ids: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Build the ``run_loads`` inputs for one load: a request without dates, and its raw files.

    ``raw_dir`` holds the existing files for these ids, named ``payments_LABEL.SUFFIX``.
    The ``load_id`` is a hash of the ids, so downloads for one buyer are never reused for another.
    """
    load_key = repr([ids.get(name) for name in ID_FIELDS]).encode()
    load_id = int.from_bytes(hashlib.sha256(load_key).digest()[:7])
    values = {"load_id": load_id, "force_download": force_download}
    request = create_input_row(spark, "load_requests", **values, **ids)
    raw_files = read_folder(spark, raw_dir, load_id)
    if fallback_workbook:
        fallback = read_folder(spark, fallback_workbook, load_id)
        overrides = {"file_name": lit(FALLBACK_NAME), "file_id": bitwise_not("file_id")}
        raw_files = raw_files.filter(col("file_name") != FALLBACK_NAME)
        raw_files = raw_files.union(fallback.withColumns(overrides))
    return request, raw_files


def run_range(
    requests: DataFrame,
    raw_files: DataFrame,
    fetch: Fetcher,
    folder: str,
    start: date,
    end: date,
) -> DataFrame:
    """Run all requests over one date range and return their combined lines.

    Raises ``ExportError`` if any load fails or none returns any lines. The message lists the
    first few failures, and the folder's ``run_log`` has the full list.
    """
    missing_ids = {
        name: lit(None).cast("bigint")
        for name in ID_FIELDS
        if name not in requests.columns
    }
    dates = {"date_from": lit(str(start)), "date_to": lit(str(end))}
    num_batches = end.year - start.year + 1
    run = run_loads(
        requests.withColumns(missing_ids | dates), raw_files, fetch, folder, num_batches
    )
    status_counts = dict(run.outcomes.groupBy("status").count().collect())
    if "failed" in status_counts:
        failures = (
            run.outcomes.filter("status = 'failed'")
            .orderBy("load_id")
            .take(_MAX_FAILURES_SHOWN)
        )
        reasons = (
            f"{row.failed_label} of load {row.load_id} is {row.reason}"
            for row in failures
        )
        raise ExportError(
            f"{status_counts['failed']} failed, see {folder}/run_log: {'; '.join(reasons)}"
        )
    if "loaded" not in status_counts:
        raise ExportError(f"There are no lines from {start} to {end}")
    loaded = run.outcomes.filter("status = 'loaded'").select("load_id")
    return with_keys(run.ledgers, loaded).drop("load_id")


def load_range(
    spark: SparkSession,
    date_from: date | str,
    date_to: date | str,
    fetch: Fetcher,
    folder: str,
    raw_dir: str | None = None,
    fallback_workbook: str | None = None,
    force_download: bool = False,
    into: MonthlyLedger | None = None,
    **ids: int | None,
) -> DataFrame:
    """Run a ``build_single_load`` request and return its lines, or raise ``ExportError`` if it publishes none.

    With ``into``, the lines also overwrite those days in that ledger, for incremental loading.
    Exports do not include a line's booking date, so a range that partially overlaps a stored chunk
    is expanded to cover the whole chunk.
    """
    start, end = validate_date_range(date_from, date_to)
    if into is not None:
        start, end = into.whole_chunks(start, end)
    load_inputs = build_single_load(
        spark, raw_dir or f"{folder}/raw", fallback_workbook, force_download, **ids
    )
    lines = run_range(*load_inputs, fetch, folder, start, end)
    if into is not None:
        # A fallback workbook may overlap dates that other loads have already written.
        is_in_scope = ~expr(_WORKBOOK_FILTER) | col("paid_on").between(start, end)
        scoped_lines = lines.filter(coalesce(is_in_scope, lit(True)))
        into.replace_days(add_chunk_bounds(scoped_lines, start, end), start, end, ids)
    return lines


def add_chunk_bounds(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Add each line's window bounds as ``chunk_from`` and ``chunk_to``.

    A fallback workbook has no windows, so its lines are assigned by payment date, or to the first
    window if that date is null or out of range.
    """
    paid_on = when(col("paid_on").between(start, end), col("paid_on"))
    chunk_date = coalesce(parse_window_label("window_label")[0], paid_on, lit(start))
    return lines.select(*FIELDS, *chunk_bounds(chunk_date, start, end), "extra")


def _join_raw_files(windows: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Join windows to raw files on ``file_id``. Content is not shuffled if bucketed by that key."""
    file_keys = materialize_for_join(windows.select("file_id", "window_label").dropna())
    origin = concat_ws(" ", "file_id", "file_name", unix_micros("modified_at"))
    return (
        ensure_parallelism(raw_files)
        .join(file_keys, "file_id")
        .withColumn("origin", origin)
        .select(*_FILE_COLUMNS)
    )


def _get_fallback_workbooks(
    window_summary: DataFrame, raw_files: DataFrame
) -> DataFrame:
    workbooks = raw_files.filter(col("file_name") == FALLBACK_NAME)
    required_workbooks = workbooks.join(
        window_summary.filter("wants_fallback"), "load_id", "left_semi"
    )
    return _join_raw_files(
        required_workbooks.withColumn("window_label", lit(FALLBACK_LABEL)), workbooks
    )


def _upsert_chunks(
    chunks: Table, files: DataFrame, kinds: Sequence[str], run_no: int, resumed: bool
) -> DataFrame:
    """Parse and upsert files that have no chunk yet, and return each file's ``status`` and ``line_count``.

    A window's new chunk replaces its old one, and other windows are unchanged. If ``resumed`` is
    false, there are no chunks from earlier runs, and the result covers all files parsed in this run.
    """

    def parse_files(new_files: DataFrame) -> DataFrame:
        return read_exports(new_files, kinds).withColumn("run_no", lit(run_no))

    def get_chunk_statuses() -> DataFrame:
        return (
            chunks.read()
            .groupBy(*_CHUNK_COLUMNS, "status")
            .agg(expr("count(line_no) AS line_count"))
        )

    if not resumed:
        chunks.append(parse_files(files))
        return get_chunk_statuses()
    existing = (
        chunks.read()
        .filter("nvl(line_no, 1) = 1")
        .selectExpr(*WINDOW_KEY, "origin AS stored")
    )
    requested = materialize(
        files.select(*_CHUNK_COLUMNS).join(existing, WINDOW_KEY, "left")
    )
    unchanged, stale = (requested.filter(f"origin {op} stored") for op in ("=", "!="))
    new_chunks = parse_files(without_keys(files, unchanged.select(*WINDOW_KEY)))
    if stale.isEmpty():
        chunks.append(new_chunks)
    else:
        chunks.merge(new_chunks, stale.select(*WINDOW_KEY))
    return get_chunk_statuses().join(requested, _CHUNK_COLUMNS, "left_semi")


def _read_loaded_lines(
    loaded: DataFrame, plan: DataFrame, chunks: Table, run_no: int
) -> DataFrame:
    """Read the lines of successful loads, clustered by ``load_id`` for efficient per-load reads."""
    windows = plan.join(loaded.filter("NOT used_fallback"), "load_id", "left_semi")
    workbooks = loaded.filter("used_fallback").withColumn(
        "window_label", lit(FALLBACK_LABEL)
    )
    window_keys = windows.select(*WINDOW_KEY).union(workbooks.select(*WINDOW_KEY))
    return (
        with_keys(
            chunks.read().filter("status = 'ok'"), materialize_for_join(window_keys)
        )
        .selectExpr(*WINDOW_KEY, *FIELDS, "extra", f"{run_no} AS run_no")
        .hint("rebalance", "load_id")
        .sortWithinPartitions("run_no", "load_id")
    )


def _download(
    windows: DataFrame, fetch: Fetcher, folder: str, run_no: int, num_batches: int
) -> DataFrame:
    """Fetch the windows that have not landed yet, and return the stored downloads for all windows.

    The run number only increments when a run finishes, so a forced download happens once per run,
    even if that run is interrupted and restarted.
    """
    table = Table(windows.sparkSession, f"{folder}/downloads", partition_by="attempt")
    attempt = table.version() + 1
    already_landed = None
    if attempt > 1:
        already_landed = materialize(
            table.read()
            .filter("status = 'landed'")
            .join(windows.select(*WINDOW_KEY, "force_download"), WINDOW_KEY)
            .filter(f"run_no = {run_no} OR force_download IS NOT TRUE")
            .groupBy(*WINDOW_KEY)
            .agg(F.max("attempt").alias("attempt"))
        )
        windows = windows.join(already_landed, WINDOW_KEY, "left_anti")
    for batch_no in range(num_batches):
        responses = fetch(
            windows.filter(f"year(start_date) % {num_batches} = {batch_no}")
        )
        landed = land_responses(ensure_parallelism(responses))
        table.append(
            landed.selectExpr("*", f"{run_no} AS run_no", f"{attempt} AS attempt")
        )

    downloads = table.read()
    new_downloads = downloads.filter(f"attempt = {attempt}")
    if already_landed is None:
        return new_downloads
    return new_downloads.unionByName(
        downloads.join(already_landed, already_landed.columns, "left_semi")
    )


def _summarize_windows(plan: DataFrame, window_statuses: DataFrame) -> DataFrame:
    """Aggregate window ``status`` and ``line_count`` per load. Windows with no status count as failed."""
    return (
        plan.join(window_statuses, WINDOW_KEY, "left")
        .fillna("failed", ["status"])
        .groupBy("load_id")
        .agg(
            expr("count(*) AS window_count"),
            expr("count(file_id) AS cached_windows"),
            expr(
                "min_by(status, window_label) IN ('failed', 'empty') AS wants_fallback"
            ),
            expr(
                f"min(if(status IN {USABLE_STATUSES}, NULL, struct(window_label, status))) AS stop"
            ),
            expr("sum(line_count) AS lines"),
        )
    )


def _get_load_outcomes(
    requests: DataFrame, window_summary: DataFrame, workbook_statuses: DataFrame
) -> DataFrame:
    """Derive each load's outcome from its window summary and its fallback workbook's status."""
    workbook_statuses = workbook_statuses.selectExpr(
        "load_id",
        f"if(status IN {USABLE_STATUSES}, NULL, struct(window_label, status)) AS workbook_stop",
        "line_count AS workbook_lines",
    )
    status_expr = """CASE
        WHEN window_count IS NULL THEN 'invalid_range'
        WHEN stop IS NOT NULL THEN 'failed'
        WHEN lines > 0 THEN 'loaded'
        ELSE 'no_data'
    END AS status"""
    return (
        requests.join(window_summary, "load_id", "left")
        .join(workbook_statuses, "load_id", "left")
        .withColumn(
            "used_fallback",
            expr("wants_fallback IS TRUE AND workbook_lines IS NOT NULL"),
        )
        .withColumns(
            {
                "stop": expr("if(used_fallback, workbook_stop, stop)"),
                "lines": expr("if(used_fallback, workbook_lines, lines)"),
            }
        )
        .selectExpr(
            "load_id",
            status_expr,
            "int(nvl(window_count, 0)) AS window_count",
            "int(nvl(cached_windows, 0)) AS cached_windows",
            "used_fallback",
            "stop.window_label AS failed_label",
            "stop.status AS reason",
            "if(stop IS NULL, nvl(lines, 0), 0) AS line_count",
        )
    )
