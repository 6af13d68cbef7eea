"""Queries for load requests and the provider data available for them."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.ingest import validate_and_split_requests
from spendlens.operators import availability, windows
from spendlens.operators.scopes import with_year
from spendlens.plans.shared import LINE_FIELDS, TODAY, TYPED_LINES_SQL
from spendlens.schema import FIELDS
from spendlens.sources.inputs import read_input
from spendlens.storage.scratch import scratch_path

_REQUESTS_CTE = r"""
WITH requests AS (
    SELECT *,
        try_strptime(regexp_extract(date_from, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')::DATE AS first_on,
        try_strptime(regexp_extract(date_to, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')::DATE AS last_on
    FROM load_requests
), days AS (
    SELECT *, unnest(generate_series(first_on, last_on, INTERVAL 1 DAY))::DATE AS day FROM requests
), windows AS (
    SELECT load_id, org_id, vendor_id, type_id, force_download, date_trunc('month', day) AS month,
        min(day) AS start_date, max(day) AS end_date,
        strftime(min(day), '%Y%m%d_') || strftime(max(day), '%Y%m%d') AS window_label
    FROM days GROUP BY ALL
)"""

_ID_MATCH_SQL = """
    (r.org_id IS NULL OR r.org_id = p.org_id) AND (r.type_id IS NULL OR r.type_id = p.type_id)
    AND (r.vendor_id IS NULL OR r.vendor_id = p.vendor_id)
"""


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "load_requests")


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each load request into calendar-month windows.

    The provider limits export size, so inclusive date ranges are split at month boundaries.
    Returns one row per load and window, with the label used in file names and the bounds in the
    provider's date format. Requests with a missing, invalid or reversed range produce no windows
    and are stored separately with their validation error.
    """
    windows_df = validate_and_split_requests(
        _read_requests(spark, data_dir), scratch_path(spark, "invalid-requests")
    )
    return windows_df.select(
        *windows.WINDOW_KEY, "start_date", "end_date", "from_text", "to_text"
    )


MONTH_WINDOWS_SQL = f"""{_REQUESTS_CTE}
SELECT load_id, window_label, start_date, end_date, strftime(start_date, '%d.%m.%Y') AS from_text,
    strftime(end_date, '%d.%m.%Y') AS to_text
FROM windows
"""


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fail validation, so their submitters can be notified.

    ``problem`` is ``missing_date``, ``invalid_date`` (not a valid ``yyyy-MM-dd`` date) or
    ``reversed_range``.
    """
    return windows.invalid_requests(_read_requests(spark, data_dir))


INVALID_REQUESTS_SQL = f"""{_REQUESTS_CTE}
SELECT load_id, date_from, date_to,
    CASE
        WHEN first_on > last_on THEN 'reversed_range'
        WHEN date_from || date_to IS NULL THEN 'missing_date'
        ELSE 'invalid_date'
    END AS problem
FROM requests ANTI JOIN windows USING (load_id)
"""


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download plan for a restart, without opening any raw files.

    Returns one row per load and window. ``action`` is ``reuse`` if the load has a raw file for
    that exact window and ``force_download`` is not set, and ``download`` otherwise. If several
    files match, the order of preference is XLSX, CSV, TSV, JSON.
    """
    raw_files = read_input(spark, data_dir, "raw_files")
    plan = windows.plan_downloads(_read_requests(spark, data_dir), raw_files)
    return plan.select(
        *windows.WINDOW_KEY, "action", "candidate_count", "file_id", "file_name"
    )


PENDING_WINDOWS_SQL = f"""{_REQUESTS_CTE}, candidates AS (
    SELECT w.load_id, window_label, force_download, file_id, file_name,
        list_position(['xlsx', 'csv', 'tsv', 'json'], split_part(file_name, '.', 2)) AS preference
    FROM windows w LEFT JOIN raw_files f ON w.load_id = f.load_id
        AND regexp_full_match(file_name, 'payments_' || window_label || '[.](xlsx|csv|tsv|json)')
)
SELECT load_id, window_label,
    if(count(file_id) FILTER (force_download IS NOT TRUE) > 0, 'reuse', 'download') AS action,
    count(file_id)::INT AS candidate_count,
    arg_min(file_id, preference) FILTER (force_download IS NOT TRUE) AS file_id,
    arg_min(file_name, preference) FILTER (force_download IS NOT TRUE) AS file_name
FROM candidates GROUP BY ALL
"""


def provider_window_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the provider's data per window, for sizing or reconciling a load.

    Returns one row per load and window, including empty windows. Each row has the line count,
    total amount and latest publication time of the lines that were booked in the window and match
    all of the request's ID filters.
    """
    lines = read_input(spark, data_dir, "provider_lines")
    return availability.build_window_manifest(_read_requests(spark, data_dir), lines)


PROVIDER_WINDOW_MANIFEST_SQL = f"""{_REQUESTS_CTE}
SELECT load_id, window_label, count(booked_on) AS line_count,
    coalesce(sum(amount), 0) AS amount_sum, max(published_at) AS last_published_at
FROM windows r LEFT JOIN ({TYPED_LINES_SQL}) p
    ON month = part_month AND booked_on BETWEEN start_date AND end_date AND {_ID_MATCH_SQL}
GROUP BY ALL
"""


def earliest_date_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's earliest date with data, so an initial load can skip empty years.

    The start date defaults to 2017-01-01 and the end date to ``TODAY``. ``status`` is ``found``,
    ``no_data`` or ``invalid_date``. If ``exact_day`` is set, the result is the earliest booking
    date matching the request's ID filters; otherwise it is the start of that date's window.
    """
    lines = read_input(spark, data_dir, "provider_lines")
    return availability.find_earliest_dates(
        _read_requests(spark, data_dir), lines, TODAY
    )


EARLIEST_DATE_SEARCH_SQL = f"""{_REQUESTS_CTE}, searches AS (
    SELECT *, if(date_from IS NULL, DATE '2017-01-01', first_on) AS since,
        if(date_to IS NULL, DATE '{TODAY}', last_on) AS until
    FROM requests
), found AS (
    SELECT load_id, since, until, exact_day, min(booked_on) AS day
    FROM searches r LEFT JOIN provider_lines p ON booked_on BETWEEN since AND until AND {_ID_MATCH_SQL}
    GROUP BY ALL
)
SELECT load_id,
    if(until - since IS NULL, 'invalid_date', if(day IS NULL, 'no_data', 'found')) AS status,
    if(exact_day OR day IS NULL, day, greatest(date_trunc('month', day)::DATE, since))
        AS earliest_on
FROM found
"""


def type_provider_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all provider lines with their date and amount strings parsed into typed columns.

    Dates may be ISO, with or without a time, or ``dd.MM.yyyy``. Amounts must be plain decimals
    without thousands separators or units. Unparseable values become null, because a line with one
    invalid field is still a payment.
    """
    parsed_lines = availability.parse_provider_lines(
        read_input(spark, data_dir, "provider_lines")
    )
    return with_year(parsed_lines).select("booked_on", "year", *FIELDS)


TYPE_PROVIDER_LINES_SQL = f"""
SELECT booked_on, year(paid_on)::INT AS year, {LINE_FIELDS} FROM ({TYPED_LINES_SQL})
"""
