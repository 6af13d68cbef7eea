"""Queries that write, reload and refresh the ledger. The input ledger is never modified."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from spendlens.functions.dates import parse_window_label
from spendlens.functions.formatting import format_extra
from spendlens.jobs import refresh
from spendlens.jobs.anomalies import merge_flags
from spendlens.jobs.export_refresh import FileProvider, refresh_from_exports
from spendlens.jobs.shared_ledger import merge_loads
from spendlens.operators.anomalies import find_anomalies
from spendlens.plans.shared import (
    LINE_FIELDS,
    STORED_LINES_SQL,
    TODAY,
    TYPED_LINES_SQL,
    flags_sql,
)
from spendlens.schema import FIELDS
from spendlens.sources.downloads import recorded_fetcher
from spendlens.sources.inputs import read_input_ledger, input_path, read_input
from spendlens.sources.providers import TableProvider
from spendlens.storage.ledger import MonthlyLedger
from spendlens.storage.scratch import scratch_path
from spendlens.storage.table import Table

RELOAD_RANGE = (date(2024, 7, 15), date(2024, 12, 10))


def _create_ledger(spark: SparkSession) -> MonthlyLedger:
    return MonthlyLedger(spark, scratch_path(spark, "ledger"))


def _adopt_input_ledger(spark: SparkSession, data_dir: str) -> MonthlyLedger:
    return _create_ledger(spark).adopt(input_path(data_dir, "ledger_lines"))


def _create_provider(spark: SparkSession, data_dir: str) -> TableProvider:
    return TableProvider(read_input(spark, data_dir, "provider_lines"))


def write_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by month, then read it back and summarize each partition.

    Lines are partitioned by export month rather than payment month. This gives undated lines a
    partition and lets a reload overwrite exactly the lines from one export.
    """
    ledger = _create_ledger(spark)
    ledger.overwrite(read_input_ledger(spark, data_dir))
    chunk_count = expr("count(DISTINCT chunk_from, chunk_to) AS chunk_count")
    return refresh.summarize_months(ledger.read(), chunk_count).selectExpr(
        "part_month",
        "chunk_count",
        "line_count",
        "amount_sum",
        "first_paid_on",
        "latest_paid_on AS last_paid_on",
    )


MONTH_PARTITIONS_SQL = f"""
SELECT part_month, count(DISTINCT (chunk_from, chunk_to)) AS chunk_count, count(*) AS line_count,
    coalesce(sum(amount), 0) AS amount_sum, min(paid_on) AS first_paid_on,
    max(paid_on) AS last_paid_on
FROM ({STORED_LINES_SQL}) GROUP BY ALL
"""


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark (latest payment date). The next refresh starts from its month."""
    return refresh.high_water_mark(read_input_ledger(spark, data_dir))


LATEST_DATE_SQL = "SELECT max(paid_on) AS latest_paid_on FROM ledger_lines"


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty ledger from the provider's earliest month through ``TODAY``.

    Returns one row per monthly window, including empty windows, with the stored line count, undated
    line count, total amount and latest payment date.
    """
    return refresh.backfill(
        _create_ledger(spark), _create_provider(spark, data_dir), TODAY
    )


LEDGER_BACKFILL_SQL = f"""
WITH days AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(booked_on)), DATE '{TODAY}', INTERVAL 1 DAY)
    )::DATE AS day
    FROM provider_lines WHERE booked_on BETWEEN DATE '2017-01-01' AND DATE '{TODAY}'
)
SELECT strftime(min(day), '%Y%m%d_') || strftime(max(day), '%Y%m%d') AS window_label,
    count(booked_on) AS line_count, count(booked_on) - count(paid_on) AS undated_lines,
    coalesce(sum(amount), 0) AS amount_sum, max(paid_on) AS latest_paid_on
FROM days LEFT JOIN ({TYPED_LINES_SQL}) ON day = booked_on GROUP BY date_trunc('month', day)
"""


def ledger_range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the months in ``RELOAD_RANGE`` to pick up corrections and late-arriving lines.

    Returns one row per month with its line count and total before and after the reload. ``action``
    is ``kept`` outside the range. Within the range it is ``replaced``, ``added`` or, if the
    provider has withdrawn the month, ``cleared``.
    """
    ledger = _adopt_input_ledger(spark, data_dir)
    return refresh.reload_range(
        ledger, _create_provider(spark, data_dir), *RELOAD_RANGE
    )


LEDGER_RANGE_RELOAD_SQL = f"""
WITH lines AS (
    SELECT *, part_month BETWEEN DATE '2024-07-01' AND DATE '2024-12-01' AS reloaded FROM (
        SELECT part_month, amount, true AS stored FROM ({STORED_LINES_SQL})
        UNION ALL
        SELECT part_month, amount, false FROM ({TYPED_LINES_SQL})
    )
)
SELECT part_month,
    CASE
        WHEN NOT reloaded THEN 'kept'
        WHEN bool_and(stored) THEN 'cleared'
        WHEN bool_or(stored) THEN 'replaced'
        ELSE 'added'
    END AS action,
    count(*) FILTER (stored) AS lines_before, count(*) FILTER (stored <> reloaded) AS lines_after,
    coalesce(sum(amount) FILTER (stored), 0) AS amount_before,
    coalesce(sum(amount) FILTER (stored <> reloaded), 0) AS amount_after
FROM lines WHERE stored OR reloaded GROUP BY part_month, reloaded
"""


def ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the ledger through ``TODAY`` and return all lines with their month.

    Lines have no primary key, so whole partitions are reloaded from the month of the latest stored
    payment onward. No day is duplicated, and earlier months are neither read from the provider nor
    rewritten.
    """
    ledger = _adopt_input_ledger(spark, data_dir)
    refresh.refresh(ledger, _create_provider(spark, data_dir), TODAY)
    return ledger.read().select("part_month", *FIELDS)


REFRESHED_LEDGER_SQL = f"""
WITH mark AS (
    SELECT coalesce(
        (SELECT max(paid_on) FROM ledger_lines),
        (SELECT min(booked_on) FROM provider_lines WHERE booked_on >= DATE '2017-01-01')
    ) AS day
), reloaded AS (
    SELECT unnest(generate_series(date_trunc('month', day), DATE '{TODAY}', INTERVAL 1 MONTH))::DATE
        AS part_month
    FROM mark WHERE day <= DATE '{TODAY}'
)
SELECT part_month, {LINE_FIELDS} FROM ({STORED_LINES_SQL}) ANTI JOIN reloaded USING (part_month)
UNION ALL
SELECT part_month, {LINE_FIELDS} FROM ({TYPED_LINES_SQL}) SEMI JOIN reloaded USING (part_month)
WHERE booked_on <= DATE '{TODAY}'
"""


def ledger_refresh_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ledger through ``TODAY`` from export files and return all lines.

    Each refresh request is loaded as in ``ledger_load``, starting from the month of the latest
    stored payment. Those partitions are overwritten with the combined lines only if no request
    fails. ``extra_text`` contains export columns outside the ledger schema.
    """
    ledger = _adopt_input_ledger(spark, data_dir)
    table_names = ("refresh_requests", "refresh_files", "refresh_responses")
    requests, raw_files, responses = (
        read_input(spark, data_dir, name) for name in table_names
    )
    fetcher = recorded_fetcher(responses)
    loads_dir = scratch_path(spark, "loads")
    first_export = responses.agg(F.min(parse_window_label("window_label")[0])).first()[
        0
    ]
    provider = FileProvider(requests, raw_files, fetcher, loads_dir)
    refreshed = refresh_from_exports(ledger, provider, TODAY, first_export=first_export)
    extra_text = format_extra("extra") if refreshed else lit("")
    return ledger.read().select("part_month", *FIELDS, extra_text.alias("extra_text"))


def ledger_merge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all requested loads into one ledger and return each line with its latest ``load_id``.

    Requests run in two batches, split at the median ``load_id``. A load replaces only the lines
    matching its date range and IDs, so overlapping loads cause no data loss or duplicates.
    """
    ledger = _create_ledger(spark)
    requests = read_input(spark, data_dir, "load_requests")
    median_load_id = requests.agg(percentile_approx("load_id", 0.5)).first()[0]
    for batch_filter in (
        col("load_id") <= median_load_id,
        col("load_id") > median_load_id,
    ):
        merge_loads(
            ledger,
            requests.filter(batch_filter),
            read_input(spark, data_dir, "provider_lines"),
        )
    return ledger.read().select("part_month", "load_id", *FIELDS)


MERGED_LEDGER_SQL = f"""
WITH requests AS (
    SELECT *, try_cast(date_from AS DATE) AS first_day, try_cast(date_to AS DATE) AS last_day
    FROM load_requests
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no FROM ({TYPED_LINES_SQL})
)
SELECT part_month, max(load_id) AS load_id, {LINE_FIELDS}
FROM lines l JOIN requests r ON booked_on BETWEEN first_day AND last_day
    AND (r.org_id IS NULL OR r.org_id = l.org_id)
    AND (r.vendor_id IS NULL OR r.vendor_id = l.vendor_id)
    AND (r.type_id IS NULL OR r.type_id = l.type_id)
WHERE first_day::VARCHAR = date_from AND last_day::VARCHAR = date_to
GROUP BY line_no, part_month, {LINE_FIELDS}
"""


def refresh_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled update: ``ledger_refresh``, followed by ``anomaly_build`` on its result.

    Anomaly flags are fully recomputed because a new year shifts a series' median, which can add or
    remove flags in earlier years.
    """
    output_dir = scratch_path(spark, "anomalies")
    ledger = _adopt_input_ledger(spark, data_dir)
    provider = _create_provider(spark, data_dir)
    return refresh.update(
        ledger, provider, TODAY, f"{output_dir}/yearly", f"{output_dir}/flags"
    ).flags


REFRESHED_FLAGS_SQL = flags_sql(f"({REFRESHED_LEDGER_SQL})")


def anomaly_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the refreshed ledger's anomaly flags into the flags table and return the diff.

    Returns one row per flag in either snapshot, with its old and new total and score. ``status`` is
    ``new``, ``withdrawn``, ``changed`` (the total or prior total differs by more than half a cent)
    or ``same``. Only the first three need review.
    """
    flags_table = Table(spark, scratch_path(spark, "flags"))
    flags_table.overwrite(find_anomalies(read_input_ledger(spark, data_dir)))
    return merge_flags(flags_table, find_anomalies(ledger_refresh(spark, data_dir)))


ANOMALY_REFRESH_DIFF_SQL = f"""
SELECT year, buyer, vendor, category,
    CASE
        WHEN o.direction IS NULL THEN 'new'
        WHEN n.direction IS NULL THEN 'withdrawn'
        WHEN greatest(abs(n.actual_real - o.actual_real), abs(n.prior_real - o.prior_real)) > 0.005
            THEN 'changed'
        ELSE 'same'
    END AS status,
    o.actual_real AS old_actual, o.anomaly_score AS old_score,
    n.actual_real AS new_actual, n.anomaly_score AS new_score
FROM ({flags_sql()}) o FULL JOIN ({REFRESHED_FLAGS_SQL}) n USING (year, buyer, vendor, category)
"""
