"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.jobs.refresh import summarize_months
from spendlens.plans.shared import TYPED_LINES_SQL
from spendlens.schema import FIELDS
from spendlens.sources.inputs import input_path
from spendlens.storage.scratch import scratch_path
from spendlens.storage.table import Table
from spendlens.streaming import ledger, totals
from spendlens.streaming.runner import replay_table, watch

REPLAY_BATCHES = 3


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return watch(spark, input_path(data_dir, name), name)


def stream_raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files into a ledger as they arrive and return the ledger.

    Files are validated as in ``raw_files_to_chunks``. Invalid files are quarantined and do not
    stop the stream.
    """
    output_dir = scratch_path(spark, "landed-files")
    ledger.append_landed_files(
        _read_input_stream(spark, data_dir, "raw_files"), output_dir
    ).awaitTermination()
    return ledger.read_landed_lines(spark, output_dir).select(
        "load_id", "file_id", *FIELDS
    )


def stream_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append provider lines to a ledger as they are published and return a monthly summary.

    Unlike a refresh, this also captures late-arriving lines published months after booking.
    """
    output_dir = scratch_path(spark, "published-lines")
    lines = _read_input_stream(spark, data_dir, "provider_lines")
    ledger.append_published_lines(lines, output_dir).awaitTermination()
    last_published = F.max("published_at").alias("last_published_at")
    monthly_summary = summarize_months(
        ledger.published_lines(spark, output_dir), last_published
    )
    return monthly_summary.drop("first_paid_on")


PUBLISHED_MONTHS_SQL = f"""
SELECT part_month, count(*) AS line_count, count(*) - count(paid_on) AS undated_lines,
    count(*) - count(amount) AS unpriced_lines, coalesce(sum(amount), 0) AS amount_sum,
    max(paid_on) AS latest_paid_on, max(published_at) AS last_published_at
FROM ({TYPED_LINES_SQL}) GROUP BY ALL
"""


def stream_window_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each window with its latest usable download and return a summary per window.

    An empty export clears its window; failed downloads and stale ones that arrive out of order are
    ignored. ``response_id`` identifies the current download, and is null if none was usable.
    """
    output_dir = scratch_path(spark, "windows")
    ledger.replace_windows(
        _read_input_stream(spark, data_dir, "export_responses"), output_dir
    ).awaitTermination()
    return ledger.describe_windows(spark, output_dir)


def stream_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the totals per year, buyer and category as lines are published.

    Reports are served from these totals. A late-arriving line updates its year's totals regardless
    of age.
    """
    output_dir = scratch_path(spark, "report-totals")
    lines = _read_input_stream(spark, data_dir, "provider_lines")
    totals.maintain_report_totals(lines, output_dir).awaitTermination()
    return Table(spark, f"{output_dir}/totals").read()


PUBLISHED_TOTALS_SQL = f"""
SELECT year(paid_on)::INT AS year, buyer, coalesce(category, '(empty)') AS category,
    sum(amount) AS total_sum, sum(greatest(amount, 0)) AS positive_sum,
    sum(least(amount, 0)) AS negative_sum, count(*) AS row_count
FROM ({TYPED_LINES_SQL}) GROUP BY ALL
"""


def stream_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the anomaly flags while replaying the ledger in micro-batches, and return them.

    After each batch, the flags match an ``anomaly_build`` over all lines processed so far, so flags
    invalidated by new lines are removed. Batches are limited by byte size and contain whole files.
    """
    output_dir = scratch_path(spark, "flags")
    lines = replay_table(
        spark, input_path(data_dir, "ledger_lines"), "ledger_lines", REPLAY_BATCHES
    )
    totals.maintain_flags(lines, output_dir).awaitTermination()
    return Table(spark, f"{output_dir}/flags").read()
