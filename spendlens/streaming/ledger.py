"""Streaming jobs that maintain a ledger. Each stores its checkpoint and tables in one folder.

The two append-only jobs use Spark's built-in Parquet sink, which commits every batch exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.amounts import sum_or_zero
from spendlens.functions.dates import parse_window_label
from spendlens.operators.availability import parse_provider_lines
from spendlens.operators.windows import WINDOW_KEY
from spendlens.schema import FIELDS, INPUT_SCHEMAS, LINE_SCHEMA
from spendlens.sources.exports import USABLE_STATUSES, read_exports
from spendlens.sources.landing import land_responses, get_latest_response_ids
from spendlens.storage.lookup import with_keys
from spendlens.storage.scratch import materialize, ensure_parallelism
from spendlens.storage.table import BucketedTable, Table
from spendlens.streaming.runner import (
    NUM_BUCKETS,
    GRACE_BATCHES,
    is_batch_pending,
    start,
    start_append_stream,
)

_PUBLISHED_LINE_SCHEMA = (
    f"{INPUT_SCHEMAS['ledger_lines']}, published_at timestamp, part_month date"
)
_LANDED_LINE_SCHEMA = (
    f"load_id bigint, file_id bigint, file_name string, {LINE_SCHEMA}, "
    "extra array<struct<header: string, value: string>>, status string"
)


def append_published_lines(
    provider_lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append provider lines to their booking month's partition, however late they arrive."""
    lines = parse_provider_lines(provider_lines).selectExpr(
        *FIELDS,
        "trunc(booked_on, 'month') AS chunk_from",
        "last_day(booked_on) AS chunk_to",
        "published_at",
        "trunc(booked_on, 'month') AS part_month",
    )
    return start_append_stream(lines, folder, "ledger", "part_month", every)


def published_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger lines committed so far by ``append_published_lines``."""
    return spark.read.schema(_PUBLISHED_LINE_SCHEMA).parquet(f"{folder}/ledger")


def append_landed_files(
    raw_files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the lines of each new export and record rejected files, partitioned by status.

    Files must be immutable and must not overlap; use ``replace_windows`` for re-fetched exports.
    Parsing costs far more than the shuffle, so each batch is first repartitioned across all cores.
    """
    num_partitions = raw_files.sparkSession.sparkContext.defaultParallelism
    parsed_df = read_exports(raw_files.repartition(num_partitions, "file_id"))
    output_df = parsed_df.select(
        "load_id", "file_id", "file_name", *FIELDS, "extra", "status"
    )
    return start_append_stream(output_df, folder, "files", "status", every)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger lines committed so far by ``append_landed_files``."""
    return _read_landed_rows(spark, folder).filter("status = 'ok'").drop("status")


def read_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files rejected by ``append_landed_files``, with the reason in ``status``."""
    return (
        _read_landed_rows(spark, folder).filter("status != 'ok'").drop(*FIELDS, "extra")
    )


def replace_windows(
    responses: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Overwrite each window's lines with those from its latest usable download.

    Every response is logged in the ``responses`` table with its status. The log determines the
    latest response, so a late-arriving older export leaves the ledger unchanged. Both tables are
    bucketed by window, and a batch reads and rewrites only the affected buckets.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        response_log = BucketedTable(
            batch_df.sparkSession, f"{folder}/responses", WINDOW_KEY, buckets
        )
        ledger = BucketedTable(
            batch_df.sparkSession, f"{folder}/ledger", WINDOW_KEY, buckets
        )
        parsed_df = materialize(_parse_responses(batch_df))
        status_df = parsed_df.filter("nvl(line_no, 1) = 1").drop(
            "line_no", *FIELDS, "extra"
        )
        if is_batch_pending(response_log, batch_id):
            response_log.append(status_df, batch_id=batch_id)
        if is_batch_pending(ledger, batch_id):
            latest_ids = _latest_usable_response_ids(
                response_log.read(response_log.partitions_of(status_df))
            )
            latest_df = materialize(
                status_df.join(latest_ids, "response_id", "left_semi")
            )
            lines = with_keys(
                parsed_df.filter("status = 'ok'"), latest_df.select("response_id")
            )
            lines = lines.select(*WINDOW_KEY, *FIELDS, "extra", "part_month")
            ledger.merge(lines, latest_df.select(*WINDOW_KEY), batch_id=batch_id)
        ledger.clean_up(GRACE_BATCHES)

    return start(responses, folder, merge_batch, every)


def describe_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response count, latest usable response ID and line totals for each window.

    Reads the tables written by ``replace_windows``.
    """
    log_df = Table(spark, f"{folder}/responses").read()
    ledger_totals = (
        Table(spark, f"{folder}/ledger")
        .read()
        .groupBy(*WINDOW_KEY)
        .agg(expr("count(*) AS line_count"), sum_or_zero("amount").alias("amount_sum"))
    )
    return (
        log_df.groupBy(*WINDOW_KEY)
        .agg(expr("count(*) AS response_count"))
        .join(_latest_usable_response_ids(log_df), WINDOW_KEY, "left")
        .join(ledger_totals, WINDOW_KEY, "left")
        .fillna(0, ["line_count", "amount_sum"])
    )


def _read_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_LANDED_LINE_SCHEMA).parquet(f"{folder}/files")


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse downloads with ``read_exports``; any that fail to land keep their landing status."""
    landed_df = land_responses(ensure_parallelism(responses)).withColumnRenamed(
        "status", "landing"
    )
    window_start, _ = parse_window_label("window_label")
    return (
        read_exports(landed_df.withColumn("part_month", trunc(window_start, "month")))
        .withColumn("status", expr("if(landing = 'landed', status, landing)"))
        .drop("landing")
    )


def _latest_usable_response_ids(log_df: DataFrame) -> DataFrame:
    return get_latest_response_ids(
        log_df.filter(col("status").isin(*USABLE_STATUSES)), WINDOW_KEY
    )
